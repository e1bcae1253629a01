WITH m AS (SELECT 'ORDER_INFO' AS topic, * FROM order_msgs UNION ALL SELECT 'ORDER_DETAIL', * FROM order_line_msgs
           UNION ALL SELECT 'USER_INFO', * FROM user_msgs)
SELECT topic, topic_partition, topic_offset, arrived_at, value
FROM (SELECT *, row_number() OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) AS rn FROM m)
WHERE rn <= 10
