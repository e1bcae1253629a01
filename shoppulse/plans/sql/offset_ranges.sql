WITH m AS (SELECT 'ORDER_INFO' AS topic, * FROM order_msgs UNION ALL SELECT 'ORDER_DETAIL', * FROM order_line_msgs
           UNION ALL SELECT 'USER_INFO', * FROM user_msgs)
SELECT topic, topic_partition, min(topic_offset) AS from_offset, max(topic_offset) + 1 AS until_offset,
       count(*) AS messages, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM m GROUP BY ALL
