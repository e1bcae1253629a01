WITH m AS (SELECT 'ORDER_INFO' AS topic, * FROM order_msgs UNION ALL SELECT 'ORDER_DETAIL', * FROM order_line_msgs
           UNION ALL SELECT 'USER_INFO', * FROM user_msgs),
r AS (SELECT topic, topic_partition, min(topic_offset) AS f, max(topic_offset) + 1 AS e FROM m GROUP BY ALL),
c AS (SELECT group_id, topic, topic_partition, max(until_offset) AS committed FROM consumer_offsets GROUP BY ALL),
k AS (SELECT DISTINCT c.group_id, c.topic, r.topic_partition FROM (SELECT DISTINCT group_id, topic FROM c) c
      JOIN r USING (topic)
      UNION SELECT group_id, topic, topic_partition FROM c)
SELECT k.group_id, k.topic, k.topic_partition, c.committed, r.e AS end_offset,
       CASE WHEN c.committed IS NOT NULL THEN r.e - c.committed ELSE r.e - r.f END AS lag
FROM k LEFT JOIN c USING (group_id, topic, topic_partition) LEFT JOIN r USING (topic, topic_partition)
