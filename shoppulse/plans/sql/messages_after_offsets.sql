WITH c AS (SELECT topic_partition, max(until_offset) AS u FROM consumer_offsets
           WHERE group_id = 'gmv_app' AND topic = 'ORDER_INFO' GROUP BY ALL)
SELECT m.topic_partition, m.topic_offset, m.arrived_at, m.value
FROM order_msgs m LEFT JOIN c USING (topic_partition)
WHERE c.u IS NULL OR m.topic_offset >= c.u
