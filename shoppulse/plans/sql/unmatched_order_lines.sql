WITH o AS (SELECT * FROM ( __PARSED_ORDERS__ ) WHERE id IS NOT NULL AND id <> '' AND create_date IS NOT NULL),
l AS (SELECT * FROM ( __PARSED_ORDER_LINES__ ) WHERE id IS NOT NULL AND id <> '' AND order_id IS NOT NULL
      AND order_id <> ''),
g AS (SELECT l.id, min(abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at))) / 1e6 AS min_gap_seconds
      FROM l LEFT JOIN o ON l.order_id = o.id GROUP BY l.id),
f AS (SELECT id, order_id FROM (SELECT id, order_id, row_number() OVER (PARTITION BY id ORDER BY arrived_at,
             topic_partition, topic_offset) AS rn FROM l) WHERE rn = 1)
SELECT g.id AS order_detail_id, f.order_id,
       CASE WHEN min_gap_seconds IS NULL THEN 'no_order' ELSE 'too_far' END AS reason, min_gap_seconds
FROM g JOIN f USING (id) WHERE min_gap_seconds IS NULL OR min_gap_seconds > 180
