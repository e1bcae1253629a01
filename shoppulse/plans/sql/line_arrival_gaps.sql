WITH o AS (SELECT * FROM ( __PARSED_ORDERS__ ) WHERE id IS NOT NULL AND id <> '' AND create_date IS NOT NULL),
l AS (SELECT * FROM ( __PARSED_ORDER_LINES__ ) WHERE id IS NOT NULL AND id <> '' AND order_id IS NOT NULL
      AND order_id <> ''),
fl AS (SELECT order_id, arrived_at FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at,
       topic_partition, topic_offset) AS rn FROM l) WHERE rn = 1),
fo AS (SELECT id, arrived_at FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at,
       topic_partition, topic_offset) AS rn FROM o) WHERE rn = 1),
g AS (SELECT fo.id AS oid, (epoch_us(fl.arrived_at) - epoch_us(fo.arrived_at)) / 1e6 AS gap
      FROM fl LEFT JOIN fo ON fl.order_id = fo.id)
SELECT CASE WHEN oid IS NULL THEN 'no_order' WHEN gap < -180 THEN 'early_over_limit' WHEN gap < 0 THEN 'early'
            WHEN gap <= 180 THEN 'late' ELSE 'late_over_limit' END AS band,
       count(*) AS lines, min(gap) AS min_gap_seconds, max(gap) AS max_gap_seconds
FROM g GROUP BY ALL
