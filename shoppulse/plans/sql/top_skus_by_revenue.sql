WITH lm AS (SELECT topic_partition, topic_offset, arrived_at, value->>'$.id' AS id, value->>'$.order_id' AS order_id,
                   value->>'$.sku_id' AS sku_id, value->>'$.order_price' AS price,
                   jint(value->>'$.sku_num') AS sku_num
            FROM order_line_msgs WHERE is_obj(value)),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at, topic_partition,
                     topic_offset) AS rn FROM lm WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
      AND num_ok(price) AND sku_num IS NOT NULL),
o AS (SELECT id, create_date FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at,
      topic_partition, topic_offset) AS rn FROM ( __PARSED_ORDERS__ ) WHERE create_date IS NOT NULL
      AND id IS NOT NULL) WHERE rn = 1),
s AS (SELECT create_date, sku_id, count(*) AS lines,
             sum(CAST(round(CAST(price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) * sku_num) AS revenue
      FROM l JOIN o ON l.order_id = o.id GROUP BY ALL)
SELECT create_date, CAST(rank AS INTEGER) AS rank, sku_id, lines, CAST(revenue AS DECIMAL(20,2)) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY create_date ORDER BY revenue DESC, sku_id) AS rank FROM s)
WHERE rank <= 10
