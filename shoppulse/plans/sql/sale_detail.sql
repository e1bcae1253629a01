WITH o AS (SELECT * FROM ( __PARSED_ORDERS__ ) WHERE id IS NOT NULL AND id <> '' AND create_date IS NOT NULL),
l AS (SELECT * FROM ( __PARSED_ORDER_LINES__ ) WHERE id IS NOT NULL AND id <> '' AND order_id IS NOT NULL
      AND order_id <> ''),
p AS (SELECT l.id AS order_detail_id, l.order_id, l.sku_id, l.sku_name, l.order_price AS sku_price,
             o.order_status, o.create_time, o.user_id, o.create_date AS dt,
             row_number() OVER (PARTITION BY l.id ORDER BY l.arrived_at, l.topic_partition, l.topic_offset,
                                o.arrived_at, o.topic_partition, o.topic_offset) AS rn
      FROM l JOIN o ON l.order_id = o.id
       AND abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) <= 180000000),
u AS ( __USER_DIMENSION__ )
SELECT order_detail_id, order_id, order_status, p.create_time, user_id, sku_id, sku_name, sku_price,
       u.gender AS user_gender, u.user_level,
       CASE WHEN u.id IS NULL THEN 0
            ELSE CAST(trunc(datediff('day', TRY_CAST(CASE WHEN regexp_full_match(u.birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                      THEN u.birthday END AS DATE), CAST(dt AS DATE)) / 365) AS INTEGER)
       END AS user_age,
       dt
FROM p LEFT JOIN u ON p.user_id = u.id WHERE rn = 1
