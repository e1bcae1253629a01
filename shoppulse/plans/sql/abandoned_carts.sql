WITH a AS ( __PARSED_ACTIONS__ ),
added AS (SELECT uid AS user_id, item AS sku_id, max(action_ts) AS added_at FROM a
          WHERE action_id = 'cart_add' AND item_type = 'sku_id' AND uid IS NOT NULL AND item IS NOT NULL AND action_ts IS NOT NULL
          GROUP BY ALL),
o AS ( __PARSED_ORDERS__ ),
bought AS (
  SELECT o.user_id, l.sku_id, epoch_ms(TRY_CAST(o.create_time AS TIMESTAMP)) - 28800000 AS ordered_at
  FROM o JOIN ( __PARSED_ORDER_LINES__ ) l ON l.order_id = o.id WHERE o.id <> '' AND dt_ok(o.create_time))
SELECT user_id, sku_id, added_at FROM added c
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.uid = c.user_id AND a.item = c.sku_id AND a.item_type = 'sku_id'
                  AND a.action_id = 'cart_remove' AND a.action_ts >= c.added_at)
  AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = CAST(c.user_id AS VARCHAR) AND b.sku_id = c.sku_id
                  AND b.ordered_at >= c.added_at)
