WITH p AS (
  SELECT DISTINCT jget(value, '$.order_id') AS order_id, jget(value, '$.sku_id') AS sku_id FROM order_line_msgs),
held AS (SELECT * FROM p WHERE order_id <> '' AND sku_id <> ''),
n AS (SELECT sku_id, count(*) AS orders FROM held GROUP BY 1),
pairs AS (SELECT a.sku_id, b.sku_id AS also_sku_id, count(*) AS common_orders
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY common_orders DESC, also_sku_id) AS rank FROM pairs)
SELECT sku_id, CAST(rank AS INTEGER) AS rank, also_sku_id, common_orders, common_orders / orders AS share
FROM ranked JOIN n USING (sku_id) WHERE rank <= 10
