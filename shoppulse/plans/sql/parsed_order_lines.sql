SELECT topic_partition, topic_offset, arrived_at, value->>'$.id' AS id, value->>'$.order_id' AS order_id,
       value->>'$.sku_id' AS sku_id, value->>'$.sku_name' AS sku_name,
       CASE WHEN num_ok(value->>'$.order_price') THEN CAST(value->>'$.order_price' AS DOUBLE) END AS order_price,
       CAST(jint(value->>'$.sku_num') AS INTEGER) AS sku_num
FROM order_line_msgs WHERE is_obj(value)
