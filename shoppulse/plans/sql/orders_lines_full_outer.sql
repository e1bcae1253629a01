WITH o AS (SELECT DISTINCT value->>'$.id' AS o_id FROM order_msgs
           WHERE is_obj(value) AND value->>'$.id' IS NOT NULL AND value->>'$.id' <> ''),
l AS (SELECT DISTINCT value->>'$.id' AS order_detail_id, value->>'$.order_id' AS l_order_id FROM order_line_msgs
      WHERE is_obj(value) AND value->>'$.id' IS NOT NULL AND value->>'$.id' <> '')
SELECT coalesce(o_id, l_order_id) AS order_id, order_detail_id,
       CASE WHEN o_id IS NULL THEN 'line_only' WHEN order_detail_id IS NULL THEN 'order_only' ELSE 'both' END AS side
FROM l FULL OUTER JOIN o ON l.l_order_id = o.o_id
