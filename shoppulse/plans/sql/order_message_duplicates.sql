WITH m AS (SELECT value->>'$.id' AS id, value, arrived_at FROM order_msgs WHERE is_obj(value))
SELECT id, count(*) AS copies, count(DISTINCT value) AS distinct_values,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM m WHERE id IS NOT NULL AND id <> '' GROUP BY id HAVING count(*) >= 2
