WITH d AS ( __DAILY_ACTIVE_DEVICES__ ), h AS ( __HOURLY_ORDER_VALUE__ ),
f AS (SELECT mid, min(log_date) AS first FROM d GROUP BY mid)
SELECT 1 AS pos, 'dau' AS id, 'Daily active devices' AS name,
       CAST((SELECT count(*) FROM d WHERE log_date = '2024-03-06') AS DECIMAL(20,2)) AS value
UNION ALL SELECT 2, 'new_mid', 'New devices', CAST((SELECT count(*) FROM f WHERE first = '2024-03-06') AS DECIMAL(20,2))
UNION ALL SELECT 3, 'order_amount', 'Order amount',
       CAST((SELECT sum(gmv) FROM h WHERE create_date = '2024-03-06') AS DECIMAL(20,2))
