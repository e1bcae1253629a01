WITH l AS (
  SELECT received_at, jint(jget(body, '$.ts')) AS ts FROM app_logs WHERE is_obj(body)),
d AS (SELECT ldate(ts) AS log_date, epoch_us(received_at) - ts * 1000 AS delay FROM l WHERE ts IS NOT NULL)
SELECT log_date,
       CASE WHEN delay < 0 THEN 'early' WHEN delay < 60000000 THEN 'under_1m'
            WHEN delay < 3600000000 THEN 'under_1h' WHEN delay < 86400000000 THEN 'under_1d'
            ELSE 'over_1d' END AS band,
       count(*) AS logs
FROM d GROUP BY ALL
