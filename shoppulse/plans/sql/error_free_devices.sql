WITH raw AS (
  SELECT jlast(body, 'common') AS c, jlast(body, 'err') AS err, jint(jlast(body, 'ts') ->> '$') AS ts
  FROM app_logs WHERE is_obj(body)),
l AS (SELECT ldate(ts) AS log_date, c->>'$.vc' AS vc, c->>'$.mid' AS mid, coalesce(json_type(err), 'NULL') <> 'NULL' AS bad
      FROM raw WHERE c->>'$.mid' <> '' AND ts IS NOT NULL)
SELECT log_date, vc, count(DISTINCT mid) AS devices, count(DISTINCT mid) FILTER (bad) AS devices_with_error,
       count(*) FILTER (bad) AS errors,
       1 - count(DISTINCT mid) FILTER (bad) / count(DISTINCT mid) AS error_free_share
FROM l GROUP BY ALL
