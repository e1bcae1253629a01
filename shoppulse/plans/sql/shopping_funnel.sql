WITH raw AS (
  SELECT jlast(body, 'common') AS c, jlast(body, 'page') AS pg, jint(jlast(body, 'ts') ->> '$') AS ts
  FROM app_logs WHERE is_obj(body) AND has_key(body, 'page')),
p AS (
  SELECT DISTINCT c->>'$.mid' AS mid, jint(c->>'$.uid') AS uid, ts, pg->>'$.page_id' AS page_id
  FROM raw WHERE json_type(pg) = 'OBJECT' AND c->>'$.mid' <> '' AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY mid, uid ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS fresh FROM p),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY mid, uid ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM g),
s1 AS (SELECT *, min(ts) OVER k AS first_ts, min(CASE WHEN page_id = 'good_detail' THEN ts END) OVER k AS t1
       FROM v WINDOW k AS (PARTITION BY mid, uid, visit)),
s2 AS (SELECT *, min(CASE WHEN page_id = 'cart' AND ts > t1 THEN ts END) OVER k AS t2
       FROM s1 WINDOW k AS (PARTITION BY mid, uid, visit)),
s3 AS (SELECT *, min(CASE WHEN page_id = 'trade' AND ts > t2 THEN ts END) OVER k AS t3
       FROM s2 WINDOW k AS (PARTITION BY mid, uid, visit)),
s4 AS (SELECT *, min(CASE WHEN page_id = 'payment' AND ts > t3 THEN ts END) OVER k AS t4
       FROM s3 WINDOW k AS (PARTITION BY mid, uid, visit))
SELECT ldate(first_ts) AS visit_date, count(*) AS visits, count(t1) AS product, count(t2) AS cart, count(t3) AS trade,
       count(t4) AS payment
FROM (SELECT DISTINCT mid, uid, visit, first_ts, t1, t2, t3, t4 FROM s4) GROUP BY 1
