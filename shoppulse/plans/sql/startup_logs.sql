WITH s AS (
  SELECT log_id, jlast(body, 'common') AS c, jlast(body, 'start') AS st, jint(jlast(body, 'ts') ->> '$') AS ts
  FROM app_logs WHERE is_obj(body) AND has_key(body, 'start'))
SELECT log_id, c->>'$.mid' AS mid, jint(c->>'$.uid') AS uid,
       CAST(jint(c->>'$.is_new') AS INTEGER) AS is_new,
       c->>'$.ar' AS ar, c->>'$.ba' AS ba, c->>'$.ch' AS ch,
       c->>'$.md' AS md, c->>'$.os' AS os, c->>'$.vc' AS vc,
       st->>'$.entry' AS entry,
       CAST(jint(st->>'$.loading_time') AS INTEGER) AS loading_time,
       CAST(jint(st->>'$.open_ad_id') AS INTEGER) AS open_ad_id,
       CAST(jint(st->>'$.open_ad_ms') AS INTEGER) AS open_ad_ms,
       CAST(jint(st->>'$.open_ad_skip_ms') AS INTEGER) AS open_ad_skip_ms,
       ts, ldate(ts) AS log_date, lhour(ts) AS log_hour
FROM s
