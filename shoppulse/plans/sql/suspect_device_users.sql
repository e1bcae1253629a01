WITH a AS (
  SELECT log_id, jget(body, '$.common.mid') AS mid, jint(jget(body, '$.common.uid')) AS uid,
         jint(jget(body, '$.ts')) AS t, body
  FROM app_logs WHERE is_obj(body) AND json_type(body, '$.actions') = 'ARRAY'),
u AS (SELECT * FROM a WHERE mid IS NOT NULL AND mid <> '' AND uid IS NOT NULL AND t IS NOT NULL),
trig AS (SELECT * FROM u WHERE list_contains(body->>'$.actions[*].action_id', 'trade_add_address')),
s AS (SELECT DISTINCT k, mid, uid FROM trig,
      generate_series(CAST(floor((t - 300000) / 10000.0) AS BIGINT) + 1, CAST(floor(t / 10000.0) AS BIGINT)) g(k)),
acts AS (SELECT u.mid, u.uid, u.t, unnest(from_json(json_extract(u.body, '$.actions'),
                '[{"action_id":"VARCHAR","item":"VARCHAR","ts":"VARCHAR"}]')) AS act FROM u)
SELECT make_timestamp(s.k * 10000 * 1000) AS window_start, make_timestamp((s.k * 10000 + 300000) * 1000) AS window_end,
       s.mid, s.uid, list(act.action_id ORDER BY jint(act.ts) NULLS FIRST, act.action_id) AS actions
FROM s JOIN acts ON acts.mid = s.mid AND acts.uid = s.uid AND acts.t >= s.k * 10000 AND acts.t < s.k * 10000 + 300000
GROUP BY s.k, s.mid, s.uid
