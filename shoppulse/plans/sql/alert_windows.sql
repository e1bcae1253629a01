WITH a AS (
  SELECT jget(body, '$.common.mid') AS mid, jint(jget(body, '$.common.uid')) AS uid, jint(jget(body, '$.ts')) AS t, body
  FROM app_logs WHERE is_obj(body) AND json_type(body, '$.actions') = 'ARRAY'),
u AS (SELECT * FROM a WHERE mid IS NOT NULL AND mid <> '' AND uid IS NOT NULL AND t IS NOT NULL),
trig AS (SELECT * FROM u WHERE list_contains(body->>'$.actions[*].action_id', 'trade_add_address')),
s AS (SELECT DISTINCT k, mid, uid FROM trig,
      generate_series(CAST(floor((t - 300000) / 10000.0) AS BIGINT) + 1, CAST(floor(t / 10000.0) AS BIGINT)) g(k))
SELECT make_timestamp(k * 10000 * 1000) AS window_start, make_timestamp((k * 10000 + 300000) * 1000) AS window_end,
       mid, count(*) AS suspect_users
FROM s GROUP BY k, mid HAVING count(*) >= 2
