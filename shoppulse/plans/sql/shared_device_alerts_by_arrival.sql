WITH a AS (
  SELECT log_id, jget(body, '$.common.mid') AS mid, jint(jget(body, '$.common.uid')) AS uid,
         epoch_ms(received_at) AS t, body
  FROM app_logs WHERE is_obj(body) AND json_type(body, '$.actions') = 'ARRAY'),
u AS (SELECT * FROM a WHERE mid IS NOT NULL AND mid <> '' AND uid IS NOT NULL AND t IS NOT NULL),
trig AS (SELECT * FROM u WHERE list_contains(body->>'$.actions[*].action_id', 'trade_add_address')),
s AS (SELECT DISTINCT k, mid, uid FROM trig,
      generate_series(CAST(floor((t - 300000) / 10000.0) AS BIGINT) + 1, CAST(floor(t / 10000.0) AS BIGINT)) g(k)),
aw AS (SELECT k, mid FROM s GROUP BY k, mid HAVING count(*) >= 2),
m AS (SELECT k, mid, strftime(make_timestamp((k * 10000 + 300000 + 28800000) * 1000), '%Y-%m-%d %H:%M') AS minute
      FROM aw),
lat AS (SELECT mid, minute, max(k) AS k FROM m GROUP BY mid, minute),
ks AS (SELECT s.* FROM s JOIN lat USING (k, mid)),
acts AS (SELECT u.mid, u.uid, u.t, unnest(from_json(json_extract(u.body, '$.actions'),
                '[{"action_id":"VARCHAR","item":"VARCHAR","ts":"VARCHAR"}]')) AS act FROM u),
ev AS (SELECT ks.k, ks.mid, ks.uid, act.action_id AS action_id, act.item AS item, jint(act.ts) AS ats
       FROM ks JOIN acts ON acts.mid = ks.mid AND acts.uid = ks.uid
        AND acts.t >= ks.k * 10000 AND acts.t < ks.k * 10000 + 300000)
SELECT ev.mid || '_' || lat.minute AS aid, ev.mid,
       strftime(make_timestamp((ev.k * 10000 + 300000 + 28800000) * 1000), '%Y-%m-%d') AS alert_date,
       ev.k * 10000 + 300000 AS ts,
       list_sort(list(DISTINCT CAST(uid AS VARCHAR))) AS uids,
       coalesce(list_sort(list(DISTINCT item) FILTER (WHERE action_id = 'favor_add' AND item IS NOT NULL)), [])
         AS item_ids,
       list(action_id ORDER BY ats NULLS FIRST, uid, action_id) AS events
FROM ev JOIN lat ON lat.k = ev.k AND lat.mid = ev.mid
GROUP BY ev.k, ev.mid, lat.minute
