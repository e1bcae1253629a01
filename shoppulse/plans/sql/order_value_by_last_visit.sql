WITH raw AS (
  SELECT log_id, jlast(body, 'common') AS c, jint(jlast(body, 'ts') ->> '$') AS ts FROM app_logs WHERE is_obj(body)),
seen AS (SELECT CAST(jint(c->>'$.uid') AS VARCHAR) AS uid, ts, arg_max(struct_pack(ch := c->>'$.ch'), log_id) AS visit
         FROM raw WHERE jint(c->>'$.uid') IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
o AS ( __PARSED_ORDERS__ ),
placed AS (SELECT *, epoch_ms(TRY_CAST(create_time AS TIMESTAMP)) - 28800000 AS at,
                  row_number() OVER (PARTITION BY id ORDER BY arrived_at, topic_partition, topic_offset) AS n
           FROM o WHERE verdict = 'ok' AND id <> '')
SELECT create_date, visit.ch AS ch, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS gmv
FROM (SELECT * FROM placed WHERE n = 1) p ASOF LEFT JOIN seen s ON p.user_id = s.uid AND p.at >= s.ts GROUP BY ALL
