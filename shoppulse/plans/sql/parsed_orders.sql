WITH m AS (SELECT topic_partition, topic_offset, arrived_at, value, is_obj(value) AS ok FROM order_msgs),
v AS (SELECT *, CASE WHEN ok THEN value->>'$.total_amount' END AS amt,
             CASE WHEN ok THEN value->>'$.create_time' END AS ct FROM m)
SELECT topic_partition, topic_offset, arrived_at,
       CASE WHEN ok THEN value->>'$.id' END AS id,
       CASE WHEN ok THEN value->>'$.user_id' END AS user_id,
       CASE WHEN ok THEN value->>'$.order_status' END AS order_status,
       CASE WHEN ok THEN value->>'$.province_id' END AS province_id,
       CASE WHEN NOT ok THEN NULL WHEN amt IS NULL OR amt = '' THEN CAST(0 AS DECIMAL(16,2))
            WHEN num_ok(amt) THEN CAST(round(CAST(regexp_extract(amt, '^[^.]*(\.[0-9]{0,3})?') AS DECIMAL(38,3)), 2) AS DECIMAL(16,2)) END AS total_amount,
       ct AS create_time,
       CASE WHEN dt_ok(ct) THEN substr(ct, 1, 10) END AS create_date,
       CASE WHEN dt_ok(ct) THEN substr(ct, 12, 2) END AS create_hour,
       CASE WHEN NOT ok THEN 'bad_json' WHEN NOT dt_ok(ct) THEN 'bad_time'
            WHEN amt IS NOT NULL AND amt <> '' AND NOT num_ok(amt) THEN 'bad_amount' ELSE 'ok' END AS verdict
FROM v
