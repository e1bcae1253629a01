WITH a AS (SELECT log_id, body FROM app_logs
           WHERE is_obj(body) AND coalesce(json_type(body, '$.actions') = 'ARRAY', false)),
e AS (SELECT log_id, body, unnest(range(CAST(json_array_length(body, '$.actions') AS BIGINT))) AS pos FROM a)
SELECT log_id, CAST(pos AS INTEGER) AS pos, jget(body, '$.common.mid') AS mid,
       jint(jget(body, '$.common.uid')) AS uid, jint(jget(body, '$.ts')) AS log_ts,
       json_extract_string(body, '$.actions[' || pos || '].action_id') AS action_id,
       json_extract_string(body, '$.actions[' || pos || '].item') AS item,
       json_extract_string(body, '$.actions[' || pos || '].item_type') AS item_type,
       jint(json_extract_string(body, '$.actions[' || pos || '].ts')) AS action_ts
FROM e
