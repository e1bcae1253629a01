SELECT log_id, CASE WHEN NOT is_obj(body) THEN 'malformed' ELSE 'no_topic' END AS reason, received_at, body
FROM app_logs
WHERE NOT is_obj(body)
   OR NOT (has_key(body, 'start') OR has_key(body, 'page') OR has_key(body, 'actions')
           OR has_key(body, 'displays') OR has_key(body, 'err'))
