-- One row per JSON-object log and routed top-level key present.
SELECT log_id, t.topic, received_at, body AS value
FROM app_logs,
     (VALUES ('start', 'STARTUP_LOG'), ('page', 'PAGE_LOG'), ('actions', 'ACTIONS_LOG'),
             ('displays', 'DISPLAY_LOG'), ('err', 'ERROR_LOG')) AS t(k, topic)
WHERE is_obj(body) AND has_key(body, t.k)
