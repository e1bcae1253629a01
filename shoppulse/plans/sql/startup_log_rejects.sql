WITH s AS ( __STARTUP_LOGS__ )
SELECT log_id, CASE WHEN mid IS NULL OR mid = '' THEN 'no_mid' ELSE 'no_ts' END AS reason, mid, ts
FROM s WHERE mid IS NULL OR mid = '' OR ts IS NULL
