WITH s AS ( __STARTUP_LOGS__ ),
r AS (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, log_id) AS rn
      FROM s WHERE mid IS NOT NULL AND mid <> '' AND ts IS NOT NULL)
SELECT log_date, mid, log_hour, ts, log_id, uid, is_new, ar, ba, ch, md, os, vc, entry,
       loading_time, open_ad_id, open_ad_ms, open_ad_skip_ms
FROM r WHERE rn = 1
