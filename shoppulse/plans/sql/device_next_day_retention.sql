WITH d AS ( __DAILY_ACTIVE_DEVICES__ ),
f AS (SELECT mid, min(CAST(log_date AS DATE)) AS first FROM d GROUP BY mid)
SELECT CAST(first AS VARCHAR) AS log_date, count(*) AS new_devices,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.mid = f.mid
                                      AND CAST(d.log_date AS DATE) = f.first + 1)) AS retained,
       retained / new_devices AS retention
FROM f GROUP BY first
