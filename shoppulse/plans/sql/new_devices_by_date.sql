WITH d AS ( __DAILY_ACTIVE_DEVICES__ ),
f AS (SELECT mid, min(log_date) AS log_date FROM d GROUP BY mid)
SELECT log_date, count(*) AS new_devices FROM f GROUP BY log_date
