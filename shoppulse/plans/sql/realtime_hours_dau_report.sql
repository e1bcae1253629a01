WITH d AS ( __DAILY_ACTIVE_DEVICES__ ),
h AS (SELECT log_date, log_hour, count(*) AS devices FROM d GROUP BY ALL)
SELECT coalesce((SELECT map(list(log_hour ORDER BY log_hour), list(devices ORDER BY log_hour)) FROM h
                 WHERE log_date = '2024-03-05'), MAP {}) AS yesterday,
       coalesce((SELECT map(list(log_hour ORDER BY log_hour), list(devices ORDER BY log_hour)) FROM h
                 WHERE log_date = '2024-03-06'), MAP {}) AS today
