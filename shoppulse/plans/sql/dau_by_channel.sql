WITH d AS ( __DAILY_ACTIVE_DEVICES__ )
SELECT log_date, ch, count(*) AS devices FROM d GROUP BY ALL
