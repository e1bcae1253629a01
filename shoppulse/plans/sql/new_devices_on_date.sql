WITH d AS ( __DAILY_ACTIVE_DEVICES__ )
SELECT mid FROM d WHERE log_date = '2024-03-06'
  AND mid NOT IN (SELECT mid FROM d WHERE CAST(log_date AS DATE) < DATE '2024-03-06')
