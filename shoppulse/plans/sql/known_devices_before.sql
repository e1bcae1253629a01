WITH d AS ( __DAILY_ACTIVE_DEVICES__ )
SELECT DISTINCT mid FROM d WHERE CAST(log_date AS DATE) < DATE '2024-03-06'
