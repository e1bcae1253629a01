WITH a AS ( __SHARED_DEVICE_ALERTS__ )
SELECT alert_date, count(*) AS alerts, count(DISTINCT mid) AS devices, CAST(max(len(uids)) AS INTEGER) AS max_users
FROM a GROUP BY alert_date
