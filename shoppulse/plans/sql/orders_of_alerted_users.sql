WITH o AS ( __PARSED_ORDERS__ ),
placed AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at, topic_partition, topic_offset) AS n
           FROM o WHERE verdict = 'ok' AND id <> ''),
named AS (SELECT alert_date, mid, aid, unnest(uids) AS uid FROM ( __SHARED_DEVICE_ALERTS__ ))
SELECT id AS order_id, user_id, create_time, total_amount, count(DISTINCT aid) AS alerts, list_sort(list(DISTINCT mid)) AS mids
FROM placed JOIN named ON user_id = uid AND create_date = alert_date WHERE n = 1 GROUP BY ALL
