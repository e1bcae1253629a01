WITH o AS ( __PARSED_ORDERS__ )
SELECT create_date, create_hour, CAST(sum(total_amount) AS DECIMAL(16,2)) AS gmv
FROM o WHERE verdict = 'ok' GROUP BY ALL
