WITH o AS ( __PARSED_ORDERS__ )
SELECT create_date, CAST(sum(total_amount) AS DECIMAL(18,2)) AS gmv FROM o WHERE verdict = 'ok' GROUP BY ALL
