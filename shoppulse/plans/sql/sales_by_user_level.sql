WITH s AS ( __SALE_DETAIL__ )
SELECT dt, user_level, count(*) AS sale_rows, sum(sku_price) AS value, count(DISTINCT user_id) AS buyers
FROM s GROUP BY ALL
