WITH h AS ( __HOURLY_ORDER_VALUE__ )
SELECT coalesce((SELECT map(list(create_hour ORDER BY create_hour), list(gmv ORDER BY create_hour)) FROM h
                 WHERE create_date = '2024-03-05'), MAP {}) AS yesterday,
       coalesce((SELECT map(list(create_hour ORDER BY create_hour), list(gmv ORDER BY create_hour)) FROM h
                 WHERE create_date = '2024-03-06'), MAP {}) AS today
