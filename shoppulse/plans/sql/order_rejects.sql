WITH o AS ( __PARSED_ORDERS__ )
SELECT topic_partition, topic_offset, arrived_at, id, create_time, verdict FROM o WHERE verdict <> 'ok'
