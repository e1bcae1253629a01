WITH u AS (SELECT *, value->>'$.id' AS id FROM user_msgs
           WHERE is_obj(value) AND arrived_at <= TIMESTAMPTZ '2024-03-06 16:00:00+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, topic_partition DESC,
                                   topic_offset DESC) AS rn
      FROM u WHERE id IS NOT NULL AND id <> '')
SELECT id, value->>'$.login_name' AS login_name, value->>'$.user_level' AS user_level,
       value->>'$.birthday' AS birthday, value->>'$.gender' AS gender, arrived_at
FROM r WHERE rn = 1
