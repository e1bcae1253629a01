WITH u AS (SELECT *, value->>'$.id' AS id FROM user_msgs WHERE is_obj(value)),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, topic_partition DESC,
                                   topic_offset DESC) AS rn
      FROM u WHERE id IS NOT NULL AND id <> '')
SELECT id, value->>'$.login_name' AS login_name, value->>'$.nick_name' AS nick_name, value->>'$.name' AS name,
       value->>'$.phone_num' AS phone_num, value->>'$.email' AS email, value->>'$.user_level' AS user_level,
       value->>'$.birthday' AS birthday, value->>'$.gender' AS gender, value->>'$.create_time' AS create_time,
       value->>'$.operate_time' AS operate_time, arrived_at
FROM r WHERE rn = 1
