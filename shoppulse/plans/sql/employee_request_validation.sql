SELECT op_seq, op, id,
       CASE WHEN op IS NULL OR op NOT IN ('select', 'insert', 'update', 'delete') THEN 'unknown_op'
            WHEN op <> 'insert' AND id IS NULL THEN 'missing_id' ELSE 'ok' END AS verdict
FROM employee_ops
