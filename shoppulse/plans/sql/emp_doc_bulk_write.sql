WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY op_seq DESC) AS rn
                          FROM emp_doc_ops WHERE action IN ('index', 'delete')) WHERE rn = 1)
SELECT doc_id, empid, age, balance, name, gender, hobby FROM emp_docs WHERE doc_id NOT IN (SELECT doc_id FROM o)
UNION ALL
SELECT doc_id, empid, age, balance, name, gender, hobby FROM o WHERE action = 'index'
