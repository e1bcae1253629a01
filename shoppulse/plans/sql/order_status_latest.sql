WITH e AS (SELECT DISTINCT ON (entry_id) * FROM binlog_entries
           WHERE entry_type = 'ROWDATA' AND database_name = 'shopdb' AND table_name = 'order_info'
             AND op IN ('INSERT', 'UPDATE')),
r AS (SELECT entry_id, op, executed_at, unnest(range(CAST(len(rows) AS BIGINT))) AS row_index, rows FROM e),
f AS (SELECT entry_id, CAST(row_index AS INTEGER) AS row_index, op, executed_at,
             list_filter(rows[row_index + 1], lambda p: p.name = 'id')[-1].value AS id,
             list_filter(rows[row_index + 1], lambda p: p.name = 'order_status')[-1].value AS order_status
      FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_index DESC) AS rn,
             count(*) OVER (PARTITION BY id) AS changes
      FROM f WHERE id IS NOT NULL AND id <> '')
SELECT id, order_status, op AS last_op, executed_at AS changed_at, changes FROM k WHERE rn = 1
