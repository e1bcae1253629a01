WITH t AS (SELECT text, regexp_replace(text, ' +$', '') AS r FROM documents WHERE text IS NOT NULL),
w AS (SELECT unnest(CASE WHEN r = '' AND text <> '' THEN [] ELSE string_split(r, ' ') END) AS word FROM t)
SELECT word, count(*) AS count FROM w GROUP BY word
