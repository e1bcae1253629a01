-- Shared DuckDB macros for the reference queries (JSON leaves and UTC+8 time).
CREATE OR REPLACE MACRO jint(x) AS CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN TRY_CAST(x AS BIGINT) END;
CREATE OR REPLACE MACRO is_obj(b) AS CASE WHEN coalesce(json_valid(b), false)
  THEN json_type(b) = 'OBJECT' AND regexp_matches(b, '\}\s*$') ELSE false END;
CREATE OR REPLACE MACRO has_key(b, k) AS CASE WHEN is_obj(b) THEN coalesce(list_contains(json_keys(b), k), false)
  ELSE false END;
CREATE OR REPLACE MACRO ldate(ts) AS CAST(DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000.0) AS INTEGER) AS VARCHAR);
CREATE OR REPLACE MACRO lhour(ts) AS lpad(CAST(CAST(floor((((ts + 28800000) % 86400000) + 86400000) % 86400000 / 3600000.0) AS INTEGER) AS VARCHAR), 2, '0');
CREATE OR REPLACE MACRO dt_ok(t) AS coalesce(regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false);
CREATE OR REPLACE MACRO num_ok(t) AS coalesce(regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false);
CREATE OR REPLACE MACRO jget(b, p) AS CASE WHEN is_obj(b) THEN json_extract_string(b, p) END;
-- Last value of a top-level key (a repeated key keeps its last value, as JSON parsers usually do).
CREATE OR REPLACE MACRO jlast(b, k) AS (SELECT value FROM json_each(b) AS e WHERE e.key = k ORDER BY e.id DESC LIMIT 1);
