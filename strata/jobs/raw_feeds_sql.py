"""Reference SQL (DuckDB dialect) stating what the raw-feed jobs return."""

from __future__ import annotations

from strata.jobs.landing_sql import event_time

EVENT_LINES = """(SELECT l.file_id, l.line_no, l.text FROM feed_lines l
  JOIN feed_files f ON f.file_id = l.file_id AND f.dataset_name = 'events'
  WHERE trim(l.text) <> '')"""

EVENT_OBJECTS = f"""(SELECT * FROM {EVENT_LINES}
  WHERE json_valid(text) AND json_type(text::JSON) = 'OBJECT')"""

REQUIRED_FIELDS = """(SELECT field_name FROM contract_fields
  WHERE dataset_name = 'events' AND contract_version = 1 AND required)"""

MISSING_REQUIRED = f"""SELECT o.file_id, o.line_no, r.field_name, 'Missing required field: ' || r.field_name AS reason
FROM {EVENT_OBJECTS} o, {REQUIRED_FIELDS} r
WHERE json_extract(o.text, '$."' || r.field_name || '"') IS NULL
   OR json_type(json_extract(o.text, '$."' || r.field_name || '"')) = 'NULL'"""

WRONG_KINDS = f"""WITH v AS (
  SELECT o.file_id, o.line_no, c.field_name, lower(trim(c.type_label)) AS label,
         json_extract(o.text, '$."' || c.field_name || '"') AS j
  FROM {EVENT_OBJECTS} o, (SELECT DISTINCT field_name, type_label FROM contract_fields
                           WHERE dataset_name = 'events' AND contract_version = 1) c),
k AS (SELECT *, json_type(j) AS t FROM v WHERE j IS NOT NULL AND json_type(j) <> 'NULL')
SELECT file_id, line_no, field_name,
  CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' WHEN t = 'VARCHAR' THEN 'string'
       WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'OBJECT' THEN 'object' WHEN t = 'ARRAY' THEN 'array' END AS found
FROM k WHERE NOT CASE label
  WHEN 'integer' THEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT') OR (t = 'DOUBLE' AND CAST(j AS DOUBLE) = floor(CAST(j AS DOUBLE)))
  WHEN 'number' THEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
  ELSE t = 'VARCHAR' END"""

HEADER_CHECK = """WITH c AS (SELECT list(lower(field_name) ORDER BY field_pos) AS names FROM contract_fields
                    WHERE dataset_name = 'transactions_csv' AND contract_version = 1),
h AS (SELECT l.file_id, regexp_replace(regexp_replace(l.text, '^\\xEF\\xBB\\xBF|^﻿', ''), '\\r$', '') AS line
      FROM feed_lines l JOIN feed_files f ON f.file_id = l.file_id AND f.dataset_name = 'transactions_csv'
      WHERE l.line_no = 1),
n AS (SELECT file_id, line, list_transform(string_split(line, ','), lambda x: lower(trim(x))) AS got FROM h)
SELECT file_id, got = c.names AS header_ok,
  CASE WHEN got = c.names THEN NULL
       WHEN list_sort(got) = list_sort(c.names) THEN 'reordered'
       WHEN try_cast(trim(got[1]) AS BIGINT) IS NOT NULL THEN 'no header'
       ELSE 'mismatch' END AS problem
FROM n, c"""

INVALID_DATE_TIMES = f"""WITH t AS (SELECT file_id, line_no, json_extract(text, '$.timestamp') AS j FROM {EVENT_OBJECTS})
SELECT file_id, line_no, json_extract_string(j, '$') AS value FROM t
WHERE json_type(j) = 'VARCHAR' AND {event_time("json_extract_string(j, '$')")} IS NULL"""
