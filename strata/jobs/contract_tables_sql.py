"""Reference SQL (DuckDB dialect) stating what the contract-table jobs return."""

from __future__ import annotations

FIELDS_ONCE = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset_name, contract_version, field_pos) AS rn
  FROM contract_fields) WHERE rn = 1)"""

SPARK_TYPE = """CASE lower(trim(type_label)) WHEN 'long' THEN 'bigint' WHEN 'integer' THEN 'bigint'
  WHEN 'double' THEN 'double' WHEN 'number' THEN 'double' WHEN 'string' THEN 'string'
  WHEN 'timestamp' THEN 'timestamp' WHEN 'int' THEN 'int' WHEN 'boolean' THEN 'boolean' ELSE 'string' END"""

READ_SCHEMAS = f"""SELECT dataset_name, contract_version, field_pos, field_name, {SPARK_TYPE} AS spark_type,
  lower(trim(type_label)) IN ('long', 'integer', 'double', 'number', 'string', 'timestamp', 'int', 'boolean') AS known_label,
  true AS nullable FROM {FIELDS_ONCE}"""

EMPTY_TYPED_TABLES = f"""SELECT dataset_name, contract_version, CAST(0 AS BIGINT) AS row_count,
  string_agg(field_name || ' ' || ({SPARK_TYPE}), ', ' ORDER BY field_pos) AS columns
FROM {FIELDS_ONCE} GROUP BY dataset_name, contract_version"""

VERSION_CHANGES = f"""WITH f AS (SELECT dataset_name, contract_version, field_name, field_pos,
                        lower(trim(type_label)) AS label FROM {FIELDS_ONCE}),
v AS (SELECT DISTINCT dataset_name, contract_version FROM f),
p AS (SELECT dataset_name, contract_version AS from_version,
        lead(contract_version) OVER (PARTITION BY dataset_name ORDER BY contract_version) AS to_version FROM v),
o AS (SELECT p.*, f.field_name, f.field_pos, f.label FROM p JOIN f
        ON f.dataset_name = p.dataset_name AND f.contract_version = p.from_version WHERE to_version IS NOT NULL),
n AS (SELECT p.*, f.field_name, f.field_pos, f.label FROM p JOIN f
        ON f.dataset_name = p.dataset_name AND f.contract_version = p.to_version WHERE to_version IS NOT NULL),
j AS (SELECT coalesce(o.dataset_name, n.dataset_name) AS dataset_name,
             coalesce(o.from_version, n.from_version) AS from_version,
             coalesce(o.to_version, n.to_version) AS to_version,
             coalesce(o.field_name, n.field_name) AS field_name,
             CASE WHEN o.field_pos IS NULL THEN 'added' WHEN n.field_pos IS NULL THEN 'removed'
                  WHEN o.label <> n.label THEN 'type_changed' WHEN o.field_pos <> n.field_pos THEN 'moved' END AS change
      FROM o FULL OUTER JOIN n ON o.dataset_name = n.dataset_name AND o.from_version = n.from_version
                              AND o.field_name = n.field_name)
SELECT * FROM j WHERE change IS NOT NULL"""
