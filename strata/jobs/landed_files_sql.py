"""Reference SQL (DuckDB dialect) stating what the landed-file jobs return."""

from __future__ import annotations

PENDING_FILES = """SELECT file_id, path, landed_at,
  CAST(row_number() OVER (ORDER BY landed_at, file_id) AS BIGINT) AS seq
FROM feed_files WHERE dataset_name = 'transactions' AND landed_at > TIMESTAMPTZ '2026-03-01 00:00:00+00'"""
