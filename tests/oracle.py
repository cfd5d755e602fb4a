"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["txn_landing", "feed_files", "feed_lines", "contract_fields", "dataset_specs", "run_audit"]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str):
    """Column names and rows (plain Python values) of a DuckDB query over the Parquet tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _sig(x: float) -> float:
    return float(x)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("6bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", _sig(v))
    if isinstance(v, (int, decimal.Decimal)):
        return ("2num", _sig(float(v)))
    if isinstance(v, (list, tuple)):
        return ("3seq", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("4ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("4date", v.isoformat())
    return ("5val", str(v))


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _exact_part(item):
    """The row with every number blanked out; rows are paired within equal exact parts."""
    if isinstance(item, tuple) and item and item[0] == "2num":
        return ("2num",)
    if isinstance(item, tuple):
        return tuple(_exact_part(x) for x in item)
    return item


def same_rows(a: list, b: list) -> bool:
    if len(a) != len(b):
        return False
    groups: dict = {}
    for side, rows in ((0, a), (1, b)):
        for r in rows:
            groups.setdefault(repr(_exact_part(r)), ([], []))[side].append(r)
    for left, right in groups.values():
        if len(left) != len(right):
            return False
        if not all(_close(x, y) for x, y in zip(sorted(left, key=repr), sorted(right, key=repr))):
            return False
    return True


def assert_same(df, sql: str, root: str) -> None:
    """The Spark DataFrame and the SQL return the same columns and the same multiset of rows."""
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(sql, root)
    assert list(df.columns) == cols, (list(df.columns), cols)
    a, b = normalise(got), normalise(want)
    if not same_rows(a, b):
        sa, sb = set(a), set(b)
        extra = [r for r in a if r not in sb][:3]
        missing = [r for r in b if r not in sa][:3]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; unexpected {extra}; missing {missing}")
