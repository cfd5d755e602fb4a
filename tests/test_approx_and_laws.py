"""Approximate queries stay within their stated error; laws of snapshots, dedup and cleaning hold."""

import math

import oracle
from strata.jobs import landing, landing_sql
from strata.plans import history

DISTINCT_USERS = f"""SELECT {landing_sql.LANDING_DATE} AS landing_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM txn_landing GROUP BY 1"""

SILVER_AMOUNTS = f"""WITH {landing_sql.SILVER_CTE}
SELECT merchant_id, amount FROM silver WHERE merchant_id IS NOT NULL AND NOT isnan(amount)"""


def test_distinct_users_within_five_percent(spark, sf001):
    got = {r.landing_date: r for r in landing.approx_distinct_users_per_day(spark, sf001).collect()}
    _, exact = oracle.duckdb_rows(DISTINCT_USERS, sf001)
    assert len(got) == len(exact)
    for day, rows, users in exact:
        r = got[day]
        assert r.rows == rows
        assert (r.users_estimate == 0) if users == 0 else abs(r.users_estimate - users) <= 0.05 * users


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.merchant_id: r for r in landing.approx_amount_quantiles_per_merchant(spark, sf001).collect()}
    _, rows = oracle.duckdb_rows(SILVER_AMOUNTS, sf001)
    per = {}
    for m, a in rows:
        per.setdefault(m, []).append(a)
    assert set(per) == set(got)
    for m, values in per.items():
        n = len(values)
        assert got[m].n == n
        for q, v in ((0.5, got[m].p50), (0.99, got[m].p99)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= math.ceil((q + 0.01) * n) and at_or_below >= math.floor((q - 0.01) * n)


def test_snapshot_law_and_final_size(spark, sf001):
    snaps = sorted(history.silver_daily_snapshots(spark, sf001).collect(), key=lambda r: r.snapshot_date)
    prev = 0
    for r in snaps:
        assert r.silver_rows == prev + r.inserted - r.deleted
        prev = r.silver_rows
    assert prev == landing.silver(spark, sf001).count()


def test_dedup_and_clean_laws(spark, sf001):
    records = landing._records(spark, sf001)
    dedup = landing.dedup_by_key(spark, sf001)
    keys = [r.txn_id for r in dedup.select("txn_id").collect()]
    nulls = records.filter("txn_id IS NULL").limit(1).count()
    assert len(keys) == len(set(keys)) == records.select("txn_id").distinct().count()
    assert len(keys) == records.filter("txn_id IS NOT NULL").select("txn_id").distinct().count() + nulls
    clean = landing.silver_clean(spark, sf001)
    assert clean.filter("NOT (amount > 0)").count() == 0
    assert clean.select("txn_id").distinct().count() == clean.count()
    same = None
    for c in records.columns:
        cond = clean[c].eqNullSafe(records[c])
        same = cond if same is None else same & cond
    assert clean.join(records, same, "left_anti").count() == 0


def test_upsert_audit_reconciles(spark, sf001):
    commits = history.silver_upsert_audit(spark, sf001).collect()
    assert [c.version for c in sorted(commits, key=lambda c: c.version)] == list(range(1, len(commits) + 1))
    assert sum(c.inserted for c in commits) - sum(c.deleted for c in commits) == landing.silver(spark, sf001).count()
