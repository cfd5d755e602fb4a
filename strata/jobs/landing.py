"""Jobs over the transactions feed as landed (``txn_landing``): rules, refinement, gold and profiles.

Every function takes ``(spark, root, ...)`` where ``root`` is the folder holding the landing tables, and
returns a lazy DataFrame.  Scans select only the columns a job needs, so Parquet reads are pruned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import tables
from strata.functions import rules as R
from strata.functions.timestamps import rfc3339_to_utc
from strata.operators import activity, audit, gold, profiles, quality, refine
from strata.session import stored

# Run parameters used when a caller gives none; a scheduler passes its own per run.
DEFAULT_RUN_ID = "run-00000000-0000-0000-0000-000000000001"
DEFAULT_RUN_DATE = dt.date(2026, 4, 30)
DEFAULT_ENVIRONMENT = "prod"

C6 = tables.CONTRACT_COLUMNS


def _records(spark, root):
    return tables.txn_records(spark, root)


def _bronze_good(spark, root, columns=None):
    df = tables.txn_landing(spark, root)
    if columns:
        df = df.select(*columns)
    return quality.good_rows(df)


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver content over all landed history: latest good version per txn_id, positive amounts only."""
    good = _bronze_good(spark, root, C6 + ["file_id", "landed_at"]).filter(F.col("txn_id").isNotNull())
    return refine.silver_rows(good)


# --- row rules -------------------------------------------------------------------------------------

def rule_negative_amount(spark, root):
    """Rows whose amount is below zero, tagged 'Negative amount' (NaN, NULL, 0 and -0.0 are not)."""
    return quality.rule_hits(_records(spark, root), R.TRANSACTION_RULES[0])


def rule_missing_key(spark, root):
    """Rows without a transaction key, tagged 'Missing txn_id'."""
    return quality.rule_hits(_records(spark, root), R.TRANSACTION_RULES[1])


def rules_first_failure(spark, root):
    """Every row with the reason of the first rule it fails, or NULL."""
    return quality.classify(_records(spark, root))


def rules_valid_rows(spark, root):
    """Rows failing no rule.  Filtering on the rule predicates rather than the reason column lets the
    NOT NULL key test reach the Parquet scan."""
    return quality.good_rows(_records(spark, root))


def rules_invalid_rows(spark, root):
    """Rows that fail a rule, with their reason (the quarantine side)."""
    return quality.invalid_rows(quality.classify(_records(spark, root)))


# --- counts ----------------------------------------------------------------------------------------

def count_read(spark, root):
    """Rows a bronze step reads, NULLs and repeats included."""
    return audit.count_read(_records(spark, root))


def count_good_bad(spark, root):
    """Read, accepted and rejected rows of a bronze step over the feed, in one pass."""
    return audit.count_good_bad(_records(spark, root))


def step_status(spark, root):
    """Each landed file treated as one bronze step: its counts and status."""
    return profiles.status_per_file(tables.txn_landing(spark, root).select("file_id", "txn_id", "amount"))


def step_report(spark, root, run_id: str = DEFAULT_RUN_ID, environment: str = DEFAULT_ENVIRONMENT,
                dataset_name: str = "transactions"):
    """One bronze step over the feed reported as an audit row.  The counts are taken in one pass."""
    timer = audit.StepTimer()
    counts = audit.count_good_bad(_records(spark, root)).first()
    start, end, secs = timer.finish()
    result = audit.StepResult(run_id, dataset_name, "bronze",
                              audit.status_value(counts.records_good, counts.records_bad),
                              counts.records_read, counts.records_good, counts.records_bad,
                              start, end, environment, secs, None)
    return audit.audit_frame(spark, [result]).select(
        "run_id", "dataset_name", "layer", "status", "records_read", "records_good", "records_bad",
        "start_time", "end_time", "duration_sec", "environment", "error_message")


# --- refinement --------------------------------------------------------------------------------------

def filter_positive_amount(spark, root):
    """Rows with amount above zero, as silver publishes them (NaN kept)."""
    return refine.filter_positive(_records(spark, root))


def stamp_ingestion_date(spark, root, run_date=DEFAULT_RUN_DATE):
    """Rows stamped with the publishing run's date."""
    return refine.stamp_ingestion_date(_records(spark, root), run_date)


def stamp_run_id(spark, root, run_id: str = DEFAULT_RUN_ID):
    """Rows stamped with the run id that keys the run's audit rows."""
    return refine.stamp_run_id(_records(spark, root), run_id)


def dedup_by_key(spark, root):
    """One arbitrary row per transaction key, as the original silver step kept."""
    return refine.dedup_any(_records(spark, root), ["txn_id"])


def dedup_latest_per_key(spark, root):
    """The latest version of each key under the platform's total order, so reruns agree."""
    return refine.latest_per_key(tables.txn_landing(spark, root), "txn_id")


def silver_clean(spark, root):
    """Deduplicate by key first, then keep positive amounts (the order changes the answer)."""
    return refine.silver_clean(_bronze_good(spark, root, C6))


# --- gold ------------------------------------------------------------------------------------------

def gold_daily_merchant_totals(spark, root):
    """Silver's daily count, amount and largest amount per merchant (UTC event date)."""
    return gold.daily_merchant_totals(silver(spark, root))


def gold_daily_user_totals(spark, root):
    """Silver's daily count, amount and distinct merchants per account."""
    return gold.daily_user_totals(silver(spark, root))


def gold_daily_location_totals(spark, root):
    """Silver's daily count and amount per location text, exactly as stored."""
    return gold.daily_location_totals(silver(spark, root))


def gold_rollup_totals(spark, root):
    """Day-and-merchant totals with daily subtotals and a grand total in one result."""
    return gold.rollup_totals(silver(spark, root))


def top_merchants_by_count(spark, root, k: int = 10):
    """The merchants with the most silver transactions and their share."""
    rows = silver(spark, root).filter(F.col("merchant_id").isNotNull()).select("merchant_id")
    return gold.top_by_count(rows, "merchant_id", k, "txn_count")


def approx_amount_quantiles_per_merchant(spark, root):
    """Median and 99th percentile amount per merchant from a quantile sketch."""
    return gold.amount_quantiles_per_merchant(silver(spark, root))


# --- profiles --------------------------------------------------------------------------------------

def merchant_key_skew(spark, root, k: int = 5):
    """The merchants holding the largest shares of raw rows, to size the silver shuffle."""
    rows = tables.txn_landing(spark, root).select("merchant_id")
    return gold.top_by_count(rows, "merchant_id", k, "rows")


def approx_distinct_users_per_day(spark, root):
    """Rows and an estimate of distinct accounts per UTC landing day."""
    return profiles.distinct_users_per_day(tables.txn_landing(spark, root).select("landed_at", "user_id"))


def column_null_profile(spark, root):
    """Per landed file, rows and NULLs in each contract column."""
    return profiles.null_profile(tables.txn_landing(spark, root).select("file_id", *C6))


def duplicate_key_report(spark, root):
    """Keys that arrived more than once in bronze good, and how their versions differ."""
    return profiles.duplicate_keys(_bronze_good(spark, root, C6 + ["file_id", "landed_at"]))


def late_arrival_report(spark, root):
    """Per landing day, how late rows land after their event time."""
    return profiles.late_arrivals(tables.txn_landing(spark, root).select("timestamp", "landed_at"))


def late_rows_beyond_watermark(spark, root, delay: dt.timedelta = dt.timedelta(hours=24)):
    """Per landing day, the rows a streaming watermark of this delay would drop, to size the delay."""
    return profiles.rows_beyond_watermark(tables.txn_landing(spark, root).select("timestamp", "landed_at"), delay)


def rejects_by_reason(spark, root):
    """Bronze rejects per landing day and reason, with their share of the day's rows."""
    return profiles.rejects_by_reason(tables.txn_landing(spark, root).select("txn_id", "amount", "landed_at"))


def timestamp_parse_utc(spark, root):
    """Each distinct event-time text with the UTC instant it denotes, or NULL."""
    return profiles.parsed_event_times(tables.txn_landing(spark, root).select("timestamp"))


def duplicate_file_detect(spark, root):
    """Landed files that re-deliver an earlier file's records, with that original."""
    return profiles.duplicate_files(tables.txn_landing(spark, root).select("file_id", *C6),
                                    tables.feed_files(spark, root))


def txn_identity_conflicts(spark, root):
    """Keys whose versions disagree on account or merchant."""
    return profiles.identity_conflicts(_bronze_good(spark, root, ["txn_id", "user_id", "merchant_id", "amount"])
                                       .filter(F.col("txn_id").isNotNull()))


def load_reconciliation(spark, root):
    """What became of every landed record, counted per file, so that no loss goes unseen."""
    return profiles.record_fates(tables.txn_landing(spark, root).select(*C6, "file_id", "landed_at"))


def account_activity_features(spark, root, window: dt.timedelta = dt.timedelta(hours=24)):
    """Each published transaction with what its account did before it, as input of risk models."""
    rows = silver(spark, root).withColumn("event_time", rfc3339_to_utc(F.col("timestamp")))
    rows = stored(rows.select("txn_id", "user_id", "merchant_id", "amount", "event_time"), "published-transactions")
    return activity.activity_before(rows, window).drop("merchant_id", "amount")
