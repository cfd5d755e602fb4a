"""Monitoring profiles over landed records: NULLs, lateness, repeats, rejects and hot keys.

Each profile is one grouped aggregate with partial aggregation before its shuffle.  Where a profile needs
a per-group total next to per-subgroup counts, the window runs over the already aggregated rows, which
are few (days x reasons), never over raw records.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rules import TRANSACTION_RULES, first_failure, is_bad, positive, status_of
from strata.functions.timestamps import rfc3339_to_utc, utc_date
from strata.operators import quality, refine
from strata.tables import CONTRACT_COLUMNS


def null_profile(df: DataFrame, key: str = "file_id", columns=CONTRACT_COLUMNS) -> DataFrame:
    """Rows and NULL count of every column, per key (empty strings and NaN are values)."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns]
    return df.groupBy(key).agg(*aggs)


def late_arrivals(df: DataFrame) -> DataFrame:
    """Per UTC landing day: rows, unparsed event times, rows late by over an hour / a day, early rows and
    the greatest delay in seconds."""
    event_us = F.unix_micros(rfc3339_to_utc(F.col("timestamp")))
    delay_us = F.unix_micros(F.col("landed_at")) - event_us
    return (df.select(utc_date(F.col("landed_at")).alias("landing_date"), event_us.alias("_ev"), delay_us.alias("_d"))
            .groupBy("landing_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_ev").isNull()).alias("unparsed"),
                 F.count_if(F.col("_d") > 3_600_000_000).alias("late_1h"),
                 F.count_if(F.col("_d") > 86_400_000_000).alias("late_1d"),
                 F.count_if(F.col("_d") < 0).alias("early"),
                 (F.max("_d") / F.lit(1e6)).cast("double").alias("max_delay_sec")))


def _rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is among some keys; NULL is a key like any other."""
    listed = keys.select(F.col(key).alias("_key"))
    return rows.join(listed, F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def duplicate_keys(bronze_good: DataFrame, key: str = "txn_id", columns=CONTRACT_COLUMNS) -> DataFrame:
    """Keys that arrived more than once, with how many distinct versions and files they span.

    Distinct values take a row for each of them and much memory, so only rows of repeated keys get that far.
    """
    repeated = bronze_good.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
    return (_rows_with_keys(bronze_good, repeated, key).groupBy(key)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.countDistinct(F.struct(*columns)).alias("distinct_rows"),
                 F.countDistinct("file_id").alias("files"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at")))


def _row_fingerprint(columns) -> list:
    """Two independent 64-bit hashes of a row.  A bit mask of NULL positions is hashed too, because the
    hash functions skip NULL values.  Doubles are hashed through their text so that -0.0 differs from 0.0
    and every NaN is alike."""
    vals = [F.col(c).cast("string") if c == "amount" else F.col(c) for c in columns]
    mask = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(columns)), F.lit(0))
    return [F.xxhash64(mask, *vals), F.xxhash64(F.lit("salt"), mask, *vals)]


def duplicate_files(records: DataFrame, files: DataFrame, columns=CONTRACT_COLUMNS) -> DataFrame:
    """Files whose multiset of records equals an earlier file's (a re-delivery).

    Each file is summarised by its row count and two order-independent sums of 128 bits of row hashes,
    so the comparison costs one aggregate per file and one small grouping over files; no pairs are
    formed beyond each copy and its original.
    """
    h1, h2 = _row_fingerprint(columns)
    per_file = (records.select("file_id", h1.cast("decimal(38,0)").alias("h1"), h2.cast("decimal(38,0)").alias("h2"))
                .groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("h1").alias("s1"), F.sum("h2").alias("s2")))
    with_time = per_file.join(files.select("file_id", "landed_at"), "file_id", "left")
    content = ["rows", "s1", "s2"]
    originals = with_time.groupBy(*content).agg(F.min_by("file_id", F.struct("landed_at", "file_id")).alias("original_file_id"))
    return (with_time.join(originals, content)
            .filter(F.col("file_id") != F.col("original_file_id"))
            .select("file_id", "original_file_id", "rows"))


def rejects_by_reason(df: DataFrame, rules=TRANSACTION_RULES) -> DataFrame:
    """Rejects per UTC landing day and reason with the share of that day's rows."""
    per_reason = (df.select(utc_date(F.col("landed_at")).alias("landing_date"), first_failure(rules).alias("error_reason"))
                  .groupBy("landing_date", "error_reason").agg(F.count(F.lit(1)).alias("rejects")))
    day = Window.partitionBy("landing_date")
    return (per_reason.withColumn("rows_read", F.sum("rejects").over(day))
            .filter(F.col("error_reason").isNotNull())
            .withColumn("reject_share", (F.col("rejects") / F.col("rows_read")).cast("double")))


def status_per_file(df: DataFrame, rules=TRANSACTION_RULES) -> DataFrame:
    """Each landed file treated as one bronze step: its counts and status."""
    bad = F.count_if(is_bad(rules))
    return (df.groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("records_read"), bad.alias("records_bad"))
            .withColumn("records_good", F.col("records_read") - F.col("records_bad"))
            .withColumn("status", status_of(F.col("records_good"), F.col("records_bad")))
            .select("file_id", "records_read", "records_good", "records_bad", "status"))


def parsed_event_times(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Each distinct event-time text with the UTC instant it denotes (NULL when not RFC 3339).
    Distinct texts are found first, so each is parsed once."""
    texts = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return texts.select(column, rfc3339_to_utc(F.col(column)).alias("event_time"))


def distinct_users_per_day(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct users per UTC landing day."""
    return (df.groupBy(utc_date(F.col("landed_at")).alias("landing_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("user_id", rsd).cast("long").alias("users_estimate")))


def identity_conflicts(bronze_good: DataFrame, key: str = "txn_id", identity=("user_id", "merchant_id")) -> DataFrame:
    """Keys whose versions disagree on who or where (account or merchant), with how many distinct values
    each side has.  Silver keeps the latest version, so such keys deserve review rather than silent
    replacement.  NULL counts as a value of its own.

    The least and greatest value tell which keys disagree; distinct values are counted for those only."""
    differs = reduce(or_, [(F.min(c) != F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1) for c in identity])
    disagreeing = bronze_good.groupBy(key).agg(F.coalesce(differs, F.lit(False)).alias("differs")).filter("differs")
    distinct = [F.countDistinct(F.coalesce(F.col(c).cast("string"), F.lit("<null>"))).alias(f"distinct_{c}") for c in identity]
    return _rows_with_keys(bronze_good, disagreeing, key).groupBy(key).agg(F.count(F.lit(1)).alias("versions"), *distinct)


def rows_beyond_watermark(df: DataFrame, delay: dt.timedelta) -> DataFrame:
    """Per UTC landing day, the rows a streaming watermark of the given delay would drop.

    A row meets the newest event time among all rows landed before it, less the delay, and is dropped when its
    own event time is not after that.  The running maximum is taken within each minute and over whole minutes,
    so one window holds a minute's landing times and the other one row per minute, however many rows there are.
    """
    event_us = F.unix_micros(rfc3339_to_utc(F.col("timestamp")))
    times = df.select("landed_at", event_us.alias("event")).groupBy("landed_at", "event").agg(F.count(F.lit(1)).alias("n"))
    minute = F.floor(F.unix_micros("landed_at") / F.lit(60_000_000))
    moments = times.groupBy("landed_at").agg(F.max("event").alias("newest")).withColumn("minute", minute)
    earlier_rows = (Window.unboundedPreceding, -1)
    minutes = moments.groupBy("minute").agg(F.max("newest").alias("newest")).select(
        "minute", F.max("newest").over(Window.orderBy("minute").rowsBetween(*earlier_rows)).alias("before"))
    within = F.max("newest").over(Window.partitionBy("minute").orderBy("landed_at").rowsBetween(*earlier_rows))
    seen = moments.withColumn("within", within).join(minutes, "minute").select(
        "landed_at", (F.greatest("before", "within") - delay // dt.timedelta(microseconds=1)).alias("watermark"))
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")
    return times.join(seen, "landed_at").groupBy(utc_date(F.col("landed_at")).alias("landing_date")).agg(
        F.sum("n").alias("rows"), count(F.col("event").isNull()).alias("no_event_time"),
        count(F.col("event") <= F.col("watermark")).alias("dropped"))


def record_fates(landed: DataFrame, key: str = "txn_id", rules=TRANSACTION_RULES) -> DataFrame:
    """Per landed file, how many of its records were rejected, superseded by another version, withheld for their
    amount, or published.  Every record has exactly one fate.

    The chosen version of each key carries its file along, so records are never joined with each other.
    """
    read = landed.groupBy("file_id").agg(F.count(F.lit(1)).alias("records_read"), F.count_if(is_bad(rules)).alias("rejected"))
    live = F.coalesce(positive("amount"), F.lit(False))
    chosen = (refine.latest_per_key(quality.good_rows(landed, rules), key).groupBy("file_id")
              .agg(F.count_if(~live).alias("withheld"), F.count_if(live).alias("published")))
    superseded = F.col("records_read") - F.col("rejected") - F.col("withheld") - F.col("published")
    return (read.join(chosen, "file_id", "left").fillna(0, ["withheld", "published"])
            .select("file_id", "records_read", "rejected", superseded.alias("superseded"), "withheld", "published"))
