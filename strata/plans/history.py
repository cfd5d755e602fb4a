"""Silver over time: day-by-day snapshot changes, and incremental upserts in landing order.

Both rely on one property of the version order: it leads with ``landed_at``, so rows landed on a later
day are always newer than everything landed before.  The silver row of a key as of a day is therefore
the newest version among that key's rows of its last landing day up to then, and merging batches in
landing order is a running ``max`` per key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import tables
from strata.functions.ordering import LATEST_VERSION_ORDER, version_struct
from strata.functions.timestamps import utc_date
from strata.operators import gold, quality, refine
from strata.session import new_work_dir
from strata.sinks.versioned import Change, VersionedTables

C6 = tables.CONTRACT_COLUMNS
LINEAGE = ["file_id", "landed_at"]
MERGES = "version long, last_landed_at timestamp, inserted long, updated long, deleted long"


def _good_history(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.txn_landing(spark, root).select(*C6, *LINEAGE)
    return quality.good_rows(rows).filter(F.col("txn_id").isNotNull())


def snapshot_changes(good: DataFrame, days: DataFrame, key: str = "txn_id") -> DataFrame:
    """Per landing day: silver rows as of its end, keys inserted, updated and deleted since the previous day.

    Each key contributes one row per day it received rows (its newest version that day); comparing with
    its previous such row gives the change.  The per-day totals are a handful of rows per day, so the
    running silver size is a window over days only.
    """
    payload = [c for c in C6 if c != key]
    day_best = (good.withColumn("day", utc_date(F.col("landed_at")))
                .groupBy(key, "day").agg(F.max(version_struct(LATEST_VERSION_ORDER, payload)).alias("v")))
    prev = F.lag("v").over(Window.partitionBy(key).orderBy("day"))
    with_prev = day_best.withColumn("p", prev)
    now_in = F.coalesce(F.col("v.amount") > 0, F.lit(False))
    was_in = F.coalesce(F.col("p.amount") > 0, F.lit(False))
    same = F.lit(True)
    for c in payload:
        same = same & F.col(f"v.{c}").eqNullSafe(F.col(f"p.{c}"))
    changes = with_prev.groupBy("day").agg(
        F.count_if(~was_in & now_in).alias("inserted"),
        F.count_if(was_in & now_in & ~same).alias("updated"),
        F.count_if(was_in & ~now_in).alias("deleted"))
    per_day = (days.join(changes, "day", "left").fillna(0, ["inserted", "updated", "deleted"]))
    running = F.sum(F.col("inserted") - F.col("deleted")).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_day.select(F.col("day").alias("snapshot_date"), running.cast("long").alias("silver_rows"),
                          "inserted", "updated", "deleted")


def silver_daily_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: silver as of the end of each UTC landing day, and how it changed from the day before."""
    days = tables.txn_landing(spark, root).select(utc_date(F.col("landed_at")).alias("day")).distinct()
    return snapshot_changes(_good_history(spark, root), days)


def published_periods(good: DataFrame, key: str = "txn_id") -> DataFrame:
    """Every published version of each key with the period in which it was silver's row.

    A period starts when a version with a positive or NaN amount arrives whose contract columns differ from what
    is published, and ends (``valid_to``, exclusive) with the next version that differs or is not published.  An
    identical row sent again changes nothing; ``valid_to`` is NULL while the period lasts.
    """
    payload = [c for c in C6 if c != key]
    moments = (good.groupBy(key, "landed_at").agg(F.max(version_struct(LATEST_VERSION_ORDER, payload)).alias("v"))
               .select(key, "landed_at", F.when(F.col("v.amount") > 0, F.struct(*[F.col(f"v.{c}") for c in payload])).alias("row")))
    in_order = Window.partitionBy(key).orderBy("landed_at")
    changes = moments.withColumn("before", F.lag("row").over(in_order)).filter(~F.col("row").eqNullSafe(F.col("before")))
    periods = changes.withColumn("valid_to", F.lead("landed_at").over(in_order)).filter(F.col("row").isNotNull())
    return periods.select(key, "row.*", F.col("landed_at").alias("valid_from"), "valid_to")


def silver_history(spark: SparkSession, root: str) -> DataFrame:
    """All published versions of every transaction with their periods, so silver can be queried as of any moment."""
    return published_periods(_good_history(spark, root)).select(*C6, "valid_from", "valid_to")


def restated_days(good: DataFrame, key: str = "txn_id") -> DataFrame:
    """Event dates whose published totals changed with a landing day: rows and amounts before and after it.

    A key's published row can only change on a day on which the key landed.  Each such change takes the old amount from
    its event date and adds the new one to its own, and totals are running sums of these few changes, so no
    snapshot is ever compared with another.  Amounts are added as decimals, so that removing a huge one leaves no error;
    what does not fit is added as a double.  A date that had no rows before the landing day is new, not restated.
    """
    day_best = (gold.with_event_date(good).withColumn("day", utc_date(F.col("landed_at"))).groupBy(key, "day")
                .agg(F.max(version_struct(LATEST_VERSION_ORDER, ["event_date"])).alias("v")))
    in_order = Window.partitionBy(key).orderBy("day")
    published = F.when(F.col("v.amount") > 0, F.struct("v.event_date", "v.amount"))
    changed = (day_best.select(key, "day", published.alias("now")).withColumn("was", F.lag("now").over(in_order))
               .filter(~F.col("now").eqNullSafe(F.col("was"))))
    part = lambda row, sign: F.when(F.col(row).isNotNull(), F.struct(f"{row}.event_date", f"{row}.amount", F.lit(sign).alias("sign")))
    moves = changed.select("day", F.explode(F.array_compact(F.array(part("was", -1), part("now", 1)))).alias("m")).select("day", "m.*")

    infinite = F.col("amount") == float("inf")
    exact = F.when(~F.isnan("amount") & ~infinite, F.col("amount").try_cast("decimal(28,12)"))
    rest = F.when(exact.isNull() & ~F.isnan("amount") & ~infinite, F.col("amount")).otherwise(0.0)
    signed = lambda value: F.when(F.col("sign") < 0, -value).otherwise(value)
    parts = {"n": F.col("sign"), "nan": F.when(F.isnan("amount"), F.col("sign")).otherwise(0), "inf": F.when(infinite, F.col("sign")).otherwise(0),
             "exact": F.coalesce(signed(exact), F.lit(0)), "rest": signed(rest)}
    totals = moves.groupBy("day", "event_date").agg(*[F.sum(value).alias(name) for name, value in parts.items()])
    by_date = Window.partitionBy("event_date").orderBy("day")  # one row per date and landing day that changed it
    spans = {"before": by_date.rowsBetween(Window.unboundedPreceding, -1), "after": by_date.rowsBetween(Window.unboundedPreceding, 0)}
    sums = totals.select("day", "event_date", *[F.coalesce(F.sum(name).over(span), F.lit(0)).alias(f"{name}_{when}")
                                                for when, span in spans.items() for name in parts])
    amount = lambda when: (F.when(F.col(f"n_{when}") == 0, 0.0).when(F.col(f"nan_{when}") > 0, float("nan")).when(F.col(f"inf_{when}") > 0, float("inf"))
                           .otherwise(F.col(f"exact_{when}").cast("double") + F.col(f"rest_{when}")))
    return sums.filter("n_before > 0").select(
        F.col("day").alias("landing_date"), "event_date", *[F.col(f"n_{when}").cast("long").alias(f"count_{when}") for when in spans],
        *[amount(when).alias(f"sum_{when}") for when in spans])


def gold_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Which days of the daily gold totals each landing day changed after they were published, and by how much."""
    return restated_days(_good_history(spark, root))


def merge_change(now: str, was: str, key: str = "txn_id") -> Column:
    """What a merge did to a key's silver row: ``inserted``, ``updated``, ``deleted`` or NULL for nothing.

    ``now`` and ``was`` name structs of the key's newest version after and before the merge.  A key is in silver while
    that version's amount is positive or NaN; it is updated when it stays in and its six contract columns change (NULL
    equals NULL, NaN equals NaN).
    """
    now_in, was_in = [F.coalesce(F.col(f"{side}.amount") > 0, F.lit(False)) for side in (now, was)]
    same = reduce(and_, [F.col(f"{now}.{c}").eqNullSafe(F.col(f"{was}.{c}")) for c in C6 if c != key])
    return F.when(F.col(key).isNotNull(), F.when(~was_in & now_in, "inserted").when(was_in & now_in & ~same, "updated").when(was_in & ~now_in, "deleted"))


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def merged_state(batch: DataFrame, old: DataFrame, key: str, buckets: int) -> DataFrame:
    """The newest version of every key of a batch and of the state it falls into, by ``bucket``, with its ``merge_change``.

    One shuffle: rows placed by bucket are also grouped by key within it, and a key's old and new version meet there.
    """
    payload = [c for c in batch.columns if c != key]
    rows = batch.withColumn("_old", F.lit(False)).unionByName(old.withColumn("_old", F.lit(True)))
    versions = rows.withColumn("bucket", _bucket(key, buckets)).repartition("bucket").groupBy("bucket", key).agg(
        F.max(version_struct(LATEST_VERSION_ORDER, payload)).alias("v"), F.max(F.when(F.col("_old"), F.struct(*payload))).alias("was"))
    return versions.select("bucket", key, *[f"v.{c}" for c in payload], merge_change("v", "was", key).alias("merge_change"))


def upsert_batches(spark: SparkSession, batches: DataFrame, work: str, key: str = "txn_id", group_by: str = "month",
                   buckets: int = 64) -> DataFrame:
    """Merge landed batches into silver state in landing order, resuming after the last merged one.

    The state keeps the newest version of every key, including keys whose newest version is not
    positive (tombstones), so replaying an older batch can never bring a deleted key back.  It is stored in
    ``buckets`` by key, and a merge reads and writes only those that its keys fall into; choose their number so that
    one is a few hundred MB, and keep it for the life of the state.  New bucket files, the last merged ``landed_at`` and
    the keys inserted, updated and deleted are committed together, so a merge that stopped is simply done again.
    Batches (rows of one ``landed_at``) are merged a calendar ``group_by`` period at a time; because merging is a
    running maximum, this equals merging them one by one.
    """
    tables = VersionedTables(spark, work)
    last = tables.read("merges", MERGES).orderBy(F.desc("version")).first()
    pending = batches if last is None else batches.filter(F.col("landed_at") > F.lit(last["last_landed_at"]))
    day = utc_date(F.col("landed_at"))
    period = day if group_by == "day" else F.trunc(day, group_by)  # UTC calendar periods, any session zone
    starts = [dt.datetime.combine(r.p, dt.time(), dt.timezone.utc) for r in pending.select(period.alias("p")).distinct().orderBy("p").collect()]
    for version, (start, end) in enumerate(pairwise([*starts, None]), last["version"] + 1 if last else 1):
        batch = pending.filter(F.col("landed_at") >= F.lit(start))
        batch = batch if end is None else batch.filter(F.col("landed_at") < F.lit(end))
        touched = {f"bucket={r.bucket}" for r in batch.select(_bucket(key, buckets).alias("bucket")).distinct().collect()}
        files = [name for name in tables.files("state") if touched & set(name.split("/"))]
        old = tables.read("state", batches.schema, files)
        merged = merged_state(batch, old, key, buckets)
        state = Change(tables.stage(merged, "state", ["bucket"]), files)
        # Counted from the stored rows, so a task that ran twice counts once.
        changes = tables.read("state", "merge_change string", state.add).agg(
            *[F.count_if(F.col("merge_change") == change).alias(change) for change in ("inserted", "updated", "deleted")])
        through = batch.agg(F.max("landed_at").alias("last_landed_at"))
        merge = changes.crossJoin(through).select(F.lit(version).cast("long").alias("version"), "last_landed_at", "inserted", "updated", "deleted")
        tables.commit({"state": state, "merges": Change(tables.stage(merge, "merges"))})
    return refine.filter_positive(tables.read("state", batches.schema))


def silver_upsert_batches(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Silver maintained by merging bronze-good batches in landing order instead of rebuilding."""
    work = work or new_work_dir(spark, "silver-upsert")
    return upsert_batches(spark, _good_history(spark, root), work).select(*C6, *LINEAGE)


def silver_upsert_audit(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One row per merge of incremental silver: the landing time merged through and the keys it inserted,
    updated and deleted, so the incremental path reconciles with a rebuild."""
    work = work or new_work_dir(spark, "silver-upsert-audit")
    upsert_batches(spark, _good_history(spark, root), work)
    return VersionedTables(spark, work).read("merges", MERGES)
