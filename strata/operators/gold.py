"""Gold tables: daily business totals over silver, plus top-k and rollup reports.

Every aggregate here is decomposable (count, sum, max, sketch merges), so Spark computes it partially
in each task before the shuffle; a merchant holding a tenth of all rows adds one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.timestamps import rfc3339_to_utc, utc_date
from strata.session import shared_dir


def with_event_date(silver: DataFrame, text_column: str = "timestamp") -> DataFrame:
    """UTC date of the parsed event time; NULL when the text is not a valid date-time."""
    return silver.withColumn("event_date", utc_date(rfc3339_to_utc(F.col(text_column))))


def _event_date(silver: DataFrame) -> DataFrame:
    return silver if "event_date" in silver.columns else with_event_date(silver)


def daily_merchant_totals(silver: DataFrame) -> DataFrame:
    """Count, amount and largest amount per (event date, merchant)."""
    return (_event_date(silver).groupBy("event_date", "merchant_id")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("amount").alias("amount_sum"),
                 F.max("amount").alias("max_amount")))


def daily_user_totals(silver: DataFrame) -> DataFrame:
    """Count, amount and distinct merchants per (event date, account)."""
    return (_event_date(silver).groupBy("event_date", "user_id")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("amount").alias("amount_sum"),
                 F.countDistinct("merchant_id").alias("merchants")))


def daily_location_totals(silver: DataFrame) -> DataFrame:
    """Locations group by their exact stored text; no cleaning rule is applied."""
    return (_event_date(silver).groupBy("event_date", "location")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("amount").alias("amount_sum")))


def daily_fee_totals(silver: DataFrame) -> DataFrame:
    """Count, amount and fees per (event date, merchant, currency); the case of a currency does not matter.

    ``fee_sum`` is NULL where no transaction of the group has a fee.  Currencies are not converted.
    """
    return (_event_date(silver).groupBy("event_date", "merchant_id", F.upper("currency").alias("currency"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("amount").alias("amount_sum"),
                 F.sum("fee").alias("fee_sum")))


def rollup_totals(silver: DataFrame) -> DataFrame:
    """Totals per (day, merchant), per day and overall in one pass; ``level`` tells subtotals apart
    from real NULL groups (2 = day and merchant, 1 = day, 0 = grand total)."""
    agg = (_event_date(silver).rollup("event_date", "merchant_id")
           .agg(F.grouping_id().alias("_gid"),
                F.count(F.lit(1)).alias("txn_count"),
                F.sum("amount").alias("amount_sum")))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return agg.select(level.alias("level"), "event_date", "merchant_id", "txn_count", "amount_sum")


def top_by_count(df: DataFrame, key: str, k: int, count_name: str, nulls_last: bool = True) -> DataFrame:
    """The k groups with most rows (ties: NULL last, then smaller key) with their share of all rows.

    The per-group counts are computed once and checkpointed to the shared folder (one row per group, far
    smaller than the input), so the input is aggregated once; the top-k is then a distributed
    take-ordered (each task keeps k candidates) and the total a sum over the counts, so no stage gathers
    all groups in one task.
    """
    shared_dir(df.sparkSession)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).checkpoint()
    key_order = F.col(key).asc_nulls_last() if nulls_last else F.col(key).asc()
    top = counts.orderBy(F.col(count_name).desc(), key_order).limit(k)
    total = counts.agg(F.sum(count_name)).first()[0] or 0
    rank = F.row_number().over(Window.orderBy(F.col(count_name).desc(), key_order)).cast("int")
    return top.select(rank.alias("rank"), key, count_name,
                      (F.col(count_name) / F.lit(total if total else None)).cast("double").alias("share"))


def amount_quantiles_per_merchant(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 99th percentile per merchant from a mergeable quantile sketch.

    ``percentile_approx`` returns one of the group's values with rank error about 1/accuracy, far inside
    a 1% rank tolerance, and merges partial sketches across tasks.
    """
    rows = silver.filter(F.col("merchant_id").isNotNull() & ~F.isnan("amount") & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.99], accuracy)
    return (rows.groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("merchant_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))
