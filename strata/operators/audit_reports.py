"""Reports over the audit log: quality dashboards, failure causes, run summaries and law checks.

The audit log may hold rows appended twice by a retried writer; every report first keeps identical rows
once.  The log has a few rows per step, so these are small aggregates, but they are still plain grouped
aggregates that scale with the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import status_of
from strata.functions.timestamps import utc_date
from strata.operators.numbering import with_row_number

SEVERITY = ["CRITICAL_ERROR", "FAILED", "PARTIAL", "SUCCESS"]


def _distinct(audit: DataFrame) -> DataFrame:
    return audit.distinct()


def reject_rate_per_run(audit: DataFrame) -> DataFrame:
    """Steps, read and rejected rows and the reject rate of each run's bronze steps."""
    rows = _distinct(audit).filter((F.col("layer") == "bronze") & (F.col("status") != "CRITICAL_ERROR"))
    agg = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("steps"),
                                     F.sum("records_read").alias("records_read"),
                                     F.sum("records_bad").alias("records_bad"))
    rate = F.when(F.col("records_read") > 0, F.col("records_bad") / F.col("records_read")).cast("double")
    return agg.withColumn("reject_rate", rate)


def latest_status(audit: DataFrame) -> DataFrame:
    """The step with the latest start per dataset and layer (ties: greatest run id)."""
    rows = _distinct(audit).filter(F.col("dataset_name").isNotNull() & F.col("start_time").isNotNull())
    best = F.max(F.struct("start_time", "run_id", "status")).alias("_b")
    return (rows.groupBy("dataset_name", "layer").agg(best)
            .select("dataset_name", "layer", F.col("_b.run_id").alias("run_id"),
                    F.col("_b.status").alias("status"), F.col("_b.start_time").alias("start_time")))


def failure_causes(audit: DataFrame) -> DataFrame:
    """Failed and critical steps grouped by status and message."""
    rows = _distinct(audit).filter(F.col("status").isin("FAILED", "CRITICAL_ERROR"))
    return rows.groupBy("status", "error_message").agg(
        F.count(F.lit(1)).alias("steps"),
        F.countDistinct("run_id").alias("runs"),
        F.array_sort(F.collect_set("layer")).alias("layers"))


def count_law_violations(audit: DataFrame) -> DataFrame:
    """Audit rows whose counts or status break the audit laws, one row per (step, problem)."""
    rows = _distinct(audit).filter(F.col("status") != "CRITICAL_ERROR")
    read, good, bad = F.col("records_read"), F.col("records_good"), F.col("records_bad")
    any_null = read.isNull() | good.isNull() | bad.isNull()
    problems = F.array_except(F.array(
        F.when(any_null, F.lit("null_counts")),
        F.when(~any_null & (F.col("layer") == "bronze") & (good + bad != read), F.lit("sum_mismatch")),
        F.when(~any_null & (F.col("layer") == "silver") & (bad != 0), F.lit("silver_bad")),
        F.when(~any_null & (F.col("status") != status_of(good, bad)), F.lit("status_mismatch")),
    ), F.array(F.lit(None).cast("string")))
    return (rows.select("run_id", "dataset_name", "layer", F.explode(problems).alias("problem"))
            .distinct())


def exact_percentiles(df: DataFrame, keys: list, value: str, probs: dict) -> DataFrame:
    """Exact percentiles per group with linear interpolation between closest ranks (the value at position
    p * (n - 1) of the ascending list), computed without gathering a group in one task.

    Rows are numbered in the order of (group, value) over range partitions, so a large group spreads over
    many tasks; each group's first number comes from a grouped minimum, and only the two rows around each
    wanted position are kept and interpolated.
    """
    vals = df.select(*keys, F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    indexed = with_row_number(vals, [*keys, "_x"], "_i")
    starts = indexed.groupBy(*keys).agg(F.min("_i").alias("_s"), F.count(F.lit(1)).alias("_n"))
    ranked = indexed.join(starts, keys).withColumn("_r", F.col("_i") - F.col("_s"))
    out = starts.select(*keys)
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        picked = (ranked.filter((F.col("_r") == lo) | (F.col("_r") == hi))
                  .groupBy(*keys).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.first("_n").alias("_n")))
        frac = F.lit(p) * (F.col("_n") - 1) - F.floor(F.lit(p) * (F.col("_n") - 1))
        out = out.join(picked.select(*keys, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).alias(name)), keys)
    return out


def duration_profile(audit: DataFrame) -> DataFrame:
    """Count, mean, exact p50/p95 and maximum step duration per dataset and layer."""
    rows = _distinct(audit).filter(F.col("dataset_name").isNotNull() & F.col("duration_sec").isNotNull())
    basic = rows.groupBy("dataset_name", "layer").agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg("duration_sec").alias("mean_sec"),
        F.max("duration_sec").alias("max_sec"))
    pct = exact_percentiles(rows, ["dataset_name", "layer"], "duration_sec", {"p50_sec": 0.5, "p95_sec": 0.95})
    return basic.join(pct, ["dataset_name", "layer"]).select(
        "dataset_name", "layer", "steps", "mean_sec", "p50_sec", "p95_sec", "max_sec")


def run_summary(audit: DataFrame) -> DataFrame:
    """Per run: steps by status, worst status, environment, time span and rows read."""
    rows = _distinct(audit)
    severity = F.array_position(F.array(*[F.lit(s) for s in SEVERITY]), F.col("status"))
    counts = [F.count_if(F.col("status") == s).alias(n)
              for s, n in zip(SEVERITY, ["critical", "failed", "partial", "succeeded"])]
    worst = F.element_at(F.array(*[F.lit(s) for s in SEVERITY]),
                         F.min(F.when(severity > 0, severity)).cast("int"))
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("steps"), *counts,
        worst.alias("worst_status"),
        F.min("environment").alias("environment"),
        F.min("start_time").alias("started"),
        F.max("end_time").alias("ended"),
        F.sum(F.when(F.col("layer") == "bronze", F.col("records_read"))).alias("records_read"))


def reject_trend(audit: DataFrame) -> DataFrame:
    """Per dataset and UTC day of the step start: bronze steps, rows read, rows rejected and reject rate."""
    rows = _distinct(audit).filter((F.col("layer") == "bronze") & (F.col("status") != "CRITICAL_ERROR")
                                   & F.col("dataset_name").isNotNull() & F.col("start_time").isNotNull())
    agg = rows.groupBy("dataset_name", utc_date(F.col("start_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("steps"), F.sum("records_read").alias("records_read"),
        F.sum("records_bad").alias("records_bad"))
    return agg.withColumn("reject_rate", F.when(F.col("records_read") > 0,
                                                F.col("records_bad") / F.col("records_read")).cast("double"))
