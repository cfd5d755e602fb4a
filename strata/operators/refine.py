"""Bronze-to-silver refinement: deduplication, the publication filter and lineage stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.ordering import LATEST_VERSION_ORDER, version_struct
from strata.functions.rules import positive


def dedup_any(df: DataFrame, keys=("txn_id",)) -> DataFrame:
    """One arbitrary row per key; NULL keys collapse into one row.

    Plans as a partial aggregate before the shuffle, so a hot key is reduced map-side.
    """
    return df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, key: str = "txn_id", order=LATEST_VERSION_ORDER) -> DataFrame:
    """The greatest version of each key under a total order; NULL keys form one group.

    ``max`` over a struct of the order columns (with every other column riding along) is an ordinary
    aggregate: each task keeps one candidate per key before the shuffle, so even a key holding a third
    of the rows costs one row per task on the wire.
    """
    payload = [c for c in df.columns if c != key]
    missing = [c for c in order if c not in df.columns]
    if missing:
        raise ValueError(f"Ordering columns not in input: {missing}")
    best = df.groupBy(key).agg(F.max(version_struct(order, payload)).alias("_v"))
    return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in payload]).select(*df.columns)


def filter_positive(df: DataFrame, column: str = "amount") -> DataFrame:
    """Keep rows whose value is above zero (NaN is kept; zero, -0.0, negative and NULL are dropped)."""
    return df.filter(positive(column))


def stamp_ingestion_date(df: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Stamp the date of the run that publishes the rows, fixed once per run."""
    return df.withColumn("ingestion_date", F.lit(str(run_date)).cast("date"))


def stamp_run_id(df: DataFrame, run_id: str) -> DataFrame:
    """Stamp the run id that also keys the run's audit rows."""
    return df.withColumn("metadata_run_id", F.lit(run_id))


def silver_clean(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """Deduplicate first (any version), then keep positive amounts.  The order matters: filtering first
    would let an older positive version stand in for a key whose chosen version is zero."""
    return filter_positive(dedup_any(df, [key]))


def silver_rows(bronze_good: DataFrame, key: str = "txn_id", order=LATEST_VERSION_ORDER) -> DataFrame:
    """Silver content: the latest version per key, published only when its amount is positive or NaN.

    A key whose latest version is zero, -0.0 or NULL vanishes even if an older version was positive.
    """
    return filter_positive(latest_per_key(bronze_good, key, order))
