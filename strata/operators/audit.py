"""Step accounting: counts, status and the audit log's fixed schema."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.rules import TRANSACTION_RULES, is_bad

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("dataset_name", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("records_read", T.LongType()),
    T.StructField("records_good", T.LongType()),
    T.StructField("records_bad", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("environment", T.StringType()),
    T.StructField("duration_sec", T.DoubleType()),
    T.StructField("error_message", T.StringType()),
])
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]


def count_read(df: DataFrame) -> DataFrame:
    """Rows entering a step, NULLs and repeats included."""
    return df.agg(F.count(F.lit(1)).alias("records_read"))


def count_good_bad(df: DataFrame, rules=TRANSACTION_RULES) -> DataFrame:
    """Read, accepted and rejected rows in one pass."""
    bad = F.count_if(is_bad(rules))
    return df.agg(F.count(F.lit(1)).alias("records_read"),
                  (F.count(F.lit(1)) - bad).alias("records_good"),
                  bad.alias("records_bad"))


def status_value(good: int, bad: int) -> str:
    """Step status from its counts, as a value."""
    if good == 0:
        return "FAILED"
    return "PARTIAL" if bad > 0 else "SUCCESS"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class StepResult:
    """Outcome of one (dataset, layer) step, as stored in the audit log."""
    run_id: str
    dataset_name: str | None
    layer: str
    status: str
    records_read: int | None = None
    records_good: int | None = None
    records_bad: int | None = None
    start_time: dt.datetime | None = None
    end_time: dt.datetime | None = None
    environment: str | None = None
    duration_sec: float | None = None
    error_message: str | None = None

    def as_row(self) -> tuple:
        return tuple(getattr(self, c) for c in AUDIT_COLUMNS)


@dataclass
class StepTimer:
    start: dt.datetime = field(default_factory=_now)

    def finish(self) -> tuple[dt.datetime, dt.datetime, float]:
        end = _now()
        return self.start, end, max((end - self.start).total_seconds(), 0.0)


def audit_frame(spark: SparkSession, results: list[StepResult]) -> DataFrame:
    """The step results of a run as rows of the audit schema (one row per step, a few per dataset)."""
    return spark.createDataFrame([r.as_row() for r in results], AUDIT_SCHEMA)