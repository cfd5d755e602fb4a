"""One published transaction table from several feeds that may send the same transactions."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.ordering import LATEST_VERSION_ORDER
from strata.functions.rules import TRANSACTION_RULES, first_failure
from strata.functions.timestamps import rfc3339_to_utc
from strata.operators import refine
from strata.sinks.versioned import Change, VersionedTables

GOOD, QUARANTINE, SILVER = "bronze_good", "quarantine", "silver"
# The order of versions across feeds: landing first, then the record's own values, then the feed.
ORDER = [*LATEST_VERSION_ORDER, "fee", "currency", "dataset_name"]
FIELDS = "txn_id bigint, user_id bigint, amount double, location string, merchant_id bigint, timestamp string, fee double, currency string"
REASON = "error_reason"


def combined(feeds: dict[str, DataFrame], rules=TRANSACTION_RULES) -> DataFrame:
    """The records of all feeds under one set of columns, each with its ``dataset_name`` and the reason it is rejected for.

    A feed brings ``file_id``, ``landed_at`` and what it has of the fields; the others are NULL.  It may give reasons
    of its own in ``error_reason``, which come before the row rules.
    """
    types = dict(field.split() for field in FIELDS.split(", ")) | {"file_id": "bigint", "landed_at": "timestamp", REASON: "string"}

    def aligned(name: str, rows: DataFrame) -> DataFrame:
        column = lambda c, kind: (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)
        return rows.select(*[column(c, kind) for c, kind in types.items()], F.lit(name).alias("dataset_name"))

    rows = reduce(DataFrame.unionByName, [aligned(name, rows) for name, rows in feeds.items()])
    return rows.withColumn(REASON, F.coalesce(REASON, first_failure(rules)))


def publish(tables: VersionedTables, feeds: dict[str, DataFrame], rules=TRANSACTION_RULES) -> None:
    """Replace bronze good, the quarantine and silver by what the feeds hold, all three in one commit.

    Silver has the latest version of each transaction whichever feed sent it, if its amount is positive or NaN, with the
    event time as an instant.  Amounts are not converted between currencies.
    """
    once = combined(feeds, rules).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changes = {GOOD: tables.replace(once.where(F.col(REASON).isNull()).drop(REASON), GOOD),
                   QUARANTINE: tables.replace(once.where(F.col(REASON).isNotNull()), QUARANTINE)}
    finally:
        once.unpersist()
    good = tables.read(GOOD, files=changes[GOOD].add)
    silver = refine.silver_rows(good, order=ORDER).withColumn("event_time", rfc3339_to_utc(F.col("timestamp")))
    tables.commit(changes | {SILVER: Change(tables.stage(silver.drop("timestamp", "file_id", "landed_at"), SILVER), tables.files(SILVER))})
