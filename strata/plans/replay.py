"""Replay of a quarantine after its contract was amended: records that now pass move to bronze good, each exactly once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import TRANSACTION_RULES, first_failure
from strata.operators import audit
from strata.plans.ingest import RunParams
from strata.sinks.versioned import Change, VersionedTables
from strata.sources import records
from strata.specs import Contract

GOOD, QUARANTINE, AUDIT = "bronze_good", "quarantine", "audit"
KEYS = ("file_id", "line_no")


def judge(lines: DataFrame, contract: Contract, rules=TRANSACTION_RULES, keys=KEYS) -> DataFrame:
    """Raw lines (``keys``, ``text``) with every ``reasons`` entry that applies and the fields of those without any.

    The row rules are asked only where the record keeps to its contract, and add the first that fails.
    """
    verdicts = records.verdicts(records.with_object(lines), contract, [*keys, "text"])
    rule = F.when(F.size("reasons") == 0, first_failure(rules))
    judged = verdicts.withColumn("_rule", rule).withColumn("reasons", F.when(F.col("_rule").isNotNull(), F.array("_rule")).otherwise(F.col("reasons")))
    passed = F.size("reasons") == 0
    return judged.select(*keys, "text", "reasons", *[F.when(passed, F.col(name)).alias(name) for name in contract.names])


def fill(tables: VersionedTables, verdicts: DataFrame, fields: list[str], keys=KEYS) -> None:
    """Add judged lines to both tables: accepted ones typed, rejected ones as raw text with their reasons."""
    once = verdicts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        passed = F.size("reasons") == 0
        good = once.where(passed).select(*keys, *fields, F.lit(None).cast("string").alias("released_by"))
        tables.commit({GOOD: Change(tables.stage(good, GOOD)),
                       QUARANTINE: Change(tables.stage(once.where(~passed).select(*keys, "text", "reasons"), QUARANTINE))})
    finally:
        once.unpersist()


def replay_quarantine(tables: VersionedTables, dataset_name: str, contract: Contract, params: RunParams, rules=TRANSACTION_RULES,
                      keys=KEYS) -> audit.StepResult:
    """Judge all quarantined lines by ``contract``; move those that pass to bronze good and update the others' reasons.

    Released rows carry the run's id in ``released_by``.  Both tables and the audit row change in one commit: a replay that
    stops before it has changed nothing, and one that runs again finds only lines that still fail.
    """
    timer = audit.StepTimer()
    held = tables.read(QUARANTINE)
    once = judge(held.select(*keys, "text"), contract, rules, keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        passed = F.size("reasons") == 0
        counts = once.agg(F.count("*").alias("read"), F.count_if(passed).alias("released")).first()
        released = once.where(passed).select(*keys, *contract.names, F.lit(params.run_id).alias("released_by"))
        changes = {GOOD: Change(tables.stage(released, GOOD) if counts.released else []),
                   QUARANTINE: tables.replace(once.where(~passed).select(*keys, "text", "reasons"), QUARANTINE)}
    finally:
        once.unpersist()
    start, end, seconds = timer.finish()
    result = audit.StepResult(params.run_id, dataset_name, "bronze", audit.status_value(counts.released, counts.read - counts.released),
                              counts.read, counts.released, counts.read - counts.released, start, end, params.environment, seconds)
    tables.commit(changes | {AUDIT: Change(tables.stage(audit.audit_frame(tables.spark, [result]), AUDIT))})
    return result
