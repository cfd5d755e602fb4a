"""Erasure of accounts from bronze good, the quarantine and silver."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import refine
from strata.plans.ingest import RunParams
from strata.sinks.versioned import Change, VersionedTables

GOOD, QUARANTINE, SILVER = "bronze_good", "quarantine", "silver"


def published(good: DataFrame, params: RunParams, key: str = "txn_id") -> DataFrame:
    """Silver rows of bronze good with the stamps of a run, without landing lineage."""
    rows = refine.silver_rows(good.where(F.col(key).isNotNull()), key).drop("file_id", "landed_at")
    return refine.stamp_run_id(refine.stamp_ingestion_date(rows, params.run_date), params.run_id)


def rebuild_silver(tables: VersionedTables, params: RunParams) -> None:
    """Publish silver anew from all bronze good rows."""
    tables.commit({SILVER: tables.replace(published(tables.read(GOOD), params), SILVER)})


def erase_accounts(tables: VersionedTables, user_ids: Iterable[int], params: RunParams, key: str = "txn_id") -> DataFrame:
    """Remove all rows of the accounts; return each table's row count before and after.

    Only files that hold such rows are written anew, without them.  A transaction whose published version goes may
    still have an older one of another account, so the silver rows of all erased transactions are found again from
    what remains of bronze good; other silver rows keep their stamps.  The three tables change in one commit.
    Old files stay on disk until ``tables.obsolete_files`` are deleted.
    """
    names = (GOOD, QUARANTINE, SILVER)
    before = {name: tables.read(name).count() for name in names}
    erased = F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))
    hit = {name: tables.files_with(name, erased) for name in names}
    if any(hit.values()):
        without = lambda name: tables.read(name, files=hit[name]).where(~erased)
        changes = {name: Change(tables.stage(without(name), name), hit[name]) for name in (GOOD, QUARANTINE) if hit[name]}
        changes[SILVER] = _silver_change(tables, hit[GOOD], hit[SILVER], erased, params, key)
        tables.commit(changes)
    rows = [(name, before[name], tables.read(name).count()) for name in names]
    return tables.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")


def _silver_change(tables: VersionedTables, good_files: list[str], silver_files: list[str], erased, params: RunParams, key: str) -> Change:
    good, silver = tables.read(GOOD), tables.read(SILVER)
    if not good_files:
        return Change(tables.stage(silver.where(~erased), SILVER), tables.files(SILVER)) if silver_files else Change()
    touched = tables.read(GOOD, files=good_files).where(erased).select(key).distinct()
    stale = silver.select(key, "_metadata.file_path").join(touched, key, "left_semi").select("file_path").distinct()
    files = sorted({*silver_files, *tables.names(SILVER, [row.file_path for row in stale.collect()])})
    again = published(good.where(~erased).join(touched, key, "left_semi"), params, key)
    if files:
        kept = tables.read(SILVER, files=files).where(~erased).join(touched, key, "left_anti")
        again = kept.unionByName(again)
    return Change(tables.stage(again, SILVER), files)
