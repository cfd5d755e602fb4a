"""Parquet sinks: append, overwrite, partitioned writes, good/bad pairs and the audit log.

Writers never remove anything they did not create: overwrite replaces the target table through Spark's
own commit protocol, and every other mode only adds files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.audit import AUDIT_COLUMNS


def write(df: DataFrame, path: str, mode: str = "append", partition_by=(), options: dict | None = None) -> None:
    """Write Parquet with a save mode, writer options (such as compression) and partition columns."""
    writer = df.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str, options: dict | None = None, partition_by=(), batch: str | None = None,
           batches: int = 1) -> None:
    """Add rows to a table without touching earlier appends; loading a batch twice doubles it.

    A backlog of many batches is appended by one job when the integer column ``batch`` numbers them from 0 to
    ``batches`` - 1 in their order.  As with single appends, each batch has a data file of its own, and the files are
    named in that order; the column itself is not stored.  Readers see the batches once all are written.
    """
    if batch is not None:
        df = df.repartitionById(batches, F.col(batch)).drop(batch)
    write(df, path, "append", partition_by, options)


def overwrite(df: DataFrame, path: str, options: dict | None = None, partition_by=()) -> None:
    """Replace the whole table with a new result."""
    write(df, path, "overwrite", partition_by, options)


def good_and_bad(classified: DataFrame, good_path: str, bad_path: str, reason_column: str = "error_reason",
                 mode: str = "append", options: dict | None = None) -> None:
    """Write accepted and rejected rows of one classified batch to two tables, good first.

    Both tables are always written, even when a side is empty, so each stays readable with its schema.
    The classification is persisted so the two writes read the input once.
    """
    once = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write(once.filter(F.col(reason_column).isNull()).drop(reason_column), good_path, mode, (), options)
        write(once.filter(F.col(reason_column).isNotNull()), bad_path, mode, (), options)
    finally:
        once.unpersist()


def append_audit(results_df: DataFrame, path: str, batch: str | None = None, batches: int = 1) -> None:
    """Append a run's step results to the audit table under its fixed schema (nothing when empty).

    Results of many runs are appended run by run when ``batch`` numbers the runs, as in :func:`append`.
    """
    if results_df.isEmpty():
        return
    append(results_df.select(*AUDIT_COLUMNS, *([batch] if batch else [])), path, batch=batch, batches=batches)
