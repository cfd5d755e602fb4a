"""Jobs over the landed-file manifest (``feed_files``): what a restart still has to ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata import tables
from strata.operators.numbering import with_row_number

# Committed landing time used when a caller gives none.
DEFAULT_COMMITTED_UNTIL = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def pending_files(files, dataset_name: str, committed_until: dt.datetime):
    """Files of a dataset landed after the committed time, numbered in landing order (time, then id).

    Re-deliveries are separate files and are listed.
    """
    pending = (files.filter((F.col("dataset_name") == dataset_name)
                            & (F.col("landed_at") > F.lit(committed_until).cast("timestamp")))
               .select("file_id", "path", "landed_at"))
    return with_row_number(pending, ["landed_at", "file_id"], "seq").withColumn("seq", F.col("seq") + 1)


def pending_files_after_stop(spark, root, dataset_name: str = "transactions",
                             committed_until: dt.datetime = DEFAULT_COMMITTED_UNTIL):
    """Files a restart still has to ingest after the committed landing time."""
    return pending_files(tables.feed_files(spark, root), dataset_name, committed_until)
