"""Retention of bronze good: superseded versions older than a cutoff move to an archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import refine
from strata.sinks.versioned import Change, VersionedTables

GOOD, ARCHIVE = "bronze_good", "bronze_archive"


def archive_superseded(tables: VersionedTables, cutoff: dt.datetime, key: str = "txn_id") -> None:
    """Move all rows landed before the cutoff to the archive, but for the newest version of each key among them.

    Silver as of the cutoff or any later moment stays the same, because it never looks at an older version.  The newest
    version stays whatever its amount, and of identical rows one stays.  Files with later rows only are left alone.
    Both tables change in one commit, so a run that stopped is simply done again; one that finds nothing to move
    changes nothing.
    """
    old = F.col("landed_at") < F.lit(cutoff)
    files = tables.files_with(GOOD, old)
    if not files:
        return
    rows = tables.read(GOOD, files=files)
    newest = refine.latest_per_key(rows.where(old), key)
    kept = Change(tables.stage(newest.unionByName(rows.where(~old)), GOOD), files)
    moved = Change(tables.stage(rows.where(old).exceptAll(newest), ARCHIVE))
    if not tables.read(ARCHIVE, rows.schema, moved.add).isEmpty():
        tables.commit({GOOD: kept, ARCHIVE: moved})
