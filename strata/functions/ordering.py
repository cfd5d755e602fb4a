"""Total order over versions of a record, so "the latest version" is the same on every rerun.

Versions of one key are compared by landing time, then file, then the record's own values.  Spark's
ordering already matches what the platform needs: NULL sorts lowest, NaN above every number, ``-0.0``
equals ``0.0`` and strings compare by UTF-8 bytes, which is Unicode code point order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns that decide which version of a transaction is the latest, most significant first.
LATEST_VERSION_ORDER = ["landed_at", "file_id", "timestamp", "amount", "user_id", "merchant_id", "location"]


def version_struct(order=LATEST_VERSION_ORDER, payload=()) -> Column:
    """A struct whose natural ordering is the version order; extra payload columns ride along at the end."""
    cols = list(order) + [c for c in payload if c not in order]
    return F.struct(*[F.col(c) for c in cols])
