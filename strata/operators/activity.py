"""Features of each transaction from what its account did before it, without a look at the future."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000


def activity_before(rows: DataFrame, window: dt.timedelta, account: str = "user_id", time: str = "event_time") -> DataFrame:
    """Add what the account did earlier: ``txns_before`` and ``amount_before`` within the window, ``sec_since_last``
    and ``new_merchant`` over all time.  Rows at the same instant do not see each other.

    Time is cut into spans as long as the window, so that a row's window covers the end of the span before and the
    start of its own.  Rows are copied once, into the span after theirs, and each span of an account is summed from
    both ends.  One busy account is thereby spread over many tasks, no sum is ever taken apart again, and the cost
    grows with the rows, not with rows times window.  Rows whose account or time is NULL are left out.
    """
    length = window // dt.timedelta(microseconds=1)
    timed = (rows.where(F.col(account).isNotNull() & F.col(time).isNotNull()).withColumn("_at", F.unix_micros(time))
             .withColumn("_span", F.expr(f"(_at - pmod(_at, {length})) div {length}")))

    # Columns of a row that only serves the span after its own stay NULL, but for its amount and the time it leaves the window.
    leaving = timed.select(account, (F.col("_span") + 1).alias("_span"), (F.col("_at") + length).alias("_at"), "amount", F.lit(True).alias("_left"))
    both = timed.withColumn("_left", F.lit(False)).unionByName(leaving, allowMissingColumns=True)
    span = Window.partitionBy(account, "_span")
    earlier = span.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    not_yet_left = span.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own, left = ~F.col("_left"), F.col("_left")
    amount = lambda which, over: F.coalesce(F.sum(F.when(which, F.col("amount"))).over(over), F.lit(0.0))
    counted = both.select(
        "*", (F.count_if(own).over(earlier) + F.count_if(left).over(not_yet_left)).alias("txns_before"),
        (amount(own, earlier) + amount(left, not_yet_left)).alias("amount_before"),
        F.max(F.when(own, F.col("_at"))).over(earlier).alias("_last")).where(own)

    spans = timed.groupBy(account, "_span").agg(F.max("_at").alias("_end"))
    before = spans.select(account, "_span", F.lag("_end").over(Window.partitionBy(account).orderBy("_span")).alias("_last_span"))
    first = timed.where("merchant_id IS NOT NULL").groupBy(account, "merchant_id").agg(F.min("_at").alias("_first"))
    return (counted.join(before, [account, "_span"]).join(first, [account, "merchant_id"], "left")
            .select(*rows.columns, "txns_before", "amount_before",
                    ((F.col("_at") - F.coalesce("_last", "_last_span")) / SECOND).alias("sec_since_last"),
                    (F.col("_first") == F.col("_at")).alias("new_merchant")))
