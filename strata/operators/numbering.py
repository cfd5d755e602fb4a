"""Gapless row numbers over a whole table, without passing it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import new_work_dir

_IN_PARTITION = (1 << 33) - 1  # the low bits of monotonically_increasing_id count rows within a partition


def with_row_number(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Add ``name``: 0 for the first row in the given order, 1 for the next, and so on.

    Rows are range-partitioned and sorted; each partition numbers its own rows, and the counts of the
    partitions before it (one small row per partition) are added.  The sorted rows are stored once in the
    shared folder so that numbers stay the same if a task runs again.
    """
    spark = df.sparkSession
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    path = new_work_dir(spark, "numbered")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    part = F.shiftright("_at", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    # One row per partition of the sort, however many rows the table has.
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(_IN_PARTITION))
            .drop("_part", "_before", "_at"))
