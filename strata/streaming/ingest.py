"""Incremental ingestion with Structured Streaming.

New landed files are read as a file stream with the contract as schema.  Each micro-batch is classified
by the bronze rules and written to the good and quarantine tables in folders keyed by the batch id, with
overwrite, so a batch replayed after a failure replaces its own earlier output instead of adding to it;
its audit row is written the same way.  The checkpoint records which files each committed batch read, so
a restart resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.rules import TRANSACTION_RULES, first_failure, positive
from strata.functions.timestamps import rfc3339_to_utc, utc_hour_start
from strata.operators import audit
from strata.operators.quality import good_rows
from strata.session import child_names, path_exists

REASON = "error_reason"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "json", options: dict | None = None,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of newly landed files read with a declared schema.

    A micro-batch has a fixed cost, so feeds of many small files are best bounded by bytes: a
    backlog then takes as many batches as its size asks for, however many files it lies in.
    """
    reader = spark.readStream.schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.format(fmt).load(path)


def bronze_batch_writer(good_path: str, bad_path: str, audit_path: str, dataset_name: str, run_id: str,
                        environment: str | None = None, rules=TRANSACTION_RULES, drop_columns=()):
    """A ``foreachBatch`` function writing one micro-batch's bronze tables and audit row idempotently."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        start = dt.datetime.now(dt.timezone.utc)
        classified = batch.withColumn(REASON, first_failure(rules))
        classified.persist()
        try:
            counts = classified.agg(F.count(F.lit(1)).alias("r"), F.count_if(F.col(REASON).isNotNull()).alias("b")).first()
            good = classified.filter(F.col(REASON).isNull()).drop(REASON, *drop_columns)
            bad = classified.filter(F.col(REASON).isNotNull()).drop(*drop_columns)
            # Each batch owns its folder.  A side without rows still leaves a file there, so its table stays readable.
            good.write.mode("overwrite").parquet(f"{good_path}/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{bad_path}/batch_id={batch_id}")
        finally:
            classified.unpersist()
        end = dt.datetime.now(dt.timezone.utc)
        read, bad_n = int(counts.r), int(counts.b)
        row = audit.StepResult(f"{run_id}-batch-{batch_id}", dataset_name, "bronze",
                               audit.status_value(read - bad_n, bad_n), read, read - bad_n, bad_n, start, end,
                               environment, (end - start).total_seconds(), None)
        audit.audit_frame(batch.sparkSession, [row]).write.mode("overwrite").parquet(f"{audit_path}/batch_id={batch_id}")

    return write_batch


def run_available(stream: DataFrame, checkpoint: str, batch_fn=None, output_mode: str = "append",
                  sink_path: str | None = None) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint.

    Unless the session names a state store, a new stream keeps its keys in RocksDB, on the executors' disks rather than
    in their heap.  A stream that has a checkpoint stays with the store it began with.
    """
    conf = stream.sparkSession.conf
    unnamed = STATE_STORE not in conf.getAll
    if unnamed:
        conf.set(STATE_STORE, ROCKSDB)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).trigger(availableNow=True)
    try:  # a query copies the settings as it starts
        if batch_fn is not None:
            writer = writer.foreachBatch(batch_fn)
            query = writer.start()
        else:
            query = writer.format("parquet").start(sink_path)
    finally:
        if unnamed:
            conf.unset(STATE_STORE)
    query.awaitTermination()


def hourly_merchant_totals(records: DataFrame) -> DataFrame:
    """Hourly totals per merchant over published-quality rows (bronze good, positive or NaN amount,
    valid event time); duplicates are counted.  Late rows update their hour, so no watermark drops them."""
    rows = good_rows(records).filter(positive("amount"))
    event_time = rfc3339_to_utc(F.col("timestamp"))
    return (rows.withColumn("event_time", event_time).filter(F.col("event_time").isNotNull())
            .groupBy(utc_hour_start(F.col("event_time")).alias("window_start"), "merchant_id")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("amount_sum")))


def _current_days(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest day list (``day``, ``folder``) of an upserted table, or the newest of an earlier batch."""
    lists = f"{path}/days"
    batches = sorted((int(name.removeprefix("batch_id=")) for name in child_names(spark, lists) if name.startswith("batch_id=")), reverse=True)
    for batch_id in batches:
        # A folder without its success marker belongs to a batch that stopped before its commit.
        if (before is None or batch_id < before) and path_exists(spark, f"{lists}/batch_id={batch_id}/_SUCCESS"):
            return spark.read.schema("day date, folder string").parquet(f"{lists}/batch_id={batch_id}")
    return None


def _rows_of_days(spark: SparkSession, path: str, schema, days: DataFrame | None) -> DataFrame:
    rows = T.StructType([*schema, T.StructField("day", T.DateType())])
    folders = [] if days is None else [f"{path}/data/{row.folder}" for row in days.select("folder").collect()]  # one a calendar day
    if not folders:
        return spark.createDataFrame([], rows)
    return spark.read.schema(rows).option("basePath", f"{path}/data").parquet(*folders).select(*rows.names)


def upserted_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """The current rows of a table kept by :func:`upsert_result_writer`, with their ``day``.

    ``schema`` is that of the aggregate.  Only the newest version of each day is opened, however many batches there were.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return _rows_of_days(spark, path, schema, _current_days(spark, path))


def upsert_result_writer(path: str, keys, day_of):
    """A ``foreachBatch`` function for update-mode aggregates: each micro-batch carries only the groups
    whose totals changed, with their full new values.

    A batch writes new versions of the days it touches, with the changed groups in place of their old rows, to a
    folder of its own, and then commits a list of all days with the folder that holds each one's newest version.
    The next batch reads that list and the days it touches itself, so its cost does not grow with the number of
    batches.  Rows once written are never replaced, so a crash at any point loses nothing, and a replayed
    batch starts from the same earlier state.  Folders that the newest list does not name can be deleted once no
    running query reads them.  Keys compare NULL-safely, so a NULL merchant is a group of its own; days must not be
    NULL.  Read the table with :func:`upserted_rows`.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, attempt = batch.sparkSession, f"attempt={uuid.uuid4().hex}"
        # Stored, not cached: a plan that uses the batch twice would run its state store again.
        batch.withColumn("day", day_of(batch)).write.parquet(f"{path}/changes/{attempt}")
        changed = spark.read.schema(T.StructType([*batch.schema, T.StructField("day", T.DateType())])).parquet(f"{path}/changes/{attempt}")
        touched = changed.select("day").distinct()
        earlier = _current_days(spark, path, before=batch_id)
        old_days = None if earlier is None else earlier.join(touched, "day", "left_semi")
        old = _rows_of_days(spark, path, batch.schema, old_days)
        new_keys = changed.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        merged = old.join(new_keys, same_key, "left_anti").unionByName(changed)
        # Placed by day, so that a day gets one file and not one from every task.
        merged.repartition("day").write.partitionBy("day").parquet(f"{path}/data/{attempt}")
        days = touched.withColumn("folder", F.concat(F.lit(f"{attempt}/day="), F.col("day").cast("string")))
        if earlier is not None:
            days = days.unionByName(earlier.join(touched, "day", "left_anti"))
        days.coalesce(1).write.mode("overwrite").parquet(f"{path}/days/batch_id={batch_id}")

    return write_batch


def with_arrival_time(records: DataFrame, column: str = "arrived_at") -> DataFrame:
    """Stamp each streamed record with its file's arrival in the source folder (the file's modification
    time).  Files are picked up in that order, so the column only moves forward and no record is ever
    behind the watermark it drives."""
    return records.withColumn(column, F.col("_metadata.file_modification_time"))


def dedup_within_watermark(records: DataFrame, key: str = "txn_id", time_column: str = "arrived_at",
                           delay: str = "2 hours") -> DataFrame:
    """Drop repeats of a key that arrive within the delay of its first arrival; a key's state is released
    once the watermark passes, so a repeat arriving later passes through.  The time column must only
    move forward with arrival (see :func:`with_arrival_time`): a row already behind the watermark would
    be dropped as late, first occurrences included."""
    return records.withWatermark(time_column, delay).dropDuplicatesWithinWatermark([key])
