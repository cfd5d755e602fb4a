"""Streaming ingestion survives stops and replays: each file once, each batch's output and audit once."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from strata.functions.timestamps import utc_date
from strata.streaming import ingest as stream

SCHEMA = ("txn_id bigint, user_id bigint, amount double, location string, merchant_id bigint, "
          "timestamp string, file_id bigint")

TOTALS = "window_start timestamp, merchant_id bigint, txn_count bigint, amount_sum double"


def land(src, name, rows):
    os.makedirs(src, exist_ok=True)
    with open(os.path.join(src, name), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in rows) + "\n")


def rec(i, amount, file_id):
    return {"txn_id": i, "user_id": 1, "amount": amount, "location": "x", "merchant_id": 7,
            "timestamp": "2026-01-01T10:15:00Z", "file_id": file_id}


def test_file_ingest_restarts_without_loss_or_repeats(spark, scratch):
    src, lake, ckpt = f"{scratch}/src", f"{scratch}/lake", f"{scratch}/ckpt"
    fn = stream.bronze_batch_writer(f"{lake}/good", f"{lake}/bad", f"{lake}/audit", "tx", "run")

    def run():
        records = stream.file_stream(spark, src, SCHEMA, "json", {"multiLine": "false"}, max_files_per_trigger=1)
        stream.run_available(records, ckpt, fn)

    land(src, "a.json", [rec(1, 5.0, 1), rec(2, -1.0, 1)])
    run()
    run()  # restart with nothing new: no batch, nothing repeated
    land(src, "b.json", [rec(3, 2.0, 2), rec(None, 1.0, 2)])
    run()
    good = spark.read.parquet(f"{lake}/good")
    bad = spark.read.parquet(f"{lake}/bad")
    assert sorted(r.txn_id for r in good.collect()) == [1, 3]
    assert sorted((r.error_reason, r.txn_id or 0) for r in bad.collect()) == [("Missing txn_id", 0), ("Negative amount", 2)]
    audit = spark.read.parquet(f"{lake}/audit")
    assert audit.count() == 2 and audit.agg(F.sum("records_read")).first()[0] == 4

    # A batch replayed after a failure rewrites its own output instead of adding to it.
    replay = spark.read.schema(SCHEMA).json(f"{src}/b.json")
    fn(replay, 1)
    assert spark.read.parquet(f"{lake}/good").count() == 2
    assert spark.read.parquet(f"{lake}/audit").count() == 2


def test_batches_bounded_by_bytes_take_many_small_files(spark, scratch):
    for i in range(40):
        land(f"{scratch}/src", f"{i}.json", [rec(i, 5.0, i)])
    batches = []
    for limit in (1 << 20, 1000):  # a file has about 130 bytes
        records = stream.file_stream(spark, f"{scratch}/src", SCHEMA, "json", {"multiLine": "false"}, max_bytes_per_trigger=limit)
        seen = []
        stream.run_available(records, f"{scratch}/ckpt-{limit}", lambda batch, batch_id: seen.append(batch.count()))
        assert sum(seen) == 40
        batches.append(len(seen))
    assert batches[0] == 1 and batches[1] > 3


def test_keys_are_kept_outside_the_heap_unless_the_session_names_a_store(spark, scratch):
    land(f"{scratch}/src", "a.json", [rec(1, 5.0, 1), rec(1, 5.0, 1), rec(2, 5.0, 1)])
    records = stream.with_arrival_time(stream.file_stream(spark, f"{scratch}/src", SCHEMA, "json", {"multiLine": "false"}))
    stream.run_available(stream.dedup_within_watermark(records), f"{scratch}/ckpt", sink_path=f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == 2
    with open(f"{scratch}/ckpt/offsets/0") as fh:
        assert stream.ROCKSDB in fh.read()
    assert stream.STATE_STORE not in spark.conf.getAll


def test_hourly_totals_upsert_across_restarts(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/totals", f"{scratch}/ckpt"
    sink = stream.upsert_result_writer(out, ["window_start", "merchant_id"], lambda df: utc_date(F.col("window_start")))

    def run():
        records = stream.file_stream(spark, src, SCHEMA, "json", {"multiLine": "false"})
        stream.run_available(stream.hourly_merchant_totals(records), ckpt, sink, output_mode="update")

    land(src, "a.json", [rec(1, 5.0, 1), rec(2, 2.0, 1)])
    run()
    land(src, "b.json", [rec(3, 1.0, 2)])  # a late row for the same hour updates its total
    run()
    rows = stream.upserted_rows(spark, out, TOTALS).collect()
    assert len(rows) == 1 and (rows[0].txn_count, rows[0].amount_sum) == (3, 8.0)


def test_a_batch_opens_only_the_newest_version_of_each_day(spark, scratch):
    write = stream.upsert_result_writer(scratch, ["hour"], lambda df: utc_date(F.col("hour")))
    opened = []
    for batch_id in range(12):  # two days in turn, so ten versions become obsolete
        hour = dt.datetime(2026, 1, 1 + batch_id % 2, 10, tzinfo=dt.timezone.utc)
        write(spark.createDataFrame([(hour, batch_id)], "hour timestamp, n long"), batch_id)
        opened.append(len(stream.upserted_rows(spark, scratch, "hour timestamp, n long").inputFiles()))
    assert opened == [1] + [2] * 11
    assert sorted(r.n for r in stream.upserted_rows(spark, scratch, "hour timestamp, n long").collect()) == [10, 11]


def test_a_batch_is_computed_once_and_leaves_one_file_a_day(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def counted(n):
        computed.add(1)
        return n

    write = stream.upsert_result_writer(scratch, ["hour"], lambda df: utc_date(F.col("hour")))
    hours = [(dt.datetime(2026, 1, 1 + i % 2, i // 2, tzinfo=dt.timezone.utc), i) for i in range(40)]
    rows = spark.createDataFrame(hours, "hour timestamp, n long").repartition(8)
    write(rows.withColumn("n", F.udf(counted, "long")("n")), 0)
    assert computed.value == 40
    totals = stream.upserted_rows(spark, scratch, "hour timestamp, n long")
    assert sorted(r.n for r in totals.collect()) == list(range(40)) and len(totals.inputFiles()) == 2
