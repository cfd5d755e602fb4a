"""Datasets described by their spec alone, and tables that stay readable when nothing reaches them.  All records are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F

from strata import specs, tables
from strata.functions.timestamps import utc_date
from strata.streaming import ingest as stream

ORDERS = specs.Contract("orders", 1, (specs.ContractField("order_id", "long", 1), specs.ContractField("total", "double", 2),
                                      specs.ContractField("placed", "string", 3, False, "date-time")))


def land(folder, text, name="part-0.json"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def order(i, total, placed="2026-01-01T00:00:00Z"):
    return json.dumps({"order_id": i, "total": total, "placed": placed})


def test_streams_without_rejects_or_results_stay_readable(spark, scratch):
    fn = stream.bronze_batch_writer(f"{scratch}/good", f"{scratch}/bad", f"{scratch}/audit", "tx", "run")
    fn(spark.createDataFrame([(1, 2.0)], "txn_id long, amount double"), 0)
    assert spark.read.parquet(f"{scratch}/bad").count() == 0 and spark.read.parquet(f"{scratch}/good").count() == 1


def test_totals_survive_a_crash_between_data_and_commit(spark, scratch, monkeypatch):
    schema = "hour timestamp, merchant long, n long"
    write = stream.upsert_result_writer(scratch + "/t", ["hour", "merchant"], lambda df: utc_date(F.col("hour")))
    batch = lambda *rows: spark.createDataFrame(rows, "hour string, merchant long, n long").withColumn("hour", F.col("hour").cast("timestamp"))
    totals = lambda: sorted((r.merchant or 0, r.n) for r in stream.upserted_rows(spark, scratch + "/t", schema).collect())
    assert totals() == []
    write(batch(), 0)
    assert totals() == []
    write(batch(("2026-01-01 10:00:00", 1, 1), ("2026-01-01 11:00:00", None, 1)), 1)

    second = batch(("2026-01-01 11:00:00", None, 5), ("2026-01-02 11:00:00", 2, 1))
    plain = type(second.write).parquet

    def stops_before_commit(self, path, *args, **kwargs):
        if "/days/" in path:
            raise RuntimeError("stopped")
        return plain(self, path, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(type(second.write), "parquet", stops_before_commit)
        with pytest.raises(RuntimeError):
            write(second, 2)
    assert totals() == [(0, 1), (1, 1)]
    for _ in range(2):  # the replay, and a replay of the finished batch
        write(second, 2)
        assert totals() == [(0, 5), (1, 1), (2, 1)]


def test_bodies_of_one_row_group_are_dealt_to_many_tasks(spark, scratch):
    """Made-up bodies of random digits, so that they do not compress to almost nothing."""
    bodies = spark.range(400, numPartitions=1).selectExpr(
        "id AS file_id", "'docs' AS dataset_name", "timestamp'2026-01-01' AS landed_at",
        "array_join(transform(sequence(1, 1000), i -> sha2(concat(id, ' ', i), 256)), '') AS body")
    bodies.write.parquet(f"{scratch}/feed_files.parquet")
    rows = tables.dataset_documents(spark, scratch, "docs").selectExpr("file_id", "length(body) AS size", "spark_partition_id() AS task")
    per_task = [r.bytes for r in rows.groupBy("task").agg(F.sum("size").alias("bytes")).collect()]
    assert sum(per_task) == 400 * 64_000 and max(per_task) < 200 * 64_000
