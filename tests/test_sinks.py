"""Sinks on small frames built here: compression, partition pruning, empty sides and empty audits."""

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.operators import audit, quality
from strata.sinks import writers
from strata.sources import files

ROWS = [(1, 1, 5.0, "a", 1, "t"), (2, 1, -1.0, "b", 1, "t"), (3, 2, 2.0, "c", 2, "t")]
SCHEMA = "txn_id bigint, user_id bigint, amount double, location string, merchant_id bigint, timestamp string"


def data_files(path):
    return [f for _, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]


def test_compression_and_modes(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = f"{scratch}/t"
    writers.write(df, path, "append", options={"compression": "zstd"})
    writers.write(df, path, "append", options={"compression": "zstd"})
    assert all(".zstd." in f for f in data_files(path))
    assert spark.read.parquet(path).count() == 6
    writers.write(df, path, "overwrite")
    assert spark.read.parquet(path).count() == 3


def test_partitioned_reads_prune_folders(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn(
        "ingestion_date", F.when(F.col("txn_id") == 1, F.lit(dt.date(2026, 1, 1))).otherwise(F.lit(dt.date(2026, 1, 2))))
    path = f"{scratch}/p"
    writers.overwrite(df, path, partition_by=["ingestion_date"])
    assert {"ingestion_date=2026-01-01", "ingestion_date=2026-01-02"} <= set(os.listdir(path))
    one = spark.read.parquet(path).filter(F.col("ingestion_date") == F.lit(dt.date(2026, 1, 1)))
    assert one.count() == 1
    scan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingestion_date" in scan and "2026-01-01" in scan


def test_empty_side_stays_readable(spark, scratch):
    df = spark.createDataFrame([r for r in ROWS if r[2] > 0], SCHEMA)
    writers.good_and_bad(quality.classify(df), f"{scratch}/good", f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert bad.count() == 0 and "error_reason" in bad.columns
    assert spark.read.parquet(f"{scratch}/good").count() == 2


def test_empty_audit_writes_nothing(spark, scratch):
    writers.append_audit(audit.audit_frame(spark, []), f"{scratch}/audit")
    assert not os.path.exists(f"{scratch}/audit")
    row = audit.StepResult("r", "d", "bronze", "SUCCESS", 3, 3, 0, environment="test")
    writers.append_audit(audit.audit_frame(spark, [row]), f"{scratch}/audit")
    back = spark.read.parquet(f"{scratch}/audit").first()
    assert (back.records_read, back.records_good, back.status) == (3, 3, "SUCCESS")


def test_a_backlog_of_batches_is_appended_by_one_job_with_a_file_for_each(spark, scratch):
    rows = spark.range(3000).selectExpr("id", "cast(id % 300 AS int) AS batch")
    writers.append(rows, f"{scratch}/t", batch="batch", batches=300)
    writers.append(rows.filter("batch = 0").drop("batch"), f"{scratch}/t")
    table = spark.read.parquet(f"{scratch}/t")
    assert table.columns == ["id"] and (table.count(), table.distinct().count()) == (3010, 3000)
    per_file = table.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.collect_set(F.col("id") % 300).alias("batches")).collect()
    assert all(len(r.batches) == 1 for r in per_file)
    assert [r.batches[0] for r in sorted(per_file) if r.batches[0]] == list(range(1, 300))


def test_results_of_many_runs_are_appended_run_by_run(spark, scratch):
    results = [audit.StepResult(f"run-{i // 2}", "d", "bronze", "SUCCESS", i, i, 0) for i in range(100)]
    runs = audit.audit_frame(spark, results).withColumn("run", F.substring("run_id", 5, 9).cast("int"))
    writers.append_audit(runs, f"{scratch}/audit", batch="run", batches=50)
    back = spark.read.parquet(f"{scratch}/audit")
    assert back.columns == audit.AUDIT_COLUMNS and sorted(r.records_read for r in back.collect()) == list(range(100))
    assert len(data_files(f"{scratch}/audit")) == 50


def test_reader_options_case_insensitive_last_wins():
    merged = files.merge_options({"multiLine": "true", "mode": "PERMISSIVE"}, {"MULTILINE": "false", "multiline": "x"})
    assert {k.lower(): v for k, v in merged.items()} == {"multiline": "x", "mode": "PERMISSIVE"}
