"""Access to the landing tables: raw feed records, landed files, contracts, specs and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONTRACT_COLUMNS = ["txn_id", "user_id", "amount", "location", "merchant_id", "timestamp"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def txn_landing(spark: SparkSession, root: str) -> DataFrame:
    """The ``txn_landing`` landing table."""
    return read_table(spark, root, "txn_landing")


def txn_records(spark: SparkSession, root: str) -> DataFrame:
    """The transactions feed restricted to its six contract columns."""
    return txn_landing(spark, root).select(*CONTRACT_COLUMNS)


def feed_files(spark: SparkSession, root: str) -> DataFrame:
    """The ``feed_files`` landing table."""
    return read_table(spark, root, "feed_files")


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ``feed_lines`` landing table."""
    return read_table(spark, root, "feed_lines")


def contract_fields(spark: SparkSession, root: str) -> DataFrame:
    """The ``contract_fields`` landing table."""
    return read_table(spark, root, "contract_fields")


def dataset_specs(spark: SparkSession, root: str) -> DataFrame:
    """The ``dataset_specs`` landing table."""
    return read_table(spark, root, "dataset_specs")


def run_audit(spark: SparkSession, root: str) -> DataFrame:
    """The ``run_audit`` landing table."""
    return read_table(spark, root, "run_audit")


def dataset_lines(spark: SparkSession, root: str, dataset_name: str) -> DataFrame:
    """Raw text lines of one dataset's landed files: ``file_id, line_no, text``.

    The file list is a semi-join on the small file table, so only the lines of that dataset are kept.  Datasets often lie
    in stretches of the stored table, so the lines are dealt evenly to tasks before a job parses them.
    """
    files = feed_files(spark, root).filter(f"dataset_name = '{dataset_name}'").select("file_id")
    return feed_lines(spark, root).join(files, "file_id", "left_semi").repartition("file_id", "line_no")


def dataset_documents(spark: SparkSession, root: str, dataset_name: str) -> DataFrame:
    """Whole-document files of one dataset: ``file_id, landed_at, body``.

    One stored row group may hold most of the bodies, so they are dealt evenly to tasks before a job parses them.
    """
    return (feed_files(spark, root)
            .filter(f"dataset_name = '{dataset_name}'")
            .select("file_id", "landed_at", "body").repartition("file_id"))
