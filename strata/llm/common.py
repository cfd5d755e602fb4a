"""Helpers shared by the corpus operators: stored intermediate tables and table readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_work_dir

# Rows without an id count as one document that comes after all others.
NO_ID = (1 << 63) - 1


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read again after one is lost, and the
    table is computed once however often it is used.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_key(column: str) -> Column:
    """An integer id that is never null, for grouping and ordering documents."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/pages.parquet")


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/benchmark.parquet")
