"""Parquet tables that change together, or not at all.

Spark's own appends and overwrites commit one table at a time, so a job that moves rows between two tables can stop
with a row in both or in neither.  Here data files are written first, where no reader looks, and then one small commit
record says which files join and leave which tables.  The record is a single file, so readers see all of a commit
or nothing of it, and a job that stopped before it can simply run again.

Files are never changed or removed.  :meth:`VersionedTables.obsolete_files` names those that no table uses any more, for
deletion once no running query needs them (for erased personal data, as soon as that).  One job at a time may commit.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import path_exists

_LOG = "version long, table string, file string, live boolean"


@dataclass
class Change:
    """Files that join and leave one table; names are relative to the table's folder."""

    add: list[str] = field(default_factory=list)
    remove: list[str] = field(default_factory=list)


class VersionedTables:
    """Named tables below one folder, with their commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._commits = f"{self.root}/commits"

    def _log(self) -> DataFrame:
        if not path_exists(self.spark, self._commits):
            return self.spark.createDataFrame([], _LOG)
        return self.spark.read.schema(_LOG).parquet(self._commits)

    def _latest(self, table: str) -> DataFrame:
        return self._log().where(F.col("table") == table).groupBy("file").agg(F.max_by("live", "version").alias("live"))

    def files(self, table: str) -> list[str]:
        """The names of the table's current files."""
        return sorted(row.file for row in self._latest(table).where("live").collect())

    def obsolete_files(self, table: str) -> list[str]:
        """Full paths of files that the table held once and no longer does."""
        return [f"{self.root}/{table}/{row.file}" for row in self._latest(table).where("NOT live").orderBy("file").collect()]

    def read(self, table: str, schema=None, files: list[str] | None = None) -> DataFrame:
        """The table's rows, or those of some of its files.  A table without files is empty and needs ``schema``."""
        names = self.files(table) if files is None else files
        if not names:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[f"{self.root}/{table}/{name}" for name in names])

    def names(self, table: str, paths) -> list[str]:
        """Names of files given by their full paths, as in ``_metadata.file_path``."""
        return sorted(unquote(path).rsplit(f"/{table}/", 1)[1] for path in paths)

    def files_with(self, table: str, condition, schema=None) -> list[str]:
        """Names of the table's files that hold a row for which the condition is true."""
        files = self.files(table)
        if not files:
            return []
        rows = self.read(table, schema, files)
        return self.names(table, [row[0] for row in rows.where(condition).select("_metadata.file_path").distinct().collect()])

    def stage(self, rows: DataFrame, table: str, partition_by=()) -> list[str]:
        """Write rows to new files that belong to no table yet; return their names."""
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        rows.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
        return self.names(table, self.spark.read.schema(rows.schema).parquet(path).inputFiles())

    def commit(self, changes: dict[str, Change]) -> int:
        """Let staged files join and old ones leave their tables, all at once; return the new version."""
        version = (self._log().agg(F.max("version")).first()[0] or 0) + 1
        rows = [(version, table, file, live) for table, change in changes.items()
                for live, files in ((False, change.remove), (True, change.add)) for file in files]
        if not rows:
            return version - 1
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(self._commits)
        return version

    def replace(self, rows: DataFrame, table: str) -> Change:
        """The change that puts new rows in place of all those of a table."""
        return Change(add=self.stage(rows, table), remove=self.files(table))
