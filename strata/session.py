"""Session helpers: building a session and finding the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the engine is designed around.  Adaptive execution re-plans shuffles at runtime
# (partition coalescing, skew splitting); UTC keeps dates of instants stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Post-shuffle partitions are coalesced toward this size, and scans split files at it, so tasks stay
    # a few hundred MB whatever the input size; set spark.sql.shuffle.partitions high on large clusters.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "strata", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the context).  Only a
    local-mode session without one gets a fresh private folder, set as its checkpoint folder; a cluster
    session without the setting is refused, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for intermediate tables")
        value = tempfile.mkdtemp(prefix="strata-")
        sc.setCheckpointDir(value)
        value = sc.getCheckpointDir() or value
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder below the shared folder for one job's tables."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that it is computed once however often it is used."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, checked through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in store.listStatus(hpath)]
