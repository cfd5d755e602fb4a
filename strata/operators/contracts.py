"""Contract tables as data: typed read schemas, empty typed tables and version-to-version changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import json_values as J
from strata.functions import types as ftypes
from strata.functions.json_values import strip_space
from strata.functions.timestamps import rfc3339_is_valid
from strata.specs import contracts_from_table

KEY = ["dataset_name", "contract_version", "field_pos"]


def fields_once(contract_fields: DataFrame) -> DataFrame:
    """Contract rows equal in (dataset, version, position) are copies; keep one."""
    return contract_fields.dropDuplicates(KEY)


def read_schemas(contract_fields: DataFrame) -> DataFrame:
    """Every contract field with its engine type; fields are nullable and ordered by position."""
    f = fields_once(contract_fields)
    return f.select(*KEY[:2], "field_pos", "field_name",
                    ftypes.spark_type_name_col(F.col("type_label")).alias("spark_type"),
                    ftypes.is_known_label_col(F.col("type_label")).alias("known_label"),
                    F.lit(True).alias("nullable"))


def empty_typed_tables(spark: SparkSession, contract_fields: DataFrame) -> DataFrame:
    """For each contract, build the empty table a failed gate hands on, and describe it.

    Contracts are configuration (a few rows each), so they are loaded as values; each empty table is a
    real typed DataFrame whose row count and schema are read back from Spark.
    """
    out = []
    for (name, version), contract in sorted(contracts_from_table(contract_fields).items()):
        empty = spark.createDataFrame([], contract.schema())
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in empty.schema.fields)
        out.append((name, version, empty.count(), columns))
    schema = T.StructType([T.StructField("dataset_name", T.StringType()),
                           T.StructField("contract_version", T.IntegerType()),
                           T.StructField("row_count", T.LongType()),
                           T.StructField("columns", T.StringType())])
    return spark.createDataFrame(out, schema)


def version_changes(contract_fields: DataFrame) -> DataFrame:
    """Field changes between each contract version and the next higher one of the same dataset."""
    f = fields_once(contract_fields).select(
        "dataset_name", "contract_version", "field_name", "field_pos",
        F.lower(strip_space(F.col("type_label"))).alias("label"))
    versions = f.select("dataset_name", "contract_version").distinct()
    pairs = (versions.withColumn("to_version", F.lead("contract_version").over(
                Window.partitionBy("dataset_name").orderBy("contract_version")))
             .filter(F.col("to_version").isNotNull())
             .withColumnRenamed("contract_version", "from_version"))
    old = pairs.join(f.withColumnRenamed("contract_version", "from_version"), ["dataset_name", "from_version"])
    new = pairs.join(f.withColumnRenamed("contract_version", "to_version"), ["dataset_name", "to_version"])
    o = old.select("dataset_name", "from_version", "to_version", "field_name",
                   F.col("field_pos").alias("old_pos"), F.col("label").alias("old_label"))
    n = new.select("dataset_name", "from_version", "to_version", "field_name",
                   F.col("field_pos").alias("new_pos"), F.col("label").alias("new_label"))
    both = o.join(n, ["dataset_name", "from_version", "to_version", "field_name"], "full_outer")
    change = (F.when(F.col("old_pos").isNull(), F.lit("added"))
              .when(F.col("new_pos").isNull(), F.lit("removed"))
              .when(F.col("old_label") != F.col("new_label"), F.lit("type_changed"))
              .when(F.col("old_pos") != F.col("new_pos"), F.lit("moved")))
    return (both.select("dataset_name", "from_version", "to_version", "field_name", change.alias("change"))
            .filter(F.col("change").isNotNull()))


def drafted_fields(objects: DataFrame, obj: str, share: float = 0.9) -> DataFrame:
    """Draft each dataset's contract from the JSON objects in column ``obj`` of its records.

    A field is required when at least ``share`` of the records fill it.  Its label is the first of integer, number and
    string that accepts at least ``share`` of its non-null values, NULL when none does, so a few dirty values do
    not turn a number into text.  Field names are case-sensitive.
    """
    records = objects.where(F.col(obj).isNotNull())
    members = F.explode(F.try_variant_get(obj, "$", "map<string,variant>")).alias("field_name", "v")
    v, kind = F.col("v"), F.col("kind")
    values = records.select("dataset_name", members).withColumn("kind", J.kind_name(v))
    labels = {"integer": "bigint", "number": "double", "string": "string"}
    accepted = {label: F.count_if(J.fits_type(v, stype, integers_exact=False, kind=kind)) for label, stype in labels.items()}
    date_time = (kind == "STRING") & rfc3339_is_valid(F.try_variant_get(v, "$", "string"))
    fields = values.groupBy("dataset_name", "field_name").agg(
        F.count_if(J.is_present(v, kind)).alias("filled"), *[n.alias(label) for label, n in accepted.items()], F.count_if(date_time).alias("date_time"))
    totals = records.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("records"))
    enough = lambda column: (F.col("filled") > 0) & (F.col(column) / F.when(F.col("filled") > 0, F.col("filled")) >= share)
    label = F.coalesce(*[F.when(enough(name), F.lit(name)) for name in labels])
    return (fields.join(totals, "dataset_name").withColumn("type_label", label).withColumn("filled_share", F.col("filled") / F.col("records"))
            .select("dataset_name", "field_name", "type_label", (F.col("filled_share") >= share).alias("required"),
                    F.when((F.col("type_label") == "string") & enough("date_time"), F.lit("date-time")).alias("value_format"), "filled_share"))


def as_contract_table(drafts: DataFrame, version: int = 1) -> DataFrame:
    """Drafted fields as rows of a contract table, in order of name; a field without a label is read as text."""
    position = F.row_number().over(Window.partitionBy("dataset_name").orderBy("field_name"))
    return drafts.select("dataset_name", F.lit(version).alias("contract_version"), position.alias("field_pos"), "field_name",
                         F.coalesce("type_label", F.lit("string")).alias("type_label"), "required", "value_format")
