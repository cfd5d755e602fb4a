"""Contract type labels and their Spark types.

Contracts name types with short labels.  Labels are matched ignoring case and surrounding blanks.  The
JSON Schema kinds used by the events contract map onto the same Spark types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.json_values import strip_space

# Known type labels and the Spark type each stands for.
LABEL_TO_SPARK = {
    "long": "bigint",
    "integer": "bigint",
    "double": "double",
    "number": "double",
    "string": "string",
    "timestamp": "timestamp",
    "int": "int",
    "boolean": "boolean",
}

_DDL_TO_TYPE = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
}


def normalise_label(label: str) -> str:
    """A label without case or surrounding blanks."""
    return (label or "").strip().lower()


def spark_type_name(label: str) -> str:
    """Spark type name for a label; unknown labels are read as strings."""
    return LABEL_TO_SPARK.get(normalise_label(label), "string")


def is_known_label(label: str) -> bool:
    """Whether a label names a known type."""
    return normalise_label(label) in LABEL_TO_SPARK


def spark_type(label: str) -> T.DataType:
    """The Spark data type of a label."""
    return _DDL_TO_TYPE[spark_type_name(label)]


def spark_type_name_col(label: Column) -> Column:
    """Column form of :func:`spark_type_name`, for contract tables."""
    norm = F.lower(strip_space(label))
    expr = None
    for key, value in LABEL_TO_SPARK.items():
        expr = F.when(norm == key, F.lit(value)) if expr is None else expr.when(norm == key, F.lit(value))
    return expr.otherwise(F.lit("string"))


def is_known_label_col(label: Column) -> Column:
    """Column form of :func:`is_known_label`."""
    return F.lower(strip_space(label)).isin(list(LABEL_TO_SPARK))
