"""Values that once broke parsing or were cut off: line breaks after times, deep objects, text closing its array."""

import json

import pytest
from pyspark.sql import functions as F

from strata.functions import json_values, timestamps, types
from strata.operators import profiles
from strata.operators.numbering import with_row_number
from strata.sources import records


def test_time_with_trailing_line_break_is_no_time(spark):
    good = "2026-01-01T00:00:00Z"
    texts = [good, *[good + end for end in ("\n", "\r", "\r\n", " ", " ")], "2026-01-01T00:00:00+02:00\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", timestamps.rfc3339_to_utc(F.col("t")).alias("utc"), timestamps.rfc3339_is_valid(F.col("t")).alias("valid")).collect()
    assert [r.t for r in rows if r.utc is not None] == [good] == [r.t for r in rows if r.valid]


@pytest.mark.parametrize("text, single", [('{"a":1}', True), ('{"a":1},1] junk', False), ('{"a":1} {"a":2}', False), (' {"a":1}\n', True)])
def test_exactly_one_object(spark, text, single):
    row = spark.createDataFrame([(text,)], "t string").select(json_values.parse_object(F.col("t")).isNotNull().alias("one")).first()
    assert row.one == single


def test_types_are_inferred_to_any_depth(spark):
    value: object = 1
    for _ in range(20):
        value = {"in": value}
    objects = spark.createDataFrame([(json.dumps({"top": value, "b": True}),)], "t string")
    found = {r.field_name: r.inferred_type for r in records.inferred_types(
        objects.select(json_values.parse_object(F.col("t")).alias(records.OBJ))).collect()}
    assert found == {"top": "struct<in:" * 20 + "bigint" + ">" * 20, "b": "boolean"}


def test_type_labels_ignore_any_white_space(spark):
    rows = spark.createDataFrame([("Long\t",), ("\ndouble ",)], "t string").select(types.spark_type_name_col(F.col("t")).alias("t")).collect()
    assert [r.t for r in rows] == ["bigint", "double"]


def test_copied_files_name_the_earliest(spark):
    columns = "file_id long, txn_id long, amount double"
    records_ = spark.createDataFrame([(f, i, float("nan") if i else -0.0) for f in (1, 2, 3) for i in (0, 1)] + [(4, 0, 0.0), (4, 1, None)], columns)
    files = spark.createDataFrame([(1, "2026-01-03"), (2, "2026-01-01"), (3, "2026-01-02"), (4, "2026-01-01")], "file_id long, day string").selectExpr("file_id", "timestamp(day) landed_at")
    found = profiles.duplicate_files(records_, files, columns=["txn_id", "amount"]).collect()
    assert {tuple(r) for r in found} == {(1, 2, 2), (3, 2, 2)}


def test_row_numbers_have_no_gaps(spark):
    numbered = with_row_number(spark.range(1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(5), ["v"], "n").collect()
    assert len(numbered) == 1000 and all(r.v == r.n for r in numbered)
