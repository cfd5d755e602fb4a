"""Edge cases on small rows built here: rule order, NaN and -0.0, dedup order, JSON typing, date-times,
gate messages, file readers, history laws and ingestion runs."""

import datetime as dt
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.timestamps import rfc3339_to_utc
from strata.operators import audit, profiles, quality, refine
from strata.plans import history
from strata.sources import files, records
from strata.specs import Contract, ContractField

SIX = "txn_id bigint, user_id bigint, amount double, location string, merchant_id bigint, timestamp string"
TXN = Contract("transactions", 1, tuple(ContractField(n, t, i + 1) for i, (n, t) in enumerate(
    [("txn_id", "long"), ("user_id", "long"), ("amount", "double"), ("location", "string"),
     ("merchant_id", "long"), ("timestamp", "string")])))
EVENTS = Contract("events", 1, tuple(ContractField(n, t, i + 1, True, "date-time" if n == "timestamp" else None)
                                      for i, (n, t) in enumerate(
    [("txn_id", "integer"), ("user_id", "integer"), ("amount", "number"), ("location", "string"),
     ("merchant_id", "integer"), ("timestamp", "string")])))

# Twelve edge rows: (row, txn_id, amount); timestamps rise with the row number.
EDGE = [(1, 1, 10.0), (2, 2, -5.0), (3, None, 7.0), (4, None, -1.0), (5, 3, 0.0), (6, 4, None),
        (7, 5, float("nan")), (8, 1, 10.0), (9, 6, 8.0), (10, 6, 0.0), (11, None, None), (12, 7, -0.0)]


def edge_rows(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(t, 100 + r, a, "here", 9, f"2026-01-01T00:00:{r:02d}Z", 1, base + dt.timedelta(minutes=r))
            for r, t, a in EDGE]
    return spark.createDataFrame(rows, SIX + ", file_id bigint, landed_at timestamp")


def test_first_failure_and_counts(spark):
    df = edge_rows(spark)
    reasons = [r.error_reason for r in quality.classify(df).orderBy("timestamp").collect()]
    assert reasons == [None, "Negative amount", "Missing txn_id", "Negative amount", None, None, None, None,
                       None, None, "Missing txn_id", None]
    c = audit.count_good_bad(df).first()
    assert (c.records_read, c.records_good, c.records_bad) == (12, 8, 4)
    assert audit.status_value(8, 4) == "PARTIAL"
    assert audit.status_value(0, 0) == "FAILED"


def test_reason_column_collision_is_refused(spark):
    df = edge_rows(spark).withColumn("error_reason", F.lit("x"))
    with pytest.raises(ValueError):
        quality.classify(df)


def test_silver_keeps_latest_positive_version(spark):
    good = quality.good_rows(edge_rows(spark))
    silver = {r.txn_id: r.amount for r in refine.silver_rows(good).collect()}
    assert set(silver) == {1, 5}
    assert math.isnan(silver[5])
    # dedup before filter: key 6's latest version is zero, so it vanishes despite an older positive one
    assert 6 not in silver


def test_dedup_any_collapses_null_keys(spark):
    out = refine.dedup_any(edge_rows(spark), ["txn_id"]).collect()
    keys = [r.txn_id for r in out]
    assert len(keys) == len(set(keys)) == 8


def test_latest_per_key_ignores_partitioning(spark):
    df = edge_rows(spark)
    a = sorted(map(tuple, refine.latest_per_key(df).collect()), key=repr)
    b = sorted(map(tuple, refine.latest_per_key(df.repartition(7)).collect()), key=repr)
    assert repr(a) == repr(b)


@pytest.mark.parametrize("text,expected", [
    ("2026-01-01T10:00:00Z", dt.datetime(2026, 1, 1, 10)),
    ("2026-01-01t10:00:00.1234567z", dt.datetime(2026, 1, 1, 10, 0, 0, 123456)),
    ("2026-01-01T10:00:00+02:00", dt.datetime(2026, 1, 1, 8)),
    ("2026-01-01T00:30:00-01:30", dt.datetime(2026, 1, 1, 2)),
    ("2026-01-01 10:00:00Z", None), ("2026-01-01T10:00:00", None), ("2026-02-30T10:00:00Z", None),
    ("2026-13-01T10:00:00Z", None), ("2026-01-01T24:00:00Z", None), (" 2026-01-01T10:00:00Z", None),
    ("2026-01-01", None), ("1767257122882", None), ("N/A", None), ("", None),
])
def test_rfc3339_parse(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(rfc3339_to_utc(F.col("t")).alias("e")).first().e
    assert got == expected


# Raw JSON lines made up for the test, covering the faults producers send.
LINES = [
    '{"txn_id": 1, "user_id": 2, "amount": 3.5, "location": "a", "merchant_id": 4, "timestamp": "2026-01-01T00:00:00Z"}',
    '{"txn_id": "1", "user_id": 2, "amount": "3.5", "location": 5, "merchant_id": 4.0, "timestamp": "2026-01-01"}',
    '{"txn_id": 1}{"txn_id": 2}',
    '{"txn_id": 1,}',
    '{"txn_id": null, "amount": 12, "extra": {"x": 1}}',
    '   ',
]


def lines_frame(spark):
    return spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(LINES)], "file_id bigint, line_no int, value string")


def test_strict_json_lines_typing(spark):
    out = files.type_json_lines(lines_frame(spark), TXN).orderBy("line_no").collect()
    assert len(out) == 5  # blank line yields nothing
    assert (out[0].txn_id, out[0].amount, out[0].location) == (1, 3.5, "a")
    assert (out[1].txn_id, out[1].amount, out[1].location, out[1].merchant_id) == (None, None, None, None)
    assert out[1].user_id == 2
    assert all(v is None for v in out[2][2:]) and all(v is None for v in out[3][2:])
    assert out[4].amount == 12.0
    dropped = files.type_json_lines(lines_frame(spark), TXN, mode="DROPMALFORMED").count()
    assert dropped == 2
    with pytest.raises(Exception):
        files.type_json_lines(lines_frame(spark), TXN, mode="FAILFAST").collect()


def test_record_contract_verdicts(spark):
    objs = records.with_object(records.non_blank(lines_frame(spark), "value"), "value")
    v = {r.line_no: r.reasons for r in records.verdicts(objs, EVENTS, ["line_no"]).collect()}
    assert v[1] == []
    assert v[2] == ["Wrong type: txn_id", "Wrong type: amount", "Wrong type: location", "Invalid date-time: timestamp"]
    assert v[3] == ["Malformed record"] and v[4] == ["Malformed record"]
    assert v[5][0] == "Missing required field: txn_id"
    kinds = {(r.line_no, r.field_name): r.found for r in records.type_violations(objs, EVENTS, ["line_no"]).collect()}
    assert (2, "merchant_id") not in kinds  # 4.0 is a whole number
    assert kinds[(2, "location")] == "number"


def test_inferred_types_nest_structs(spark):
    rows = ['{"a": 1, "b": 1.5, "c": {"y": "s", "x": 1}}', '{"a": 2, "b": 2, "c": null, "d": null}',
            '{"a": "x", "e": true}']
    objs = records.with_object(spark.createDataFrame([(t,) for t in rows], "text string"))
    got = {r.field_name: (r.inferred_type, r.occurrences) for r in records.inferred_types(objs).collect()}
    assert got == {"a": ("string", 3), "b": ("double", 2), "c": ("struct<x:bigint,y:string>", 2),
                   "d": ("string", 1), "e": ("boolean", 1)}


def test_snapshot_changes_match_recomputation(spark):
    df = edge_rows(spark).withColumn("landed_at", F.col("landed_at") + F.expr("make_interval(0,0,0,coalesce(txn_id, 0) % 3)"))
    good = quality.good_rows(df).filter(F.col("txn_id").isNotNull())
    days = df.select(F.to_date("landed_at").alias("day")).distinct()
    snap = {r.snapshot_date: r for r in history.snapshot_changes(good, days).collect()}
    prev = set()
    for d in sorted(snap):
        cut = good.filter(F.to_date("landed_at") <= F.lit(d))
        now = {r.txn_id for r in refine.silver_rows(cut).collect()}
        assert snap[d].silver_rows == len(now)
        assert snap[d].inserted == len(now - prev) and snap[d].deleted == len(prev - now)
        prev = now


def test_upsert_is_replay_safe(spark, scratch):
    good = quality.good_rows(edge_rows(spark)).filter(F.col("txn_id").isNotNull())
    first = history.upsert_batches(spark, good, scratch, group_by="day")
    again = history.upsert_batches(spark, good, scratch, group_by="day")
    want = refine.silver_rows(good)
    assert sorted(map(repr, first.collect())) == sorted(map(repr, want.collect())) == sorted(map(repr, again.collect()))


def test_merge_moves_rows_once_and_tells_what_changed(spark):
    schema = "txn_id long, user_id long, amount double, location string, merchant_id long, timestamp string, file_id long, landed_at timestamp"
    row = lambda txn, amount, day: (txn, 1, amount, "x", 1, "t", day, dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc))
    old = spark.createDataFrame([row(1, 5.0, 1), row(2, 5.0, 1), row(3, 5.0, 1), row(4, 5.0, 1), row(5, 0.0, 1)], schema)
    batch = spark.createDataFrame([row(1, 6.0, 2), row(2, 0.0, 2), row(3, 5.0, 2), row(5, 7.0, 2), row(6, 8.0, 2), row(7, 0.0, 2)], schema)
    merged = history.merged_state(batch, old, "txn_id", 4)
    changes = {r.txn_id: (r.amount, r.merge_change) for r in merged.collect()}
    assert changes == {1: (6.0, "updated"), 2: (0.0, "deleted"), 3: (5.0, None), 4: (5.0, None), 5: (7.0, "inserted"), 6: (8.0, "inserted"),
                       7: (0.0, None)}
    plan = merged.select("*")._jdf.queryExecution().executedPlan().toString()  # not run yet, so each exchange stands there once
    assert plan.count("Exchange hashpartitioning") == 1


def _write_lines(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.json"), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_command_line_run(spark, scratch, capsys):
    from strata.__main__ import main
    _write_lines(f"{scratch}/landing/tx", [json.dumps({"txn_id": 1, "user_id": 1, "amount": 2.0, "location": "x",
                                                       "merchant_id": 3, "timestamp": "t"})])
    spark.createDataFrame([("tx", "jsonl", "/landing/tx", None, 1, "txn_id", None, "append", "overwrite", "test")],
                          "dataset_name string, input_format string, input_path string, reader_options string, "
                          "contract_version int, dedup_key string, order_column string, bronze_mode string, "
                          "silver_mode string, environment string").write.parquet(f"{scratch}/config/dataset_specs.parquet")
    spark.createDataFrame([("tx", 1, f.pos, f.name, f.label, False, None) for f in TXN.fields],
                          "dataset_name string, contract_version int, field_pos int, field_name string, "
                          "type_label string, required boolean, value_format string"
                          ).write.parquet(f"{scratch}/config/contract_fields.parquet")
    code = main(["--config", f"{scratch}/config", "--lake", f"{scratch}/lake", "--input-root", scratch,
                 "--run-id", "cli-1"])
    assert code == 0
    out = capsys.readouterr().out
    assert "bronze" in out and "silver" in out and "SUCCESS" in out
    assert spark.read.parquet(f"{scratch}/lake/audit").filter("run_id = 'cli-1'").count() == 2
    with pytest.raises(ValueError):
        main(["--config", f"{scratch}/config", "--lake", f"{scratch}/lake2", "--dataset", "missing"])
    assert not os.path.exists(f"{scratch}/lake2")


def _optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_filter_on_typed_records_does_not_parse_them_again(spark):
    lines = spark.createDataFrame([('{"a": 1, "b": "x"}',), ('{"a": "one"}',), ("{",)], "value string")
    contract = Contract("feed", 1, (ContractField("a", "long", 1), ContractField("b", "string", 2)))
    typed = files.type_json_lines(lines, contract, corrupt_column="raw")
    bad = typed.filter("raw IS NOT NULL")
    assert sorted(r.raw for r in bad.collect()) == ["{", '{"a": "one"}']
    parses = lambda df: len(re.findall("parse_?json", _optimized_plan(df), re.IGNORECASE))
    assert parses(bad) == parses(typed) > 0


def test_documents_are_judged_once_and_not_for_each_element(spark):
    docs = spark.createDataFrame([(1, '[{"a": 1}, 2, {"a": 3}]'), (2, "[]"), (3, '{"a": 4}'), (4, "[{"), (5, " ")], "file_id long, value string")
    elements = files.document_elements(docs)
    rows = elements.selectExpr("file_id", "element_no", "to_json(_obj) AS o").collect()
    assert sorted((tuple(r) for r in rows), key=str) == [(1, 1, '{"a":1}'), (1, 3, '{"a":3}'), (3, 1, '{"a":4}'), (4, None, None)]
    above, below = _optimized_plan(elements).split("Generate", 1)
    assert "_doc#" not in above and "_elements#" in below


def good_versions(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 5, 7, 1), (1, 5, 7, 2), (2, 5, 7, 1), (3, 5, None, 1), (3, 6, 8, 1), (None, 5, 7, 1), (None, None, 7, 2), (4, None, None, 1), (4, None, None, 1)]
    return spark.createDataFrame([(*r, at) for r in rows], "txn_id long, user_id long, merchant_id long, file_id long, landed_at timestamp")


def test_only_repeated_keys_reach_the_distinct_counts(spark):
    repeated = profiles.duplicate_keys(good_versions(spark), columns=["txn_id", "user_id", "merchant_id"])
    assert {tuple(r)[:4] for r in repeated.collect()} == {(1, 2, 1, 2), (3, 2, 2, 1), (None, 2, 2, 2), (4, 2, 1, 1)}
    assert "LeftSemi" in _optimized_plan(repeated).split("Expand", 1)[1]  # other rows go before they are multiplied


def test_only_disagreeing_keys_reach_the_distinct_counts(spark):
    conflicts = profiles.identity_conflicts(good_versions(spark))
    assert {tuple(r) for r in conflicts.collect()} == {(3, 2, 2, 2), (None, 2, 2, 1)}
    assert "LeftSemi" in _optimized_plan(conflicts).split("Expand", 1)[1]
