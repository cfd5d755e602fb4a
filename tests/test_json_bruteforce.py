"""Strict JSON typing, document explosion and the batch gate agree with a brute-force Python reading of
the same landed text (the json module, one record at a time) at scale 0.01."""

import json
import math
import os

import pytest

from strata import specs, tables
from strata.jobs import documents
from strata.sources import files

BOM = "﻿"


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "frac"
    if isinstance(v, str):
        return "string"
    return "obj" if isinstance(v, dict) else "array"


def typed(v, spark_type):
    k = kind(v)
    if spark_type == "bigint":
        return v if k == "int" and -2**63 <= v < 2**63 else None
    if spark_type == "double":
        return float(v) if k in ("int", "frac") else None
    return v if k == "string" else None


def one_object(text):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def doc_elements(body):
    text = body[1:] if body.startswith(BOM) else body
    text = text.strip()
    if not text:
        return []
    try:
        v, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return [(None, None)]
    if isinstance(v, list):
        return [(i + 1, e) for i, e in enumerate(v) if isinstance(e, dict)]
    if isinstance(v, dict):
        return [(1, v)]
    return [(None, None)]


def norm(row):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in row)


@pytest.fixture(scope="module")
def contracts(spark, sf001):
    return specs.contracts_from_table(tables.contract_fields(spark, sf001))


def test_json_lines_typing(spark, sf001, contracts):
    contract = contracts[("events", 1)]
    lines = tables.dataset_lines(spark, sf001, "events").dropDuplicates(["file_id", "line_no"])
    got = sorted(norm(tuple(r)) for r in files.type_json_lines(lines.select("file_id", "line_no", "text"), contract,
                                                                "text").collect())
    want = []
    for r in lines.collect():
        if not r.text.strip():
            continue
        obj = one_object(r.text)
        vals = [typed(obj.get(f.name), f.spark_type) if obj is not None else None for f in contract.fields]
        want.append(norm((r.file_id, r.line_no, *vals)))
    assert got == sorted(want)


def test_document_elements_and_rejects(spark, sf001, contracts):
    contract = contracts[("transactions", 1)]
    docs = tables.dataset_documents(spark, sf001, "transactions_docs").select("file_id", "body")
    got = sorted((r.file_id, r.element_no or 0, r.error_reason or "")
                 for r in files.element_rejects(docs, contract, "body").collect())
    want = []
    for r in docs.collect():
        for pos, obj in doc_elements(r.body or ""):
            bad = obj is None or any(f.name in obj and obj[f.name] is not None
                                     and typed(obj[f.name], f.spark_type) is None for f in contract.fields)
            want.append((r.file_id, pos or 0, "Malformed record" if bad else ""))
    assert got == sorted(want)


def _expected_gate(body, contract):
    found = doc_elements(body or "")
    objs = [o for _, o in found if o is not None]
    kinds = {}
    for o in objs:
        for k, v in o.items():
            kinds.setdefault(k, []).append(kind(v))
    msgs = []
    for f in contract.fields:
        if f.name not in kinds:
            msgs.append(f"Missing column: {f.name}")
            continue
        ks = [k for k in kinds[f.name] if k != "null"]
        t = ("string" if not ks else "bigint" if all(k == "int" for k in ks)
             else "double" if all(k in ("int", "frac") for k in ks)
             else "boolean" if all(k == "bool" for k in ks) else "string")
        if t != f.spark_type:
            msgs.append(f"Type mismatch on {f.name}: expected {f.label}, got {t}")
    return " | ".join(msgs) or None, found


def test_inferred_load_counts(spark, sf001, contracts):
    contract = contracts[("transactions_docs", 2)]
    got = {r.file_id: r for r in documents.bronze_ingest_inferred(spark, sf001).collect()}
    for r in tables.dataset_documents(spark, sf001, "transactions_docs").select("file_id", "body").collect():
        message, found = _expected_gate(r.body, contract)
        n = len(found)
        if message:
            bad = n
        else:
            bad = sum(1 for _, o in found if o is None or typed(o.get("txn_id"), "bigint") is None
                      or (typed(o.get("amount"), "double") or 0) < 0)
        g = got[r.file_id]
        assert (g.records_read, g.records_bad, g.records_good, g.gate_message) == (n, bad, n - bad, message)


def test_schema_gate_messages(spark, sf001, contracts):
    contract = contracts[("transactions_docs", 2)]
    got = {r.file_id: (r.message, r.rows_passed, r.rows_rejected) for r in documents.schema_gate(spark, sf001).collect()}
    docs = tables.dataset_documents(spark, sf001, "transactions_docs").select("file_id", "body").collect()
    for r in docs:
        objs = [o for _, o in doc_elements(r.body or "") if o is not None]
        n = len(doc_elements(r.body or ""))
        kinds = {}
        for o in objs:
            for k, v in o.items():
                kinds.setdefault(k, []).append(kind(v))
        msgs = []
        for f in contract.fields:
            if f.name not in kinds:
                msgs.append(f"Missing column: {f.name}")
                continue
            ks = [k for k in kinds[f.name] if k != "null"]
            t = ("string" if not ks else "bigint" if all(k == "int" for k in ks)
                 else "double" if all(k in ("int", "frac") for k in ks)
                 else "boolean" if all(k == "bool" for k in ks) else "string")
            if t != f.spark_type:
                msgs.append(f"Type mismatch on {f.name}: expected {f.label}, got {t}")
        message = " | ".join(msgs) or None
        assert got[r.file_id] == (message, 0 if message else n, n if message else 0)


RFC3339 = __import__("re").compile(
    r"(\d{4})-(\d{2})-(\d{2})[Tt](\d{2}):(\d{2}):(\d{2})(\.\d+)?([Zz]|[+-](\d{2}):(\d{2}))")


def valid_date_time(s):
    import datetime as dt
    m = RFC3339.fullmatch(s)
    if not m:
        return False
    y, mo, d, h, mi, sec = (int(m.group(i)) for i in range(1, 7))
    try:
        dt.date(y, mo, d)
    except ValueError:
        return False
    oh, om = int(m.group(9) or 0), int(m.group(10) or 0)
    return h <= 23 and mi <= 59 and sec <= 59 and oh <= 23 and om <= 59


def fits(v, spark_type, exact):
    k = kind(v)
    if spark_type == "bigint":
        return k == "int" or (not exact and k == "frac" and math.isfinite(v) and float(v).is_integer())
    if spark_type == "double":
        return k in ("int", "frac")
    return k == "string"


@pytest.fixture(scope="module")
def event_lines(spark, sf001):
    lines = tables.dataset_lines(spark, sf001, "events").dropDuplicates(["file_id", "line_no"])
    return lines, [r for r in lines.collect() if r.text.strip()]


def test_parse_modes_and_corrupt_capture(spark, contracts, event_lines):
    contract = contracts[("events", 1)]
    lines, rows = event_lines
    got = {r.file_id: tuple(r)[1:] for r in files.parse_mode_counts(lines.select("file_id", "text"), contract, "text").collect()}
    want, corrupt = {}, []
    for r in rows:
        obj = one_object(r.text)
        bad = obj is None or any(f.name in obj and obj[f.name] is not None and not fits(obj[f.name], f.spark_type, True)
                                 for f in contract.fields)
        n, ok, clean = want.get(r.file_id, (0, 0, True))
        want[r.file_id] = (n + 1, ok + (not bad), clean and not bad)
        if bad:
            corrupt.append((r.file_id, r.text))
    assert got == want
    typed = files.type_json_lines(lines.select("file_id", "text"), contract, "text", corrupt_column="corrupt")
    assert sorted(map(tuple, typed.filter("corrupt IS NOT NULL").select("file_id", "corrupt").collect())) == sorted(corrupt)


def test_row_verdicts(spark, contracts, event_lines):
    from strata.sources import records
    contract = contracts[("events", 1)]
    lines, rows = event_lines
    objs = records.with_object(records.non_blank(lines.select("file_id", "line_no", "text")))
    got = {(r.file_id, r.line_no): norm(tuple(r)[2:]) for r in
           records.verdicts(objs, contract, ["file_id", "line_no"]).collect()}
    for r in rows:
        obj = one_object(r.text)
        if obj is None:
            want = (["Malformed record"], *[None] * 6)
        else:
            reasons = []
            for f in contract.fields:
                v = obj.get(f.name)
                if f.required and v is None:
                    reasons.append(f"Missing required field: {f.name}")
                elif v is not None and not fits(v, f.spark_type, False):
                    reasons.append(f"Wrong type: {f.name}")
                elif f.value_format == "date-time" and isinstance(v, str) and not valid_date_time(v):
                    reasons.append(f"Invalid date-time: {f.name}")
            vals = [None] * 6 if reasons else [
                (int(obj[f.name]) if f.spark_type == "bigint" else typed(obj[f.name], f.spark_type))
                if obj.get(f.name) is not None else None for f in contract.fields]
            want = (reasons, *vals)
        assert got[(r.file_id, r.line_no)] == norm(want), (r.text, got[(r.file_id, r.line_no)])


def test_inferred_types(spark, event_lines):
    from strata.jobs import raw_feeds
    _, rows = event_lines

    def merge(values):
        ks = [kind(v) for v in values if v is not None]
        if not ks:
            return "string"
        if all(k == "int" for k in ks):
            return "bigint"
        if all(k in ("int", "frac") for k in ks):
            return "double"
        if all(k == "bool" for k in ks):
            return "boolean"
        if all(k == "obj" for k in ks):
            subs = {}
            for v in values:
                if v is not None:
                    for kk, vv in v.items():
                        subs.setdefault(kk, []).append(vv)
            return "struct<" + ",".join(f"{kk}:{merge(vv)}" for kk, vv in sorted(subs.items())) + ">"
        return "string"

    fields = {}
    for r in rows:
        obj = one_object(r.text)
        if obj is not None:
            for k, v in obj.items():
                fields.setdefault(k, []).append(v)
    want = {k: (merge(v), len(v)) for k, v in fields.items()}
    got = {r.field_name: (r.inferred_type, r.occurrences) for r in raw_feeds.scan_inferred(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01").collect()}
    assert got == want
