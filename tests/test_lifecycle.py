"""Moving, erasing and restating stored rows, with jobs that stop midway.  All records are made up for the tests."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from strata.operators import refine
from strata.plans import all_feeds, history
from strata.sinks.versioned import VersionedTables
from strata.specs import Contract, ContractField

LABELS = [("txn_id", "long"), ("user_id", "long"), ("amount", "double"), ("location", "string"), ("merchant_id", "long"), ("timestamp", "string")]
LENIENT = Contract("transactions", 1, tuple(ContractField(name, label, i + 1) for i, (name, label) in enumerate(LABELS)))
STRICT = Contract("events", 1, tuple(ContractField(name, label, i + 1, True, "date-time" if name == "timestamp" else None)
                                     for i, (name, label) in enumerate(LABELS)))
SIX = "txn_id bigint, user_id bigint, amount double, location string, merchant_id bigint, timestamp string"
LANDED = SIX + ", file_id bigint, landed_at timestamp"


class Stopped(Exception):
    pass


def stopping(monkeypatch):
    """Make the next commit fail, as if the job ended just before it."""
    def stop(*_):
        raise Stopped
    monkeypatch.setattr(VersionedTables, "commit", stop)


def at(day, minute=0):
    return dt.datetime(2026, 1, day, 0, minute, tzinfo=dt.timezone.utc)


def rows_of(df):
    return sorted(map(repr, df.collect()))


def event(**fields):
    return json.dumps({"txn_id": 1, "user_id": 2, "amount": 3.5, "location": "x", "merchant_id": 4, "timestamp": "2026-01-01T00:00:00Z"} | fields)


def test_restated_days_equal_a_recomputation_of_silver(spark):
    jan = lambda day: f"2026-01-{day:02d}T12:00:00Z"
    versions = [(1, 0.1, jan(1), 1), (2, 1e12, jan(1), 1), (3, math.nan, jan(2), 1), (4, 0.2, "N/A", 1), (5, 3.0, jan(2), 1),
                (2, 0.0, jan(1), 2), (1, 0.1, jan(1), 2),  # a huge amount withdrawn; a row sent again
                (3, 2.0, jan(2), 3), (1, 0.1, jan(3), 3),  # NaN corrected; a key moved to another date
                (4, 0.3, "N/A", 4), (5, None, jan(2), 4), (3, math.nan, jan(2), 4), (6, 1e300, jan(3), 5), (6, 1.0, jan(3), 6)]
    good = spark.createDataFrame([(key, 7, amount, "x", 9, text, day, at(day)) for key, amount, text, day in versions], LANDED)
    found = {(r.landing_date.day, r.event_date and r.event_date.day): tuple(map(str, r[2:])) for r in history.restated_days(good).collect()}

    expected, before = {}, {}
    for day in range(1, 7):
        now = {}
        for r in refine.silver_rows(good.where(F.col("file_id") <= day)).collect():
            now.setdefault(None if r.timestamp == "N/A" else int(r.timestamp[8:10]), {})[r.txn_id] = r.amount
        for date, rows in before.items():
            after = now.get(date, {})
            if rows and str(sorted(rows.items())) != str(sorted(after.items())):
                total = lambda amounts: float(sum(amounts.values()))
                expected[day, date] = tuple(map(str, (len(rows), len(after), total(rows), total(after))))
        before = now
    assert found == expected and len(expected) == 7


def test_a_merge_rewrites_only_the_buckets_of_its_keys(spark, scratch):
    first = [(key, 7, 1.0, "x", 9, "t", 1, at(1)) for key in range(200)]
    good = spark.createDataFrame(first + [(3, 7, 2.0, "x", 9, "t", 2, at(2)), (4, 7, 0.0, "x", 9, "t", 2, at(2))], LANDED)
    history.upsert_batches(spark, good.where("file_id = 1"), scratch, group_by="day", buckets=16)
    store = VersionedTables(spark, scratch)
    before = set(store.files("state"))
    result = history.upsert_batches(spark, good, scratch, group_by="day", buckets=16)
    bucket = lambda name: name.split("/")[1]
    assert len(before) == 16 and 1 <= len({bucket(name) for name in before ^ set(store.files("state"))}) <= 2
    assert rows_of(result) == rows_of(refine.silver_rows(good))
    assert [tuple(r)[2:] for r in store.read("merges").orderBy("version").collect()] == [(200, 0, 0), (0, 1, 1)]


def test_a_transaction_sent_by_several_feeds_is_published_once(spark, scratch):
    columns = "txn_id bigint, user_id bigint, amount double, timestamp string, file_id bigint, landed_at timestamp"
    feed = lambda *rows, more="": spark.createDataFrame(list(rows), columns + more)
    time = "2026-01-01T02:00:00+02:00"
    feeds = {
        "first": feed((1, 7, 5.0, time, 1, at(1)), (2, 7, 5.0, time, 1, at(1)), (3, 7, 5.0, time, 1, at(1)), (None, 7, 5.0, time, 1, at(1)), (6, 7, 1.0, time, 9, at(4))),
        "second": feed((1, 8, 6.0, "N/A", 2, at(2)), (2, 8, 0.0, time, 2, at(2)), (4, 8, -1.0, time, 2, at(2)), (6, 7, 1.0, time, 9, at(4))),
        "priced": feed((3, 9, 7.0, time, 3, at(3), 0.5, "EUR", None), (3, 9, 99.0, time, 4, at(4), 0.5, "EUR", "Malformed record"),
                       more=", fee double, currency string, error_reason string")}
    store = VersionedTables(spark, scratch)
    for _ in range(2):  # publishing again replaces everything
        all_feeds.publish(store, feeds)
        silver = {r.txn_id: (r.user_id, r.amount, r.fee, r.currency, r.dataset_name, r.event_time is None) for r in store.read("silver").collect()}
        assert silver == {1: (8, 6.0, None, None, "second", True), 3: (9, 7.0, 0.5, "EUR", "priced", False), 6: (7, 1.0, None, None, "second", False)}
        assert store.read("silver").count() == 3
        held = {(r.dataset_name, r.error_reason) for r in store.read("quarantine").collect()}
        assert held == {("first", "Missing txn_id"), ("second", "Negative amount"), ("priced", "Malformed record")}
