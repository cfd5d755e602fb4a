"""Account activity, drafted contracts and retention against plain Python readings of small rows."""

import datetime as dt
import json
import random
from collections import Counter

from strata import specs
from strata.operators import activity, contracts
from strata.plans import retention
from strata.sinks.versioned import Change, VersionedTables
from strata.sources import files, records

UTC = dt.timezone.utc
VERSION = "txn_id long, user_id long, amount double, location string, merchant_id long, timestamp string, file_id long, landed_at timestamp"


def test_activity_before_equals_a_search_through_all_earlier_rows(spark):
    rng = random.Random(5)
    start = dt.datetime(1969, 12, 30, tzinfo=UTC)  # spans before 1970 count too
    rows = [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([7, 8, 9, None]), rng.choice([1.5, 2.0, None]),
             rng.choice([None, *[start + dt.timedelta(hours=rng.randrange(90))] * 12])) for i in range(300)]
    frame = spark.createDataFrame(rows, "txn_id long, user_id long, merchant_id long, amount double, event_time timestamp")
    got = {r.txn_id: (r.txns_before, r.amount_before, r.sec_since_last, r.new_merchant)
           for r in activity.activity_before(frame, dt.timedelta(hours=24)).collect()}
    want = {}
    for i, user, merchant, _, at in rows:
        if user is None or at is None:
            continue
        past = [r for r in rows if r[1] == user and r[4] is not None and r[4] < at]
        day = [r for r in past if r[4] >= at - dt.timedelta(hours=24)]
        want[i] = (len(day), sum(r[3] or 0 for r in day), min(((at - r[4]).total_seconds() for r in past), default=None),
                   None if merchant is None else all(r[2] != merchant for r in past))
    assert got == want


def test_drafted_contract_tolerates_dirty_values_and_can_be_read_with(spark, scratch):
    lines = [json.dumps({"id": i, "total": i / 2, "at": "2026-01-01T00:00:00Z", "note": None}) for i in range(18)]
    lines += ['{"id": "x", "total": "y", "at": "soon", "Id": true}', '{"id": 1.0}', "[1]", "broken"]
    objects = records.with_object(spark.createDataFrame([("orders", x) for x in lines], "dataset_name string, text string"))
    drafts = contracts.drafted_fields(objects, records.OBJ)
    got = {r.field_name: (r.type_label, r.required, r.value_format, r.filled_share) for r in drafts.collect()}
    assert got == {"id": ("integer", True, None, 1.0), "total": ("number", True, None, 0.95), "at": ("string", True, "date-time", 0.95),
                   "note": (None, False, None, 0.0), "Id": (None, False, None, 0.05)}
    contract = specs.load_contract(contracts.as_contract_table(drafts.where("field_name <> 'Id'")), "orders", 1)
    typed = files.type_json_lines(objects.select("text"), contract, "text").where("id = 3").first()
    assert (typed.total, typed.at) == (1.5, "2026-01-01T00:00:00Z")
    assert contracts.drafted_fields(objects.limit(0), records.OBJ).count() == 0


def test_retention_moves_only_superseded_versions_and_only_once(spark, scratch):
    day = lambda n: dt.datetime(2026, 1, n, tzinfo=UTC)
    row = lambda key, amount, n: (key, 1, amount, None, 1, None, n, day(n))
    rows = [row(1, 5.0, 1), row(1, 0.0, 2), row(1, 0.0, 2), row(1, 7.0, 9), row(2, float("nan"), 1), row(2, float("nan"), 1), row(3, None, 9), row(3, None, 9)]
    store = VersionedTables(spark, scratch)
    retention.archive_superseded(store, day(5))  # no table yet
    for part in (rows[:4], rows[4:6], rows[6:]):
        store.commit({retention.GOOD: Change(store.stage(spark.createDataFrame(part, VERSION).coalesce(1), retention.GOOD))})
    untouched = store.files(retention.GOOD)
    read = lambda name: Counter(f"{r.txn_id} {r.amount} {r.file_id}" for r in store.read(name, VERSION).collect())
    before = read(retention.GOOD)
    for cutoff in (day(5), day(5), day(3)):
        retention.archive_superseded(store, cutoff)
        assert read(retention.GOOD) == Counter(["1 0.0 2", "1 7.0 9", "2 nan 1", "3 None 9", "3 None 9"])
        assert read(retention.GOOD) + read(retention.ARCHIVE) == before
    assert len(set(untouched) & set(store.files(retention.GOOD))) == 1  # the file with later rows only
