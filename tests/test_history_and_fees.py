"""Published periods, watermark losses and fee totals on small rows built here, with results worked out by hand."""

import datetime as dt
import json
import math

from strata.jobs import documents
from strata.operators import profiles
from strata.plans import history

SIX = "txn_id bigint, user_id bigint, amount double, location string, merchant_id bigint, timestamp string"


def at(minute):
    return dt.datetime(2026, 1, 1, 0, minute, tzinfo=dt.timezone.utc)


def test_published_periods_end_with_changes_and_unpublished_versions(spark):
    amounts = [(1, 5.0, 0), (1, 5.0, 1), (1, 0.0, 2), (1, 5.0, 3), (1, math.nan, 4), (1, math.nan, 5), (2, None, 0), (2, -0.0, 1)]
    rows = [(key, 7, amount, None, 9, "t", 1, at(minute)) for key, amount, minute in amounts]
    good = spark.createDataFrame(rows, SIX + ", file_id bigint, landed_at timestamp")
    minute = lambda t: t and t.minute
    got = [(r.txn_id, str(r.amount), minute(r.valid_from), minute(r.valid_to)) for r in history.published_periods(good).collect()]
    assert sorted(got) == [(1, "5.0", 0, 2), (1, "5.0", 3, 4), (1, "nan", 4, None)]


def test_watermark_drops_rows_not_after_it_and_ignores_rows_landed_together(spark):
    rows = [("2026-01-01T10:00:00Z", at(0)), ("2026-01-01T01:00:00Z", at(0)),  # landed together: neither is late
            ("2026-01-01T09:00:00Z", at(1)),  # exactly at the watermark
            ("2026-01-01T09:00:01Z", at(1)), ("N/A", at(2)), (None, at(2)), ("2026-01-01T08:00:00Z", at(3))]
    landed = spark.createDataFrame(rows, "timestamp string, landed_at timestamp")
    assert [tuple(r)[1:] for r in profiles.rows_beyond_watermark(landed, dt.timedelta(hours=1)).collect()] == [(7, 2, 2)]
    assert profiles.rows_beyond_watermark(landed.limit(0), dt.timedelta(hours=1)).count() == 0


def test_fee_totals_join_currency_cases_and_skip_mistyped_objects(spark, scratch):
    # Made-up transactions for this test.
    txn = lambda key, **more: {"txn_id": key, "user_id": 1, "amount": 2.5, "location": "x", "merchant_id": 9, "timestamp": "2026-01-01T00:00:00Z"} | more
    first = [txn(1, fee=0.5, currency="usdt"), txn(2, fee=None, currency="USDT"), txn(3), txn(4, amount="2.5"), txn(5, amount=-1.0)]
    second = [txn(3, amount=4.0), txn(6, amount=0.0)]
    files = [(1, "transactions_docs", "json", "a", at(0), None, json.dumps(first)), (2, "transactions_docs", "json", "b", at(1), None, json.dumps(second))]
    spark.createDataFrame(files, "file_id bigint, dataset_name string, fmt string, path string, landed_at timestamp, size_bytes bigint, body string"
                          ).write.parquet(f"{scratch}/feed_files.parquet")
    labels = [("txn_id", "long"), ("user_id", "long"), ("amount", "double"), ("location", "string"), ("merchant_id", "long"), ("timestamp", "string"),
              ("fee", "double"), ("currency", "string")]
    fields = [("transactions_docs", 2, i + 1, name, label, False, None) for i, (name, label) in enumerate(labels)]
    spark.createDataFrame(fields, "dataset_name string, contract_version int, field_pos int, field_name string, type_label string, required boolean, value_format string"
                          ).write.parquet(f"{scratch}/contract_fields.parquet")
    day = dt.date(2026, 1, 1)
    got = {tuple(r) for r in documents.gold_daily_fee_totals(spark, scratch).collect()}
    assert got == {(day, 9, "USDT", 2, 5.0, 0.5), (day, 9, None, 1, 4.0, None)}
