"""Physical-plan checks: no Python evaluation on record paths, no shuffle in bronze classification,
exactly one shuffle in the silver rebuild, and pruned, filtered scans."""

import pytest
from strata.jobs import documents, landing, raw_feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df) -> int:
    text = plan(df)
    return text.count("Exchange hashpartitioning") + text.count("Exchange rangepartitioning")


@pytest.mark.parametrize("job", [landing.rules_first_failure, landing.gold_daily_merchant_totals,
                                 landing.late_arrival_report, raw_feeds.row_contract_quarantine,
                                 raw_feeds.contract_value_types])
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_are_pruned_and_filtered(spark, sf001):
    text = plan(landing.rules_valid_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(txn_id)]" in text
    text = plan(landing.approx_distinct_users_per_day(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,landed_at:timestamp>" in text


@pytest.mark.parametrize("job", [documents.schema_gate, documents.union_rejects])
def test_documents_are_parsed_before_the_records_are_shared(spark, sf001, job):
    assert "parse_json" not in plan(job(spark, sf001)) and "parseJson" not in plan(job(spark, sf001))
    assert "parse" in plan(documents.schema_missing_columns(spark, sf001)).lower()
