"""Every job with an exactly stated result agrees with its reference SQL at scale 0.01."""

import pytest

import oracle
from strata.jobs import (audit_log, audit_log_sql, contract_tables, contract_tables_sql, landed_files,
                         landed_files_sql, landing, landing_sql, raw_feeds, raw_feeds_sql)
from strata.plans import history

PAIRS = [
    (landing.rule_negative_amount, landing_sql.RULE_NEGATIVE_AMOUNT),
    (landing.rule_missing_key, landing_sql.RULE_MISSING_KEY),
    (landing.rules_first_failure, landing_sql.RULES_FIRST_FAILURE),
    (landing.rules_valid_rows, landing_sql.RULES_VALID_ROWS),
    (landing.rules_invalid_rows, landing_sql.RULES_INVALID_ROWS),
    (landing.count_read, landing_sql.COUNT_READ),
    (landing.count_good_bad, landing_sql.COUNT_GOOD_BAD),
    (landing.step_status, landing_sql.STATUS_PER_FILE),
    (landing.filter_positive_amount, landing_sql.POSITIVE_AMOUNT_ROWS),
    (landing.stamp_ingestion_date, landing_sql.STAMPED_INGESTION_DATE),
    (landing.stamp_run_id, landing_sql.STAMPED_RUN_ID),
    (landing.dedup_latest_per_key, landing_sql.LATEST_VERSION_PER_KEY),
    (landing.gold_daily_merchant_totals, landing_sql.DAILY_MERCHANT_TOTALS),
    (landing.gold_daily_user_totals, landing_sql.DAILY_USER_TOTALS),
    (landing.gold_daily_location_totals, landing_sql.DAILY_LOCATION_TOTALS),
    (landing.gold_rollup_totals, landing_sql.ROLLUP_TOTALS),
    (landing.top_merchants_by_count, landing_sql.TOP_MERCHANTS_BY_COUNT),
    (landing.merchant_key_skew, landing_sql.MERCHANT_KEY_SKEW),
    (landing.column_null_profile, landing_sql.NULL_PROFILE_PER_FILE),
    (landing.duplicate_key_report, landing_sql.DUPLICATE_KEYS),
    (landing.late_arrival_report, landing_sql.LATE_ARRIVALS),
    (landing.rejects_by_reason, landing_sql.REJECTS_BY_REASON),
    (landing.timestamp_parse_utc, landing_sql.PARSED_EVENT_TIMES),
    (history.silver_upsert_batches, landing_sql.SILVER_WITH_LINEAGE),
    (history.silver_upsert_audit, landing_sql.UPSERT_AUDIT),
    (landed_files.pending_files_after_stop, landed_files_sql.PENDING_FILES),
    (raw_feeds.contract_date_time, raw_feeds_sql.INVALID_DATE_TIMES),
    (landing.duplicate_file_detect, landing_sql.FILE_COPIES),
    (history.silver_daily_snapshots, landing_sql.SNAPSHOT_CHANGES),
    (history.gold_restatements, landing_sql.RESTATED_DAYS),
    (history.silver_history, landing_sql.PUBLISHED_PERIODS),
    (landing.late_rows_beyond_watermark, landing_sql.ROWS_BEYOND_WATERMARK),
    (landing.load_reconciliation, landing_sql.RECORD_FATES),
    (landing.account_activity_features, landing_sql.ACTIVITY_BEFORE),
    (audit_log.reject_rate_per_run, audit_log_sql.REJECT_RATE_PER_RUN),
    (audit_log.latest_status_per_dataset, audit_log_sql.LATEST_STATUS),
    (audit_log.failed_steps_log, audit_log_sql.FAILURE_CAUSES),
    (audit_log.audit_count_check, audit_log_sql.COUNT_LAW_VIOLATIONS),
    (audit_log.step_duration_profile, audit_log_sql.DURATION_PROFILE),
    (audit_log.run_summary, audit_log_sql.RUN_SUMMARY),
    (audit_log.dataset_reject_trend, audit_log_sql.REJECT_TREND),
    (landing.txn_identity_conflicts, landing_sql.IDENTITY_CONFLICTS),
    (contract_tables.scan_with_contract, contract_tables_sql.READ_SCHEMAS),
    (contract_tables.empty_typed_table, contract_tables_sql.EMPTY_TYPED_TABLES),
    (contract_tables.contract_version_diff, contract_tables_sql.VERSION_CHANGES),
    (raw_feeds.contract_required, raw_feeds_sql.MISSING_REQUIRED),
    (raw_feeds.contract_value_types, raw_feeds_sql.WRONG_KINDS),
    (raw_feeds.csv_header_check, raw_feeds_sql.HEADER_CHECK),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    oracle.assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", [(landing.rejects_by_reason, landing_sql.REJECTS_BY_REASON),
                                     (landing.gold_daily_merchant_totals, landing_sql.DAILY_MERCHANT_TOTALS),
                                     (landing.late_arrival_report, landing_sql.LATE_ARRIVALS)],
                         ids=["rejects_by_reason", "gold_daily_merchant_totals", "late_arrival_report"])
def test_dates_do_not_depend_on_session_zone(spark, sf001, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        oracle.assert_same(job(spark, sf001), sql, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
