"""Jobs over the audit log (``run_audit``): quality dashboards, failure causes and law checks."""

from __future__ import annotations

from strata import tables
from strata.operators import audit_reports


def reject_rate_per_run(spark, root):
    """Bronze reject rate of each run."""
    return audit_reports.reject_rate_per_run(tables.run_audit(spark, root))


def latest_status_per_dataset(spark, root):
    """The most recent status of each dataset and layer."""
    return audit_reports.latest_status(tables.run_audit(spark, root))


def failed_steps_log(spark, root):
    """Failure causes across runs, with how often each occurred."""
    return audit_reports.failure_causes(tables.run_audit(spark, root))


def audit_count_check(spark, root):
    """Audit rows whose counts or status break the audit laws."""
    return audit_reports.count_law_violations(tables.run_audit(spark, root))


def step_duration_profile(spark, root):
    """Step duration statistics per dataset and layer, to spot slow feeds."""
    return audit_reports.duration_profile(tables.run_audit(spark, root))


def run_summary(spark, root):
    """One line per run: environment, step counts, worst status and time span."""
    return audit_reports.run_summary(tables.run_audit(spark, root))


def dataset_reject_trend(spark, root):
    """Daily bronze reject rate per dataset."""
    return audit_reports.reject_trend(tables.run_audit(spark, root))
