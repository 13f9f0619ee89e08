"""Compare each report with its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from schoolpulse.cli import REPORTS
from schoolpulse.queries import (
    alerts_sql,
    audits_sql,
    dashboard_sql,
    edits_sql,
    history_sql,
    publishing_sql,
    schools_sql,
    usage_sql,
)
from tests.comparison import assert_same_rows, run_sql
from tests.plans import CLUSTER_SETTINGS, get_physical_plan

SQL_MODULES = (
    alerts_sql,
    audits_sql,
    dashboard_sql,
    edits_sql,
    history_sql,
    publishing_sql,
    schools_sql,
    usage_sql,
)
SQL_BY_REPORT = {
    name: getattr(module, name.upper())
    for name in REPORTS
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}
# These reports return estimates, free text or run timestamps, so other tests cover them.
REPORTS_WITHOUT_SQL = {
    "approx_active_users",
    "approx_duration_quantiles",
    "attendance_anomaly_alerts",
    "churn_explanations",
    "daily_message",
    "extract_to_lake",
    "renewal_model",
    "renewal_worklist",
    "school_usage_segments",
    "study_volume_forecast",
    "usage_anomaly_alerts",
    "user_dropout_model",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def folder(request, tables):
    return request.getfixturevalue(f"{tables}_folder")


@pytest.fixture(scope="module")
def runs(request, spark, tables, folder):
    """Yield a (plan, result) future for each selected report, keyed by name.

    Reports run concurrently because a single report leaves most cores idle.
    """
    session = spark.newSession()
    if tables == "awkward":
        for setting in CLUSTER_SETTINGS.items():
            session.conf.set(*setting)

    def run_report(name):
        result_df = REPORTS[name](session, folder)
        return get_physical_plan(result_df), result_df.toArrow()

    selected_tests = (
        test for test in request.session.items if "runs" in test.fixturenames
    )
    report_names = dict.fromkeys(
        test.callspec.params["name"] for test in selected_tests
    )
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_report, name) for name in report_names}
    pool.shutdown(cancel_futures=True)


def test_every_report_has_reference_sql_or_is_exempt():
    assert REPORTS.keys() - SQL_BY_REPORT.keys() == REPORTS_WITHOUT_SQL


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_and_result(runs, tables, folder, name):
    plan, result = runs[name].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    if name in SQL_BY_REPORT:
        assert_same_rows(result, run_sql(SQL_BY_REPORT[name], folder))
        assert result.num_rows > 0 or tables == "empty"
    elif tables == "empty":
        assert result.num_rows == {"daily_message": 1, "extract_to_lake": 4}.get(
            name, 0
        )
