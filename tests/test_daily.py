"""Tests for extraction, publishing and the daily run, with a focus on failure handling."""

import json
import shutil
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from schoolpulse import schemas
from schoolpulse.operators.alerts import AlertChoice
from schoolpulse.operators.selections import Facets
from schoolpulse.plans import publish
from schoolpulse.plans.daily import STAGES, StageFailed, run_daily
from schoolpulse.plans.dashboard import (
    published_feeds,
    published_leaderboard,
    refresh_dashboard,
)
from schoolpulse.plans.stores import Lake, Outputs
from schoolpulse.queries.portfolio import DEFAULT_AS_OF
from schoolpulse.queries.publishing import extract_to_lake
from schoolpulse.queries.publishing_sql import SNAPSHOT_SIZES
from schoolpulse.sources.files import FileSource
from schoolpulse.sources.tables import MissingTable, Table
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    DAY,
    make_df,
    make_school,
    collect_tuples,
    make_user,
    write_sources,
)

SOURCE_TABLES = {
    "schools": [
        make_school(1, name='SD "Satu",\nPusat', expired_date=DEFAULT_AS_OF + 5 * DAY),
        make_school(2, name=None, school_type="B2G", expired_date=DEFAULT_AS_OF - DAY),
    ],
    "app_users": [make_user(10, 1)],
    "login_records": [(10, DEFAULT_AS_OF - DAY)],
    "study_records": [(10, 3600, DEFAULT_AS_OF - DAY)],
}


@pytest.fixture
def source(spark, tmp_path):
    return FileSource(spark, write_sources(tmp_path / "sources", **SOURCE_TABLES))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, f"{tmp_path}/lake")


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, f"{tmp_path}/outputs")


def with_corrupt_table(source, table_name):
    folder = write_sources(f"{source.folder}-without-{table_name}", **SOURCE_TABLES)
    # Write invalid content to simulate a corrupt Parquet file.
    Path(folder, f"{table_name}.parquet").write_text("not Parquet")
    return FileSource(source.spark, folder)


def test_run_history_has_one_row_per_snapshot(spark, sample_folder):
    history = extract_to_lake(spark, sample_folder)
    expected_counts = run_sql(SNAPSHOT_SIZES, sample_folder)
    assert_same_rows(history.select("table_name", "row_count"), expected_counts)
    [(_, status, error)] = set(collect_tuples(history, "run_time", "status", "error"))
    assert (status, error) == ("ok", None)
    for table_name, row_count in collect_tuples(history, "table_name", "row_count"):
        assert spark.table(table_name).count() == row_count


def test_feeds_and_leaderboards_read_only_published_files(source, lake, outputs):
    run_daily(source, lake, outputs, DEFAULT_AS_OF, until="alerts")
    filters = [
        AlertChoice(["CRITICAL", "CRITICAL"], ["CHURN_CRITICAL"]),
        AlertChoice([]),
    ]
    feed = published_feeds(outputs, filters)
    leaderboard = published_leaderboard(outputs)
    feed_rows = collect_tuples(feed, "severities", "position", "school_id", "matching")
    assert feed_rows == [("CRITICAL", 1, 2, 1)]
    assert collect_tuples(leaderboard, "position", "school_id", "study_hours") == [
        (1, 1, 1.0)
    ]
    assert published_leaderboard(outputs, Facets(school_types=["B2G"])).isEmpty()
    scanned_tables = {
        Path(path).parents[1].name
        for df in (feed, leaderboard)
        for path in df.inputFiles()
    }
    assert scanned_tables == {"alerts_csv", "mart_csv"}


def test_store_customers_writes_customer_tables_without_changing_mart(
    source, lake, outputs
):
    run_daily(source, lake, outputs, DEFAULT_AS_OF, until="mart")
    mart_path = outputs.mart.current_path()
    publish.store_customers(lake.snapshots(), outputs, DEFAULT_AS_OF)
    assert collect_tuples(outputs.survivors.read()) == [(1, 1), (2, 2)]
    columns = ("school_id", "study_hours", "engagement_tier", "churn_risk")
    assert collect_tuples(outputs.customer_mart.read(), *columns) == collect_tuples(
        outputs.mart.read(), *columns
    )
    assert outputs.mart.current_path() == mart_path


def test_failed_run_resumes_without_duplicates(source, lake, outputs):
    with (
        patch.object(outputs.alerts_csv, "replace", side_effect=OSError("disk full")),
        pytest.raises(StageFailed, match="disk full") as exc_info,
    ):
        run_daily(source, lake, outputs, DEFAULT_AS_OF)
    assert exc_info.value.stage == "alerts"
    assert (
        outputs.mart.exists()
        and not outputs.digest.exists()
        and not outputs.message.exists()
    )

    assert run_daily(source, lake, outputs, DEFAULT_AS_OF) == [
        "alerts",
        "digest",
        "report",
        "message",
    ]
    assert outputs.run_history().count() == 4
    published_alerts = collect_tuples(
        outputs.alerts_csv.read(), "school_id", "school_name", "alert_type"
    )
    assert published_alerts == [
        (1, 'SD "Satu",\nPusat', "RENEWAL_URGENT"),
        (2, None, "CHURN_CRITICAL"),
    ]
    [digest_file] = Path(outputs.digest.current_path()).glob("*.json")
    top_alerts = json.loads(digest_file.read_text("utf-8"))["top_alerts"]
    assert [list(alert) for alert in top_alerts] == [schemas.ALERTS.names] * 2

    assert r"⏰ \-1 days left" in outputs.message.read().first().message

    dashboard_df = refresh_dashboard(outputs, Facets(school_types=["B2G"]))
    metrics = {tuple(key): value for *key, value in collect_tuples(dashboard_df)}
    assert metrics["headline_kpis", "all", "expire_30_days"] == 0
    assert metrics["renewal_windows", "30", "n"] == 1
    assert metrics["alert_feed", "all", "matching"] == 2

    assert run_daily(source, lake, outputs, DEFAULT_AS_OF, until="extract") == [
        "extract"
    ]


def test_different_as_of_does_not_resume_incomplete_run(source, lake, outputs):
    run_daily(source, lake, outputs, DEFAULT_AS_OF, until="extract")
    assert run_daily(source, lake, outputs, DEFAULT_AS_OF, until="extract") == []
    assert run_daily(source, lake, outputs, DEFAULT_AS_OF + DAY, until="extract") == [
        "extract"
    ]


def test_run_without_alerts_clears_published_alerts(spark, outputs):
    outputs.alerts_csv.replace(make_df(spark, schemas.ALERTS, [(1, "Yesterday's")]))
    outputs.mart.replace(make_df(spark, schemas.MART))
    publish.publish_alerts(outputs, DEFAULT_AS_OF)
    assert outputs.alerts_csv.read().isEmpty()


# Simulate missing, empty, truncated and incomplete digests.
@pytest.mark.parametrize(
    "content", [None, "", '{"summary": ', '{"generated_at": "2026-03-01"}']
)
def test_unreadable_digest_raises_and_publishes_error_message(outputs, content):
    if content is not None:
        version_dir = Path(outputs.digest.folder / "00000001-whole")
        version_dir.mkdir(parents=True)
        (version_dir / "part.json").write_text(content)
        (version_dir / "_SUCCESS").touch()
    with pytest.raises(publish.UnreadableDigestError):
        publish.publish_message(outputs)
    assert "digest could not be read" in outputs.message.read().first().message


def test_dashboard_error_names_missing_table(outputs):
    for query in (
        refresh_dashboard,
        published_leaderboard,
        partial(published_feeds, choices=[]),
    ):
        with pytest.raises(MissingTable, match="mart_csv"):
            query(outputs)
