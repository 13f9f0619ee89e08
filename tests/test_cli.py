"""End-to-end CLI tests, from argument parsing to output files."""

import pytest

from schoolpulse import streaming
from schoolpulse.cli import main
from schoolpulse.operators.selections import SEARCH_COLUMNS
from schoolpulse.plans.backfill import SnapshotArchive
from schoolpulse.plans.stores import Outputs
from schoolpulse.queries.portfolio import DEFAULT_AS_OF
from schoolpulse.sources.files import FileSource
from tests.rows import (
    DAY,
    make_school_change,
    make_school,
    collect_tuples,
    make_user,
    write_rows,
    write_sources,
)

AS_OF_ARG = "--as-of=2026-03-01T19:00:00+07:00"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that adds ``--<name>=<tmp_path>/<name>`` for each name in ``folders``."""
    write_sources(
        tmp_path / "sources",
        schools=[
            make_school(1, name="SD Satu", expired_date=DEFAULT_AS_OF + DAY),
            make_school(2, name="SMP Dua"),
        ],
        app_users=[make_user(7, 1)],
        login_records=[(7, DEFAULT_AS_OF - DAY)],
        school_changes=[make_school_change(1, 1, DEFAULT_AS_OF, name="SD Satu")],
    )
    return lambda *args, folders: main(
        [*args, *(f"--{name}={tmp_path / name}" for name in folders.split())]
    )


def test_daily_workflow_with_search_and_edits(spark, tmp_path, run, capsys):
    outputs = Outputs(spark, f"{tmp_path}/outputs")
    assert run("dashboard", folders="outputs") == 1
    assert run("daily", AS_OF_ARG, folders="sources lake outputs") == 0
    assert collect_tuples(outputs.alerts_csv.read(), "alert_type", "generated_at") == [
        ("GHOST_SCHOOL", "2026-03-01T12:00:00+00:00"),
        ("RENEWAL_URGENT", "2026-03-01T12:00:00+00:00"),
    ]

    assert run("search", "(pusat", folders="outputs into") == 1
    assert run("search", "^sd", "--tiers", "Medium", folders="outputs into") == 0
    [export_file] = (tmp_path / "into").glob("*/*.csv")
    header, row = export_file.read_text().replace('"', "").splitlines()
    assert header == ",".join(SEARCH_COLUMNS)
    assert row.startswith("SD Satu,")

    state_arg = f"--into={tmp_path}/state"
    assert run("track-alerts", AS_OF_ARG, state_arg, folders="outputs") == 0
    assert run("edits", AS_OF_ARG, folders="sources lake outputs") == 0
    assert collect_tuples(outputs.alerts_csv.read(), "alert_type") == [
        ("GHOST_SCHOOL",)
    ]
    assert (
        run("track-alerts", "--as-of=2026-03-02T00:00Z", state_arg, folders="outputs")
        == 0
    )
    assert "resolved" in capsys.readouterr().out

    assert run("dashboard", folders="outputs") == 0
    assert "headline_kpis" in capsys.readouterr().out
    assert run("alerts", "--severities", "MEDIUM", folders="outputs") == 0
    assert "SMP Dua" in capsys.readouterr().out
    assert run("leaderboard", "--degrees", "SD", folders="outputs") == 0
    assert run("leaderboard", f"--saved-in={tmp_path}/sources", folders="outputs") == 0
    assert run("sql", "SELECT upper(max(name)) FROM school_master", folders="lake") == 0
    assert "SMP DUA" in capsys.readouterr().out
    assert run("consolidate", AS_OF_ARG, folders="lake outputs") == 0
    assert outputs.customer_mart.read().count() == 2


def test_report_is_written_in_requested_format(spark, run, capsys):
    assert (
        run(
            "report",
            "renewal_windows",
            AS_OF_ARG,
            "--format=json",
            folders="sources into",
        )
        == 0
    )
    report_df = spark.read.json(capsys.readouterr().out.strip())
    assert collect_tuples(report_df, "window_days", "n") == [(30, 1), (60, 1), (90, 1)]


def test_backfill(spark, tmp_path, run):
    assert run("backfill", AS_OF_ARG, "--months=2", folders="sources into") == 0
    assert SnapshotArchive(spark, tmp_path / "into").read().count() == 4


def test_stream(spark, tmp_path, run):
    write_rows(
        tmp_path / "arrivals/study_records/1.parquet",
        "study_records",
        [(7, 60, DEFAULT_AS_OF)],
    )
    assert run("stream", "daily_study", folders="sources arrivals into") == 0
    users = FileSource(spark, f"{tmp_path}/sources").read("app_users")
    job = streaming.DailyStudyStream(users, f"{tmp_path}/into")
    assert collect_tuples(job.result()) == [(1, DEFAULT_AS_OF.date(), 1, 60, 0)]


def test_failed_extraction_returns_nonzero_exit_code(tmp_path, run):
    assert run("extract", f"--sources={tmp_path}/nowhere", folders="lake outputs") == 1


def test_as_of_requires_time_zone(run):
    with pytest.raises(SystemExit):
        run("daily", "--as-of=2026-03-01T12:00:00", folders="sources lake outputs")
