"""Tests that incremental jobs match a full rebuild, even after replays or interruptions."""

from unittest.mock import patch

import pytest

from schoolpulse import schemas
from schoolpulse.operators import changes
from schoolpulse.operators.mart import build_mart
from schoolpulse.operators.rollups import study_rollup
from schoolpulse.plans import totals
from schoolpulse.plans.backfill import SnapshotArchive, monthly_as_of_times
from schoolpulse.plans.incremental import (
    AlertState,
    SchoolMaster,
    StudyRollup,
    refresh_mart,
)
from schoolpulse.queries.edits_sql import SCHOOL_MASTER_UPSERT
from schoolpulse.queries.portfolio import DEFAULT_AS_OF, Portfolio
from schoolpulse.queries.publishing import extract_to_scratch_lake
from tests import awkward
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    at,
    make_school_change,
    make_df,
    make_school,
    collect_tuples,
)


def test_school_master_merge_is_independent_of_batching_and_order(
    spark, tmp_path, awkward_folder
):
    tables = awkward.tables()
    change_feed = tables["school_changes"]
    master = SchoolMaster(spark, tmp_path)
    for batch in (
        change_feed[::3],
        change_feed[2::3],
        change_feed[1::3],
        change_feed[::3],
    ):
        master.start_from(make_df(spark, schemas.SCHOOLS, tables["schools"]))
        master.merge(make_df(spark, schemas.SCHOOL_CHANGES, batch))

    expected = run_sql(SCHOOL_MASTER_UPSERT, awkward_folder)
    assert_same_rows(master.table.read().drop("last_changed_at"), expected)
    invalid_changes = {
        (change["change_id"], "no_school" if change["school_id"] is None else "no_time")
        for change in change_feed
        if None in (change["school_id"], change["changed_at"])
    }
    assert collect_tuples(master.quarantine.read(), "change_id", "reason") == sorted(
        invalid_changes
    )


def test_history_ignores_edits_that_do_not_change_contract_terms(spark):
    schools = make_df(
        spark, schemas.SCHOOLS, [make_school(1, expired_date=at("2030-01-01"))]
    )
    change_feed = [
        make_school_change(1, 1, DEFAULT_AS_OF, name="Only renamed"),
        make_school_change(2, 1, DEFAULT_AS_OF + HOUR),
        make_school_change(3, 1, DEFAULT_AS_OF + HOUR + MINUTE, school_type="Outvoted"),
        make_school_change(4, 1, DEFAULT_AS_OF + HOUR + MINUTE, school_type=None),
        make_school_change(5, 1, DEFAULT_AS_OF + 2 * HOUR, school_type=None),
        make_school_change(6, 1, DEFAULT_AS_OF + 3 * HOUR),
    ]
    history = changes.contract_history(
        schools, make_df(spark, schemas.SCHOOL_CHANGES, change_feed)
    )
    assert collect_tuples(
        history, "version_no", "school_type", "valid_from", "valid_to"
    ) == [
        (1, "B2B", None, DEFAULT_AS_OF + HOUR + MINUTE),
        (2, None, DEFAULT_AS_OF + HOUR + MINUTE, DEFAULT_AS_OF + 3 * HOUR),
        (3, "B2B", DEFAULT_AS_OF + 3 * HOUR, None),
    ]


@pytest.mark.parametrize("broadcast_keys", [0, totals.MAX_BROADCAST_KEYS])
def test_study_rollup_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(totals, "MAX_BROADCAST_KEYS", broadcast_keys)
    tables = awkward.tables()
    users = make_df(spark, schemas.APP_USERS, tables["app_users"])
    records = tables["study_records"]
    batch_1, batch_2 = (
        make_df(spark, schemas.STUDY_RECORDS, records[start::2]) for start in (0, 1)
    )
    rollup = StudyRollup(spark, tmp_path)
    assert rollup.merge(users, batch_2, 2)
    with patch.object(rollup.totals, "upsert", side_effect=OSError), pytest.raises(
        OSError
    ):
        rollup.merge(users, batch_1, 1)

    restarted = StudyRollup(spark, tmp_path)
    assert not restarted.merge(users, batch_2, 2)
    assert restarted.merge(users, batch_1, 1)
    assert_same_rows(
        restarted.read().drop("last_batch"), study_rollup(users, batch_1.union(batch_2))
    )
    assert dict(collect_tuples(restarted.read(), "school_id", "last_batch"))[1] == 2


def test_mart_refresh_matches_full_rebuild(spark, awkward_folder):
    snapshots, outputs = extract_to_scratch_lake(spark, awkward_folder)
    change_feed = Portfolio(spark, awkward_folder)["school_changes"]
    updated_snapshots = snapshots._replace(
        school_master=changes.apply_changes(snapshots.school_master, change_feed)
    )
    outputs.mart.replace(build_mart(snapshots, DEFAULT_AS_OF))

    refresh_mart(outputs.mart, updated_snapshots, DEFAULT_AS_OF)
    rerun_result = refresh_mart(outputs.mart, updated_snapshots, DEFAULT_AS_OF)
    assert set(collect_tuples(rerun_result, "action")) == {("unchanged",)}
    assert_same_rows(outputs.mart.read(), build_mart(updated_snapshots, DEFAULT_AS_OF))

    refresh_mart(outputs.mart, updated_snapshots, DEFAULT_AS_OF + DAY)
    assert_same_rows(
        outputs.mart.read(), build_mart(updated_snapshots, DEFAULT_AS_OF + DAY)
    )


def test_alert_state_transitions(spark, tmp_path):
    state = AlertState(spark, tmp_path)

    def merge_day(day, is_firing):
        alert = {
            "school_id": 1,
            "alert_type": "GHOST_SCHOOL",
            "days_to_expire": 100 - day,
        }
        state.merge(
            make_df(spark, schemas.ALERTS, [alert] if is_firing else []),
            DEFAULT_AS_OF + day * DAY,
        )
        [row] = collect_tuples(
            state.table.read(), "state", "days_to_expire", "first_seen", "last_seen"
        )
        return row

    assert (
        merge_day(0, True)
        == merge_day(0, True)
        == ("new", 100, DEFAULT_AS_OF, DEFAULT_AS_OF)
    )
    assert merge_day(1, True) == ("open", 99, DEFAULT_AS_OF, DEFAULT_AS_OF + DAY)
    assert merge_day(3, False) == ("resolved", 99, DEFAULT_AS_OF, DEFAULT_AS_OF + DAY)
    with pytest.raises(ValueError, match="merged already"):
        merge_day(2, True)
    assert merge_day(4, True) == ("new", 96, DEFAULT_AS_OF, DEFAULT_AS_OF + 4 * DAY)


def test_monthly_as_of_times_cross_year_boundary():
    expected = [at("2025-12-01 06:00"), at("2026-01-01 06:00")]
    assert monthly_as_of_times(at("2026-01-31 06:00"), 2) == expected


def test_backfill_rerun_overwrites_only_target_snapshot(
    spark, tmp_path, awkward_folder
):
    tables = Portfolio(spark, awkward_folder)
    as_of_times = monthly_as_of_times(DEFAULT_AS_OF, 3)
    schools = tables.kept_schools()
    users = tables["app_users"]
    activity = tables.activity()
    archive = SnapshotArchive(spark, tmp_path)
    archive.backfill(schools, users, activity, as_of_times)
    all_snapshots = archive.read()
    other_snapshots = archive.read(as_of_times[::2])

    archive.backfill(schools.filter("false"), users, activity, as_of_times[1:2])
    assert sorted(archive.read().inputFiles()) == sorted(other_snapshots.inputFiles())
    archive.backfill(schools, users, activity, as_of_times[1:2])
    assert_same_rows(archive.read(), all_snapshots)
