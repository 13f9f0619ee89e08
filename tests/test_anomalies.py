"""Tests for usage anomaly detection on synthetic data with injected anomalies."""

import random

import pytest

from schoolpulse.models import anomalies
from schoolpulse.queries.portfolio import DEFAULT_AS_OF
from schoolpulse.queries.predictions import (
    attendance_anomaly_alerts,
    usage_anomaly_alerts,
)
from tests.plans import get_shuffle_row_counts
from tests.rows import (
    DAY,
    HOUR,
    at,
    collect_dicts,
    make_school,
    make_user,
    write_sources,
)

MONDAY = at("2025-09-01")
ORDINARY, LARGE, SMALL = range(1, 9), 9, 10
HOLIDAY_DAY_OFFSETS = range(112, 119)
OUTAGE = 44
NEAR_OUTAGE = 72
LARGE_COLLAPSE = 86
SMALL_STOP = 150


def present(rng, school_id, day):
    """Return a school's simulated active user count for a day, including injected anomalies.

    Usage is low on weekends and during the holiday week, except at the small school.
    School 3 is also open on Saturdays.
    """
    if school_id == SMALL:
        return 4 if day < SMALL_STOP else 0
    is_day_off = day in HOLIDAY_DAY_OFFSETS or day % 7 > (5 if school_id == 3 else 4)
    baseline = rng.randint(2, 4) if is_day_off else rng.randint(26, 34)
    injected = {(1, 100): 0, (2, 132): 45, (LARGE, LARGE_COLLAPSE): 0}
    injected |= {(school_id, OUTAGE): 0, (school_id, NEAR_OUTAGE): 2}
    return injected.get(
        (school_id, day), baseline * 10 if school_id == LARGE else baseline
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(8)
    school_ids = [*ORDINARY, LARGE, SMALL]
    logins = [
        (school_id * 1000 + user_index, MONDAY + day * DAY + 3 * HOUR)
        for school_id in school_ids
        for day in range((DEFAULT_AS_OF - MONDAY).days)
        for user_index in range(present(rng, school_id, day) * (day != OUTAGE))
    ]
    bot_logins = [(4000, MONDAY + 60 * DAY + 3 * HOUR)] * 5000
    return write_sources(
        tmp_path_factory.mktemp("planted"),
        schools=[make_school(school_id) for school_id in school_ids],
        app_users=[
            make_user(user_id, user_id // 1000) for user_id in range(1000, 11_000)
        ],
        login_records=logins + bot_logins,
        class_attendance=logins,
        holidays=[
            (day, "break", (MONDAY + day * DAY).date())
            for day in [*HOLIDAY_DAY_OFFSETS, *HOLIDAY_DAY_OFFSETS]
        ],
    )


def index_by_day_and_school(alerts):
    start_date = MONDAY.date()
    return {
        ((row["activity_date"] - start_date).days, row["school_id"]): row
        for row in collect_dicts(alerts)
    }


@pytest.fixture(scope="module")
def found(spark, folder):
    return index_by_day_and_school(usage_anomaly_alerts(spark, folder))


def test_flags_only_injected_anomalies_not_weekends_or_holidays(found):
    outages = [
        (day, school_id)
        for day in (OUTAGE, NEAR_OUTAGE)
        for school_id in (*ORDINARY, LARGE)
    ]
    collapses = dict.fromkeys([*outages, (100, 1), (LARGE_COLLAPSE, LARGE)], "collapse")
    anomaly_types = {
        key: row["anomaly"] for key, row in found.items() if key[1] != SMALL
    }
    assert anomaly_types == collapses | {(132, 2): "surge"}
    assert [found[key]["active_users"] for key in ((100, 1), (132, 2))] == [0, 45]


def test_outages_are_portfolio_wide_but_large_school_collapse_is_not(found):
    portfolio_wide_days = {
        day for (day, _), row in found.items() if row["portfolio_wide"]
    }
    assert portfolio_wide_days == {OUTAGE, NEAR_OUTAGE}


def test_small_school_inactivity_is_flagged_once_within_a_week(found):
    [(day, row)] = [
        (day, row)
        for (day, school_id), row in found.items()
        if school_id == SMALL and day > 120
    ]
    assert (row["anomaly"], row["period_days"]) == ("collapse", 7)
    assert SMALL_STOP <= day < SMALL_STOP + 7


def test_later_data_does_not_change_earlier_alerts(spark, folder, found):
    earlier_alerts = index_by_day_and_school(
        usage_anomaly_alerts(spark, folder, MONDAY + 116 * DAY)
    )
    assert earlier_alerts == {key: row for key, row in found.items() if key[0] < 116}


def test_attendance_alerts_match_usage_alerts(spark, folder, found):
    assert index_by_day_and_school(attendance_anomaly_alerts(spark, folder)) == found


def test_inactive_days_are_not_shuffled(spark, tmp_path):
    ids = range(1, 501)
    logins = [
        (user_id, MONDAY + day * DAY) for user_id in ids for day in (0, 50, 100, 150)
    ]
    sparse_folder = write_sources(
        tmp_path,
        schools=[make_school(school_id) for school_id in ids],
        app_users=[make_user(school_id, school_id) for school_id in ids],
        login_records=logins,
    )
    alerts = usage_anomaly_alerts(spark, sparse_folder)
    assert alerts.collect() == []
    max_daily_aggregate_rows = (
        spark.sparkContext.defaultParallelism * (DEFAULT_AS_OF - MONDAY).days
    )
    assert max(get_shuffle_row_counts(alerts)) <= max(
        len(logins), max_daily_aggregate_rows
    )


def test_partition_count_scales_with_days_without_changing_alerts(
    spark, folder, found, monkeypatch
):
    monkeypatch.setattr(anomalies, "DAYS_PER_TASK", 50)
    alerts = usage_anomaly_alerts(spark, folder)
    assert alerts.rdd.getNumPartitions() >= 10 * (DEFAULT_AS_OF - MONDAY).days / 50
    assert index_by_day_and_school(alerts) == found
