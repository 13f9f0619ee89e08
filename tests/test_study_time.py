"""Test net study time: shuffle volume, partition sizing and edge cases."""

import re
from unittest.mock import patch

import pytest

from schoolpulse import schemas
from schoolpulse.operators import study_time
from schoolpulse.queries.portfolio import DEFAULT_AS_OF
from tests.plans import get_physical_plan, get_shuffle_row_counts
from tests.rows import HOUR, MINUTE, MICROSECOND, at, make_df, collect_tuples, make_user

pytestmark = pytest.mark.usefixtures("like_a_cluster")

NOON = at("2026-01-01 12:00")


@pytest.fixture
def net_time(spark):
    """Return a helper that builds the net study time report with valid schools 1 to 3."""

    def build_report(user_rows, records):
        users_df = make_df(spark, schemas.APP_USERS, user_rows)
        study_df = make_df(spark, schemas.STUDY_RECORDS, records)
        return study_time.net_study_time(
            spark.range(1, 4).toDF("school_id"), users_df, study_df, DEFAULT_AS_OF
        )

    return build_report


def test_interval_endpoints_are_shuffled_as_one_row(net_time):
    records = [(i % 10, 60, NOON - i * HOUR) for i in range(300)]
    report_df = net_time([make_user(user_id, 1) for user_id in range(10)], records)
    assert report_df.collect()[0].net_seconds == 60 * len(records)
    assert max(get_shuffle_row_counts(report_df)) == len(records)


def test_partition_count_scales_with_hours_spanned(net_time):
    with patch.object(study_time, "STRETCHES_PER_TASK", 2):
        report_df = net_time([make_user(1, 1)], [(1, 9 * 3600, NOON + MINUTE)] * 300)
    assert re.search(
        r"hashpartitioning\(school_id\S+ hour\S+ 1500\)", get_physical_plan(report_df)
    )


def test_hot_user_duplicates_are_merged_before_partitioning_by_hour(net_time):
    records = [(1, 60, NOON)] * 500 + [(2, 60, NOON)]
    covered_patch = patch.object(study_time, "_covered", wraps=study_time._covered)
    with patch.object(
        study_time, "STRETCHES_PER_TASK", 100
    ), covered_patch as covered_spy:
        report_df = net_time([make_user(1, 1), make_user(2, 1)], records)
    assert covered_spy.call_args.args[0].count() == 2
    assert collect_tuples(report_df) == [(1, 30_060, 30_060, 120.0, 2, NOON - MINUTE)]


def test_handles_nulls_duplicate_users_and_schools_without_plausible_records(net_time):
    user_rows = [
        make_user(1, 1),
        make_user(2, 2),
        make_user(2, 2),
        make_user(3, 3),
        make_user(4, 4),
        make_user(None, 1),
    ]
    records = [(user_id, 120, NOON + MINUTE) for user_id in (1, 1, 2, 2, 4, 5, None)]
    records += [
        (1, None, NOON),
        (1, 60, NOON + 2 * MINUTE),
        (3, 7, None),
        (3, 1, DEFAULT_AS_OF + MICROSECOND),
    ]
    assert collect_tuples(net_time(user_rows, records)) == [
        (1, 300, 300, 180.0, 1, NOON - MINUTE),
        (2, 480, 480, 240.0, 2, NOON - MINUTE),
        (3, 8, 0, 0.0, 0, None),
    ]
    assert collect_tuples(net_time(user_rows, [])) == []
