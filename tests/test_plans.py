"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from schoolpulse.queries import alerts, dashboard, history, schools, usage
from tests.plans import get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_tables(plan):
    return sorted(re.findall(r"^Location: .*/(\w+)\.parquet", plan, re.MULTILINE))


def test_rollups_push_down_filters_and_aggregate_before_join(spark, sample_folder):
    plan = get_physical_plan(schools.study_rollup(spark, sample_folder))
    assert "GreaterThan(school_id,0)" in plan
    assert "ReadSchema: struct<id:bigint,school_id:bigint,dummy:boolean>" in plan
    assert "synced_at" not in plan
    assert parse_plan_operators(plan).index("HashAggregate") < parse_plan_operators(
        plan
    ).index("Exchange")
    assert parse_plan_operators(plan).count("Exchange") == 3


def test_alerts_scan_records_once_and_avoid_global_sort(spark, sample_folder):
    plan = get_physical_plan(alerts.top_alerts(spark, sample_folder))
    scanned = [table for table in get_scanned_tables(plan) if table != "app_users"]
    assert scanned == ["login_records", "schools", "study_records"]
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_contract_panels_do_not_scan_activity_tables(spark, sample_folder):
    plan = get_physical_plan(dashboard.churn_rate_by_type(spark, sample_folder))
    assert get_scanned_tables(plan) == ["schools"]
    assert "address" not in plan


def test_risk_transitions_scan_each_table_once_for_all_snapshots(spark, sample_folder):
    plan = get_physical_plan(history.risk_transitions(spark, sample_folder))
    assert get_scanned_tables(plan) == [
        "app_users",
        "login_records",
        "schools",
        "study_records",
    ]


def test_top_students_apply_rank_limit_before_shuffle(spark, sample_folder):
    plan = get_physical_plan(usage.top_students_per_school(spark, sample_folder))
    assert re.search(r"row_number\(\), 15, Partial", plan)


def test_recent_activity_filters_are_pushed_down_to_scan(spark, sample_folder):
    plan = get_physical_plan(usage.engagement_decline(spark, sample_folder))
    assert "GreaterThan(last_active," in plan
    assert "GreaterThan(created_at," in plan
