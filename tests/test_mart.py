"""Tests for cleaning, scoring, alerts and the digest against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from schoolpulse import Rules, schemas
from schoolpulse.operators import alerts, cleaning, digest, messages, panels
from schoolpulse.operators.mart import build_mart
from schoolpulse.operators.selections import Facets, apply_facets, search_schools
from schoolpulse.operators.snapshots import Snapshots
from schoolpulse.queries.portfolio import DEFAULT_AS_OF
from schoolpulse.session import materialize
from tests.comparison import assert_same_rows
from tests.rows import at, collect_dicts, make_df, collect_tuples

# id, name, degree_id, school_type, has_package, active_date, expired_date, npsn (national ID), is_delete
SCHOOLS = [
    (
        1,
        "SD Satu (Pusat)",
        1,
        "B2G",
        True,
        "2024-07-01",
        "2027-03-01 12:00",
        "100",
        False,
    ),
    (
        2,
        "SMP Dua-Putra",
        2,
        "B2B",
        True,
        "2025-03-01",
        "2026-04-01 00:00",
        "100",
        False,
    ),
    (3, "SMA Tiga", 3, "B2B", False, "2023-01-01", "2026-04-01 12:00", None, False),
    (4, "SMK Empat", 9, "B2G", True, "2021-01-01", "2026-03-01 12:00", None, False),
    (5, "SD Lima", 1, "B2G", True, "2020-12-31", "2026-03-01 11:00", "105", False),
    (6, None, None, "B2B", None, None, None, "106", False),
    (7, "SD Tujuh", 4, None, True, "2022-05-01", "2026-05-31 12:00", "107", False),
    (8, "SD Delapan", 1, "B2B", True, "2022-06-01", "2026-05-30 12:00", "108", False),
    (9, "SD Sembilan", 1, "B2B", False, "2023-02-01", "2025-03-01 12:00", "109", False),
    (
        10,
        "SMK Industrial",
        3,
        "B2B",
        True,
        "2026-01-01",
        "2025-01-01 00:00",
        "105",
        False,
    ),
    (11, "SD Sebelas", 1, "B2B", True, "2026-01-01", "2025-01-01 00:00", "111", False),
    (
        12,
        "SD Dua Belas",
        1,
        "B2B",
        True,
        "2026-01-01",
        "2026-01-01 23:00",
        "112",
        False,
    ),
    (
        13,
        "SD Tiga Belas",
        1,
        "B2B",
        True,
        "2025-01-01",
        "2027-01-01 00:00",
        "113",
        True,
    ),
    (
        14,
        "SD Empat Belas",
        1,
        "B2B",
        True,
        "2025-01-01",
        "2027-01-01 00:00",
        "114",
        None,
    ),
]
USER_COUNTS = [
    (1, 1, 10, 8, 1),
    (1, 4, 3, 3, 0),
    (1, 5, 2, 1, 0),
    (1, 2, 1, 1, 0),
    (2, 1, 5, 2, 7),
    (3, 1, 0, 0, 3),
]
LOGIN_ROLLUP = [
    (1, 500, at("2026-02-28 12:00:00")),
    (2, 100, at("2025-11-30 12:00:00")),
    (3, 10, at("2025-12-01 00:00:00")),
    (7, 40, at("2026-03-01 12:00:01")),
    (9, 9, None),
]
STUDY_ROLLUP = [(1, 1, 5000), (2, 1, 0), (3, 1, None), (8, 1, 1), (99, 1, 3600)]


@pytest.fixture(scope="module")
def snapshots(spark):
    columns = "id name degree_id school_type has_package active_date expired_date npsn is_delete"
    schools = [
        dict(zip(columns.split(), (*attributes, at(start), at(end), npsn, is_deleted)))
        for *attributes, start, end, npsn, is_deleted in SCHOOLS
    ]
    table_rows = (schools, USER_COUNTS, LOGIN_ROLLUP, STUDY_ROLLUP)
    return Snapshots(
        *(
            make_df(spark, *table)
            for table in zip(schemas.SNAPSHOTS.values(), table_rows)
        )
    )


@pytest.fixture(scope="module")
def mart(snapshots):
    return materialize(build_mart(snapshots, DEFAULT_AS_OF))


@pytest.fixture(scope="module")
def raised(mart):
    return materialize(alerts.generate_alerts(mart, DEFAULT_AS_OF))


def test_mart_matches_declared_schema(mart):
    assert mart.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.MART
    ]


def test_mart_metrics(mart):
    columns = (
        "school_id npsn_duplicate_flag total_real_users real_guru dummy_pct study_hours"
    )
    assert collect_tuples(mart, *columns.split()) == [
        (1, True, 12, 4, 6.2, 1.3889),
        (2, True, 0, 0, 100.0, 0.0),
        *((school_id, False, None, None, None, 0.0) for school_id in range(3, 8)),
        (8, False, None, None, None, 0.0003),
        (9, False, None, None, None, 0.0),
    ]


def test_mart_scores(mart):
    columns = (
        "contract_status days_to_expire engagement_tier is_ghost_school churn_risk"
    )
    assert collect_tuples(mart, "school_id", *columns.split(), "school_size") == [
        (1, "aktif", 365, "High", False, "Low", "Large (500+)"),
        (2, "aktif", 30, "Low", False, "High", "Medium (100-499)"),
        (3, "aktif", 31, "Medium", False, "Medium", "Small (10-99)"),
        (4, "aktif", 0, "Ghost", True, "High", "No Students"),
        (5, "expired", -1, "Ghost", False, "Critical", "No Students"),
        (6, "expired", None, "Ghost", False, "Low", "No Students"),
        (7, "aktif", 91, "Ghost", True, "Medium", "No Students"),
        (8, "aktif", 90, "High", False, "Medium", "No Students"),
        (9, "expired", -365, "Low", False, "Low", "Micro (<10)"),
    ]


def test_thresholds_are_configurable(snapshots):
    rules = Rules(
        test_keywords=("SATU",), urgent_days=31, warning_days=91, recent_login_days=89
    )
    mart = build_mart(snapshots, DEFAULT_AS_OF, rules)
    risk_by_school = dict(collect_tuples(mart, "school_id", "churn_risk"))
    assert 1 not in risk_by_school
    assert risk_by_school[3] == "High"
    alert_rows = collect_tuples(
        alerts.generate_alerts(mart, DEFAULT_AS_OF, rules), "school_id", "alert_type"
    )
    assert {(3, "RENEWAL_URGENT"), (7, "RENEWAL_WARNING")} <= set(alert_rows)


def test_dropped_row_is_counted_only_under_first_matching_rule(snapshots, mart, raised):
    report = (
        cleaning.build_cleaning_report(snapshots, mart, raised, DEFAULT_AS_OF)
        .first()
        .asDict(recursive=True)
    )
    assert report["cleaning"]["school_master"] == {
        "original": 14,
        "dropped": {
            "deleted": 2,
            "nama_dummy": 1,
            "kontrak_terbalik": 1,
            "durasi_zero": 1,
        },
        "fixed": {},
        "clean": 9,
    }
    assert report["cleaning"]["user_counts"] == {
        "original": 6,
        "dropped": {"user_count_zero": 1},
        "fixed": {"dummy_clamped": 1},
        "clean": 5,
    }
    assert (report["mart_rows"], report["alerts_rows"]) == (9, 7)


def test_user_count_cleaning_is_idempotent(snapshots):
    cleaned_once = cleaning.clean_user_counts(snapshots.user_counts)
    cleaned_twice = cleaning.clean_user_counts(cleaned_once)
    assert_same_rows(
        cleaned_twice.drop("dummy_clamped"), cleaned_once.drop("dummy_clamped")
    )


def test_alerts_are_ordered_by_rule_then_contract_start(raised):
    assert collect_tuples(
        alerts.top_alerts(raised), "position", "alert_type", "school_id"
    ) == [
        (1, "RENEWAL_URGENT", 4),
        (2, "RENEWAL_URGENT", 2),
        (3, "RENEWAL_WARNING", 8),
        (4, "RENEWAL_WARNING", 3),
        (5, "GHOST_SCHOOL", 4),
        (6, "GHOST_SCHOOL", 7),
        (7, "CHURN_CRITICAL", 5),
    ]


def test_feed_deduplicates_alerts_in_rows_and_counts(raised):
    duplicate_alerts = raised.withColumns(
        {"active_date": F.lit(None), "school_name": F.lit("copy")}
    )
    feed = alerts.alert_feed(duplicate_alerts.union(raised), rules=Rules(feed_alerts=2))
    assert collect_tuples(feed, "position", "school_name", "matching", "shown") == [
        (1, "SMK Empat", 3, 2),
        (2, "SMP Dua-Putra", 3, 2),
    ]


def test_empty_filter_list_matches_no_rows(mart, raised):
    assert alerts.alert_feed(raised, severities=[]).isEmpty()
    assert alerts.alert_feed(raised, alert_types=[]).isEmpty()
    assert apply_facets(mart, Facets(tiers=[])).isEmpty()


def test_digest(mart, raised):
    [record] = collect_dicts(digest.build_digest(mart, raised, DEFAULT_AS_OF))
    assert list(record["summary"].values()) == [9, 6, 3, 2, 12, 619]
    assert record["alerts_count"] == {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 4}
    assert list(record["renewal_pipeline"].values()) == [2, 3, 4]
    assert [alert["school_id"] for alert in record["top_alerts"]] == [
        4,
        2,
        8,
        3,
        4,
        7,
        5,
    ]


def test_daily_message(mart, raised):
    digest_df = digest.build_digest(mart, raised, DEFAULT_AS_OF)
    message_df = messages.daily_message(digest_df, Rules(message_alerts=2))
    [(text, alert_count)] = collect_tuples(
        message_df, "message", messages.count_listed_alerts("message")
    )
    assert alert_count == 2
    assert text.splitlines()[1:] == [
        "Sunday, 01 March 2026",
        "",
        "*Schools*",
        "9 in all: 6 active, 3 expired",
        "2 pay but show no usage",
        "619 users have logged in",
        "",
        "*Alerts*",
        "1 critical, 2 high, 4 medium",
        "",
        "*Contracts ending*",
        "2 within 30 days, 3 within 60 days, 4 within 90 days",
        "",
        "*First to follow up*",
        r"1\. *SMK Empat* \(Lainnya, B2G\)",
        r"   ⏰ 0 days left \- 👻 0 users \- Ghost",
        "   → Kontrak habis dalam 0 hari",
        r"2\. *SMP Dua\-Putra* \(SMP, B2B\)",
        r"   ⏰ 30 days left \- 👻 0 users \- Low",
        "   → Kontrak habis dalam 30 hari",
    ]


def test_labels_fall_back_for_unknown_values(spark):
    unknown_alerts = make_df(
        spark, schemas.ALERTS, [{"school_id": 1, "alert_type": "NEW", "severity": "?"}]
    )
    assert collect_tuples(messages.build_display_labels(unknown_alerts)) == [
        (1, "NEW", "⚪", "NEW", "—", 0)
    ]


def test_panels_with_default_facets(mart):
    filtered_mart = apply_facets(mart)
    churn_rates = panels.churn_rate_by_type(filtered_mart)
    assert collect_tuples(churn_rates, "school_type", "churn_pct") == [
        ("B2B", 40.0),
        ("B2G", 33.3),
    ]
    cohorts = dict(collect_tuples(panels.acquisition_cohorts(filtered_mart)))
    assert cohorts == {2021: 1, 2022: 1, 2023: 2, 2024: 1, 2025: 1}


def test_panels_by_type_exclude_null_school_type(mart):
    for panel in (
        panels.type_by_status,
        panels.churn_rate_by_type,
        panels.acquisition_by_type,
    ):
        assert_same_rows(panel(mart), panel(apply_facets(mart)))


def test_null_school_name_matches_only_empty_search(mart):
    assert search_schools(mart, "").count() == 9
    assert search_schools(mart, ".*").count() == 8
