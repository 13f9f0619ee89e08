"""Test reports against hand-calculated results for boundary cases."""

from datetime import date, timedelta

import pytest

from schoolpulse.queries import (
    audits,
    dashboard,
    edits,
    history,
    publishing,
    schools,
    usage,
)
from schoolpulse.queries.portfolio import DEFAULT_AS_OF
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    MICROSECOND,
    at,
    make_school_change,
    make_school,
    collect_tuples,
    make_user,
    write_sources,
)

SECOND = timedelta(seconds=1)
NOON = at("2026-01-01 12:00")


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that runs a report on the given rows, defaulting to school 1 with users 1 to 9."""

    def run(report_fn, *columns, **tables):
        default_tables = {
            "schools": [make_school(1)],
            "app_users": [make_user(user_id, 1) for user_id in range(1, 10)],
        }
        return collect_tuples(
            report_fn(spark, write_sources(tmp_path, **default_tables | tables)),
            *columns,
        )

    return run


def test_rolling_active_user_windows_span_exactly_7_and_30_days(report):
    logins = [(1, NOON), *((2, NOON + days * DAY) for days in (6, 7, 29, 30, 30))]
    counts = report(usage.rolling_active_users, login_records=logins)
    assert [row[2:] for row in counts] == [
        (1, 1, 1),
        (1, 2, 2),
        (1, 1, 2),
        (1, 1, 2),
        (1, 1, 1),
    ]


def test_cohorts_use_utc_months_and_count_reactivated_users(report):
    new_year = at("2026-01-01")
    logins = [
        (1, new_year - MICROSECOND),
        (2, at("2025-12-01")),
        (3, new_year),
        (3, DEFAULT_AS_OF + MICROSECOND),
    ]
    rows = report(
        usage.user_cohort_retention,
        login_records=logins,
        study_records=[(1, 0, DEFAULT_AS_OF)],
    )
    assert rows == [
        ("2025-12", 0, 2, 2, 1.0),
        ("2025-12", 3, 2, 1, 0.5),
        ("2026-01", 0, 1, 1, 1.0),
    ]


def test_funnel_return_requires_at_least_168_hours_after_first_post_login_study(report):
    week = 168 * HOUR
    offsets_by_user = {
        1: [0 * HOUR, week],
        2: [0 * HOUR, week - MICROSECOND],
        3: [-MICROSECOND],
        4: [-HOUR, HOUR, 3 * HOUR, week + HOUR],
        5: [-HOUR, HOUR + MICROSECOND, 3 * HOUR, week + HOUR],
        6: [0 * HOUR, week],
        7: [-week, -HOUR, 3 * HOUR, 2 * week],
    }
    funnel = report(
        usage.activation_funnel,
        schools=[make_school(1, active_date=NOON + MICROSECOND), make_school(2)],
        login_records=[(user_id, NOON) for user_id in offsets_by_user if user_id != 6],
        study_records=[
            (user_id, 1, NOON + offset)
            for user_id, offsets in offsets_by_user.items()
            for offset in offsets
        ],
    )
    assert funnel == [(1, 9, 6, 5, 3, -1), (2, 0, 0, 0, 0, None)]


def test_gap_of_exactly_30_minutes_continues_session(report):
    at_timeout = NOON + 30 * MINUTE
    past_timeout = at_timeout + 30 * MINUTE + MICROSECOND
    study_rows = [
        (1, 10, NOON),
        (1, 10, NOON),
        (1, 5, NOON),
        (1, -7, at_timeout),
        (1, None, past_timeout),
    ]
    sessions = report(usage.study_sessions, study_records=study_rows)
    assert sessions == [
        (1, 1, NOON, at_timeout, 3, 15),
        (1, 1, past_timeout, past_timeout, 1, 0),
    ]


def test_decline_counts_720_hours_ago_as_prior_period_and_flags_50_percent_drop(report):
    period = 720 * HOUR
    login_ages = {
        1: period,
        2: 2 * period - MICROSECOND,
        3: 2 * period,
        4: period - MICROSECOND,
    }
    logins = [(user_id, DEFAULT_AS_OF - age) for user_id, age in login_ages.items()]
    assert report(usage.engagement_decline, login_records=logins) == [
        (1, 2, 1, 0.5, 365)
    ]


def test_top_students_breaks_ties_by_id_and_computes_share_over_all_students(report):
    top_students = report(
        usage.top_students_per_school,
        app_users=[
            *(make_user(user_id, 1) for user_id in range(1, 19)),
            make_user(19, 1, user_type_id=4),
        ],
        study_records=[
            *((user_id, 10) for user_id in range(1, 20)),
            (17, 30),
            (18, -10),
        ],
    )
    assert top_students == [
        (1, 1, 17, 40, 0.2),
        *((1, user_id + 1, user_id, 10, 0.05) for user_id in range(1, 15)),
    ]


def test_contract_bounds_are_inclusive(report):
    start, end = NOON, NOON + 9 * DAY
    result = report(
        usage.usage_outside_contract,
        schools=[make_school(1, active_date=start, expired_date=end)],
        login_records=[(1, start - MICROSECOND)] * 2
        + [(1, start), (2, start - DAY), (2, end)],
        study_records=[(2, 1, end + MICROSECOND), (3, 1, end)],
    )
    assert result == [
        (1, "after", 0, 1, 1, end + MICROSECOND, end + MICROSECOND),
        (1, "before", 3, 0, 2, start - DAY, start - MICROSECOND),
    ]


def test_peer_median_is_interpolated_for_even_group_size(report):
    benchmarks = report(
        usage.peer_benchmark,
        *("school_id", "peer_count", "peer_median", "share_below"),
        schools=[
            *(make_school(school_id) for school_id in range(1, 5)),
            make_school(5, degree_id=2),
        ],
        app_users=[make_user(user_id, user_id) for user_id in range(1, 6)],
        study_records=[(1, 3600), (2, 3600), (3, 7200), (4, 36_000), (5, 3600)],
    )
    shares = {1: 0.0, 2: 0.0, 3: 2 / 3, 4: 1.0}
    assert benchmarks == [
        *((school_id, 4, 1.5, share) for school_id, share in shares.items()),
        (5, 1, 1.0, 0.0),
    ]


def test_renewal_rate_uses_tier_immediately_before_term_end(report):
    login_time = at("2025-01-10")
    study_time = at("2025-06-10")
    term_ends = [
        login_time,
        login_time + 91 * DAY - MICROSECOND,
        login_time + 91 * DAY,
        study_time,
        study_time + MICROSECOND,
        study_time + MICROSECOND,
    ]
    rates = report(
        history.renewal_rate_by_tier,
        login_records=[(1, login_time)],
        study_records=[(1, 1, study_time)],
        renewal_outcomes=[(i, 1, end, i % 2 == 1) for i, end in enumerate(term_ends)],
    )
    assert rates == [
        ("2025-01", "Ghost", 1, 0, 0.0),
        ("2025-04", "Low", 1, 0, 0.0),
        ("2025-04", "Medium", 1, 1, 1.0),
        ("2025-06", "High", 2, 1, 0.5),
        ("2025-06", "Low", 1, 1, 1.0),
    ]


def test_survival_counts_active_contracts_at_risk_and_reaches_zero(report):
    def make_expired_school(school_id, tenure):
        return make_school(
            school_id,
            active_date=DEFAULT_AS_OF - MICROSECOND - tenure,
            expired_date=DEFAULT_AS_OF - MICROSECOND,
        )

    active_school = make_school(
        4, active_date=DEFAULT_AS_OF - 10 * DAY, expired_date=DEFAULT_AS_OF
    )
    school_rows = [
        make_expired_school(1, 10 * DAY),
        make_expired_school(2, 11 * DAY - MICROSECOND),
        make_expired_school(3, 11 * DAY),
        active_school,
    ]
    curve = report(history.contract_survival, schools=school_rows)
    assert curve == [("B2B", 10, 4, 2, 0.5), ("B2B", 11, 1, 1, 0.0)]


def test_schools_start_as_new_and_transition_between_risk_levels(report):
    start = at("2026-02-01 12:00")
    school_rows = [
        make_school(1, active_date=start, expired_date=DEFAULT_AS_OF - MICROSECOND),
        make_school(2, active_date=start, expired_date=DEFAULT_AS_OF),
        make_school(3, active_date=start + MICROSECOND),
    ]
    assert report(history.risk_transitions, schools=school_rows) == [
        (start, "New", "High", 2, 1.0),
        (DEFAULT_AS_OF, "High", "Critical", 1, 0.5),
        (DEFAULT_AS_OF, "High", "High", 1, 0.5),
        (DEFAULT_AS_OF, "New", "Medium", 1, 1.0),
    ]


def test_quality_audit_counts_every_failed_check_per_row(report):
    checks = report(
        audits.source_quality_audit,
        schools=[
            make_school(1),
            make_school(2, name=None, active_date=None, school_type="b2b"),
        ],
        app_users=[
            make_user(1, 1),
            make_user(2, 0),
            make_user(3, None, dummy=None),
            make_user(4, 7),
        ],
        login_records=[
            (1, DEFAULT_AS_OF),
            (1, DEFAULT_AS_OF + MICROSECOND),
            (None, None),
            (None, None),
            (9, DEFAULT_AS_OF),
        ],
        study_records=[
            (1, 1, NOON, NOON),
            (1, 1, NOON, DEFAULT_AS_OF),
            (1, 0, None),
            (1, None, NOON),
        ],
    )
    login_failures = {"future_time": 1, "null_time": 2, "repeat": 1, "unknown_user": 3}
    study_failures = {
        "bad_duration": 2,
        "future_time": 0,
        "null_time": 1,
        "repeat": 1,
        "unknown_user": 0,
    }
    expected = {
        ("app_users", 4): {"no_school": 2, "null_flag": 1, "unknown_school": 1},
        ("login_records", 5): login_failures,
        ("schools", 2): {"null_date": 1, "null_name": 1, "unknown_type": 1},
        ("study_records", 4): study_failures,
    }
    assert checks == [
        (table, *check, row_count)
        for (table, row_count), failures in expected.items()
        for check in failures.items()
    ]


def test_single_future_login_causes_false_ghost_tier(report):
    future_time = DEFAULT_AS_OF + MICROSECOND
    logins = [
        (1, future_time),
        (1, future_time),
        (2, DEFAULT_AS_OF - 91 * DAY + MICROSECOND),
        (3, None),
    ]
    result = report(audits.false_ghost_audit, login_records=logins)
    assert result == [(1, 2, 1, "Ghost", 2, "Medium")]


def test_successor_is_active_duplicate_with_latest_expiry(report):
    expiry_dates = {
        1: DEFAULT_AS_OF - MICROSECOND,
        2: DEFAULT_AS_OF,
        3: DEFAULT_AS_OF + DAY,
        4: DEFAULT_AS_OF + DAY,
        5: None,
    }
    duplicates = [
        make_school(school_id, npsn="007", expired_date=expiry)
        for school_id, expiry in expiry_dates.items()
    ]
    placeholders = [
        make_school(6, npsn="0", expired_date=None),
        make_school(7, npsn="0"),
    ]
    result = report(audits.false_churn_audit, schools=duplicates + placeholders)
    assert result == [(1, "007", 3, 3), (5, "007", 3, 3)]


def test_reconciliation_uses_latest_valid_roster_report(report):
    roster_rows = [
        (1, 1, 5, NOON),
        (2, 1, 2, NOON),
        (3, 1, 7, None),
        (4, 1, 0, DEFAULT_AS_OF),
        (5, 2, 1, None),
    ]
    roster_rows.append((6, 4, 1, NOON))
    result = report(
        audits.roster_reconciliation,
        app_users=[
            make_user(user_id, 1, user_type_id=user_type)
            for user_id, user_type in enumerate([1, 1, 4, 4, 5])
        ],
        roster_reports=[
            (report_id, 1, user_type, count, 0, 0, time)
            for report_id, user_type, count, time in roster_rows
        ],
    )
    assert result == [
        (1, 1, 2, 2, 2, "match"),
        (1, 2, 5, 1, 0, "over"),
        (1, 4, 6, 1, 2, "under"),
        (1, 5, None, None, 1, "unreported"),
    ]


def test_cube_includes_all_subtotals_for_dashboard_schools(report):
    school_rows = [
        make_school(1, expired_date=DEFAULT_AS_OF + 31 * DAY - MICROSECOND),
        make_school(2, expired_date=DEFAULT_AS_OF + 31 * DAY),
        make_school(3, expired_date=DEFAULT_AS_OF - MICROSECOND),
        make_school(4, school_type="b2b"),
    ]
    cube = report(dashboard.facet_kpi_cube, schools=school_rows)
    expected_kpis = {
        "ALL": (3, 2, 1, 1, 0),
        "aktif": (2, 2, 0, 1, 0),
        "expired": (1, 0, 1, 0, 0),
    }
    assert len({row[:4] for row in cube}) == len(cube) == 3 * 2**3
    assert all(row[4:] == expected_kpis[row[0]] for row in cube)


def test_dropped_school_is_doubtful_only_for_partial_word_match(report):
    school_rows = [
        make_school(1, name="SMK Industrial"),
        make_school(2, name="Trial 2"),
        make_school(
            3, name="Industrial", active_date=NOON, expired_date=NOON - MICROSECOND
        ),
        make_school(4, name="Trial", is_delete=None),
        make_school(5, active_date=NOON, expired_date=NOON + DAY - MICROSECOND),
        make_school(6, active_date=NOON, expired_date=NOON + DAY),
    ]
    assert report(
        audits.dropped_schools, "school_id", "reason", "doubtful", schools=school_rows
    ) == [
        (1, "nama_dummy", True),
        (2, "nama_dummy", False),
        (3, "nama_dummy", False),
        (4, "deleted", False),
        (5, "durasi_zero", False),
    ]


def test_current_year_growth_compares_with_prior_year_to_date(report):
    start_dates = [
        "2024-06-01",
        "2025-03-01",
        "2025-03-02",
        "2025-12-31",
        "2026-01-01",
        "2026-03-01",
    ]
    school_rows = [
        make_school(school_id, active_date=at(start), expired_date=at("2030-01-01"))
        for school_id, start in enumerate([*start_dates, "2026-03-02", "2027-01-01"])
    ]
    columns = ("acquisition_year", "n", "growth", "year_complete")
    assert report(dashboard.acquisition_growth, *columns, schools=school_rows) == [
        (2024, 1, None, True),
        (2025, 3, 3.0, True),
        (2026, 3, 2.0, False),
        (2027, 1, None, False),
    ]


def test_overlaps_count_once_and_adjacent_intervals_are_not_concurrent(report):
    minute_intervals = [
        (1, 20, 10),
        (1, 20, 10),
        (1, 15, 20),
        (2, 10, 30),
        (3, 5, 5),
        (4, 1, 30),
    ]
    study_rows = [
        (user_id, 60 * duration, NOON + end * MINUTE)
        for user_id, duration, end in minute_intervals
    ]
    study_rows += [
        (5, 86_401, NOON),
        (5, -1, NOON),
        (5, 60, DEFAULT_AS_OF + MICROSECOND),
        (6, 86_400, DEFAULT_AS_OF),
    ]
    study_rows += [(6, 1, DEFAULT_AS_OF - DAY + SECOND / 4)]
    assert report(usage.net_study_time, study_records=study_rows) == [
        (1, 177_121, 90_661, 89_160.75, 2, NOON)
    ]


def test_contract_movements_compare_with_last_known_expiry_even_if_deleted(report):
    def make_change(change_id, hours, expiry, **overrides):
        return make_school_change(
            change_id, 1, DEFAULT_AS_OF + hours * HOUR, expired_date=expiry, **overrides
        )

    changes = [
        make_change(1, 0, "2020-01-01"),
        *[make_change(2, 0, "2026-03-01 12:30:00")] * 2,
        make_change(3, 1, "2026-04-01"),
        make_change(4, 24, "2026-05-01", is_delete=None),
        make_change(5, 24.01, "no date", is_delete=True),
        make_change(6, 25, "2026-04-15"),
        make_school_change(7, 2, DEFAULT_AS_OF, is_delete=True),
    ]
    school_rows = [make_school(1, expired_date=DEFAULT_AS_OF)]
    assert report(
        edits.contract_movements, schools=school_rows, school_changes=changes
    ) == [
        (date(2026, 3, 1), 3, 1, 1, 0, 0),
        (date(2026, 3, 2), 3, 0, 0, 1, 1),
    ]


def test_users_are_remapped_to_canonical_school_before_cleaning(report):
    customers = report(
        publishing.consolidated_school_mart,
        *(
            "school_id",
            "members",
            "has_package",
            "total_real_users",
            "users_ever_login",
        ),
        "study_hours",
        schools=[
            make_school(1, npsn="01", expired_date=None),
            *(
                make_school(school_id, npsn="01", has_package=False)
                for school_id in (2, 3)
            ),
            *(
                make_school(school_id, npsn="00", has_package=None)
                for school_id in (4, 5)
            ),
        ],
        app_users=[
            make_user(1, 1),
            make_user(2, 2),
            make_user(3, 3, active=False, dummy=True),
            make_user(4, 4),
        ],
        login_records=[
            (1, DEFAULT_AS_OF + MICROSECOND),
            (2, DEFAULT_AS_OF),
            (4, DEFAULT_AS_OF),
        ],
        study_records=[(1, -1800), (2, 3600)],
    )
    assert customers == [
        (2, 3, True, 1, 0, 0.5),
        (4, 1, False, 1, 1, 0),
        (5, 1, False, None, 0, 0),
    ]


def test_clean_user_counts_writes_cleaning_report(spark, tmp_path):
    roster_rows = [(1, 1, 1, 0, 0, 5), (2, 1, 1, 3, 3, 4), (3, 1, 1, None, 1, 1)]
    source_dir = write_sources(tmp_path / "sources", roster_reports=roster_rows)
    assert (
        schools.clean_user_counts(spark, source_dir, into=f"{tmp_path}/report").count()
        == 2
    )
    [row] = spark.read.parquet(f"{tmp_path}/report/*").collect()
    assert tuple(row.counts) == (3, {"user_count_zero": 1}, {"dummy_clamped": 1}, 2)
