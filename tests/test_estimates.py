"""Tests that approximate aggregations match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

from schoolpulse.queries import usage
from schoolpulse.queries.schools_sql import CLEAN_SCHOOLS, DEGREE, to_utc_sql
from schoolpulse.queries.usage_sql import ACTIVITY
from tests.comparison import run_sql
from tests.rows import collect_tuples

LABELLED_ACTIVITY_SQL = f"""
SELECT *, strftime({to_utc_sql("moment")}, '%Y-%m') AS in_month, {DEGREE} AS degree
FROM ({ACTIVITY}) JOIN ({CLEAN_SCHOOLS}) USING (school_id)"""


def query_by_month_and_degree(sql, folder):
    rows = (row.values() for row in run_sql(sql, folder).to_pylist())
    return {
        (month or "ALL", degree or "ALL"): metrics for month, degree, *metrics in rows
    }


def test_approx_active_users_within_error_bound(spark, large_folder):
    exact = query_by_month_and_degree(
        f"""SELECT in_month, degree, count(*), count(DISTINCT user_id)
        FROM ({LABELLED_ACTIVITY_SQL}) GROUP BY CUBE (in_month, degree)""",
        large_folder,
    )
    estimates = collect_tuples(usage.approx_active_users(spark, large_folder))
    assert [row[:2] for row in estimates] == sorted(exact)
    for month, degree, record_count, estimate in estimates:
        exact_record_count, exact_user_count = exact[month, degree]
        assert record_count == exact_record_count
        assert abs(estimate - exact_user_count) <= max(0.03 * exact_user_count, 1)


def test_approx_duration_quantiles_within_rank_error_bound(spark, large_folder):
    exact = query_by_month_and_degree(
        f"""SELECT in_month, degree, list(duration ORDER BY duration)
        FROM ({LABELLED_ACTIVITY_SQL}) WHERE duration > 0 GROUP BY ALL""",
        large_folder,
    )
    estimates = collect_tuples(usage.approx_duration_quantiles(spark, large_folder))
    assert [row[:2] for row in estimates] == sorted(exact)
    for month, degree, record_count, *quantiles in estimates:
        [durations] = exact[month, degree]
        assert record_count == len(durations)
        assert quantiles == sorted(quantiles)
        tolerance = 0.002 * record_count + 1
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * record_count
                <= max_rank + tolerance
            )
