"""Model tests: holdout accuracy, data leakage, and recovery of synthetic patterns."""

import random
from datetime import UTC, datetime, time
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from schoolpulse.models import dropout, renewal
from schoolpulse.models.forecast import estimate_weekly_seasonality
from schoolpulse.queries import predictions
from schoolpulse.queries.portfolio import DEFAULT_AS_OF, Portfolio
from schoolpulse.queries.schools_sql import SCHOOL_MART, to_utc_sql
from schoolpulse.queries.usage_sql import DATED_ACTIVITY
from schoolpulse.session import materialize
from tests import awkward
from tests.comparison import assert_same_rows, run_sql
from tests.plans import get_shuffle_row_counts
from tests.rows import (
    DAY,
    HOUR,
    at,
    collect_dicts,
    make_school,
    collect_tuples,
    make_user,
    write_sources,
)


def area_under_roc(labels, scores):
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def read_stored_auc(folder):
    [report_path] = folder.glob("quality/*/*.parquet")
    return pd.read_parquet(report_path).area_under_roc.item()


def test_renewal_model_meets_auc_threshold_on_holdout_terms(
    spark, large_folder, tmp_path
):
    predicted = to_pandas(predictions.renewal_model(spark, large_folder, into=tmp_path))
    outcomes = pd.read_parquet(f"{large_folder}/renewal_outcomes.parquet")
    holdout = outcomes[outcomes.term_end >= predictions.RENEWAL_CUTOFF]
    assert sorted(predicted.outcome_id) == sorted(holdout.outcome_id)
    assert predicted.renew_probability.between(0, 1).all()

    labelled = predicted.merge(holdout[["outcome_id", "renewed"]].dropna())
    auc = area_under_roc(labelled.renewed, labelled.renew_probability)
    assert auc > 0.7
    assert read_stored_auc(tmp_path) == pytest.approx(auc, abs=0.005)


def test_dropout_model_meets_auc_threshold_on_holdout_period(
    spark, large_folder, tmp_path
):
    ground_truth = run_sql(
        f"""SELECT user_id, school_id,
            (count(DISTINCT ahead) FILTER (ahead BETWEEN -56 AND -1))::INT AS active_days,
            NOT bool_or(ahead BETWEEN 0 AND 55) AS dropped_out
        FROM (SELECT *, {to_utc_sql("moment")}::DATE - DATE '2026-01-01' AS ahead FROM ({DATED_ACTIVITY}))
        WHERE is_login GROUP BY ALL HAVING active_days > 0""",
        large_folder,
    )
    predicted = predictions.user_dropout_model(spark, large_folder, into=tmp_path)
    assert_same_rows(
        predicted.drop("dropout_probability"), ground_truth.drop_columns("dropped_out")
    )

    labelled = to_pandas(predicted).merge(ground_truth.to_pandas())
    auc = area_under_roc(labelled.dropped_out, labelled.dropout_probability)
    assert auc > 0.68
    assert read_stored_auc(tmp_path) == pytest.approx(auc, abs=0.005)


def dropout_features(spark, folder, logins, lessons):
    """Build dropout features for one school from per-user activity, in days before the cutoff."""
    cutoff = at("2026-01-01")
    sources = write_sources(
        folder,
        app_users=[make_user(key, 1) for key in logins],
        login_records=[
            (key, cutoff - age * DAY) for key in logins for age in logins[key]
        ],
        study_records=[
            (key, 60, cutoff - age * DAY) for key in lessons for age in lessons[key]
        ],
    )
    tables = Portfolio(spark, sources)
    return dropout.build_user_features(
        tables["app_users"], tables.all_activity(), cutoff.date()
    )


def test_dropout_features_count_distinct_days_at_period_boundaries(spark, tmp_path):
    rng = random.Random(3)
    boundaries = [
        56 * period + day
        for period in (-2, -1, 0, 1, 2, 3, 4, 9)
        for day in (1, 21, 22, 56)
    ]
    logins, lessons = (
        {key: rng.choices(boundaries, k=key) for key in range(40)} for _ in range(2)
    )
    expected = []
    for key in logins:
        for offset in (0, 56, 112):
            login_ages, study_ages = (
                {age - offset for age in days[key]} for days in (logins, lessons)
            )
            windows = (range(1, 57), range(1, 22), range(57, 113), range(113, 999))
            counts = [len(login_ages.intersection(window)) for window in windows]
            if counts[0]:
                cutoff = (at("2026-01-01") - offset * DAY).date()
                study_days = len(study_ages.intersection(windows[0]))
                idle_days = min(login_ages.intersection(windows[0]))
                tenure = min(max(login_ages), 365)
                dropped_out = login_ages.isdisjoint(range(-55, 1))
                expected.append(
                    (
                        key,
                        1,
                        cutoff,
                        *counts,
                        study_days,
                        idle_days,
                        tenure,
                        dropped_out,
                    )
                )
    features_df = dropout_features(spark, tmp_path, logins, lessons)
    assert collect_tuples(features_df, *features_df.columns[:11]) == sorted(expected)


def test_dropout_features_bound_shuffle_rows_and_users_per_task(spark, tmp_path):
    daily_activity = dict.fromkeys(range(100), range(1, 3 * 56 + 1))
    with patch.object(dropout, "materialize", wraps=materialize) as materialize_spy:
        dropout_features(spark, tmp_path / "usual", daily_activity, daily_activity)
        assert max(
            get_shuffle_row_counts(materialize_spy.call_args.args[0])
        ) <= 2 * 3 * len(daily_activity)
        with patch.object(dropout, "USERS_PER_TASK", 4):
            dropout_features(
                spark, tmp_path / "crowded", daily_activity, daily_activity
            )
        assert materialize_spy.call_args.args[0].rdd.getNumPartitions() >= 25


def test_forecast_beats_naive_last_week_baseline(spark, large_folder):
    ground_truth = run_sql(
        f"""SELECT school_id, DATE '2026-01-26' + 7 * n AS week_start,
            count(*) FILTER (ahead BETWEEN -7 AND -1) AS last_week_records,
            count(*) FILTER (ahead BETWEEN 7 * n AND 7 * n + 6) AS records
        FROM (SELECT *, {to_utc_sql("moment")}::DATE - DATE '2026-01-26' AS ahead,
            unnest([0, 1, 2, 3]) AS n FROM ({DATED_ACTIVITY}) WHERE NOT is_login)
        GROUP BY ALL HAVING bool_or(ahead BETWEEN -84 AND -1)""",
        large_folder,
    )
    forecast = predictions.study_volume_forecast(spark, large_folder)
    assert_same_rows(
        forecast.drop("forecast_records"), ground_truth.drop_columns("records")
    )

    weeks = to_pandas(forecast).merge(ground_truth.to_pandas())
    assert weeks.forecast_records.between(0, np.inf, inclusive="left").all()
    mae = (weeks.forecast_records - weeks.records).abs().mean()
    assert mae < 0.85 * (weeks.last_week_records - weeks.records).abs().mean()


def test_segments_are_non_empty_with_low_within_cluster_variance(spark, large_folder):
    segments_df = predictions.school_usage_segments(spark, large_folder)
    features_sql = f"""SELECT school_id, ln(1 + users_ever_login) AS log_users,
        ln(1 + study_hours) AS log_hours, least(days_since_last_active, 365) AS idle_days
        FROM ({SCHOOL_MART})"""
    assert_same_rows(segments_df.drop("segment"), run_sql(features_sql, large_folder))

    schools = to_pandas(segments_df)
    points = schools[["log_users", "log_hours", "idle_days"]].to_numpy(float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(schools.segment) == set(range(5))
    centroids = np.array(
        [points[schools.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == schools.segment).mean() > 0.99
    assert ((points - centroids[schools.segment]) ** 2).sum() < 0.25 * (points**2).sum()


def test_segments_and_stored_profiles_with_fewer_distinct_points_than_clusters(
    spark, tmp_path
):
    folder = write_sources(
        tmp_path,
        schools=[make_school(key) for key in (1, 2, 3)],
        app_users=[make_user(7, 3)],
        login_records=[(7, DEFAULT_AS_OF)],
    )
    segments_df = predictions.school_usage_segments(
        spark, folder, into=f"{tmp_path}/profiles"
    )
    assert collect_tuples(segments_df, "school_id", "segment") == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]
    profiles_df = spark.read.parquet(f"{tmp_path}/profiles/*")
    assert profiles_df.columns == [
        "segment",
        "schools",
        "log_users",
        "log_hours",
        "idle_days",
    ]
    assert collect_tuples(profiles_df) == [
        (0, 2, 0, 0, 365),
        (1, 1, pytest.approx(np.log(2)), 0, 0),
    ]


@pytest.mark.parametrize(
    ("report", "cutoff"),
    [
        (predictions.renewal_model, predictions.RENEWAL_CUTOFF),
        (predictions.user_dropout_model, predictions.DROPOUT_CUTOFF),
        (predictions.study_volume_forecast, predictions.FORECAST_CUTOFF),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, tmp_path, report, cutoff
):
    cutoff = datetime.combine(cutoff, time(), UTC)
    rows = awkward.tables()
    rows["renewal_outcomes"] = [
        (key, school_id, term_end and min(term_end, cutoff), renewed)
        for key, school_id, term_end, renewed in rows["renewal_outcomes"]
    ]
    pre_cutoff_rows = {
        "schools": [{**row, "expired_date": None} for row in rows["schools"]],
        "app_users": [(*row[:3], None, row[4], None) for row in rows["app_users"]],
        "login_records": [
            row for row in rows["login_records"] if row[1] and row[1] < cutoff
        ],
        "study_records": [
            row for row in rows["study_records"] if row[2] and row[2] < cutoff
        ],
        "renewal_outcomes": [
            row[:3] if row[2] == cutoff else row for row in rows["renewal_outcomes"]
        ],
    }
    full_result = report(spark, write_sources(tmp_path / "all", **rows)).toArrow()
    assert full_result.num_rows > 0
    assert full_result.columns[-1].null_count == 0
    assert_same_rows(
        report(spark, write_sources(tmp_path / "known", **pre_cutoff_rows)), full_result
    )


@pytest.mark.parametrize(
    ("label", "probability"), [(None, 0.5), (True, 1.0), (False, 0.0)]
)
def test_renewal_model_handles_unlabelled_or_single_class_data(
    spark, tmp_path, label, probability
):
    outcomes = [(1, 1, at("2025-01-01"), label), (2, None, at("2025-12-01"), None)]
    folder = write_sources(tmp_path, renewal_outcomes=outcomes)
    predicted = predictions.renewal_model(spark, folder)
    assert collect_tuples(predicted, "outcome_id", "renew_probability") == [
        (2, probability)
    ]


def test_explanations_recover_synthetic_churn_factors(spark, tmp_path):
    """The test data lowers renewal rates for state schools and those with placeholder accounts."""
    rng, keys = random.Random(6), range(1, 801)
    is_state = {key: key % 2 == 0 for key in keys}
    is_placeholder = {key: key % 4 < 2 for key in keys}
    folder = write_sources(
        tmp_path,
        schools=[
            make_school(key, school_type="B2G" if is_state[key] else "B2B")
            for key in keys
        ],
        app_users=[make_user(key, key, dummy=is_placeholder[key]) for key in keys],
        renewal_outcomes=[
            (
                key,
                key,
                DEFAULT_AS_OF - DAY,
                rng.random() > 0.5 * is_state[key] + 0.25 * is_placeholder[key],
            )
            for key in keys
        ],
    )
    factors = {key: [] for key in keys}
    expected_evidence = {
        "school_type": "State school",
        "accounts": "1 account(s), 100% placeholders and 0% teachers",
    }
    for row in collect_dicts(
        predictions.churn_explanations(spark, folder).orderBy("position")
    ):
        factors[row["school_id"]].append(row["factor"])
        if row["factor"]:
            assert row["evidence"] == expected_evidence[row["factor"]]
            assert row["log_odds_effect"] < 0
            assert row["probability_if_average"] > row["renew_probability"]
    for key in keys:
        expected_factors = ["school_type"] * is_state[key] + [
            "accounts"
        ] * is_placeholder[key]
        assert factors[key] == (expected_factors or [None])


def test_logins_are_not_a_churn_factor_for_recently_active_schools(spark, large_folder):
    explanations = to_pandas(predictions.churn_explanations(spark, large_folder))
    mart = run_sql(SCHOOL_MART, large_folder).to_pandas()
    assert set(explanations.school_id) == set(mart.school_id)
    has_login_factor = mart.school_id.isin(
        explanations[explanations.factor == "logins"].school_id
    )
    assert not has_login_factor[mart.days_since_last_active <= 7].any()
    assert has_login_factor[mart.days_since_last_active > 365].mean() > 0.95


def test_worklist_ranks_largest_expected_loss_first(spark, tmp_path):
    days_left = {1: 10, 2: 90, 3: 5, 4: 91, 5: -1}
    folder = write_sources(
        tmp_path,
        schools=[
            make_school(key, expired_date=DEFAULT_AS_OF + days * DAY)
            for key, days in days_left.items()
        ],
        app_users=[make_user(key, 2) for key in range(3)],
        login_records=[(key, DEFAULT_AS_OF) for key in range(3)],
    )
    worklist = predictions.renewal_worklist(spark, folder)
    expected = [(1, 2, 1.5), (2, 3, 0.0), (3, 1, 0.0)]
    assert (
        collect_tuples(worklist, "position", "school_id", "users_at_risk") == expected
    )


def test_future_dated_login_does_not_lower_worklist_rank_of_largest_school(
    spark, tmp_path
):
    folder = write_sources(
        tmp_path,
        schools=[
            make_school(key, expired_date=DEFAULT_AS_OF + key * DAY) for key in (1, 2)
        ],
        app_users=[make_user(0, 1), *(make_user(key, 2) for key in range(1, 6))],
        login_records=[
            *((key, DEFAULT_AS_OF) for key in range(5)),
            (5, DEFAULT_AS_OF + HOUR),
        ],
    )
    worklist = predictions.renewal_worklist(spark, folder)
    assert collect_tuples(worklist, "position", "school_id", "users_with_logins") == [
        (1, 2, 4),
        (2, 1, 1),
    ]


def test_null_start_date_is_reported_as_unknown_and_effects_are_additive(
    spark, tmp_path
):
    rng, keys = random.Random(9), range(1, 301)
    start_dates = {
        key: None if key % 3 == 0 else DEFAULT_AS_OF - 5 * key * DAY for key in keys
    }
    folder = write_sources(
        tmp_path,
        schools=[
            make_school(key, active_date=start) for key, start in start_dates.items()
        ],
        app_users=[make_user(key, key) for key in keys],
        login_records=[(key, DEFAULT_AS_OF - key * DAY) for key in keys],
        renewal_outcomes=[
            (
                key,
                key,
                DEFAULT_AS_OF - DAY,
                rng.random() < (0.8 if start_dates[key] else 0.2),
            )
            for key in keys
        ],
    )
    tables = Portfolio(spark, folder)
    inputs = (tables[name] for name in ("renewal_outcomes", "schools", "app_users"))
    features_df = materialize(renewal.build_term_features(*inputs, tables.activity()))
    model = renewal.train(features_df, DEFAULT_AS_OF, f"{tmp_path}/model")

    tenure_factors_df = renewal.explain(model, features_df).where(
        "factor = 'tenure' AND school_id % 3 = 0"
    )
    assert (
        collect_tuples(tenure_factors_df, "evidence")
        == [("Start of the contract unknown",)] * 100
    )

    scored = to_pandas(renewal.with_effects(model, features_df))
    log_odds = np.log(scored.renew_probability / (1 - scored.renew_probability))
    effect_sums = [
        sum(entry["effect"] for entry in effects) for effects in scored.effects
    ]
    assert effect_sums == pytest.approx(list(log_odds - log_odds.mean()), abs=1e-4)


def test_holiday_seasonality_effect_increases_with_user_count():
    def estimate_holiday_factor(num_users):
        weekly_counts = dict.fromkeys(range(-60, 0), 2 * num_users) | {-3: num_users}
        return estimate_weekly_seasonality(weekly_counts, horizon=4)[-3]

    factors = [estimate_holiday_factor(num_users) for num_users in range(1000)]
    assert (factors[0], round(factors[-1], 1)) == (1, 0.5)
    assert all(0 < step < 0.04 for step in -np.diff(factors))
