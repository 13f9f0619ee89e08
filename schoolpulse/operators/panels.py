"""Metrics for the dashboard panels.

Each panel takes mart rows with the facet filters already applied. Count-based panels also accept
the output of ``preaggregate_mart``, so that a whole dashboard needs only one scan of the mart.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.functions.arithmetic import percent, sum_or_zero
from schoolpulse.functions.text import position_in_list
from schoolpulse.functions.timestamps import to_utc, utc_date
from schoolpulse.operators import scoring
from schoolpulse.operators.digest import window_name
from schoolpulse.operators.ordering import (
    SortKeys,
    contract_start_order,
    top_n,
    top_n_per_group,
)
from schoolpulse.operators.selections import FACET_COLUMNS, join_selections
from schoolpulse.rules import (
    CHURN_RISKS,
    CONTRACT_STATUSES,
    DEFAULT_RULES,
    DEGREES,
    ENGAGEMENT_TIERS,
    Rules,
)

MAX_LABEL_LENGTH = 30

_LEADERBOARD_COLUMNS = ("degree", "study_hours", "total_real_users")


def preaggregate_mart(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate the mart by the dimensions of the count-based panels, adding ``school_count``.

    The output size depends on the cardinality of those dimensions, not on the number of schools.
    """
    urgent_days_left = F.when(
        scoring.expires_within(rules.urgent_days), F.col("days_to_expire")
    )
    return mart.groupBy(
        "contract_status",
        "degree",
        "school_type",
        "engagement_tier",
        "churn_risk",
        "is_ghost_school",
        "acquisition_year",
        urgent_days_left.alias("days_to_expire"),
    ).agg(
        F.count("*").alias("school_count"),
        sum_or_zero("users_ever_login").alias("users_ever_login"),
    )


def _count_schools(mart: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression that counts schools, optionally filtered by ``condition``."""
    weight = F.col("school_count") if "school_count" in mart.columns else F.lit(1)
    return sum_or_zero(weight if condition is None else F.when(condition, weight))


def _count_by(mart: DataFrame, *keys: str) -> DataFrame:
    return (
        mart.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(_count_schools(mart).alias("n"))
    )


def _histogram(
    mart: DataFrame, column: str, labels: Sequence[str], by_size: bool
) -> DataFrame:
    """Count schools per label, including labels with no schools.

    Rows are ranked by descending count and then alphabetically if ``by_size`` is set, and in
    ``labels`` order otherwise.
    """
    bins = []
    for index, label in enumerate(labels):
        school_count = _count_schools(mart, F.col(column) == label)
        sort_key = -school_count if by_size else F.lit(index)
        bins.append(
            F.struct(
                sort_key.alias("rank"),
                F.lit(label).alias(column),
                school_count.alias("n"),
            )
        )
    return (
        mart.agg(
            F.sort_array(F.array(*bins)).alias("bars"),
            _count_schools(mart).alias("total_schools"),
        )
        .select(F.posexplode("bars"), "total_schools")
        .select(
            f"col.{column}",
            "col.n",
            "total_schools",
            (F.col("pos") + 1).alias("position"),
        )
    )


def headline_kpis(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a single row with the six KPIs shown at the top of the dashboard."""
    conditions = {
        "active_schools": scoring.is_active(),
        "expired_schools": ~scoring.is_active(),
        "ghost_schools": F.col("is_ghost_school"),
        "high_engagement": F.col("engagement_tier") == "High",
        window_name(rules.urgent_days): scoring.expires_within(rules.urgent_days),
    }
    return mart.agg(
        *(
            _count_schools(mart, condition).alias(name)
            for name, condition in conditions.items()
        ),
        sum_or_zero("users_ever_login").alias("users_ever_login"),
    )


def contract_status_share(mart: DataFrame) -> DataFrame:
    """Return the count and percentage of each contract status present, largest first."""
    share = (F.col("n") * 100 / F.col("total_schools")).alias("pct")
    return (
        _histogram(mart, "contract_status", CONTRACT_STATUSES, by_size=True)
        .filter(F.col("n") > 0)
        .select("contract_status", "n", "total_schools", share, "position")
    )


def type_by_status(mart: DataFrame) -> DataFrame:
    """Count schools by business type and contract status."""
    return _count_by(mart, "school_type", "contract_status")


def degree_by_status(mart: DataFrame) -> DataFrame:
    """Count schools by education level and contract status, with each level's chart position."""
    counts = _count_by(mart, "degree", "contract_status")
    return counts.withColumn("position", position_in_list(F.col("degree"), DEGREES))


def churn_risk_histogram(mart: DataFrame) -> DataFrame:
    """Count schools at each of the four risk levels, most severe first."""
    return _histogram(mart, "churn_risk", CHURN_RISKS, by_size=False).drop(
        "total_schools"
    )


def engagement_histogram(mart: DataFrame) -> DataFrame:
    """Count schools in each of the four engagement tiers, largest first."""
    return _histogram(mart, "engagement_tier", ENGAGEMENT_TIERS, by_size=True).drop(
        "total_schools"
    )


def _filter_charted_cohorts(mart: DataFrame, rules: Rules) -> DataFrame:
    return mart.filter(F.col("acquisition_year") >= rules.first_cohort_year)


def acquisition_cohorts(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count schools by acquisition year."""
    return _count_by(_filter_charted_cohorts(mart, rules), "acquisition_year")


def acquisition_by_type(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count schools by acquisition year and business type."""
    return _count_by(
        _filter_charted_cohorts(mart, rules), "acquisition_year", "school_type"
    )


def acquisition_growth(
    mart: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each cohort's year-over-year growth ratio and percentage of expired contracts.

    For the current year (``year_complete`` is false), year-to-date contract starts up to ``as_of``
    are compared with the same period of the prior year. ``growth`` is null for future years and
    where there is no prior-year baseline.
    """
    as_of_date = to_utc(as_of).date()
    year = F.col("acquisition_year")
    school_count = _count_schools(mart)
    expired_count = _count_schools(mart, ~scoring.is_active())
    ytd_count = _count_schools(
        mart, F.date_format(utc_date("active_date"), "MM-dd") <= f"{as_of_date:%m-%d}"
    )
    prior_year_window = (
        Window.partitionBy("school_type").orderBy(year).rangeBetween(-1, -1)
    )
    full_year_growth, ytd_growth = (
        F.try_divide(column, F.sum(column).over(prior_year_window))
        for column in ("n", "to_date")
    )
    growth = F.when(year < as_of_date.year, full_year_growth).when(
        year == as_of_date.year, ytd_growth
    )
    cohorts = (
        mart.filter(F.col("school_type").isNotNull())
        .groupBy(year, "school_type")
        .agg(
            school_count.alias("n"),
            percent(expired_count, school_count).alias("churn_pct"),
            ytd_count.alias("to_date"),
        )
        .withColumns({"growth": growth, "year_complete": year < as_of_date.year})
    )
    return _filter_charted_cohorts(cohorts, rules).drop("to_date")


def churn_rate_by_type(mart: DataFrame) -> DataFrame:
    """Compute the percentage of expired contracts per business type."""
    school_count = _count_schools(mart)
    expired_count = _count_schools(mart, ~scoring.is_active())
    return (
        mart.filter(F.col("school_type").isNotNull())
        .groupBy("school_type")
        .agg(
            school_count.alias("total_schools"),
            expired_count.alias("expired_schools"),
            percent(expired_count, school_count).alias("churn_pct"),
        )
    )


def study_leaderboard(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the top schools by study hours, with a ``label`` truncated to fit a chart axis."""
    schools_with_study = mart.filter(F.col("study_hours") > 0)
    candidates = schools_with_study.select(
        "school_id", "school_name", "active_date", *_LEADERBOARD_COLUMNS
    )
    return _format_leaderboard(
        top_n(candidates, _leaderboard_order(), rules.leaderboard_size)
    )


def saved_leaderboards(
    mart: DataFrame, saved_filters: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the ``study_leaderboard`` for each saved filter over the full mart.

    A filter's top N can only come from the top N of each facet combination, so only those rows
    are joined to the filters.
    """
    sort_keys = _leaderboard_order()
    limit = rules.leaderboard_size
    schools_with_study = mart.filter(F.col("study_hours") > 0)
    candidates = top_n_per_group(
        schools_with_study, list(FACET_COLUMNS.values()), sort_keys, limit
    )
    matched = join_selections(
        candidates, saved_filters.select("filter_id", *FACET_COLUMNS)
    )
    return _format_leaderboard(
        top_n_per_group(matched, ["filter_id"], sort_keys, limit), "filter_id"
    )


def _leaderboard_order() -> SortKeys:
    return [-F.col("study_hours"), *contract_start_order()]


def _format_leaderboard(top_schools: DataFrame, *keys: str) -> DataFrame:
    label = F.substring("school_name", 1, MAX_LABEL_LENGTH).alias("label")
    return top_schools.select(
        *keys, "position", "school_id", "school_name", label, *_LEADERBOARD_COLUMNS
    )


def unpivot_panel(name: str, panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot to ``panel, label, measure, amount`` so that panels of any schema can be unioned."""
    measures = [column for column in panel.columns if column not in (*keys, "position")]
    label = F.concat_ws("|", *keys) if keys else F.lit("all")
    return panel.select(
        F.lit(name).alias("panel"),
        label.alias("label"),
        *(F.col(measure).cast("double") for measure in measures),
    ).unpivot(["panel", "label"], measures, "measure", "amount")
