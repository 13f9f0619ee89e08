"""Approximate aggregates over the full activity history, using compact, mergeable sketches.

``schools`` holds the schools retained by ``cleaning`` and ``activity`` is an ``activity_log``.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.timestamps import timestamp_column, format_month, utc_month
from schoolpulse.operators import scoring
from schoolpulse.operators.cubes import build_labelled_cube
from schoolpulse.operators.rollups import filter_eligible_users
from schoolpulse.operators.skew import lookup_join

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's rank error is at most 1/2000 of the group size.
QUANTILE_ACCURACY = 2000


def _get_user_degrees(schools: DataFrame, users: DataFrame) -> DataFrame:
    degrees = schools.select("school_id", scoring.degree().alias("degree"))
    return lookup_join(filter_eligible_users(users), degrees, ["school_id"]).drop(
        "school_id"
    )


def build_active_user_sketches(
    schools: DataFrame, users: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return the exact record count and a HyperLogLog sketch of users per month and degree."""
    return (
        activity.groupBy("user_id", utc_month("at").alias("month"))
        .count()
        .join(_get_user_degrees(schools, users), "user_id")
        .groupBy("month", "degree")
        .agg(
            F.sum("count").alias("records"),
            F.hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
        )
        .select(
            format_month("month").alias("activity_month"), "degree", "records", "users"
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct users per month and degree, including all subtotals."""
    return build_labelled_cube(
        sketches,
        ["activity_month", "degree"],
        {
            "records": F.sum("records"),
            "approx_users": F.hll_sketch_estimate(F.hll_union_agg("users")),
        },
    )


def estimate_duration_quantiles(
    schools: DataFrame,
    users: DataFrame,
    study: DataFrame,
    as_of: datetime,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of positive study durations per month and degree."""
    valid = study.filter(
        (F.col("duration") > 0) & (F.col("created_at") <= timestamp_column(as_of))
    )
    records = valid.select(
        "user_id", "duration", utc_month("created_at").alias("month")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        lookup_join(records, _get_user_degrees(schools, users), ["user_id"])
        .groupBy("month", "degree")
        .agg(
            F.count("*").alias("records"),
            F.percentile_approx("duration", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            format_month("month").alias("study_month"),
            "degree",
            "records",
            *(
                F.col("estimates")[index].alias(f"p{p}")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    users: DataFrame, study: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the accounts that produce at least ``min_share`` of all study records.

    At most ``1 / min_share`` accounts can qualify, so each task emits only that many candidates.
    Counts are exact because partial aggregation on a single column is cheap.
    """
    counts = (
        study.filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("approx_records"))
    )
    heavy_hitters = (
        counts.orderBy(F.desc("approx_records"), "user_id")
        .limit(math.ceil(1 / min_share))
        .withColumn("total_records", counts.agg(F.sum("approx_records")).scalar())
        .filter(F.col("approx_records") / F.col("total_records") >= min_share)
    )
    accounts = users.select(F.col("id").alias("user_id"), "school_id")
    matched_accounts = accounts.join(F.broadcast(heavy_hitters), "user_id", "left_semi")
    return heavy_hitters.join(matched_accounts, "user_id", "left").select(
        "user_id", "school_id", "approx_records", "total_records"
    )
