"""Entity resolution: merge schools that share an NPSN (national school ID) into one customer."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.operators import scoring
from schoolpulse.operators.mart import with_activity, with_user_summary
from schoolpulse.operators.skew import with_group_aggregates
from schoolpulse.operators.snapshots import Snapshots
from schoolpulse.rules import DEFAULT_RULES, Rules


def with_survivor_id(schools: DataFrame) -> DataFrame:
    """Add ``survivor_id``, the ID of the customer's canonical record, to each valid school.

    The survivor has the latest contract expiry, with ties broken by lowest ID. A school with a
    null or placeholder NPSN (no digit from 1 to 9) is its own survivor.
    """
    latest_expiry_first = F.struct(
        F.isnull("expired_date"), -F.unix_micros("expired_date"), "school_id"
    )
    with_npsn_stats = with_group_aggregates(
        schools.withColumn(
            "number", F.when(F.col("npsn").rlike("[1-9]"), F.col("npsn"))
        ),
        ["number"],
        [
            F.min(latest_expiry_first).school_id.alias("winner"),
            F.count("*").alias("members"),
        ],
        spread_by="school_id",
        having=F.col("members") > 1,
    )
    return with_npsn_stats.select(
        *schools.columns, F.coalesce("winner", "school_id").alias("survivor_id")
    )


def customer_mart(
    members: DataFrame,
    snapshots: Snapshots,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one scored row per survivor in ``members``, combining its member schools' users.

    Each user belongs to one school, so re-aggregating the raw school rollups gives exact customer
    totals without rescanning accounts or activity records. Cleaning is applied afterwards.
    """
    customer_key = F.col("survivor_id").alias("school_id")
    survivor_lookup = members.select("school_id", "survivor_id")

    def aggregate_by_customer(
        rollup: DataFrame, *keys: str, **agg_funcs: str
    ) -> DataFrame:
        aggregates = (
            F.call_function(func, F.col(name)).alias(name)
            for name, func in agg_funcs.items()
        )
        return (
            rollup.join(survivor_lookup, "school_id")
            .groupBy(customer_key, *keys)
            .agg(*aggregates)
        )

    user_counts = aggregate_by_customer(
        snapshots.user_counts,
        "user_type_id",
        user_count="sum",
        active_count="sum",
        dummy_count="sum",
    )
    logins = aggregate_by_customer(
        snapshots.login_rollup,
        users_tracked="sum",
        school_last_active="max",
        school_first_active="min",
    )
    study = aggregate_by_customer(
        snapshots.study_rollup, total_duration_seconds="sum", last_study_date="max"
    )

    is_survivor = F.col("school_id") == F.col("survivor_id")
    customers = members.groupBy(customer_key).agg(
        *(
            F.max(F.when(is_survivor, F.col(name))).alias(name)
            for name in ("school_name", "npsn", "expired_date", "degree_id")
        ),
        F.count("*").alias("members"),
        F.min("active_date").alias("active_date"),
        (F.count_if("has_package") > 0).alias("has_package"),
    )
    enriched = with_activity(
        with_user_summary(customers, user_counts, rules), logins, study, as_of
    )
    return scoring.score(enriched, as_of, rules)
