"""Benchmark each school's study hours against schools of the same education level and size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.operators.skew import lookup_join
from schoolpulse.session import materialize

PEER_GROUP_KEYS = ["degree", "school_size"]


def peer_benchmark(mart: DataFrame) -> DataFrame:
    """Compute each school's peer group size, exact peer median and percent rank by study hours.

    There are only a few peer groups, so sorting each in a single task would not scale. Instead,
    schools are counted per distinct value, the values are bucketed, and each bucket's running
    count is offset by the total of the lower buckets.
    """
    schools = materialize(mart.select("school_id", *PEER_GROUP_KEYS, "study_hours"))
    # Hours are derived from whole seconds, so the distinct values per bucket and the number of
    # buckets both stay near the square root of the maximum number of seconds.
    bucket = F.floor(F.sqrt(F.col("study_hours") * 3600)).alias("band")
    value_counts = schools.groupBy(*PEER_GROUP_KEYS, "study_hours", bucket).agg(
        F.count("*").alias("n")
    )

    peer_window = Window.partitionBy(*PEER_GROUP_KEYS)
    bucket_offsets = (
        value_counts.groupBy(*PEER_GROUP_KEYS, "band")
        .agg(F.sum("n").alias("n"))
        .select(
            *PEER_GROUP_KEYS,
            "band",
            (F.sum("n").over(peer_window.orderBy("band")) - F.col("n")).alias(
                "in_lower_bands"
            ),
            F.sum("n").over(peer_window).alias("peer_count"),
        )
    )
    bucket_window = Window.partitionBy(*PEER_GROUP_KEYS, "band").orderBy("study_hours")
    ranks = value_counts.join(bucket_offsets, [*PEER_GROUP_KEYS, "band"]).withColumn(
        "below", F.col("in_lower_bands") + F.sum("n").over(bucket_window) - F.col("n")
    )

    count_below = F.col("below")
    peer_count = F.col("peer_count")

    def get_value_at(index: Column) -> Column:
        return F.max(F.when(count_below <= index, F.col("study_hours")))

    median_index = (peer_count - 1) / 2
    median = (
        get_value_at(F.floor(median_index)) + get_value_at(F.ceil(median_index))
    ) / 2
    # Small enough to broadcast: one row per degree label and size band.
    medians = F.broadcast(
        ranks.groupBy(*PEER_GROUP_KEYS).agg(median.alias("peer_median"))
    )
    peer_stats = ranks.join(medians, PEER_GROUP_KEYS).select(
        *PEER_GROUP_KEYS,
        "study_hours",
        "peer_count",
        "peer_median",
        F.zeroifnull(F.try_divide(count_below, peer_count - 1)).alias("share_below"),
    )
    benchmarked = lookup_join(schools, peer_stats, [*PEER_GROUP_KEYS, "study_hours"])
    return benchmarked.select(
        *schools.columns, "peer_count", "peer_median", "share_below"
    )
