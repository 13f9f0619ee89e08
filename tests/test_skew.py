"""Check that skew-handling helpers match plain Spark operations and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from schoolpulse.operators import selections
from schoolpulse.operators.ordering import top_n, with_global_row_number
from schoolpulse.operators.skew import lookup_join, with_group_aggregates
from schoolpulse.queries import dashboard_sql
from schoolpulse.queries.portfolio import Portfolio
from tests.comparison import assert_same_rows, run_sql
from tests.rows import collect_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 7 on 2/3 of rows, null on 1/6 and many rare keys on the rest."""
    bucket = F.col("id") % 6
    key = F.when(bucket < 4, 7).when(bucket == 4, F.col("id") % 500)
    return spark.range(NUM_ROWS, numPartitions=40).withColumn("key", key)


def get_largest_task_share(df):
    partition_ids = [
        pid for *_, pid in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def labels(spark):
    return spark.range(300).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_unsalted_join(spark, skewed, how):
    salted_df = lookup_join(skewed, labels(spark), ["key"], how, rows_per_salt=50)
    assert_same_rows(salted_df, skewed.join(labels(spark), "key", how))


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, skewed):
    duplicates_df = skewed.select("key")
    assert (
        get_largest_task_share(duplicates_df.join(labels(spark), "key", "left")) > 0.66
    )
    salted_df = lookup_join(
        duplicates_df, labels(spark), ["key"], "left", rows_per_salt=50
    )
    assert get_largest_task_share(salted_df) < 0.5


def test_lookup_join_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="differ in type"):
        lookup_join(
            skewed, labels(spark).withColumn("key", F.col("key").cast("int")), ["key"]
        )


def test_group_aggregates_match_window_function_and_distribute_hot_key(skewed):
    totals_df = with_group_aggregates(
        skewed, ["key"], [F.sum("id").alias("total")], spread_by="id"
    )
    window_total = F.when(
        F.isnotnull("key"), F.sum("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(totals_df, skewed.withColumn("total", window_total))
    assert get_largest_task_share(totals_df) < 0.5


def test_rows_are_numbered_across_partitions(skewed):
    order_by = [F.isnull("key"), "key", -F.col("id")]
    sorted_rows = sorted(
        collect_tuples(skewed), key=lambda row: (row[1] is None, row[1], -row[0])
    )
    expected = [(position, *row) for position, row in enumerate(sorted_rows, 1)]
    assert collect_tuples(with_global_row_number(skewed, order_by)) == expected
    assert collect_tuples(top_n(skewed, order_by, 25)) == expected[:25]


def test_saved_search_hits_match_sql_when_too_large_to_broadcast(spark, awkward_folder):
    tables = Portfolio(spark, awkward_folder)
    filters_df = tables["saved_filters"]
    hits_df = selections.saved_search_hits(
        tables.scored(), filters_df, max_broadcast_bytes=0
    )
    assert_same_rows(hits_df, run_sql(dashboard_sql.SAVED_SEARCH_HITS, awkward_folder))
