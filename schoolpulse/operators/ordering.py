"""Top-N, row numbering and union helpers that avoid global windows and full-table shuffle joins."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.session import create_local_df, materialize

SortKeys = Sequence[Column | str]


def contract_start_order(id_column: str = "school_id") -> SortKeys:
    """Return sort keys for ascending contract start date, nulls last, with ties broken by id."""
    return [F.col("active_date").isNull(), "active_date", id_column]


def top_n(df: DataFrame, sort_keys: SortKeys, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, with a 1-based ``position``.

    Each task emits only its local top rows, which avoids a full sort.
    """
    keyed_row = F.struct(
        F.struct(*sort_keys).alias("key"), F.struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*sort_keys)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(keyed_row)).alias("sorted"))
        .select(F.posexplode("sorted.row"))
        .select((F.col("pos") + 1).alias("position"), "col.*")
    )


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], sort_keys: SortKeys, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ordered and numbered as in ``top_n``.

    For a ``limit`` of up to 1,000, Spark applies the group limit in each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*sort_keys))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def with_global_row_number(df: DataFrame, sort_keys: SortKeys) -> DataFrame:
    """Add a consecutive, 1-based ``position`` to all rows in ascending order.

    The sort is range-partitioned, and each partition is offset by the row count of those before
    it. The sorted data is checkpointed because recomputing it could pick different range bounds.
    """
    sorted_df = materialize(
        df.orderBy(*sort_keys).select(
            "*",
            F.spark_partition_id().alias("_partition"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_row"), F.count("*")).collect()
    )
    start_positions = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = create_local_df(
        df.sparkSession,
        (
            (partition_id, start - min_row_id)
            for (partition_id, min_row_id, _), start in zip(
                partition_stats, start_positions
            )
        ),
        schemas.make_schema(_partition=schemas.INT, _shift=schemas.LONG),
    )
    return sorted_df.join(F.broadcast(offsets), "_partition").select(
        (F.col("_row") + F.col("_shift")).alias("position"), *df.columns
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(*dfs)
    return unioned.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )
