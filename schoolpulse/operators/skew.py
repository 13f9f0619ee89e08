"""Joins and group aggregates that keep partitions balanced when keys are skewed.

Most operators avoid skew by aggregating before they join. These helpers cover cases where every
row of a hot key must be joined, such as a shared account, a very large school, or a placeholder
number used by thousands of schools.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.session import get_shuffle_partitions

ROWS_PER_SALT = 20_000

# Caps per-key state. At the cap, a key with a third of all rows has under 0.02% of them per salt.
MAX_SALTS = 2048

# Caps the broadcast list of hot keys. Any key past the cap has less than 1 / MAX_HOT_KEYS of
# all rows and is joined without salting.
MAX_HOT_KEYS = 10_000

# Rows have only a few numeric columns, so this limit amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def _num_salts(df: DataFrame) -> int:
    """Return the salt count, using several per shuffle partition for an even hash distribution."""
    return min(4 * get_shuffle_partitions(df.sparkSession), MAX_SALTS)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a salted ``df.join(lookup, keys, how)``, where ``lookup`` has few rows per key.

    Rows with hot keys are distributed across salts, and only those keys' ``lookup`` rows are
    replicated per salt. Detecting hot keys scans the key columns of ``df``, unless ``key_counts``
    provides an approximate ``count`` per distinct key. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``. The join keys must have the same types on both sides.
    """
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(
            f"The key columns {list(keys)} differ in type between the two sides."
        )
    # Joining on a hash keeps the broadcast small regardless of key length, and is null-safe.
    key_hash = F.xxhash64(*keys).alias("_key")
    count = F.col("count")
    if key_counts is None:
        counts = df.groupBy(key_hash).count().filter(count > rows_per_salt)
    else:
        frequent_keys = key_counts.filter(count > rows_per_salt)
        counts = frequent_keys.groupBy(key_hash).agg(F.sum(count).alias("count"))
    salts_per_key = F.least(F.ceil(count / rows_per_salt), F.lit(_num_salts(df))).alias(
        "_salts"
    )
    top_keys = counts.orderBy(count.desc(), "_key").limit(MAX_HOT_KEYS)
    hot_keys = F.broadcast(top_keys.select("_key", salts_per_key))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.select("*", key_hash).join(hot_keys, "_key", "left")
        return with_salt_counts.select(*side.columns, salt.alias("_salt"))

    salt_count = F.coalesce("_salts", F.lit(1))
    # The input partition ID spreads identical rows across salts and is stable on task retries.
    row_salt = F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), salt_count)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    joined = add_salt(df, row_salt).join(
        add_salt(lookup, all_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def fetch_records(
    records: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``records`` to a narrow ``lookup`` of a few keys, each with an approximate ``count``.

    ``lookup`` is counted first, so it should be materialized. ``records`` is shuffled only if
    ``lookup`` is too large to broadcast.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return records.join(F.broadcast(lookup), list(keys))
    return lookup_join(records, lookup, keys, key_counts=lookup)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without shuffling a group to one task.

    Rows are salted by ``spread_by``, which should vary within a group. A group's aggregates are
    replicated for each of its salts and joined back. They are null for rows with a null key and
    for groups that fail ``having``.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(_num_salts(df))))
    groups = (
        salted.filter(reduce(and_, (F.col(key).isNotNull() for key in keys)))
        .groupBy(*keys)
        .agg(*aggregates, F.collect_set("_salt").alias("_salt"))
    )
    if having is not None:
        groups = groups.filter(having)
    # Deduplicating marks the join key as unique, so Spark prunes the join if no aggregate is used.
    replicated = groups.withColumn("_salt", F.explode("_salt")).dropDuplicates(
        [*keys, "_salt"]
    )
    agg_columns = [name for name in groups.columns if name not in salted.columns]
    return salted.join(replicated, [*keys, "_salt"], "left").select(
        *df.columns, *agg_columns
    )
