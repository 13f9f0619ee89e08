"""Detect duplicate school records among the cleaned schools without an all-pairs comparison."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.operators.components import connected_components
from schoolpulse.operators.ordering import union_by_name
from schoolpulse.operators.skew import lookup_join, with_group_aggregates
from schoolpulse.session import materialize

# Names are compared in blocks of this many characters, with the text outside each block hashed,
# so that shuffle size grows linearly rather than quadratically with name length.
BLOCK_LENGTH = 64


def find_linked_groups(schools: DataFrame) -> DataFrame:
    """Group schools that are transitively linked by national school number (NPSN), email or phone.

    Each school gets an edge only to the minimum id that shares a value with it. This yields the
    same connected components as linking all pairs.
    """
    identifier_map = F.create_map(
        *(F.lit("npsn"), F.lower(F.trim("npsn"))),
        *(F.lit("email"), F.lower(F.trim("email"))),
        *(F.lit("phone"), F.regexp_replace("phone_number", "[^0-9]", "")),
    )
    identifiers = schools.select(
        "school_id", F.explode(identifier_map).alias("kind", "value")
    )
    shared_identifiers = with_group_aggregates(
        identifiers.filter(F.col("value").rlike("[a-z1-9]")),
        ["kind", "value"],
        [F.min("school_id").alias("lowest"), F.count("*").alias("holders")],
        spread_by="school_id",
        having=F.col("holders") > 1,
    )
    components = connected_components(
        shared_identifiers.filter(F.isnotnull("lowest")).select("school_id", "lowest")
    )
    members = schools.join(
        components, F.col("school_id") == F.col("node"), "left"
    ).select("school_id", F.coalesce("root", "school_id").alias("group_id"))
    group_size = F.count("*").alias("group_size")
    with_size = with_group_aggregates(
        members, ["group_id"], [group_size], "school_id", F.col("group_size") > 1
    )
    return with_size.fillna({"group_size": 1})


def find_similar_names(schools: DataFrame) -> DataFrame:
    """Find schools whose names are within edit distance 1, ignoring case and punctuation.

    ``matches`` counts the other matching schools. ``best_match_id`` is the closest match, with
    ties broken by lowest id.
    """
    name_key = F.regexp_replace(F.lower("school_name"), "[^a-z0-9]", "").alias(
        "name_key"
    )
    normalized = materialize(
        schools.select("school_id", name_key).filter(F.col("name_key") != "")
    )
    name_keys = normalized.groupBy("name_key").agg(
        F.count("*").alias("holders"), F.min("school_id").alias("lowest")
    )
    # Spark pushes the rank limit below the shuffle, keeping two rows per key in each task.
    row_number = F.row_number().over(
        Window.partitionBy("name_key").orderBy("school_id")
    )
    second_rows = normalized.withColumn("place", row_number).filter(F.col("place") == 2)
    stat_columns = ["holders", "lowest", "second", "near", "nearest"]
    matched_keys = (
        union_by_name(
            name_keys,
            second_rows.withColumnRenamed("school_id", "second"),
            _match_within_one_edit(name_keys),
        )
        .groupBy("name_key")
        .agg(*(F.max(column).alias(column) for column in stat_columns))
        .withColumn("matches", F.col("holders") - 1 + F.zeroifnull("near"))
        .filter(F.col("matches") > 0)
    )
    exact_match_id = F.when(
        F.col("school_id") == F.col("lowest"), F.col("second")
    ).otherwise(F.col("lowest"))
    return lookup_join(normalized, matched_keys, ["name_key"]).select(
        "school_id",
        "name_key",
        "matches",
        F.coalesce(exact_match_id, "nearest").alias("best_match_id"),
        exact_match_id.isNull().cast("int").alias("distance"),
    )


def _generate_deletion_variants(name_keys: DataFrame) -> DataFrame:
    """Emit each block of each key unchanged (null ``cut``) and once per deleted character."""
    key, start, delete_pos, block_text = (
        F.col(name) for name in ("name_key", "start", "cut", "piece")
    )
    block_starts = F.sequence(F.lit(0), F.length(key), F.lit(BLOCK_LENGTH))
    blocks = name_keys.withColumn("start", F.explode(block_starts))

    def extract_blocks(length: int) -> DataFrame:
        context = F.concat_ws(
            ":", F.substring(key, 1, start), F.substr(key, start + length + 1)
        )
        return blocks.select(
            "lowest",
            "holders",
            F.when(context != ":", F.unhex(F.sha2(context, 256))).alias("surroundings"),
            F.substring(key, start + 1, length).alias("piece"),
        )

    positions = F.sequence(F.lit(1), F.least(F.length(block_text), F.lit(BLOCK_LENGTH)))
    # Deleting any character in a run of repeats gives the same variant, so only the last one
    # counts as an insertion.
    is_last_in_run = F.substring(block_text, delete_pos, 1) != F.substring(
        block_text, delete_pos + 1, 1
    )
    variant = F.concat(
        F.substring(block_text, 1, delete_pos - 1), F.substr(block_text, delete_pos + 1)
    )
    return union_by_name(
        extract_blocks(BLOCK_LENGTH),
        extract_blocks(BLOCK_LENGTH + 1)
        .filter(block_text != "")
        .withColumn("cut", F.explode(positions))
        .withColumns({"piece": variant, "inserts": is_last_in_run}),
    )


def _match_within_one_edit(name_keys: DataFrame) -> DataFrame:
    """Count the schools at edit distance 1 (``near``) and get their min id (``nearest``) per key.

    Two keys differ by a substitution if deleting the same position from both gives the same text,
    and by an insertion if a deletion variant of one equals the other. The number of rows sharing
    a variant is bounded by alphabet size times block length, and they are aggregated rather than
    joined pairwise.
    """
    variant_window = Window.partitionBy("piece", "surroundings")
    deletion_window = Window.partitionBy("piece", "surroundings", "cut")
    ordered_window = deletion_window.orderBy("lowest")
    school_count = F.col("holders")
    min_id = F.col("lowest")
    is_insertion = F.col("inserts")
    is_original = F.isnull("cut")

    def aggregate_indel_matches(
        agg_func: Callable[[Column], Column], value: Column
    ) -> Column:
        longer_matches = agg_func(F.when(is_insertion, value)).over(variant_window)
        shorter_matches = agg_func(F.when(is_original, value)).over(variant_window)
        return F.when(is_original, longer_matches).when(is_insertion, shorter_matches)

    first_id = F.first(min_id).over(ordered_window)
    min_substitution_id = F.when(
        min_id == first_id, F.lead(min_id).over(ordered_window)
    ).otherwise(first_id)
    substitution_count = F.sum(school_count).over(deletion_window) - school_count
    neighbours = (
        _generate_deletion_variants(name_keys)
        .withColumn("company", F.count("*").over(variant_window))
        .filter(F.col("company") > 1)
        .select(
            min_id,
            (
                substitution_count
                + F.zeroifnull(aggregate_indel_matches(F.sum, school_count))
            ).alias("near"),
            F.least(min_substitution_id, aggregate_indel_matches(F.min, min_id)).alias(
                "nearest"
            ),
        )
        .groupBy("lowest")
        .agg(F.sum("near").alias("near"), F.min("nearest").alias("nearest"))
    )
    return name_keys.join(neighbours, "lowest").select("name_key", "near", "nearest")
