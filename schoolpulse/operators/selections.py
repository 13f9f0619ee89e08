"""Filter mart schools by facets, name search and analysts' saved selections."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.functions.arithmetic import sum_or_zero
from schoolpulse.functions.text import (
    first_match,
    matches_search,
    position_in_list,
    search_pattern,
)
from schoolpulse.operators.ordering import union_by_name
from schoolpulse.operators.skew import lookup_join
from schoolpulse.rules import (
    ALERT_TYPES,
    CONTRACT_STATUSES,
    DEGREES,
    ENGAGEMENT_TIERS,
    SCHOOL_TYPES,
)
from schoolpulse.session import materialize

# Maps each facet to the mart column it filters.
FACET_COLUMNS = {
    "statuses": "contract_status",
    "degrees": "degree",
    "school_types": "school_type",
    "tiers": "engagement_tier",
}
SEARCH_COLUMNS = (
    "school_name",
    "degree",
    "school_type",
    "contract_status",
    "days_to_expire",
    "total_real_users",
    "study_hours",
    "engagement_tier",
    "churn_risk",
    "acquisition_year",
)
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Up to this many patterns are inlined as literals and compiled once. The rest compile per row.
MAX_LITERAL_SEARCHES = 100


@dataclass(frozen=True)
class Facets:
    """Allowed values for each facet. Empty lists and null values match nothing."""

    statuses: Sequence[str] = CONTRACT_STATUSES
    degrees: Sequence[str] = DEGREES
    school_types: Sequence[str] = SCHOOL_TYPES
    tiers: Sequence[str] = ENGAGEMENT_TIERS


DEFAULT_FACETS = Facets()


def apply_facets(mart: DataFrame, facets: Facets = DEFAULT_FACETS) -> DataFrame:
    """Return the mart rows that match all four facet filters."""
    masks = (
        F.col(column).isin(*getattr(facets, name))
        for name, column in FACET_COLUMNS.items()
    )
    return mart.filter(reduce(and_, masks))


def facet_values(mart: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the distinct degrees and alert types, numbered in display order."""
    degrees = mart.select(
        F.lit("degree").alias("facet"), F.col("degree").alias("facet_value")
    )
    alert_types = alerts.select(
        F.lit("alert_type").alias("facet"), F.col("alert_type").alias("facet_value")
    )
    rule_rank = position_in_list(F.col("facet_value"), ALERT_TYPES)
    facet_window = Window.partitionBy("facet").orderBy(rule_rank, "facet_value")
    values = union_by_name(degrees, alert_types).distinct()
    return values.withColumn("position", F.row_number().over(facet_window))


def search_schools(mart: DataFrame, search_text: str | None) -> DataFrame:
    """Return schools whose name contains a regex match, or all schools if the search is empty."""
    matches = mart.filter(matches_search(F.col("school_name"), search_text))
    return matches.select("school_id", *SEARCH_COLUMNS)


def join_selections(
    schools: DataFrame,
    selections: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join schools to the saved selections whose facets they match.

    Each selection is exploded into its allowed facet combinations to make this an equi-join.
    Key cardinality is low, so it uses a broadcast join if they fit and a salted join otherwise.
    """
    exploded = selections
    for name, column in FACET_COLUMNS.items():
        values = F.array_distinct(F.array_compact(name))
        exploded = exploded.withColumn(column, F.explode(values)).drop(name)
    join_keys = list(FACET_COLUMNS.values())
    size_bytes = exploded.agg(
        sum_or_zero(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    if size_bytes <= max_broadcast_bytes:
        return schools.join(F.broadcast(exploded), join_keys)
    return lookup_join(materialize(schools), exploded, join_keys)


def saved_selection_schools(
    mart: DataFrame,
    saved_filters: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per saved selection and school matching its facets."""
    schools = mart.select("school_id", *FACET_COLUMNS.values())
    selections = saved_filters.select("filter_id", *FACET_COLUMNS)
    matches = join_selections(schools, selections, max_broadcast_bytes)
    return matches.select("filter_id", *schools.columns)


def saved_search_hits(
    mart: DataFrame,
    saved_filters: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Count the schools matching each saved selection's facets, and those also matching its search.

    ``hits`` is null if the search text is not a valid regular expression.
    """
    search_text = F.coalesce("search_text", F.lit(""))
    selections = saved_filters.select(
        "filter_id",
        *FACET_COLUMNS,
        (search_text == "").alias("finds_all"),
        search_pattern(search_text).alias("pattern"),
    )
    schools = mart.select("school_name", *FACET_COLUMNS.values())
    name = F.col("school_name")
    pattern = F.col("pattern")
    literals = selections.select(pattern).dropna().distinct().take(MAX_LITERAL_SEARCHES)
    literal_cases = ((pattern == text, name.rlike(text)) for (text,) in literals)
    is_match = first_match(
        [(F.col("finds_all"), True), *literal_cases], F.rlike(name, pattern)
    )
    counts = (
        join_selections(schools, selections, max_broadcast_bytes)
        .groupBy("filter_id")
        .agg(F.count("*").alias("facet_rows"), F.count_if(is_match).alias("hits"))
    )
    return selections.join(counts, "filter_id", "left").select(
        "filter_id",
        F.zeroifnull("facet_rows").alias("facet_rows"),
        F.when(F.col("pattern").isNotNull(), F.zeroifnull("hits")).alias("hits"),
    )
