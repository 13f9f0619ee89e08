"""Cube aggregations: metrics for every combination of dimensions, including subtotals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.operators import scoring
from schoolpulse.operators.digest import window_name
from schoolpulse.operators.selections import FACET_COLUMNS
from schoolpulse.rules import DEFAULT_RULES, Rules

ANY_VALUE = "ALL"


def build_labelled_cube(
    df: DataFrame, dimensions: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Build a cube of ``metrics``, labelling rolled-up dimensions as ``ALL``."""
    labels = (
        F.when(F.grouping(name) == 1, ANY_VALUE).otherwise(F.col(name)).alias(name)
        for name in dimensions
    )
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    cube = df.cube(*dimensions).agg(F.struct(*labels).alias("labels"), *aggregates)
    return cube.select("labels.*", *metrics)


def build_facet_kpi_cube(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute KPIs for every combination of facet values that matches at least one school.

    The cube expands each input row sixteen times, so the mart is pre-aggregated by all facets.
    """
    facets = list(FACET_COLUMNS.values())
    metrics = {
        "total_schools": F.count("*"),
        "ghost_schools": F.count_if("is_ghost_school"),
        "critical_schools": F.count_if(F.col("churn_risk") == "Critical"),
        window_name(rules.urgent_days): F.count_if(
            scoring.expires_within(rules.urgent_days)
        ),
        "users_ever_login": F.sum("users_ever_login"),
    }
    pre_aggregated = mart.groupBy(*facets).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return build_labelled_cube(
        pre_aggregated, facets, {name: F.sum(name) for name in metrics}
    )
