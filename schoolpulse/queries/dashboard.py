"""Dashboard panels and selections, each computed directly from the source tables.

Panels use the default facets. These include every engagement tier, so contract-only panels do not
read activity data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.operators import cubes, digest, panels, selections
from schoolpulse.operators.selections import DEFAULT_FACETS, apply_facets
from schoolpulse.queries.portfolio import DEFAULT_AS_OF, Portfolio


def _load_filtered_schools(
    spark: SparkSession, folder: str, as_of: datetime
) -> DataFrame:
    return apply_facets(Portfolio(spark, folder, as_of).scored())


def _load_filtered_contracts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    contracts = Portfolio(spark, folder, as_of).contracts()
    return contracts.filter(F.col("school_type").isin(*DEFAULT_FACETS.school_types))


def portfolio_summary(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count schools and users across the whole portfolio, ignoring facet filters."""
    schools = Portfolio(spark, folder, as_of).scored_with_users()
    return schools.agg(digest.summary_section()).select("summary.*")


def headline_kpis(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the six headline KPIs."""
    return panels.headline_kpis(_load_filtered_schools(spark, folder, as_of))


def contract_status_share(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the shares of active and expired contracts in the portfolio."""
    return panels.contract_status_share(_load_filtered_contracts(spark, folder, as_of))


def type_by_status(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count private and state schools by contract status."""
    return panels.type_by_status(_load_filtered_contracts(spark, folder, as_of))


def degree_by_status(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count schools by education level and contract status."""
    return panels.degree_by_status(_load_filtered_contracts(spark, folder, as_of))


def churn_risk_histogram(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count schools per churn-risk level."""
    return panels.churn_risk_histogram(_load_filtered_schools(spark, folder, as_of))


def engagement_histogram(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count schools per engagement tier."""
    return panels.engagement_histogram(_load_filtered_schools(spark, folder, as_of))


def acquisition_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Count newly acquired schools per year."""
    return panels.acquisition_cohorts(_load_filtered_contracts(spark, folder))


def acquisition_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count newly acquired private and state schools per year."""
    return panels.acquisition_by_type(_load_filtered_contracts(spark, folder))


def acquisition_growth(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute year-over-year acquisition growth and cohort churn rate by school type."""
    return panels.acquisition_growth(
        _load_filtered_contracts(spark, folder, as_of), as_of
    )


def churn_rate_by_type(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the share of expired contracts by school type (private or state)."""
    return panels.churn_rate_by_type(_load_filtered_contracts(spark, folder, as_of))


def study_leaderboard(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top 15 schools by study hours."""
    schools = Portfolio(spark, folder, as_of).scored_with_users()
    return panels.study_leaderboard(apply_facets(schools))


def renewal_windows(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count contracts expiring within 30, 60 and 90 days across all school types."""
    contracts = Portfolio(spark, folder, as_of).contracts()
    return digest.renewal_windows(contracts.agg(digest.renewal_section()))


def facet_values(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the education levels and alert types available as dashboard filter options."""
    portfolio = Portfolio(spark, folder, as_of)
    return selections.facet_values(portfolio.contracts(), portfolio.alerts())


def facet_filter(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the schools matching each saved filter."""
    portfolio = Portfolio(spark, folder, as_of)
    return selections.saved_selection_schools(
        portfolio.scored(), portfolio["saved_filters"]
    )


def saved_search_hits(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the schools matching each saved filter's facets and name search."""
    portfolio = Portfolio(spark, folder, as_of)
    return selections.saved_search_hits(portfolio.scored(), portfolio["saved_filters"])


def facet_kpi_cube(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the headline KPIs for every combination of facets, including all subtotals."""
    return cubes.build_facet_kpi_cube(_load_filtered_schools(spark, folder, as_of))
