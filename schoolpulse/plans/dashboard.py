"""Dashboard queries over the published files: metrics, alert feeds, leaderboards and searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.text import position_in_list, search_pattern
from schoolpulse.operators import panels
from schoolpulse.operators.alerts import AlertChoice, alert_feeds, filter_alerts
from schoolpulse.operators.digest import renewal_windows
from schoolpulse.operators.ordering import union_by_name
from schoolpulse.operators.selections import (
    DEFAULT_FACETS,
    Facets,
    apply_facets,
    search_schools,
)
from schoolpulse.plans.stores import Outputs
from schoolpulse.rules import ALERT_TYPES, DEFAULT_RULES, Rules
from schoolpulse.session import materialize
from schoolpulse.sources.formats import CSV
from schoolpulse.sources.tables import Table


class InvalidSearch(ValueError):
    """Raised when the search text is not a valid regular expression."""


def refresh_dashboard(
    outputs: Outputs, facets: Facets = DEFAULT_FACETS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all chart metrics as ``panel, label, measure, amount``, scanning each file once.

    Renewal windows and alerts cover the whole portfolio and ignore the facets. Raises
    ``MissingTable`` if the mart, the alerts or the digest have not been published.
    """
    mart = outputs.mart_csv.read()
    alerts = outputs.alerts_csv.read()
    digest = outputs.digest.read()
    schools = materialize(panels.preaggregate_mart(apply_facets(mart, facets), rules))
    keyed_panels = {
        "headline_kpis": (panels.headline_kpis(schools, rules), []),
        "contract_status_share": (
            panels.contract_status_share(schools),
            ["contract_status"],
        ),
        "type_by_status": (
            panels.type_by_status(schools),
            ["school_type", "contract_status"],
        ),
        "degree_by_status": (
            panels.degree_by_status(schools),
            ["degree", "contract_status"],
        ),
        "churn_risk_histogram": (panels.churn_risk_histogram(schools), ["churn_risk"]),
        "engagement_histogram": (
            panels.engagement_histogram(schools),
            ["engagement_tier"],
        ),
        "acquisition_cohorts": (
            panels.acquisition_cohorts(schools, rules),
            ["acquisition_year"],
        ),
        "acquisition_by_type": (
            panels.acquisition_by_type(schools, rules),
            ["acquisition_year", "school_type"],
        ),
        "churn_rate_by_type": (panels.churn_rate_by_type(schools), ["school_type"]),
        "renewal_windows": (renewal_windows(digest, rules), ["window_days"]),
        "alert_feed": (filter_alerts(alerts).agg(F.count("*").alias("matching")), []),
    }
    return union_by_name(
        *(panels.unpivot_panel(name, *panel) for name, panel in keyed_panels.items())
    )


def published_feeds(
    outputs: Outputs, choices: Sequence[AlertChoice], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build an alert feed for each severity and type filter, using only the published files.

    Raises ``MissingTable`` if the mart or the alerts have not been published.
    """
    start_dates = outputs.mart_csv.read().select("school_id", "active_date")
    alerts = outputs.alerts_csv.read().join(start_dates, "school_id", "left")
    ranked = alerts.withColumn(
        "rule_rank", position_in_list(F.col("alert_type"), ALERT_TYPES)
    )
    return alert_feeds(ranked, choices, rules)


def published_leaderboard(
    outputs: Outputs, facets: Facets = DEFAULT_FACETS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the study leaderboard filtered by ``facets``.

    Raises ``MissingTable`` if the mart has not been published.
    """
    return panels.study_leaderboard(
        apply_facets(outputs.mart_csv.read(), facets), rules
    )


def saved_leaderboards(
    outputs: Outputs, saved_filters: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like ``published_leaderboard``, but for every saved selection in a single scan."""
    return panels.saved_leaderboards(outputs.mart_csv.read(), saved_filters, rules)


def export_search(
    mart: DataFrame, search_text: str | None, path: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Write the schools matching a search to ``path`` as CSV, without IDs, and return them."""
    spark = mart.sparkSession
    if (
        spark.range(1).select(search_pattern(F.lit(search_text or ""))).first()[0]
        is None
    ):
        raise InvalidSearch(f"{search_text!r} is not a valid regular expression.")
    matches = materialize(search_schools(apply_facets(mart, facets), search_text))
    Table(spark, path, matches.drop("school_id").schema, CSV).replace(matches)
    return matches
