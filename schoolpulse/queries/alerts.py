"""Alert reports: rankings, the dashboard feed and message formatting."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.operators import alerts, digest, messages
from schoolpulse.queries.portfolio import DEFAULT_AS_OF, Portfolio
from schoolpulse.rules import ALERT_TYPES
from schoolpulse.session import materialize


def alerts_by_severity(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count alerts for each of the three severities, including zero counts."""
    counts = Portfolio(spark, folder, as_of).alerts().agg(digest.severity_section())
    return counts.select("alerts_count.*").unpivot([], None, "severity", "n")


def top_alerts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the digest's top ten alerts, flagging those also shown in the daily message."""
    return alerts.top_alerts(Portfolio(spark, folder, as_of).alerts())


def alert_feed(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    severities: Sequence[str] = alerts.FEED_SEVERITIES,
    alert_types: Sequence[str] = ALERT_TYPES,
) -> DataFrame:
    """Return the first 100 alerts of the given severities and types, with the total match count."""
    all_alerts = materialize(Portfolio(spark, folder, as_of).alerts())
    return alerts.alert_feed(all_alerts, severities, alert_types)


def alert_notification_text(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Format each alert as an escaped Markdown entry for a chat message."""
    return messages.format_notifications(Portfolio(spark, folder, as_of).alerts())


def alert_display_labels(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the display labels for each alert's dashboard card."""
    return messages.build_display_labels(Portfolio(spark, folder, as_of).alerts())
