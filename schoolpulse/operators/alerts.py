"""Alert generation from the mart, plus alert ordering, feeds and state tracking across runs."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.functions.text import first_match, position_in_list, map_labels
from schoolpulse.functions.timestamps import timestamp_column, format_iso_timestamp
from schoolpulse.operators import scoring
from schoolpulse.operators.ordering import (
    SortKeys,
    contract_start_order,
    top_n,
    top_n_per_group,
)
from schoolpulse.rules import (
    ALERT_SEVERITIES,
    ALERT_TYPES,
    DEFAULT_RULES,
    SEVERITIES,
    Rules,
)
from schoolpulse.session import create_local_df

# Message templates by alert type; {days} is replaced with the days until expiry.
ALERT_MESSAGES = {
    "RENEWAL_URGENT": "Kontrak habis dalam {days} hari",
    "RENEWAL_WARNING": "Kontrak habis dalam {days} hari",
    "GHOST_SCHOOL": "Sekolah aktif tapi tidak ada aktivitas siswa",
    "CHURN_CRITICAL": "Sekolah expired — pernah punya package, belum perpanjang",
}
FEED_SEVERITIES = ("HIGH", "CRITICAL")

ALERT_KEY = ["school_id", "alert_type"]
ALERT_STATE = schemas.make_schema(
    school_id=schemas.LONG,
    alert_type=schemas.STRING,
    state=schemas.STRING,
    severity=schemas.STRING,
    days_to_expire=schemas.LONG,
    first_seen=schemas.TIMESTAMP,
    last_seen=schemas.TIMESTAMP,
)
FEED_COLUMNS = tuple(
    name
    for name in schemas.ALERTS.names
    if name not in ("engagement_tier", "generated_at")
)


class AlertChoice(NamedTuple):
    """Severities and alert types to include in a feed. An empty list matches nothing."""

    severities: Sequence[str] = FEED_SEVERITIES
    alert_types: Sequence[str] = ALERT_TYPES


def contract_alert_type(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the first matching contract alert type, or null. Usage is not considered."""
    return first_match(
        [
            (scoring.expires_within(rules.urgent_days), "RENEWAL_URGENT"),
            (scoring.expires_within(rules.warning_days), "RENEWAL_WARNING"),
            (scoring.has_lapsed(), "CHURN_CRITICAL"),
        ]
    )


def severity() -> Column:
    """Map ``alert_type`` to its severity."""
    return map_labels(F.col("alert_type"), ALERT_SEVERITIES)


def generate_alerts(
    mart: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
    messages: Mapping[str, str] = ALERT_MESSAGES,
) -> DataFrame:
    """Generate one ``ORDERED_ALERTS`` row per school and triggered rule in a single mart scan."""
    ghost_alert_type = F.when(F.col("is_ghost_school"), "GHOST_SCHOOL")
    alert_type = F.col("alert_type")
    days_left = F.coalesce(F.col("days_to_expire").cast("string"), F.lit(""))
    message = F.replace(map_labels(alert_type, messages), F.lit("{days}"), days_left)
    return (
        mart.withColumn(
            "alert_type",
            F.explode(F.array(contract_alert_type(rules), ghost_alert_type)),
        )
        .filter(alert_type.isNotNull())
        .withColumns(
            {
                "severity": severity(),
                "alert_message": message,
                "generated_at": F.lit(format_iso_timestamp(as_of)),
                "rule_rank": position_in_list(alert_type, ALERT_TYPES),
            }
        )
        .select(*schemas.ORDERED_ALERTS.names)
    )


def alert_order() -> SortKeys:
    """Return the alert sort keys: rule rank (upcoming renewals first), then contract start."""
    return ["rule_rank", *contract_start_order()]


def first_alerts(alerts: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` alerts in alert order, with their ``position``."""
    return top_n(alerts, alert_order(), limit).select("position", *schemas.ALERTS.names)


def top_alerts(alerts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the digest alerts, flagging those that also appear in the daily message."""
    in_message = (F.col("position") <= rules.message_alerts).alias("in_message")
    digest_alerts = first_alerts(alerts, rules.digest_alerts)
    return digest_alerts.select("position", in_message, *schemas.ALERTS.names)


def filter_alerts(
    alerts: DataFrame,
    severities: Sequence[str] = FEED_SEVERITIES,
    alert_types: Sequence[str] = ALERT_TYPES,
) -> DataFrame:
    """Filter alerts by severity and type. An empty list matches nothing."""
    matches_filter = F.col("severity").isin(*severities) & F.col("alert_type").isin(
        *alert_types
    )
    return alerts.filter(matches_filter)


def alert_feed(
    alerts: DataFrame,
    severities: Sequence[str] = FEED_SEVERITIES,
    alert_types: Sequence[str] = ALERT_TYPES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first page and total count of matching alerts, deduplicated by school and type."""
    filtered = filter_alerts(alerts, severities, alert_types)
    deduplicated = _deduplicate_alerts(filtered)
    match_count = filtered.agg(F.count_distinct(*ALERT_KEY)).scalar()
    page = first_alerts(deduplicated, rules.feed_alerts).withColumn(
        "matching", match_count
    )
    return page.withColumn("shown", F.least("matching", F.lit(rules.feed_alerts)))


def all_alert_filters() -> list[AlertChoice]:
    """Return a filter for every pair of non-empty severity and alert type subsets."""

    def non_empty_subsets(values: Sequence[str]) -> list[Sequence[str]]:
        return [
            subset
            for size in range(len(values))
            for subset in combinations(values, size + 1)
        ]

    return [
        AlertChoice(*pair)
        for pair in product(
            non_empty_subsets(SEVERITIES), non_empty_subsets(ALERT_TYPES)
        )
    ]


def alert_feeds(
    alerts: DataFrame, choices: Sequence[AlertChoice], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the ``alert_feed`` for each filter, keyed by its sorted, comma-separated values.

    A page can only contain alerts from the top N of each (severity, alert type) group, so only
    those rows are joined to the filters.
    """
    group_keys = ["severity", "alert_type"]
    filter_keys = list(AlertChoice._fields)
    filter_rows = {
        (*(",".join(sorted(set(values))) for values in alert_filter), *pair)
        for alert_filter in choices
        for pair in product(*alert_filter)
    }
    filter_schema = schemas.make_schema(
        **dict.fromkeys(filter_keys + group_keys, schemas.STRING)
    )
    deduplicated = _deduplicate_alerts(alerts)
    filter_counts = (
        create_local_df(alerts.sparkSession, sorted(filter_rows), filter_schema)
        .join(deduplicated.groupBy(*group_keys).count(), group_keys)
        .withColumn("matching", F.sum("count").over(Window.partitionBy(*filter_keys)))
    )
    candidates = top_n_per_group(
        deduplicated, group_keys, alert_order(), rules.feed_alerts
    ).join(filter_counts, group_keys)
    pages = top_n_per_group(candidates, filter_keys, alert_order(), rules.feed_alerts)
    return pages.select(*filter_keys, "position", *FEED_COLUMNS, "matching")


def _deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    return top_n_per_group(alerts, ALERT_KEY, alert_order(), 1).drop("position")


def merge_alert_state(
    state: DataFrame, alerts: DataFrame, as_of: datetime
) -> DataFrame:
    """Merge the current run's ``alerts`` into ``state`` and return the updated ``ALERT_STATE``.

    An alert is ``new`` when first raised or reopened, ``open`` while later runs still raise it,
    and ``resolved`` once a run no longer does. Replaying the latest run is idempotent.
    """
    as_of_ts = timestamp_column(as_of)
    details = F.struct("severity", "days_to_expire")
    is_raised = F.col("raised").isNotNull()
    new_state = (
        F.when(~is_raised, "resolved")
        .when(F.col("last_seen") == as_of_ts, F.col("state"))
        .when(F.col("state").isin("new", "open"), "open")
        .otherwise("new")
    )
    latest_details = F.coalesce("raised", details)
    return state.join(
        alerts.select(*ALERT_KEY, details.alias("raised")), ALERT_KEY, "full"
    ).select(
        *ALERT_KEY,
        new_state.alias("state"),
        latest_details.severity.alias("severity"),
        latest_details.days_to_expire.alias("days_to_expire"),
        F.coalesce("first_seen", as_of_ts).alias("first_seen"),
        F.when(is_raised, as_of_ts).otherwise(F.col("last_seen")).alias("last_seen"),
    )
