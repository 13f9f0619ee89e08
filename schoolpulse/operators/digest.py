"""The daily digest: a single nested record summarizing the whole portfolio."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from schoolpulse import schemas
from schoolpulse.functions.arithmetic import sum_or_zero
from schoolpulse.functions.timestamps import format_iso_timestamp
from schoolpulse.operators import scoring
from schoolpulse.operators.alerts import first_alerts
from schoolpulse.operators.ordering import combine_single_rows
from schoolpulse.rules import (
    CHURN_RISKS,
    CONTRACT_STATUSES,
    DEFAULT_RULES,
    ENGAGEMENT_TIERS,
    SEVERITIES,
    Rules,
)

_SUM_COLUMNS = ("total_real_users", "users_ever_login")


def window_name(days: int) -> str:
    """Return the digest field name for the count of contracts expiring within ``days`` days."""
    return f"expire_{days}_days"


def digest_schema(rules: Rules = DEFAULT_RULES) -> StructType:
    """Return the schema of the stored digest."""

    def make_counts_schema(names: Iterable[str]) -> StructType:
        return schemas.make_schema(**dict.fromkeys(names, schemas.LONG))

    return schemas.make_schema(
        generated_at=schemas.STRING,
        summary=make_counts_schema(
            ["total_schools", *CONTRACT_STATUSES, "ghost_schools", *_SUM_COLUMNS]
        ),
        alerts_count=make_counts_schema(SEVERITIES),
        renewal_pipeline=make_counts_schema(map(window_name, rules.renewal_windows)),
        engagement=make_counts_schema(ENGAGEMENT_TIERS),
        churn_risk=make_counts_schema(CHURN_RISKS),
        top_alerts=ArrayType(schemas.ALERTS),
    )


def _build_section(name: str, metrics: Mapping[str, Column]) -> Column:
    return F.struct(*(metric.alias(label) for label, metric in metrics.items())).alias(
        name
    )


def _count_by_label(column: str, labels: Iterable[str]) -> dict[str, Column]:
    return {label: F.count_if(F.col(column) == label) for label in labels}


def summary_section() -> Column:
    """Return an aggregate over the mart that counts schools by status, ghost schools and users."""
    return _build_section(
        "summary",
        {
            "total_schools": F.count("*"),
            **_count_by_label("contract_status", CONTRACT_STATUSES),
            "ghost_schools": F.count_if("is_ghost_school"),
            **{name: sum_or_zero(name) for name in _SUM_COLUMNS},
        },
    )


def renewal_section(rules: Rules = DEFAULT_RULES) -> Column:
    """Return an aggregate over scored schools that counts expiring contracts per renewal window."""
    windows = rules.renewal_windows
    metrics = {
        window_name(days): F.count_if(scoring.expires_within(days)) for days in windows
    }
    return _build_section("renewal_pipeline", metrics)


def severity_section() -> Column:
    """Return an aggregate that counts alerts by severity."""
    return _build_section("alerts_count", _count_by_label("severity", SEVERITIES))


def build_digest(
    mart: DataFrame, alerts: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the digest as exactly one ``digest_schema`` row, even if the portfolio is empty."""
    portfolio_metrics = mart.agg(
        F.lit(format_iso_timestamp(as_of)).alias("generated_at"),
        summary_section(),
        renewal_section(rules),
        _build_section(
            "engagement", _count_by_label("engagement_tier", ENGAGEMENT_TIERS)
        ),
        _build_section("churn_risk", _count_by_label("churn_risk", CHURN_RISKS)),
    )
    ranked_alert = F.struct("position", F.struct(*schemas.ALERTS.names).alias("alert"))
    top_alerts = first_alerts(alerts, rules.digest_alerts).agg(
        F.sort_array(F.collect_list(ranked_alert)).alert.alias("top_alerts")
    )
    digest = combine_single_rows(
        portfolio_metrics, alerts.agg(severity_section()), top_alerts
    )
    return digest.select(*digest_schema(rules).names)


def flatten_digest(digest: DataFrame) -> DataFrame:
    """Flatten the digest to top-level columns, with comma-separated ``TYPE:school_id`` alerts."""
    prefixed_columns = (
        F.col(section)[label].alias(f"{prefix}_{label.lower()}")
        for section, prefix, labels in (
            ("engagement", "tier", ENGAGEMENT_TIERS),
            ("churn_risk", "risk", CHURN_RISKS),
        )
        for label in labels
    )
    alert_labels = F.transform(
        "top_alerts", lambda alert: F.concat_ws(":", alert.alert_type, alert.school_id)
    )
    return digest.select(
        "generated_at",
        "summary.*",
        *(
            F.col("alerts_count")[level].alias(f"alerts_{level.lower()}")
            for level in SEVERITIES
        ),
        "renewal_pipeline.*",
        *prefixed_columns,
        F.array_join(alert_labels, ",").alias("top_alerts"),
    )


def renewal_windows(digest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unpivot the digest's ``renewal_section`` to one row per renewal window."""
    section = F.col("renewal_pipeline")
    windows = (
        F.struct(
            F.lit(days).alias("window_days"), section[window_name(days)].alias("n")
        )
        for days in rules.renewal_windows
    )
    return digest.select(F.inline(F.array(*windows)))
