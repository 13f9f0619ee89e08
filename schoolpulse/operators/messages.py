"""Format alerts and the digest as text for chat notifications and dashboards."""

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.text import escape_markdown, map_labels
from schoolpulse.operators.alerts import ALERT_KEY
from schoolpulse.operators.digest import window_name
from schoolpulse.rules import DEFAULT_RULES, SEVERITIES, Rules

# Dashboard card icons and labels for severity, alert type and contract expiry.
SEVERITY_ICONS = {"CRITICAL": "🔴", "HIGH": "🟠", "MEDIUM": "🟡"}
OTHER_SEVERITY_ICON = "⚪"
TYPE_LABELS = {
    "RENEWAL_URGENT": "⏰ Renewal Urgent",
    "RENEWAL_WARNING": "🔔 Renewal Warning",
    "GHOST_SCHOOL": "👻 Ghost School",
    "CHURN_CRITICAL": "💀 Churn Critical",
}
EXPIRES_IN_TEMPLATE = "Expire {days} hari lagi"
EXPIRED_AGO_TEMPLATE = "Expired {days} hari lalu"
NO_EXPIRY_LABEL = "—"

# Chat Markdown templates for a single alert, the daily message and its fallback error notice.
ALERT_ENTRY_TEMPLATE = r"""*{name}* \({degree}, {school_type}\)
   ⏰ {days} days left \- {icon} {users} users \- {tier}
   → {message}"""
DAILY_MESSAGE_TEMPLATE = """*Daily portfolio report*
{date}

*Schools*
{total_schools} in all: {aktif} active, {expired} expired
{ghost_schools} pay but show no usage
{users_ever_login} users have logged in

*Alerts*
{alert_counts}

*Contracts ending*
{renewals}

*First to follow up*{entries}"""
ERROR_NOTICE_TEMPLATE = """*Daily portfolio report unavailable*

The digest could not be read: {reason}"""

# Matches a daily message entry from its list number to the start of its second line.
_NUMBERED_ENTRY_PATTERN = r"(?s)\n\d+\\\. \*.*?\\\)\n   ⏰ "


def _format_template(template: str, **values: Column) -> Column:
    """Render a ``str.format``-style template with column values."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if field_name:
            parts.append(values[field_name].cast("string"))
    return F.concat(*parts)


def _format_alert_entry(alert: Column, escape_days: bool = True) -> Column:
    user_count = F.zeroifnull(alert.total_real_users)
    days = F.coalesce(alert.days_to_expire.cast("string"), F.lit("None"))
    return _format_template(
        ALERT_ENTRY_TEMPLATE,
        name=escape_markdown(alert.school_name),
        degree=escape_markdown(alert.degree),
        school_type=escape_markdown(alert.school_type),
        days=escape_markdown(days) if escape_days else days,
        icon=F.when(user_count > 0, "👥").otherwise("👻"),
        users=user_count,
        tier=alert.engagement_tier,
        message=escape_markdown(alert.alert_message),
    )


def format_notifications(alerts: DataFrame) -> DataFrame:
    """Format each alert as an escaped, three-line Markdown ``entry``. Days are left unescaped."""
    return alerts.select(
        *ALERT_KEY,
        escape_markdown(F.col("school_name")).alias("escaped_name"),
        _format_alert_entry(F.struct(*alerts.columns), escape_days=False).alias(
            "entry"
        ),
    )


def build_display_labels(alerts: DataFrame) -> DataFrame:
    """Build the severity icon, type label, expiry label and user count for each alert card."""
    days = F.col("days_to_expire")
    alert_type = F.col("alert_type")
    expiry_label = (
        F.when(days >= 0, _format_template(EXPIRES_IN_TEMPLATE, days=days))
        .when(days < 0, _format_template(EXPIRED_AGO_TEMPLATE, days=-days))
        .otherwise(NO_EXPIRY_LABEL)
    )
    return alerts.select(
        *ALERT_KEY,
        map_labels(F.col("severity"), SEVERITY_ICONS, OTHER_SEVERITY_ICON).alias(
            "severity_icon"
        ),
        map_labels(alert_type, TYPE_LABELS, alert_type).alias("type_label"),
        expiry_label.alias("expiry_label"),
        F.zeroifnull("total_real_users").alias("users"),
    )


def daily_message(digest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Format the digest's totals and top alerts as a single Markdown ``message``."""

    def format_metric(section: str, name: str) -> Column:
        return F.format_number(F.col(section)[name], 0)

    alert_counts = (
        F.concat(format_metric("alerts_count", severity), F.lit(f" {severity.lower()}"))
        for severity in SEVERITIES
    )
    renewals = (
        F.concat(
            format_metric("renewal_pipeline", window_name(days)),
            F.lit(f" within {days} days"),
        )
        for days in rules.renewal_windows
    )
    entries = F.transform(
        F.slice("top_alerts", 1, rules.message_alerts),
        lambda alert, index: _format_template(
            "\n{n}\\. {entry}", n=index + 1, entry=_format_alert_entry(alert)
        ),
    )
    report_date = F.substring("generated_at", 1, len("yyyy-MM-dd")).cast("date")
    message = _format_template(
        DAILY_MESSAGE_TEMPLATE,
        date=F.date_format(report_date, "EEEE, dd MMMM yyyy"),
        alert_counts=F.concat_ws(", ", *alert_counts),
        renewals=F.concat_ws(", ", *renewals),
        entries=F.array_join(entries, ""),
        **{
            name: format_metric("summary", name)
            for name in digest.schema["summary"].dataType.names
        },
    )
    return digest.select(message.alias("message"))


def format_error_notice(reason: Column) -> Column:
    """Format the notice that replaces the daily message when the digest cannot be read."""
    return _format_template(ERROR_NOTICE_TEMPLATE, reason=escape_markdown(reason))


def count_listed_alerts(message: Column | str) -> Column:
    """Count the alerts listed in a daily message."""
    return F.regexp_count(message, F.lit(_NUMBERED_ENTRY_PATTERN))
