"""Jobs that publish the mart, alerts, digest, cleaning report and daily message from the lake.

Each job reads the persisted output of its upstream job, so it can be rerun independently. The
snapshots normally come from ``Lake.snapshots``.
"""

from datetime import datetime

from pyspark.sql import functions as F

from schoolpulse.operators import cleaning, customers, messages
from schoolpulse.operators.alerts import generate_alerts
from schoolpulse.operators.digest import build_digest
from schoolpulse.operators.mart import build_mart
from schoolpulse.operators.snapshots import Snapshots
from schoolpulse.plans.stores import Outputs
from schoolpulse.rules import DEFAULT_RULES, Rules
from schoolpulse.session import SPARK_ERRORS, describe_failure
from schoolpulse.sources.tables import MissingTable


class UnreadableDigestError(RuntimeError):
    """The stored digest is missing, corrupt or incomplete."""


def store_mart(
    snapshots: Snapshots,
    outputs: Outputs,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Clean, join and score the snapshots, and write the mart for downstream jobs."""
    outputs.mart.replace(build_mart(snapshots, as_of, rules))


def publish_mart(
    snapshots: Snapshots,
    outputs: Outputs,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write the mart and publish it as CSV."""
    store_mart(snapshots, outputs, as_of, rules)
    outputs.mart_csv.replace(outputs.mart.read())


def store_customers(
    snapshots: Snapshots,
    outputs: Outputs,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write each retained school's survivor ID and the customer mart alongside the school mart."""
    schools = cleaning.kept_schools(snapshots.school_master, rules)
    outputs.survivors.replace(customers.with_survivor_id(schools))
    member_schools = schools.join(outputs.survivors.read(), "school_id")
    outputs.customer_mart.replace(
        customers.customer_mart(member_schools, snapshots, as_of, rules)
    )


def publish_alerts(
    outputs: Outputs, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> None:
    """Generate alerts from the stored mart and publish them as CSV, even if there are none."""
    outputs.alerts.replace(generate_alerts(outputs.mart.read(), as_of, rules))
    outputs.alerts_csv.replace(outputs.alerts.read())


def publish_digest(
    outputs: Outputs, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> None:
    """Write a summary of the stored mart and alerts as one nested JSON record."""
    outputs.digest.replace(
        build_digest(outputs.mart.read(), outputs.alerts.read(), as_of, rules)
    )


def publish_report(
    snapshots: Snapshots,
    outputs: Outputs,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write a summary of all rows dropped or corrected by cleaning as one nested JSON record."""
    mart = outputs.mart.read()
    alerts = outputs.alerts.read()
    outputs.report.replace(
        cleaning.build_cleaning_report(snapshots, mart, alerts, as_of, rules)
    )


def publish_message(outputs: Outputs, rules: Rules = DEFAULT_RULES) -> None:
    """Write the daily chat message from the stored digest without sending it.

    If the digest is unreadable, overwrite the message with an error notice so that a sender does
    not pick up stale metrics, then raise ``UnreadableDigestError``.
    """
    single_row = outputs.spark.range(1, numPartitions=1)
    try:
        text = _compose_message(outputs, rules)
    except UnreadableDigestError as error:
        notice = messages.format_error_notice(F.lit(str(error)))
        outputs.message.replace(single_row.select(notice.alias("message")))
        raise
    outputs.message.replace(single_row.select(F.lit(text).alias("message")))


def _compose_message(outputs: Outputs, rules: Rules) -> str:
    try:
        row = messages.daily_message(outputs.digest.read(), rules).first()
    except (MissingTable, *SPARK_ERRORS) as error:
        raise UnreadableDigestError(describe_failure(error)) from error
    if row is None or row.message is None:
        raise UnreadableDigestError("It holds no complete record.")
    return row.message
