"""Queries that run the daily jobs in a new scratch folder and return their outputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.functions.arithmetic import sum_or_zero
from schoolpulse.operators import cleaning
from schoolpulse.operators.alerts import all_alert_filters, generate_alerts
from schoolpulse.operators.digest import build_digest, flatten_digest
from schoolpulse.operators.mart import build_mart
from schoolpulse.operators.messages import count_listed_alerts
from schoolpulse.operators.ordering import union_by_name
from schoolpulse.operators.selections import DEFAULT_FACETS, Facets
from schoolpulse.operators.snapshots import Snapshots
from schoolpulse.plans import publish
from schoolpulse.plans.daily import run_daily
from schoolpulse.plans.dashboard import (
    export_search,
    published_feeds,
    refresh_dashboard,
    saved_leaderboards,
)
from schoolpulse.plans.extract import extract
from schoolpulse.plans.stores import Lake, Outputs
from schoolpulse.queries.portfolio import DEFAULT_AS_OF, Portfolio
from schoolpulse.session import materialize, new_scratch_folder
from schoolpulse.sources.files import FileSource

DEFAULT_SEARCH = "^sd negeri|élan"

_DIGESTED = (
    "school_id",
    "school_name",
    "degree",
    "school_type",
    "has_package",
    "active_date",
    "contract_status",
    "days_to_expire",
    "total_real_users",
    "users_ever_login",
    "engagement_tier",
    "is_ghost_school",
    "churn_risk",
)


def create_scratch_stores(spark: SparkSession) -> tuple[Lake, Outputs]:
    """Create an empty lake and output store in the cluster's shared folder."""
    root = new_scratch_folder(spark, "daily")
    return Lake(spark, f"{root}/lake"), Outputs(spark, f"{root}/outputs")


def extract_to_scratch_lake(
    spark: SparkSession, folder: str
) -> tuple[Snapshots, Outputs]:
    """Extract the sources to a scratch lake and return its snapshots and the run's output store."""
    lake, outputs = create_scratch_stores(spark)
    extract(FileSource(spark, folder), lake, outputs).raise_for_failures()
    return lake.snapshots(), outputs


def _extract_without_storing(
    spark: SparkSession, folder: str
) -> tuple[Snapshots, Outputs]:
    """Like ``extract_to_scratch_lake``, but skip the write for snapshots that are used once."""
    return (
        Snapshots.of_sources(FileSource(spark, folder).read),
        create_scratch_stores(spark)[1],
    )


def _prepare_digest_outputs(
    spark: SparkSession, folder: str, as_of: datetime
) -> Outputs:
    """Create an output store holding only the digest, built from just the required mart columns."""
    _, outputs = create_scratch_stores(spark)
    schools = materialize(
        Portfolio(spark, folder, as_of).scored_with_users().select(*_DIGESTED)
    )
    outputs.digest.replace(
        build_digest(schools, generate_alerts(schools, as_of), as_of)
    )
    return outputs


def extract_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the four snapshots and return the run history."""
    lake, outputs = create_scratch_stores(spark)
    extract(FileSource(spark, folder), lake, outputs)
    return outputs.run_history()


def school_mart(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Extract the sources, build the mart from the lake, publish it and read it back."""
    snapshots, outputs = extract_to_scratch_lake(spark, folder)
    publish.publish_mart(snapshots, outputs, as_of)
    return outputs.mart.read()


def published_mart_readback(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the mart and read it back from the CSV files, as a dashboard would."""
    snapshots, outputs = _extract_without_storing(spark, folder)
    publish.publish_mart(snapshots, outputs, as_of)
    return outputs.mart_csv.read()


def consolidated_school_mart(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Merge schools by national school ID (NPSN), write the customer mart and read it back."""
    snapshots, outputs = _extract_without_storing(spark, folder)
    publish.store_customers(snapshots, outputs, as_of)
    return outputs.customer_mart.read()


def school_alerts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Generate alerts from the stored mart, publish them and read them back."""
    snapshots, outputs = _extract_without_storing(spark, folder)
    publish.store_mart(snapshots, outputs, as_of)
    publish.publish_alerts(outputs, as_of)
    return outputs.alerts.read().select(*schemas.ALERTS.names)


def daily_digest(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the digest and return the stored record, flattened."""
    return flatten_digest(_prepare_digest_outputs(spark, folder, as_of).digest.read())


def daily_message(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Format the chat message from the stored digest, publish it and read it back."""
    outputs = _prepare_digest_outputs(spark, folder, as_of)
    publish.publish_message(outputs)
    return outputs.message.read()


def cleaning_report(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the cleaning report and return its counters."""
    snapshots, outputs = extract_to_scratch_lake(spark, folder)
    mart = build_mart(snapshots, as_of)
    report = cleaning.build_cleaning_report(
        snapshots, mart, generate_alerts(mart, as_of), as_of
    )
    outputs.report.replace(report)
    return cleaning.flatten_report(outputs.report.read())


def daily_run(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    pause_after: str = "mart",
) -> DataFrame:
    """Run the daily pipeline through ``pause_after``, resume it and return counts per output."""
    lake, outputs = create_scratch_stores(spark)
    source = FileSource(spark, folder)
    run_daily(source, lake, outputs, as_of, until=pause_after)
    run_daily(source, lake, outputs, as_of)

    row_count = F.count("*")
    count_specs = {
        **{name: (table, row_count) for name, table in lake.tables.items()},
        "mart": (outputs.mart_csv, row_count),
        "alerts": (outputs.alerts_csv, row_count),
        "digest": (outputs.digest, row_count),
        "digest_alerts": (outputs.digest, sum_or_zero(F.size("top_alerts"))),
        "message_alerts": (
            outputs.message,
            sum_or_zero(count_listed_alerts("message")),
        ),
    }
    return union_by_name(
        *(
            table.read().agg(
                F.lit(name).alias("output_name"), count_expr.alias("row_count")
            )
            for name, (table, count_expr) in count_specs.items()
        )
    )


def dashboard_refresh(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    facets: Facets = DEFAULT_FACETS,
) -> DataFrame:
    """Publish the mart, alerts and digest, and compute all chart metrics from those files."""
    snapshots, outputs = _extract_without_storing(spark, folder)
    publish.publish_mart(snapshots, outputs, as_of)
    publish.publish_alerts(outputs, as_of)
    publish.publish_digest(outputs, as_of)
    return refresh_dashboard(outputs, facets)


def published_alert_feeds(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the mart and alerts, and return a feed per severity and type filter combination."""
    snapshots, outputs = _extract_without_storing(spark, folder)
    publish.publish_mart(snapshots, outputs, as_of)
    publish.publish_alerts(outputs, as_of)
    return published_feeds(outputs, all_alert_filters())


def published_leaderboards(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the mart and build a study leaderboard from it for each saved filter."""
    snapshots, outputs = _extract_without_storing(spark, folder)
    publish.publish_mart(snapshots, outputs, as_of)
    return saved_leaderboards(outputs, FileSource(spark, folder).read("saved_filters"))


def school_search_export(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    search_text: str = DEFAULT_SEARCH,
    facets: Facets = DEFAULT_FACETS,
) -> DataFrame:
    """Search schools by name, export the matches as CSV and return them."""
    schools = Portfolio(spark, folder, as_of).scored_with_users()
    return export_search(
        schools, search_text, new_scratch_folder(spark, "search"), facets
    )
