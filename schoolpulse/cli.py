"""Run the jobs and reports from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from schoolpulse import streaming
from schoolpulse.functions.timestamps import to_utc
from schoolpulse.operators.alerts import AlertChoice
from schoolpulse.operators.selections import Facets
from schoolpulse.plans.backfill import SnapshotArchive, monthly_as_of_times
from schoolpulse.plans.catalog import LakeCatalog
from schoolpulse.plans.daily import STAGES, StageFailed, run_daily
from schoolpulse.plans.dashboard import (
    InvalidSearch,
    export_search,
    published_feeds,
    published_leaderboard,
    refresh_dashboard,
    saved_leaderboards,
)
from schoolpulse.plans.extract import ExtractionFailed, Source, extract
from schoolpulse.plans.incremental import AlertState, apply_edits
from schoolpulse.plans.publish import store_customers
from schoolpulse.plans.stores import Lake, Outputs
from schoolpulse.queries import (
    alerts,
    audits,
    dashboard,
    edits,
    history,
    predictions,
    publishing,
    schools,
    usage,
)
from schoolpulse.queries.portfolio import Portfolio
from schoolpulse.session import build_session
from schoolpulse.sources.database import DatabaseSource, DatabaseUnreachable
from schoolpulse.sources.files import FileSource, SchemaMismatch
from schoolpulse.sources.formats import CSV, JSON, PARQUET
from schoolpulse.sources.tables import MissingTable, Table

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

_TOPICS = (
    schools,
    alerts,
    dashboard,
    publishing,
    edits,
    audits,
    usage,
    history,
    predictions,
)
REPORTS = {
    name: function
    for module in _TOPICS
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation is DataFrame
}
# Streaming job name -> (job class, static table, streaming tables).
STREAMS = {
    "login_rollup": (streaming.LoginRollupStream, "app_users", ["login_records"]),
    "silences": (streaming.SilenceStream, "app_users", ["login_records"]),
    "study_ingest": (streaming.StudyIngestStream, "app_users", ["study_records"]),
    "daily_study": (streaming.DailyStudyStream, "app_users", ["study_records"]),
    "renewal_alerts": (streaming.RenewalAlertStream, "schools", ["school_changes"]),
    "login_conversion": (
        streaming.LoginConversionStream,
        "app_users",
        ["login_records", "study_records"],
    ),
}
FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV, JSON)}

_FOLDERS = {
    "sources": "folder with one <table>.parquet per source table",
    "lake": "folder of the four snapshots",
    "outputs": "folder of the mart, alerts, digest and other results",
    "arrivals": "folder in which files arrive, one subfolder per table",
    "into": "folder in which this job keeps what it writes",
}
_JOB_ERRORS = (
    DatabaseUnreachable,
    ExtractionFailed,
    InvalidSearch,
    MissingTable,
    SchemaMismatch,
    StageFailed,
)


def _resolve_as_of(args: Arguments) -> datetime:
    return args.as_of or datetime.now(UTC)


def _create_source(spark: SparkSession, args: Arguments) -> Source:
    if args.sources:
        return FileSource(spark, args.sources)
    return DatabaseSource(
        spark, **json.loads(Path(args.database).read_text(encoding="utf-8"))
    )


def _build_facets(args: Arguments) -> Facets:
    return Facets(**{facet.name: getattr(args, facet.name) for facet in fields(Facets)})


def _accepts_as_of(target: Callable) -> bool:
    return "as_of" in inspect.signature(target).parameters


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.into:
        table = Table(df.sparkSession, args.into, df.schema, FORMATS[args.format])
        table.replace(df)
        print(table.current_path())
    else:
        df.show(args.rows, truncate=False)


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Extract, then publish the mart, alerts, digest, cleaning report and message."""
    lake = Lake(spark, args.lake)
    outputs = Outputs(spark, args.outputs)
    options = {"until": args.until, "allow_stale": args.allow_stale}
    run_daily(
        _create_source(spark, args), lake, outputs, _resolve_as_of(args), **options
    )


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Replace the four lake snapshots and log the run."""
    lake = Lake(spark, args.lake)
    outputs = Outputs(spark, args.outputs)
    extract(_create_source(spark, args), lake, outputs).raise_for_failures()


def _edits(spark: SparkSession, args: Arguments) -> None:
    """Merge master data changes into the stored mart and republish without reading activity."""
    changes = FileSource(spark, args.sources).read_checked("school_changes")
    actions = apply_edits(
        changes,
        Lake(spark, args.lake),
        Outputs(spark, args.outputs),
        _resolve_as_of(args),
    )
    actions.groupBy("action").count().show()


def _track_alerts(spark: SparkSession, args: Arguments) -> None:
    """Classify stored alerts as new, still open or resolved relative to earlier runs."""
    state = AlertState(spark, args.into)
    state.merge(Outputs(spark, args.outputs).alerts.read(), _resolve_as_of(args))
    state.table.read().groupBy("state").count().show()


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Compute the metrics for all dashboard charts from the published files."""
    _write_or_show(
        refresh_dashboard(Outputs(spark, args.outputs), _build_facets(args)), args
    )


def _alerts(spark: SparkSession, args: Arguments) -> None:
    """List the top published alerts, filtered by severity and type."""
    alert_filter = AlertChoice(args.severities, args.alert_types)
    _write_or_show(
        published_feeds(Outputs(spark, args.outputs), [alert_filter]).orderBy(
            "position"
        ),
        args,
    )


def _leaderboard(spark: SparkSession, args: Arguments) -> None:
    """List the top published schools by study hours, for the given facets or each saved filter."""
    outputs = Outputs(spark, args.outputs)
    if args.saved_in:
        saved_filters = FileSource(spark, args.saved_in).read_checked("saved_filters")
        _write_or_show(
            saved_leaderboards(outputs, saved_filters).orderBy("filter_id", "position"),
            args,
        )
    else:
        _write_or_show(published_leaderboard(outputs, _build_facets(args)), args)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL on the lake's stored views, or list them."""
    catalog = LakeCatalog(spark, args.lake)
    if args.query:
        _write_or_show(catalog.sql(args.query), args)
    else:
        print(*catalog.views, sep="\n")


def _consolidate(spark: SparkSession, args: Arguments) -> None:
    """Merge schools in the lake that share a national number and write the customer mart."""
    store_customers(
        Lake(spark, args.lake).snapshots(),
        Outputs(spark, args.outputs),
        _resolve_as_of(args),
    )


def _search(spark: SparkSession, args: Arguments) -> None:
    """Search the stored mart by school name regex and export the matches as CSV."""
    mart = Outputs(spark, args.outputs).mart.read()
    print(
        f"{export_search(mart, args.text, args.into, _build_facets(args)).count()} schools found"
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild monthly snapshots of engagement and risk."""
    portfolio = Portfolio(spark, args.sources, _resolve_as_of(args))
    as_of_times = monthly_as_of_times(portfolio.as_of, args.months)
    archive = SnapshotArchive(spark, args.into)
    archive.backfill(
        portfolio.kept_schools(),
        portfolio["app_users"],
        portfolio.activity(),
        as_of_times,
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a stored table from incoming files."""
    job_class, static_table, stream_tables = STREAMS[args.name]
    as_of_kwargs = {"as_of": _resolve_as_of(args)} if _accepts_as_of(job_class) else {}
    job = job_class(
        FileSource(spark, args.sources).read_checked(static_table),
        args.into,
        **as_of_kwargs,
    )
    streams = (
        streaming.read_stream(spark, f"{args.arrivals}/{name}", name)
        for name in stream_tables
    )
    job.start(*streams).awaitTermination()


def _report(spark: SparkSession, args: Arguments) -> None:
    """Compute a predefined report from the source tables."""
    report = REPORTS[args.name]
    as_of_kwargs = {"as_of": _resolve_as_of(args)} if _accepts_as_of(report) else {}
    _write_or_show(report(spark, args.sources, **as_of_kwargs), args)


def _instant(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="schoolpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(f"--{folder}", required=True, help=_FOLDERS[folder])
        return subparser

    daily_cmd = add_command("daily", _daily, "lake", "outputs")
    daily_cmd.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )
    daily_cmd.add_argument(
        "--allow-stale", action="store_true", help="go on if a snapshot fails"
    )
    extract_cmd = add_command("extract", _extract, "lake", "outputs")
    edits_cmd = add_command("edits", _edits, "sources", "lake", "outputs")
    track_cmd = add_command("track-alerts", _track_alerts, "outputs", "into")
    dashboard_cmd = add_command("dashboard", _dashboard, "outputs")
    alerts_cmd = add_command("alerts", _alerts, "outputs")
    for name, default in AlertChoice()._asdict().items():
        flag = f"--{name.replace('_', '-')}"
        alerts_cmd.add_argument(flag, nargs="*", default=default, help="%(default)s")
    leaderboard_cmd = add_command("leaderboard", _leaderboard, "outputs")
    leaderboard_cmd.add_argument(
        "--saved-in", help="source folder whose saved filters replace the facets"
    )
    sql_cmd = add_command("sql", _sql, "lake")
    sql_cmd.add_argument(
        "query", nargs="?", help="Spark SQL; without it the views are listed"
    )
    consolidate_cmd = add_command("consolidate", _consolidate, "lake", "outputs")
    search_cmd = add_command("search", _search, "outputs", "into")
    search_cmd.add_argument("text", help="regular expression; empty for all schools")
    backfill_cmd = add_command("backfill", _backfill, "sources", "into")
    backfill_cmd.add_argument("--months", type=int, default=12)
    stream_cmd = add_command("stream", _stream, "sources", "arrivals", "into")
    stream_cmd.add_argument("name", choices=STREAMS)
    report_cmd = add_command("report", _report, "sources")
    report_cmd.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="%(choices)s"
    )

    for subparser in (daily_cmd, extract_cmd):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--sources", help=_FOLDERS["sources"])
        source_group.add_argument(
            "--database", help="JSON file with the JDBC url and other settings"
        )
    for subparser in (
        daily_cmd,
        edits_cmd,
        track_cmd,
        consolidate_cmd,
        backfill_cmd,
        stream_cmd,
        report_cmd,
    ):
        subparser.add_argument(
            "--as-of", type=_instant, help="ISO time with a zone; default: now"
        )
    for subparser in (dashboard_cmd, leaderboard_cmd, search_cmd):
        for facet in fields(Facets):
            flag = f"--{facet.name.replace('_', '-')}"
            subparser.add_argument(
                flag, nargs="*", default=facet.default, help="%(default)s"
            )
    for subparser in (dashboard_cmd, alerts_cmd, leaderboard_cmd, sql_cmd, report_cmd):
        subparser.add_argument(
            "--into", help="store the result here instead of showing it"
        )
        subparser.add_argument("--format", choices=FORMATS, default=PARQUET.name)
        subparser.add_argument("--rows", type=int, default=100, help="rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("schoolpulse").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except _JOB_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0
