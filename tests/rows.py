"""Helpers for building small test tables and collecting results as plain Python values."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from schoolpulse import schemas
from schoolpulse.queries.portfolio import DEFAULT_AS_OF

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def at(iso_string):
    """Parse an ISO date or timestamp as a UTC datetime."""
    return iso_string and datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def make_school(school_id, **overrides):
    """Build a school row that, by default, passes cleaning and expires in one year."""
    return {
        "id": school_id,
        "name": f"School {school_id}",
        "degree_id": 1,
        "school_type": "B2B",
        "has_package": True,
        "active_date": DEFAULT_AS_OF - 1000 * DAY,
        "expired_date": DEFAULT_AS_OF + 365 * DAY,
        "is_delete": False,
        **overrides,
    }


def make_user(user_id, school_id, **overrides):
    """Build a user row that defaults to an active, non-dummy student."""
    account = {"id": user_id, "school_id": school_id, "user_type_id": 1}
    return {**account, "active": True, "dummy": False, **overrides}


def make_school_change(change_id, school_id, changed_at, **overrides):
    """Build a school change record that defaults to a standard contract."""
    row = make_school(school_id, active_date="2024-01-01", expired_date="2030-01-01")
    return (
        row
        | {"change_id": change_id, "school_id": school_id, "changed_at": changed_at}
        | overrides
    )


def _to_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows=()):
    """Create a DataFrame from dicts or tuples. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_rows(path, table_name, rows):
    """Write rows of a source table as one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schemas.SOURCES[table_name], rows), path)


def write_sources(folder, **tables):
    """Write all source tables to a folder. Omitted tables are written empty."""
    for table_name in schemas.SOURCES:
        write_rows(
            Path(folder, f"{table_name}.parquet"),
            table_name,
            tables.get(table_name, []),
        )
    return str(folder)


def collect_dicts(df):
    """Collect a DataFrame as dicts, with timestamps as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls last."""
    records = collect_dicts(df.select(*columns) if columns else df)
    values = (tuple(row.values()) for row in records)
    return sorted(values, key=lambda row: [(value is None, value) for value in row])
