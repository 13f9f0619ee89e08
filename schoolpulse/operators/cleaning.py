"""Cleaning of the four snapshots, with a report that reconciles their row counts.

Each table's drop rules are an ordered mapping from counter name to condition. Cleaning and
reporting share this mapping, so they stay consistent. A dropped row is counted under the first
rule it matches. A condition that evaluates to null does not drop the row.
"""

import re
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from schoolpulse import schemas
from schoolpulse.functions.arithmetic import seconds_to_hours
from schoolpulse.functions.text import first_match
from schoolpulse.functions.timestamps import (
    DAY,
    elapsed_micros,
    timestamp_column,
    format_iso_timestamp,
    to_micros,
)
from schoolpulse.operators.ordering import combine_single_rows, union_by_name
from schoolpulse.operators.skew import with_group_aggregates
from schoolpulse.operators.snapshots import Snapshots
from schoolpulse.rules import DEFAULT_RULES, Rules

Conditions = Mapping[str, Column]

_COUNTERS_TYPE = MapType(schemas.STRING, schemas.LONG)
_TABLE_COUNTS_SCHEMA = schemas.make_schema(
    original=schemas.LONG,
    dropped=_COUNTERS_TYPE,
    fixed=_COUNTERS_TYPE,
    clean=schemas.LONG,
)
REPORT_SCHEMA = schemas.make_schema(
    run_time=schemas.STRING,
    cleaning=MapType(schemas.STRING, _TABLE_COUNTS_SCHEMA),
    mart_rows=schemas.LONG,
    alerts_rows=schemas.LONG,
)


def _school_drop_conditions(rules: Rules) -> Conditions:
    """Return the school drop conditions, keyed by published counter name.

    In order: deleted, test account name, reversed contract dates, contract shorter than a day.
    """
    name = F.lower("name")
    keyword_matches = (
        name.contains(keyword.lower()) for keyword in rules.test_keywords
    )
    duration_micros = elapsed_micros("active_date", "expired_date")
    return {
        "deleted": ~F.col("is_delete").eqNullSafe(False),
        "nama_dummy": reduce(or_, keyword_matches, F.lit(False)),
        "kontrak_terbalik": duration_micros < 0,
        "durasi_zero": duration_micros < to_micros(DAY),
    }


def _user_count_drop_conditions() -> Conditions:
    return {"user_count_zero": F.col("user_count") == 0}


def _dummy_count_exceeds_total() -> Column:
    return (F.col("dummy_count") > F.col("user_count")).eqNullSafe(True)


def _login_drop_conditions(as_of: datetime) -> Conditions:
    return {"future_date": F.col("school_last_active") > timestamp_column(as_of)}


def _study_drop_conditions() -> Conditions:
    return {"duration_zero": F.col("total_duration_seconds") <= 0}


def _drop_matching_rows(df: DataFrame, conditions: Conditions) -> DataFrame:
    return df.filter(
        ~reduce(
            or_,
            (F.coalesce(condition, F.lit(False)) for condition in conditions.values()),
        )
    )


def _first_drop_reason(conditions: Conditions) -> Column:
    return first_match((condition, name) for name, condition in conditions.items())


def kept_schools(schools: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter out deleted schools, test accounts and contracts shorter than a day."""
    valid_schools = _drop_matching_rows(schools, _school_drop_conditions(rules))
    return valid_schools.withColumnsRenamed({"id": "school_id", "name": "school_name"})


def get_dropped_schools(schools: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the schools dropped by cleaning, with the ``reason``.

    Keywords match as substrings, so "Industrial" is dropped for "trial". ``doubtful`` flags
    schools dropped only by such a partial-word match, which may be real customers.
    """
    drop_conditions = _school_drop_conditions(rules)
    keywords = "|".join(re.escape(keyword.lower()) for keyword in rules.test_keywords)
    whole_word_conditions = {
        **drop_conditions,
        "nama_dummy": F.lower("name").rlike(rf"(?<!\p{{L}})({keywords})(?!\p{{L}})"),
    }
    return schools.select(
        F.col("id").alias("school_id"),
        F.col("name").alias("school_name"),
        _first_drop_reason(drop_conditions).alias("reason"),
        _first_drop_reason(whole_word_conditions).isNull().alias("doubtful"),
    ).filter(F.isnotnull("reason"))


def clean_schools(schools: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the valid schools, flagging duplicate NPSNs (national school IDs) among them."""
    with_npsn_counts = with_group_aggregates(
        kept_schools(schools, rules),
        ["npsn"],
        [F.count("*").alias("holders")],
        spread_by="school_id",
        having=F.col("holders") > 1,
    )
    return with_npsn_counts.withColumn(
        "npsn_duplicate_flag", F.col("holders").isNotNull()
    ).drop("holders")


def clean_user_counts(counts: DataFrame) -> DataFrame:
    """Drop empty groups, clamp ``dummy_count`` to ``user_count`` and derive ``real_users``.

    ``real_users`` is active accounts minus all dummy accounts (active or not), floored at 0.
    """
    is_clamped = _dummy_count_exceeds_total()
    dummy_count = F.when(is_clamped, F.col("user_count")).otherwise(
        F.col("dummy_count")
    )
    real_users = F.col("active_count") - dummy_count
    return _drop_matching_rows(counts, _user_count_drop_conditions()).withColumns(
        {
            "dummy_count": dummy_count,
            "dummy_clamped": is_clamped,
            "real_users": F.when(real_users < 0, 0).otherwise(real_users),
        }
    )


def clean_login_rollup(rollup: DataFrame, as_of: datetime) -> DataFrame:
    """Drop a school's entire rollup row if its latest login is after ``as_of``."""
    return _drop_matching_rows(rollup, _login_drop_conditions(as_of))


def clean_study_rollup(rollup: DataFrame) -> DataFrame:
    """Drop schools whose study time is zero or negative, and add ``study_hours``."""
    valid_rollup = _drop_matching_rows(rollup, _study_drop_conditions())
    return valid_rollup.withColumn(
        "study_hours", seconds_to_hours(F.col("total_duration_seconds"))
    )


def _count_cleaning_outcomes(
    table: str,
    df: DataFrame,
    drop_conditions: Conditions,
    fix_conditions: Conditions | None = None,
) -> DataFrame:
    is_valid = F.col("reason").isNull()

    def build_counter_map(conditions: Conditions) -> Column:
        pairs = (
            (F.lit(name), F.count_if(condition))
            for name, condition in conditions.items()
        )
        return F.create_map(*(item for pair in pairs for item in pair)).cast(
            _COUNTERS_TYPE
        )

    counts = F.struct(
        F.count("*").alias("original"),
        build_counter_map(
            {name: F.col("reason") == name for name in drop_conditions}
        ).alias("dropped"),
        build_counter_map(
            {
                name: is_valid & condition
                for name, condition in (fix_conditions or {}).items()
            }
        ).alias("fixed"),
        F.count_if(is_valid).alias("clean"),
    )
    with_reason = df.withColumn("reason", _first_drop_reason(drop_conditions))
    return with_reason.agg(F.lit(table).alias("table_name"), counts.alias("counts"))


def build_user_count_report(counts: DataFrame, table: str = "user_counts") -> DataFrame:
    """Return a one-row summary of the user count rows read, dropped, clamped and retained."""
    return _count_cleaning_outcomes(
        table,
        counts,
        _user_count_drop_conditions(),
        {"dummy_clamped": _dummy_count_exceeds_total()},
    )


def build_cleaning_report(
    snapshots: Snapshots,
    mart: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one nested ``REPORT_SCHEMA`` row with all cleaning counters and output row counts."""
    table_counts = union_by_name(
        _count_cleaning_outcomes(
            "school_master", snapshots.school_master, _school_drop_conditions(rules)
        ),
        build_user_count_report(snapshots.user_counts),
        _count_cleaning_outcomes(
            "login_rollup", snapshots.login_rollup, _login_drop_conditions(as_of)
        ),
        _count_cleaning_outcomes(
            "study_rollup", snapshots.study_rollup, _study_drop_conditions()
        ),
    )
    sorted_entries = F.array_sort(
        F.collect_list(F.struct("table_name", "counts")),
        lambda left, right: F.when(left.table_name < right.table_name, -1).otherwise(1),
    )
    return combine_single_rows(
        table_counts.agg(F.map_from_entries(sorted_entries).alias("cleaning")),
        mart.agg(F.count("*").alias("mart_rows")),
        alerts.agg(F.count("*").alias("alerts_rows")),
    ).select(F.lit(format_iso_timestamp(as_of)).alias("run_time"), "*")


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten the nested report to one row per ``table_name`` and ``counter``."""

    def flatten_counts(_: Column, counts: Column) -> Column:
        row_counts = F.create_map(
            F.lit("original"), counts.original, F.lit("clean"), counts.clean
        )
        return F.map_concat(row_counts, counts.dropped, counts.fixed)

    output_counts = (
        F.create_map(F.lit(table), F.create_map(F.lit("rows"), F.col(f"{table}_rows")))
        for table in ("mart", "alerts")
    )
    counters_by_table = F.map_concat(
        F.transform_values("cleaning", flatten_counts), *output_counts
    )
    return report.select(
        F.explode(counters_by_table).alias("table_name", "counters")
    ).select("table_name", F.explode("counters").alias("counter", "row_count"))
