"""Change data capture (CDC) for the school master: parsing, upserts and contract history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.functions.timestamps import parse_timestamp, time_bucket, utc_date

CONTRACT_DATES = ("active_date", "expired_date")
TRACKED_TERMS = ("school_type", "has_package", "expired_date", "is_delete")
REPORTED_MART_COLUMNS = (
    "school_name",
    "npsn_duplicate_flag",
    "contract_status",
    "days_to_expire",
    "churn_risk",
)

EDITED_MASTER = schemas.make_schema(
    **schemas.get_column_types(schemas.SCHOOLS, id="school_id"),
    last_change_id=schemas.LONG,
    last_changed_at=schemas.TIMESTAMP,
)
QUARANTINED_CHANGES = schemas.make_schema(
    **schemas.get_column_types(schemas.SCHOOL_CHANGES), reason=schemas.STRING
)

_HISTORY_BUCKET_WIDTH = timedelta(minutes=10)


def _parsed_dates() -> dict[str, Column]:
    return {name: parse_timestamp(name) for name in CONTRACT_DATES}


def _filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(F.isnotnull("school_id") & F.isnotnull("changed_at"))


def parse_contract_dates(changes: DataFrame) -> DataFrame:
    """Parse each edit's contract dates as timestamps and count the unparseable values."""
    parsed = _parsed_dates()
    parse_failures = (
        F.isnotnull(name) & value.isNull() for name, value in parsed.items()
    )
    return changes.select(
        "change_id",
        "school_id",
        *(value.alias(name) for name, value in parsed.items()),
        sum(failed.cast("int") for failed in parse_failures).alias("bad_values"),
    ).distinct()


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return distinct edits with a null school ID or timestamp, tagged with the ``reason``."""
    reason = F.when(F.isnull("school_id"), "no_school").when(
        F.isnull("changed_at"), "no_time"
    )
    return changes.withColumn("reason", reason).filter(F.isnotnull("reason")).distinct()


def build_initial_master(schools: DataFrame) -> DataFrame:
    """Convert source schools to ``EDITED_MASTER`` rows with null change metadata."""
    null_value = F.lit(None)
    return schools.withColumnRenamed("id", "school_id").withColumns(
        {
            "last_change_id": null_value.cast("long"),
            "last_changed_at": null_value.cast("timestamp"),
        }
    )


def as_source_schools(master: DataFrame) -> DataFrame:
    """Project ``EDITED_MASTER`` rows to the source table schema, ready for cleaning."""
    return master.select(F.col("school_id").alias("id"), *schemas.SCHOOL_ATTRIBUTES)


def get_latest_edits(changes: DataFrame) -> DataFrame:
    """Return the latest edit for each school, breaking ties by highest ``change_id``."""
    version_columns = [
        F.col(name).alias(f"last_{name}") for name in ("changed_at", "change_id")
    ]
    return (
        _filter_valid_changes(changes)
        .groupBy("school_id")
        .agg(
            F.max(F.struct(*version_columns, *schemas.SCHOOL_ATTRIBUTES)).alias("edit")
        )
        .select("school_id", "edit.*")
        .withColumns(_parsed_dates())
        .select(*EDITED_MASTER.names)
    )


def get_newer_edits(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest edits that supersede ``master``, ignoring stale and replayed ones."""
    version = F.struct("last_changed_at", "last_change_id")
    current_versions = master.filter(F.isnotnull("last_change_id")).select(
        "school_id", version.alias("held")
    )
    edits = get_latest_edits(changes).join(current_versions, "school_id", "left")
    return edits.filter(F.isnull("held") | (version > F.col("held"))).drop("held")


def apply_changes(schools: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest edits into the source schools without persisting the result."""
    upserts = as_source_schools(get_latest_edits(changes))
    return schools.join(upserts, "id", "left_anti").unionByName(upserts)


def _contract_states(schools: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each school's ``terms`` initially and at each edit time, bucketed into ``slot``."""
    terms = F.struct(*TRACKED_TERMS).alias("terms")
    edits = (
        _filter_valid_changes(changes)
        .withColumns(_parsed_dates())
        .groupBy("school_id", F.col("changed_at").alias("valid_from"))
        .agg(F.max_by(terms, "change_id").alias("terms"))
    )
    states = schools.select(F.col("id").alias("school_id"), terms).unionByName(
        edits, allowMissingColumns=True
    )
    bucket = time_bucket("valid_from", _HISTORY_BUCKET_WIDTH)
    initial_bucket = F.lit(-(2**63))
    return states.withColumn("slot", F.coalesce(bucket, initial_bucket))


def contract_movements(schools: DataFrame, changes: DataFrame) -> DataFrame:
    """Count edits, renewals, extensions, shortenings and cancellations per UTC day.

    Deleting a non-deleted school is a cancellation. For non-delete edits, the expiry date is
    compared with the last non-null one. An earlier date is a shortening; a later date is a renewal
    if the contract had expired and an extension otherwise. As in ``contract_history``, edits are
    sorted only within short time buckets to limit skew.
    """
    is_live = F.col("terms.is_delete").eqNullSafe(False)
    expiry = F.col("terms.expired_date")
    valid_from = F.col("valid_from")
    states = _contract_states(schools, changes)
    fill_columns = {"was_live": is_live, "old_expiry": expiry}

    def previous_non_null(value: Column | str, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(value, ignorenulls=True).over(preceding_rows)

    bucket_window = Window.partitionBy("school_id", "slot").orderBy(valid_from)
    school_window = Window.partitionBy("school_id").orderBy("slot")
    bucket_end_states = states.groupBy("school_id", "slot").agg(
        *(
            F.max_by(col, F.when(col.isNotNull(), F.struct(valid_from))).alias(name)
            for name, col in fill_columns.items()
        )
    )
    bucket_start_states = bucket_end_states.withColumns(
        {name: previous_non_null(name, school_window) for name in fill_columns}
    )
    previous_values = {
        name: F.coalesce(previous_non_null(col, bucket_window), name)
        for name, col in fill_columns.items()
    }

    old_expiry = F.col("old_expiry")
    movements = {
        "renewals": is_live & (expiry > old_expiry) & (old_expiry < valid_from),
        "extensions": is_live & (expiry > old_expiry) & (old_expiry >= valid_from),
        "shortenings": is_live & (expiry < old_expiry),
        "cancellations": ~is_live & F.col("was_live"),
    }
    return (
        states.join(bucket_start_states, ["school_id", "slot"])
        .withColumns(previous_values)
        .filter(valid_from.isNotNull())
        .groupBy(utc_date(valid_from).alias("movement_date"))
        .agg(
            F.count("*").alias("edits"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in movements.items()
            ),
        )
    )


def contract_history(schools: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of contract terms, with version numbers and validity periods.

    Edits can be heavily skewed towards one school, so they are compared within short time buckets.
    The per-school window that links the buckets sorts only one summary row per bucket.
    """
    bucket_window = Window.partitionBy("school_id", "slot").orderBy("valid_from")
    candidates = (
        _contract_states(schools, changes)
        .withColumn(
            "differs", ~F.col("terms").eqNullSafe(F.lag("terms").over(bucket_window))
        )
        .filter("differs")
        .withColumns(
            {
                "place": F.row_number().over(bucket_window),
                "next_from": F.lead("valid_from").over(bucket_window),
            }
        )
    )
    version_no = F.col("earlier") + F.col("place") - F.col("continued")
    return (
        candidates.join(_link_time_buckets(candidates), ["school_id", "slot"])
        .filter(F.col("place") > F.col("continued"))
        .select(
            "school_id",
            version_no.cast("int").alias("version_no"),
            "terms.*",
            "valid_from",
            F.coalesce("next_from", "next_opening").alias("valid_to"),
        )
    )


def _link_time_buckets(candidates: DataFrame) -> DataFrame:
    """Compute the offsets and boundaries that link a school's versions across time buckets.

    ``continued`` is 1 if a bucket's first state equals the previous bucket's last state.
    ``earlier`` counts the versions in preceding buckets, and ``next_opening`` is the start time
    of the first version in any later bucket.
    """
    buckets = candidates.groupBy("school_id", "slot").agg(
        F.min_by(F.struct("terms", "valid_from", "next_from"), "place").alias("first"),
        F.max_by("terms", "place").alias("last_terms"),
        F.count("*").alias("states"),
    )
    school_window = Window.partitionBy("school_id")
    asc_window = school_window.orderBy("slot")
    desc_window = school_window.orderBy(F.desc("slot"))
    continued = (
        F.col("first.terms")
        .eqNullSafe(F.lag("last_terms").over(asc_window))
        .cast("int")
    )
    version_count = F.col("states") - F.col("continued")
    first_version_start = F.when(
        F.col("continued") == 1, F.col("first.next_from")
    ).otherwise(F.col("first.valid_from"))
    later_buckets = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return buckets.withColumn("continued", continued).select(
        "school_id",
        "slot",
        "continued",
        (F.sum(version_count).over(asc_window) - version_count).alias("earlier"),
        F.min(first_version_start).over(later_buckets).alias("next_opening"),
    )


def diff_marts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each school in either mart as inserted, removed, updated or unchanged."""
    compared_columns = F.struct(*REPORTED_MART_COLUMNS)
    before, after = F.col("before"), F.col("after")
    action = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "removed")
        .when(before != after, "updated")
        .otherwise("unchanged")
    )
    return (
        old.select("school_id", compared_columns.alias("before"))
        .join(
            new.select("school_id", compared_columns.alias("after")),
            "school_id",
            "full",
        )
        .select(
            "school_id",
            action.alias("action"),
            F.coalesce(after, before).alias("shown"),
        )
        .select("school_id", "action", "shown.*")
    )
