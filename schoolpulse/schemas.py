"""Schema definitions for the source tables, lake snapshots and published tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType, **renames: str) -> dict[str, DataType]:
    """Map column names, optionally renamed, to their data types for use with ``make_schema``."""
    return {renames.get(field.name, field.name): field.dataType for field in schema}


SCHOOLS = make_schema(
    id=LONG,
    degree_id=INT,
    name=STRING,
    address=STRING,
    phone_number=STRING,
    email=STRING,
    has_package=BOOLEAN,
    school_code=STRING,
    school_type=STRING,
    active_date=TIMESTAMP,
    expired_date=TIMESTAMP,
    active_curriculumn=STRING,
    npsn=STRING,
    onboard=BOOLEAN,
    is_ambasador=BOOLEAN,
    is_delete=BOOLEAN,
)
SCHOOL_ATTRIBUTES = tuple(SCHOOLS.names[1:])

APP_USERS = make_schema(
    id=LONG,
    school_id=LONG,
    user_type_id=INT,
    active=BOOLEAN,
    dummy=BOOLEAN,
    last_active=TIMESTAMP,
)
LOGIN_RECORDS = make_schema(user_id=LONG, last_active=TIMESTAMP)
STUDY_RECORDS = make_schema(
    user_id=LONG, duration=LONG, created_at=TIMESTAMP, synced_at=TIMESTAMP
)
SCHOOL_CHANGES = make_schema(
    change_id=LONG,
    changed_at=TIMESTAMP,
    **get_column_types(SCHOOLS, id="school_id")
    | {"active_date": STRING, "expired_date": STRING},
)
ROSTER_REPORTS = make_schema(
    report_id=LONG,
    school_id=LONG,
    user_type_id=INT,
    user_count=LONG,
    active_count=LONG,
    dummy_count=LONG,
    reported_at=TIMESTAMP,
)
RENEWAL_OUTCOMES = make_schema(
    outcome_id=LONG, school_id=LONG, term_end=TIMESTAMP, renewed=BOOLEAN
)
SAVED_FILTERS = make_schema(
    filter_id=LONG,
    statuses=ArrayType(STRING),
    degrees=ArrayType(STRING),
    school_types=ArrayType(STRING),
    tiers=ArrayType(STRING),
    search_text=STRING,
)
CLASS_ATTENDANCE = make_schema(user_id=LONG, joined_at=TIMESTAMP)
HOLIDAYS = make_schema(holiday_id=LONG, name=STRING, holiday_date=DATE)

SOURCES = {
    "schools": SCHOOLS,
    "app_users": APP_USERS,
    "login_records": LOGIN_RECORDS,
    "study_records": STUDY_RECORDS,
    "school_changes": SCHOOL_CHANGES,
    "roster_reports": ROSTER_REPORTS,
    "renewal_outcomes": RENEWAL_OUTCOMES,
    "saved_filters": SAVED_FILTERS,
    "class_attendance": CLASS_ATTENDANCE,
    "holidays": HOLIDAYS,
}

# Schemas required by the daily extraction. Sources may omit the arrival timestamp (synced_at).
EXTRACTED_SOURCES = {
    "schools": SCHOOLS,
    "app_users": APP_USERS,
    "login_records": LOGIN_RECORDS,
    "study_records": make_schema(user_id=LONG, duration=LONG, created_at=TIMESTAMP),
}

USER_COUNTS = make_schema(
    school_id=LONG,
    user_type_id=INT,
    user_count=LONG,
    active_count=LONG,
    dummy_count=LONG,
    last_active_max=TIMESTAMP,
)
LOGIN_ROLLUP = make_schema(
    school_id=LONG,
    users_tracked=LONG,
    school_last_active=TIMESTAMP,
    school_first_active=TIMESTAMP,
)
STUDY_ROLLUP = make_schema(
    school_id=LONG,
    users_with_study=LONG,
    total_duration_seconds=LONG,
    avg_duration_seconds=DOUBLE,
    last_study_date=TIMESTAMP,
)

SNAPSHOTS = {
    "school_master": SCHOOLS,
    "user_counts": USER_COUNTS,
    "login_rollup": LOGIN_ROLLUP,
    "study_rollup": STUDY_ROLLUP,
}

CLEAN_SCHOOLS = make_schema(
    **get_column_types(SCHOOLS, id="school_id", name="school_name"),
    npsn_duplicate_flag=BOOLEAN,
)
MART = make_schema(
    **get_column_types(CLEAN_SCHOOLS),
    total_users=LONG,
    total_real_users=LONG,
    total_dummy=LONG,
    dummy_pct=DOUBLE,
    real_siswa=LONG,
    total_siswa=LONG,
    real_guru=LONG,
    total_guru=LONG,
    school_last_active=TIMESTAMP,
    school_first_active=TIMESTAMP,
    users_tracked=LONG,
    users_with_study=LONG,
    study_hours=DOUBLE,
    total_duration_seconds=LONG,
    last_study_date=TIMESTAMP,
    contract_status=STRING,
    days_to_expire=LONG,
    days_since_last_active=LONG,
    days_since_last_study=LONG,
    customer_age_days=LONG,
    acquisition_year=INT,
    acquisition_month=STRING,
    degree=STRING,
    users_ever_login=LONG,
    engagement_tier=STRING,
    is_ghost_school=BOOLEAN,
    churn_risk=STRING,
    school_size=STRING,
    renewal_risk_flag=BOOLEAN,
    mart_updated_at=STRING,
)
SURVIVORS = make_schema(school_id=LONG, survivor_id=LONG)
CUSTOMER_MART = make_schema(
    school_id=LONG,
    school_name=STRING,
    npsn=STRING,
    members=LONG,
    active_date=TIMESTAMP,
    expired_date=TIMESTAMP,
    has_package=BOOLEAN,
    total_users=LONG,
    total_real_users=LONG,
    users_ever_login=LONG,
    study_hours=DOUBLE,
    contract_status=STRING,
    days_to_expire=LONG,
    engagement_tier=STRING,
    is_ghost_school=BOOLEAN,
    churn_risk=STRING,
)
ALERTS = make_schema(
    school_id=LONG,
    school_name=STRING,
    degree=STRING,
    school_type=STRING,
    days_to_expire=LONG,
    engagement_tier=STRING,
    total_real_users=LONG,
    alert_type=STRING,
    severity=STRING,
    alert_message=STRING,
    generated_at=STRING,
)
# Stored alerts also include their two sort columns.
ORDERED_ALERTS = make_schema(
    **get_column_types(ALERTS), rule_rank=INT, active_date=TIMESTAMP
)
VIEWS = make_schema(view_name=STRING, folder=STRING, columns=STRING)
MESSAGE = make_schema(message=STRING)
RUN_HISTORY = make_schema(
    run_time=STRING, table_name=STRING, row_count=LONG, status=STRING, error=STRING
)
