"""DuckDB SQL equivalents of the rollups, cleaning rules and scores in ``schools``."""

CLOCK = "TIMESTAMPTZ '2026-03-01 12:00:00+00'"
FOLLOW_UP_CLOCK = "TIMESTAMPTZ '2026-04-01 12:00:00+00'"
STAMP = "'2026-03-01T12:00:00+00:00'"

# School name substrings that identify test accounts.
TEST_KEYWORDS = "testing|dummy|uji coba|trial|percobaan|test school"


def days(start: str, end: str) -> str:
    """Build SQL for the number of 24-hour periods between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400000000)::BIGINT"


def to_utc_sql(moment: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({moment}))"


def drop_reasons_sql(schools: str = "schools") -> str:
    """Build SQL that labels each school with its first matching drop reason, or null if valid."""
    return f"""
    SELECT *, CASE
        WHEN is_delete IS NOT FALSE THEN 'deleted'
        WHEN regexp_matches(lower(name), '{TEST_KEYWORDS}') THEN 'nama_dummy'
        WHEN expired_date < active_date THEN 'kontrak_terbalik'
        WHEN {days("active_date", "expired_date")} = 0 THEN 'durasi_zero'
    END AS reason
    FROM {schools}"""


def kept(schools: str = "schools") -> str:
    """Build SQL that selects the valid rows of a school master and flags duplicate NPSNs."""
    return f"""
    SELECT * EXCLUDE (reason) RENAME (id AS school_id, name AS school_name),
        npsn IS NOT NULL AND count(*) OVER (PARTITION BY npsn) > 1 AS npsn_duplicate_flag
    FROM ({drop_reasons_sql(schools)}) WHERE reason IS NULL"""


SCHOOL_MASTER_ORDER = """
SELECT row_number() OVER (ORDER BY active_date NULLS LAST, id) AS position, * FROM schools"""

ELIGIBLE_USERS = """
SELECT id AS user_id, school_id, user_type_id FROM app_users WHERE school_id > 0 AND NOT dummy"""

USER_COUNTS = """
SELECT school_id, user_type_id, count(*) AS user_count,
    count(*) FILTER (active) AS active_count, count(*) FILTER (dummy) AS dummy_count,
    max(last_active) AS last_active_max
FROM app_users WHERE school_id > 0 GROUP BY ALL"""

LOGIN_ROLLUP = f"""
SELECT school_id, count(DISTINCT user_id) AS users_tracked,
    max(last_active) AS school_last_active, min(last_active) AS school_first_active
FROM login_records JOIN ({ELIGIBLE_USERS}) USING (user_id) GROUP BY ALL"""

STUDY_ROLLUP = f"""
SELECT school_id, count(DISTINCT user_id) AS users_with_study,
    sum(duration)::BIGINT AS total_duration_seconds, avg(duration) AS avg_duration_seconds,
    max(created_at) AS last_study_date
FROM study_records JOIN ({ELIGIBLE_USERS}) USING (user_id) GROUP BY ALL"""

CLEAN_SCHOOLS = kept()

CLEAN_USER_COUNTS = """
WITH clamped AS (
    SELECT report_id, school_id, user_type_id, user_count, active_count,
        if(r.dummy_count > user_count, user_count, r.dummy_count) AS dummy_count,
        (r.dummy_count > user_count) IS TRUE AS dummy_clamped
    FROM roster_reports r WHERE user_count IS DISTINCT FROM 0)
SELECT *, if(active_count < dummy_count, 0, active_count - dummy_count) AS real_users
FROM clamped"""

CLEAN_LOGIN_ROLLUP = f"""
SELECT * FROM ({LOGIN_ROLLUP}) WHERE (school_last_active > {CLOCK}) IS NOT TRUE"""

CLEAN_STUDY_ROLLUP = f"""
SELECT *, round(total_duration_seconds / 3600, 4) AS study_hours
FROM ({STUDY_ROLLUP}) WHERE (total_duration_seconds <= 0) IS NOT TRUE"""

USER_SUMMARY = f"""
SELECT school_id, sum(user_count)::BIGINT AS total_users,
    sum(real_users)::BIGINT AS total_real_users, sum(dummy_count)::BIGINT AS total_dummy,
    round_even(1000 * sum(dummy_count) / sum(user_count), 0) / 10 AS dummy_pct,
    sum(if(user_type_id = 1, real_users, 0))::BIGINT AS real_siswa,
    sum(if(user_type_id = 1, user_count, 0))::BIGINT AS total_siswa,
    sum(if(user_type_id IN (4, 5), real_users, 0))::BIGINT AS real_guru,
    sum(if(user_type_id IN (4, 5), user_count, 0))::BIGINT AS total_guru
FROM (SELECT *, greatest(active_count - dummy_count, 0) AS real_users FROM ({USER_COUNTS}))
GROUP BY school_id"""

DEGREE = """
CASE degree_id WHEN 1 THEN 'SD' WHEN 2 THEN 'SMP' WHEN 3 THEN 'SMA/SMK' ELSE 'Lainnya' END"""

ENGAGEMENT_TIER = """CASE
    WHEN study_hours > 0 THEN 'High'
    WHEN users_ever_login > 0 AND days_since_last_active <= 90 THEN 'Medium'
    WHEN users_ever_login > 0 THEN 'Low'
    ELSE 'Ghost' END"""

CHURN_RISK = """CASE
    WHEN contract_status = 'expired' THEN if(has_package, 'Critical', 'Low')
    WHEN days_to_expire <= 30 AND engagement_tier IN ('Low', 'Ghost') THEN 'High'
    WHEN days_to_expire <= 90 OR engagement_tier = 'Ghost' THEN 'Medium'
    ELSE 'Low' END"""


def mart(schools: str = "schools", as_of: str = CLOCK) -> str:
    """Build the mart query for a school master at the given as-of time."""
    return f"""
    WITH measured AS (
        SELECT kept.*, accounts.* EXCLUDE (school_id),
            school_last_active, school_first_active, users_tracked, users_with_study,
            coalesce(study.study_hours, 0) AS study_hours, total_duration_seconds, last_study_date,
            if(expired_date >= {as_of}, 'aktif', 'expired') AS contract_status,
            {days(as_of, "expired_date")} AS days_to_expire,
            {days("school_last_active", as_of)} AS days_since_last_active,
            {days("last_study_date", as_of)} AS days_since_last_study,
            {days("active_date", as_of)} AS customer_age_days,
            year({to_utc_sql("active_date")})::INT AS acquisition_year,
            strftime({to_utc_sql("active_date")}, '%Y-%m') AS acquisition_month,
            {DEGREE} AS degree,
            coalesce(users_tracked, 0) AS users_ever_login
        FROM ({kept(schools)}) kept
        LEFT JOIN ({USER_SUMMARY}) accounts USING (school_id)
        LEFT JOIN (SELECT * FROM ({LOGIN_ROLLUP}) WHERE (school_last_active > {as_of}) IS NOT TRUE)
            USING (school_id)
        LEFT JOIN ({CLEAN_STUDY_ROLLUP}) study USING (school_id)),
    tiered AS (SELECT *, {ENGAGEMENT_TIER} AS engagement_tier FROM measured)
    SELECT *,
        contract_status = 'aktif' AND engagement_tier = 'Ghost' AS is_ghost_school,
        {CHURN_RISK} AS churn_risk,
        CASE WHEN users_ever_login >= 500 THEN 'Large (500+)'
            WHEN users_ever_login >= 100 THEN 'Medium (100-499)'
            WHEN users_ever_login >= 10 THEN 'Small (10-99)'
            WHEN users_ever_login >= 1 THEN 'Micro (<10)'
            ELSE 'No Students' END AS school_size,
        contract_status = 'aktif' AND days_to_expire <= 90 AS renewal_risk_flag,
        strftime({to_utc_sql(as_of)}, '%Y-%m-%dT%H:%M:%S+00:00') AS mart_updated_at
    FROM tiered"""


SCHOOL_MART = mart()

SCHOOL_ACTIVITY = f"""
SELECT school_id, users_tracked, school_last_active, school_first_active, users_with_study,
    total_duration_seconds, last_study_date, users_ever_login, study_hours,
    days_since_last_active, days_since_last_study
FROM ({SCHOOL_MART})"""

CONTRACT_METRICS = f"""
SELECT school_id, contract_status, days_to_expire, customer_age_days, acquisition_year,
    acquisition_month, degree, renewal_risk_flag
FROM ({SCHOOL_MART})"""

ENGAGEMENT_TIERS = f"""
SELECT school_id, engagement_tier, is_ghost_school, school_size FROM ({SCHOOL_MART})"""

CHURN_RISK_LEVELS = f"""
SELECT school_id, school_name, has_package, contract_status, days_to_expire, engagement_tier,
    churn_risk
FROM ({SCHOOL_MART})"""
