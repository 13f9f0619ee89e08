"""DuckDB reference SQL for the reports in ``audits``."""

from schoolpulse.queries.schools_sql import (
    CLEAN_SCHOOLS,
    CLOCK,
    ELIGIBLE_USERS,
    SCHOOL_MART,
    TEST_KEYWORDS,
    days,
    drop_reasons_sql,
)


def _quality_checks_sql(
    table: str, source: str | None = None, **conditions: str
) -> str:
    counts = ", ".join(
        f'count(*) FILTER ({expr}) AS "{name}"' for name, expr in conditions.items()
    )
    return f"""
    SELECT '{table}' AS table_name, check_name, bad_rows, total_rows
    FROM (SELECT count(*) AS total_rows, {counts} FROM {source or table})
    UNPIVOT (bad_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))"""


def _record_checks_sql(
    table: str, timestamp_col: str, dedup_cols: str, **conditions: str
) -> str:
    return _quality_checks_sql(
        table,
        f"(SELECT *, row_number() OVER (PARTITION BY {dedup_cols}) AS copy_no FROM {table})",
        unknown_user="(user_id IN (SELECT id FROM app_users)) IS NOT TRUE",
        null_time=f"{timestamp_col} IS NULL",
        future_time=f"{timestamp_col} > {CLOCK}",
        repeat="copy_no > 1",
        **conditions,
    )


SOURCE_QUALITY_AUDIT = " UNION ALL ".join(
    [
        _quality_checks_sql(
            "schools",
            null_name="name IS NULL",
            null_date="active_date IS NULL OR expired_date IS NULL",
            unknown_type="school_type IS NULL OR school_type NOT IN ('B2B', 'B2G')",
        ),
        _quality_checks_sql(
            "app_users",
            no_school="school_id IS NULL OR school_id <= 0",
            unknown_school="school_id > 0 AND school_id NOT IN (SELECT id FROM schools)",
            null_flag="active IS NULL OR dummy IS NULL",
        ),
        _record_checks_sql("login_records", "last_active", "user_id, last_active"),
        _record_checks_sql(
            "study_records",
            "created_at",
            "user_id, duration, created_at",
            bad_duration="duration IS NULL OR duration <= 0",
        ),
    ]
)

DROPPED_SCHOOLS = rf"""
SELECT id AS school_id, name AS school_name, reason,
    reason = 'nama_dummy' AND ({days("active_date", "expired_date")} <= 0) IS NOT TRUE
        AND NOT regexp_matches(lower(name), '(^|\PL)({TEST_KEYWORDS})(\PL|$)') AS doubtful
FROM ({drop_reasons_sql()}) WHERE reason IS NOT NULL"""

FALSE_GHOST_AUDIT = f"""
WITH logins AS (
    SELECT *, (last_active > {CLOCK}) IS TRUE AS future
    FROM login_records JOIN ({ELIGIBLE_USERS}) USING (user_id)),
voided AS (
    SELECT school_id, count(*) FILTER (future) AS future_logins,
        count(DISTINCT user_id) FILTER (future) AS future_users,
        count(DISTINCT user_id) FILTER (NOT future) AS repaired_users,
        max(last_active) FILTER (NOT future) AS last_login
    FROM logins GROUP BY school_id HAVING bool_or(future))
SELECT school_id, future_logins, future_users, engagement_tier AS mart_tier, repaired_users,
    CASE WHEN study_hours > 0 THEN 'High' WHEN {days("last_login", CLOCK)} <= 90 THEN 'Medium'
        WHEN repaired_users > 0 THEN 'Low' ELSE 'Ghost' END AS repaired_tier
FROM voided JOIN ({SCHOOL_MART}) USING (school_id)"""

FALSE_CHURN_AUDIT = f"""
WITH mart AS ({SCHOOL_MART})
SELECT lapsed.school_id, npsn, count(*) AS active_twins,
    first(twin.school_id ORDER BY twin.expired_date DESC, twin.school_id) AS successor_id
FROM mart lapsed JOIN mart twin USING (npsn)
WHERE lapsed.churn_risk = 'Critical' AND twin.contract_status = 'aktif'
    AND regexp_matches(npsn, '[1-9]')
GROUP BY ALL"""

ROSTER_RECONCILIATION = """
WITH reported AS (
    SELECT school_id, user_type_id, report_id, user_count AS reported_users
    FROM roster_reports WHERE user_count > 0
    QUALIFY row_number() OVER (PARTITION BY school_id, user_type_id
        ORDER BY reported_at DESC NULLS LAST, report_id DESC) = 1),
actual AS (SELECT school_id, user_type_id, count(*) AS accounts FROM app_users GROUP BY ALL)
SELECT school_id, user_type_id, report_id, reported_users, coalesce(accounts, 0) AS actual_users,
    CASE sign(reported_users - actual_users) WHEN 0 THEN 'match' WHEN 1 THEN 'over'
        WHEN -1 THEN 'under' ELSE 'unreported' END AS verdict
FROM reported FULL JOIN actual USING (school_id, user_type_id)
WHERE school_id > 0 AND user_type_id IS NOT NULL"""

LINKED_SCHOOL_GROUPS = f"""
WITH RECURSIVE kept AS ({CLEAN_SCHOOLS}),
contacts AS (
    SELECT school_id, unnest(['npsn', 'email', 'phone']) AS kind,
        unnest([lower(trim(npsn, ' ')), lower(trim(email, ' ')),
            regexp_replace(phone_number, '[^0-9]', '', 'g')]) AS contact
    FROM kept),
links AS (
    SELECT a.school_id AS one, b.school_id AS other
    FROM contacts a JOIN contacts b USING (kind, contact)
    WHERE regexp_matches(contact, '[a-z1-9]')),
reachable (school_id, member) AS (
    SELECT school_id, school_id FROM kept
    UNION
    SELECT school_id, other FROM reachable JOIN links ON member = one)
SELECT school_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL"""

SIMILAR_SCHOOL_NAMES = f"""
WITH named AS (
    SELECT school_id, regexp_replace(lower(school_name), '[^a-z0-9]', '', 'g') AS name_key
    FROM ({CLEAN_SCHOOLS}) WHERE name_key <> ''),
compared AS (
    SELECT a.*, b.school_id AS other,
        if(abs(length(a.name_key) - length(b.name_key)) <= 1,
            levenshtein(a.name_key, b.name_key), NULL) AS edits
    FROM named a JOIN named b ON a.school_id <> b.school_id)
SELECT school_id, name_key, count(*) AS matches,
    first(other ORDER BY edits, other) AS best_match_id, min(edits)::INT AS distance
FROM compared WHERE edits <= 1 GROUP BY ALL"""
