"""DuckDB SQL equivalents of the ``publishing`` job outputs."""

from collections.abc import Sequence

from schoolpulse import schemas
from schoolpulse.queries import dashboard_sql as panels
from schoolpulse.queries.alerts_sql import SCHOOL_ALERTS, numbered_alerts_sql
from schoolpulse.queries.schools_sql import (
    CLEAN_SCHOOLS,
    CLOCK,
    LOGIN_ROLLUP,
    SCHOOL_MART,
    STAMP,
    STUDY_ROLLUP,
    USER_COUNTS,
    drop_reasons_sql,
    mart,
)
from schoolpulse.rules import ALERT_TYPES, SEVERITIES

SNAPSHOT_SIZES = f"""
SELECT 'school_master' AS table_name, count(*) AS row_count FROM schools
UNION ALL SELECT 'user_counts', count(*) FROM ({USER_COUNTS})
UNION ALL SELECT 'login_rollup', count(*) FROM ({LOGIN_ROLLUP})
UNION ALL SELECT 'study_rollup', count(*) FROM ({STUDY_ROLLUP})"""

_TEXT_COLUMNS = [
    field.name for field in schemas.MART if field.dataType == schemas.STRING
]

PUBLISHED_MART_READBACK = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)})
FROM ({SCHOOL_MART})"""

CONSOLIDATED_SCHOOL_MART = f"""
WITH members AS MATERIALIZED (
    SELECT *, first(school_id) OVER (
        PARTITION BY npsn, if(regexp_matches(npsn, '[1-9]'), NULL, school_id)
        ORDER BY expired_date DESC NULLS LAST, school_id) AS survivor
    FROM ({CLEAN_SCHOOLS})),
moved AS MATERIALIZED (
    SELECT app_users.* REPLACE (survivor AS school_id)
    FROM app_users JOIN members USING (school_id)),
customers AS (
    SELECT * EXCLUDE (school_id, school_name, npsn_duplicate_flag, active_date, has_package),
        school_id AS id, school_name AS name, NULL::TIMESTAMPTZ AS active_date,
        count(*) OVER whole AS members, min(members.active_date) OVER whole AS first_start,
        (bool_or(members.has_package) OVER whole) IS TRUE AS has_package
    FROM members WINDOW whole AS (PARTITION BY survivor) QUALIFY school_id = survivor)
SELECT school_id, school_name, npsn, members, first_start AS active_date, expired_date, has_package,
    total_users, total_real_users, users_ever_login, study_hours, contract_status, days_to_expire,
    engagement_tier, is_ghost_school, churn_risk
FROM (WITH app_users AS (FROM moved) FROM ({mart("customers")}))"""


def _subsets_sql(name: str, values: Sequence[str]) -> str:
    return f"""
    SELECT list_filter({sorted(values)}, lambda value, i: (chosen >> (i - 1)) & 1 = 1) AS {name}
    FROM range(1, {2 ** len(values)}) choices (chosen)"""


PUBLISHED_ALERT_FEEDS = f"""
SELECT array_to_string(levels, ',') AS severities, array_to_string(kinds, ',') AS alert_types,
    (row_number() OVER (choice ORDER BY alerts.position))::INT AS position, school_id,
    nullif(school_name, '') AS school_name, degree, nullif(school_type, '') AS school_type,
    days_to_expire, total_real_users, alert_type, severity, alert_message,
    count(*) OVER choice AS matching
FROM ({numbered_alerts_sql()}) alerts
JOIN ({_subsets_sql("levels", SEVERITIES)}) ON list_contains(levels, severity)
JOIN ({_subsets_sql("kinds", ALERT_TYPES)}) ON list_contains(kinds, alert_type)
WINDOW choice AS (PARTITION BY levels, kinds)
QUALIFY row_number() OVER (choice ORDER BY alerts.position) <= 100"""

PUBLISHED_LEADERBOARDS = f"""
SELECT filter_id, (row_number() OVER (PARTITION BY filter_id
        ORDER BY study_hours DESC, active_date NULLS LAST, school_id))::INT AS position,
    school_id, school_name, substring(school_name, 1, 30) AS label, degree, study_hours,
    total_real_users
FROM saved_filters JOIN ({PUBLISHED_MART_READBACK}) ON {panels.PASSES_FACETS}
WHERE study_hours > 0 QUALIFY position <= 15"""

DAILY_DIGEST = f"""
WITH alerts AS ({numbered_alerts_sql()})
SELECT {STAMP} AS generated_at, count(*) AS total_schools,
    count(*) FILTER (contract_status = 'aktif') AS aktif,
    count(*) FILTER (contract_status = 'expired') AS expired,
    count(*) FILTER (is_ghost_school) AS ghost_schools,
    coalesce(sum(total_real_users), 0)::BIGINT AS total_real_users,
    coalesce(sum(users_ever_login), 0)::BIGINT AS users_ever_login,
    (SELECT count(*) FROM alerts WHERE severity = 'CRITICAL') AS alerts_critical,
    (SELECT count(*) FROM alerts WHERE severity = 'HIGH') AS alerts_high,
    (SELECT count(*) FROM alerts WHERE severity = 'MEDIUM') AS alerts_medium,
    count(*) FILTER (days_to_expire BETWEEN 0 AND 30) AS expire_30_days,
    count(*) FILTER (days_to_expire BETWEEN 0 AND 60) AS expire_60_days,
    count(*) FILTER (days_to_expire BETWEEN 0 AND 90) AS expire_90_days,
    count(*) FILTER (engagement_tier = 'High') AS tier_high,
    count(*) FILTER (engagement_tier = 'Medium') AS tier_medium,
    count(*) FILTER (engagement_tier = 'Low') AS tier_low,
    count(*) FILTER (engagement_tier = 'Ghost') AS tier_ghost,
    count(*) FILTER (churn_risk = 'Critical') AS risk_critical,
    count(*) FILTER (churn_risk = 'High') AS risk_high,
    count(*) FILTER (churn_risk = 'Medium') AS risk_medium,
    count(*) FILTER (churn_risk = 'Low') AS risk_low,
    (SELECT coalesce(string_agg(alert_type || ':' || a.school_id, ',' ORDER BY position), '')
        FROM alerts a WHERE position <= 10) AS top_alerts
FROM ({SCHOOL_MART})"""


def _counters_sql(table_name: str, source_sql: str, **conditions: str) -> str:
    counts = ", ".join(
        f'count(*) FILTER ({predicate}) AS "{name}"'
        for name, predicate in conditions.items()
    )
    return f"""
    SELECT '{table_name}' AS table_name, *
    FROM (SELECT {counts} FROM ({source_sql})) UNPIVOT (row_count FOR counter IN (COLUMNS(*)))"""


CLEANING_REPORT = " UNION ALL ".join(
    [
        _counters_sql(
            "school_master",
            drop_reasons_sql(),
            original="true",
            deleted="reason = 'deleted'",
            nama_dummy="reason = 'nama_dummy'",
            kontrak_terbalik="reason = 'kontrak_terbalik'",
            durasi_zero="reason = 'durasi_zero'",
            clean="reason IS NULL",
        ),
        _counters_sql(
            "user_counts",
            USER_COUNTS,
            original="true",
            user_count_zero="user_count = 0",
            dummy_clamped="user_count <> 0 AND dummy_count > user_count",
            clean="user_count <> 0",
        ),
        _counters_sql(
            "login_rollup",
            LOGIN_ROLLUP,
            original="true",
            future_date=f"school_last_active > {CLOCK}",
            clean=f"(school_last_active > {CLOCK}) IS NOT TRUE",
        ),
        _counters_sql(
            "study_rollup",
            STUDY_ROLLUP,
            original="true",
            duration_zero="total_duration_seconds <= 0",
            clean="(total_duration_seconds <= 0) IS NOT TRUE",
        ),
        _counters_sql("mart", SCHOOL_MART, rows="true"),
        _counters_sql("alerts", SCHOOL_ALERTS, rows="true"),
    ]
)

DAILY_RUN = f"""
WITH alerts AS ({SCHOOL_ALERTS})
SELECT table_name AS output_name, row_count FROM ({SNAPSHOT_SIZES})
UNION ALL SELECT 'mart', count(*) FROM ({SCHOOL_MART})
UNION ALL SELECT 'alerts', count(*) FROM alerts
UNION ALL SELECT 'digest', 1
UNION ALL SELECT 'digest_alerts', least(count(*), 10) FROM alerts
UNION ALL SELECT 'message_alerts', least(count(*), 5) FROM alerts"""


def _unpivot_panel_sql(panel: str, rows: str, *keys: str) -> str:
    label = f"concat_ws('|', {', '.join(keys)})" if keys else "'all'"
    measures = f"COLUMNS(lambda name: name NOT IN {[*keys, 'position']})"
    return f"""
    SELECT '{panel}' AS panel, *
    FROM (SELECT {label} AS label, {measures}::DOUBLE FROM ({rows}))
    UNPIVOT (amount FOR measure IN (COLUMNS(* EXCLUDE (label))))"""


DASHBOARD_REFRESH = " UNION ALL ".join(
    [
        _unpivot_panel_sql("headline_kpis", panels.HEADLINE_KPIS),
        _unpivot_panel_sql(
            "contract_status_share", panels.CONTRACT_STATUS_SHARE, "contract_status"
        ),
        _unpivot_panel_sql(
            "type_by_status", panels.TYPE_BY_STATUS, "school_type", "contract_status"
        ),
        _unpivot_panel_sql(
            "degree_by_status", panels.DEGREE_BY_STATUS, "degree", "contract_status"
        ),
        _unpivot_panel_sql(
            "churn_risk_histogram", panels.CHURN_RISK_HISTOGRAM, "churn_risk"
        ),
        _unpivot_panel_sql(
            "engagement_histogram", panels.ENGAGEMENT_HISTOGRAM, "engagement_tier"
        ),
        _unpivot_panel_sql(
            "acquisition_cohorts", panels.ACQUISITION_COHORTS, "acquisition_year"
        ),
        _unpivot_panel_sql(
            "acquisition_by_type",
            panels.ACQUISITION_BY_TYPE,
            "acquisition_year",
            "school_type",
        ),
        _unpivot_panel_sql(
            "churn_rate_by_type", panels.CHURN_RATE_BY_TYPE, "school_type"
        ),
        _unpivot_panel_sql("renewal_windows", panels.RENEWAL_WINDOWS, "window_days"),
        _unpivot_panel_sql(
            "alert_feed",
            f"SELECT count(*) AS matching FROM ({SCHOOL_ALERTS}) WHERE severity <> 'MEDIUM'",
        ),
    ]
)

SCHOOL_SEARCH_EXPORT = f"""
SELECT school_id, school_name, degree, school_type, contract_status, days_to_expire,
    total_real_users, study_hours, engagement_tier, churn_risk, acquisition_year
FROM ({panels.SHOWN_SCHOOLS}) WHERE regexp_matches(school_name, '^sd negeri|élan', 'i')"""
