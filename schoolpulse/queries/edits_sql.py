"""DuckDB SQL equivalents of the ``edits`` reports."""

from schoolpulse.queries.alerts_sql import SCHOOL_ALERTS, numbered_alerts_sql
from schoolpulse.queries.schools_sql import (
    CLOCK,
    FOLLOW_UP_CLOCK,
    SCHOOL_MART,
    mart,
    to_utc_sql,
)

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def _parse_timestamp_sql(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return rf"""try_cast(CASE
        WHEN {trimmed} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({trimmed}, '{_DATE}') THEN {trimmed} || ' 00:00:00+00'
        WHEN regexp_full_match({trimmed}, '{_DATE}{_TIME}') THEN {trimmed} || '+00'
        WHEN regexp_full_match({trimmed}, '{_DATE}{_TIME}(Z|[+-]\d\d:\d\d)') THEN {trimmed}
    END AS TIMESTAMPTZ)"""


PARSE_CONTRACT_DATES = f"""
SELECT DISTINCT change_id, school_id, starts AS active_date, ends AS expired_date,
    (c.active_date IS NOT NULL AND starts IS NULL)::INT
        + (c.expired_date IS NOT NULL AND ends IS NULL)::INT AS bad_values
FROM (SELECT *, {_parse_timestamp_sql("active_date")} AS starts, {_parse_timestamp_sql("expired_date")} AS ends
    FROM school_changes) c"""

SCHOOL_STATES = f"""
SELECT * RENAME (id AS school_id) FROM schools
UNION ALL BY NAME
SELECT * REPLACE ({_parse_timestamp_sql("active_date")} AS active_date,
    {_parse_timestamp_sql("expired_date")} AS expired_date)
FROM school_changes WHERE school_id IS NOT NULL AND changed_at IS NOT NULL"""

SCHOOL_MASTER_UPSERT = f"""
SELECT * EXCLUDE (change_id, changed_at), change_id AS last_change_id FROM ({SCHOOL_STATES})
QUALIFY row_number() OVER (
    PARTITION BY school_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1"""

EDITED_SCHOOLS = f"(SELECT * RENAME (school_id AS id) FROM ({SCHOOL_MASTER_UPSERT}))"

SCHOOL_CONTRACT_HISTORY = f"""
WITH states AS (
    SELECT *, struct_pack(school_type, has_package, expired_date, is_delete) AS terms
    FROM ({SCHOOL_STATES})
    QUALIFY row_number() OVER (PARTITION BY school_id, changed_at ORDER BY change_id DESC) = 1),
openings AS (
    SELECT * FROM states
    QUALIFY terms IS DISTINCT FROM
        lag(terms) OVER (PARTITION BY school_id ORDER BY changed_at NULLS FIRST))
SELECT school_id, (row_number() OVER in_time)::INT AS version_no, school_type, has_package,
    expired_date, is_delete, changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM openings WINDOW in_time AS (PARTITION BY school_id ORDER BY changed_at NULLS FIRST)"""

CONTRACT_MOVEMENTS = f"""
WITH states AS (
    SELECT *, is_delete IS FALSE AS live FROM ({SCHOOL_STATES})
    QUALIFY row_number() OVER (PARTITION BY school_id, changed_at ORDER BY change_id DESC) = 1),
compared AS (
    SELECT *, lag(live) OVER in_time AS was_live,
        lag(expired_date IGNORE NULLS) OVER in_time AS old_end
    FROM states WINDOW in_time AS (PARTITION BY school_id ORDER BY changed_at NULLS FIRST))
SELECT {to_utc_sql("changed_at")}::DATE AS movement_date, count(*) AS edits,
    count(*) FILTER (live AND expired_date > old_end AND old_end < changed_at) AS renewals,
    count(*) FILTER (live AND expired_date > old_end AND old_end >= changed_at) AS extensions,
    count(*) FILTER (live AND expired_date < old_end) AS shortenings,
    count(*) FILTER (was_live AND NOT live) AS cancellations
FROM compared WHERE changed_at IS NOT NULL GROUP BY ALL"""

_REPORTED = """SELECT school_id, struct_pack(
    school_name, npsn_duplicate_flag, contract_status, days_to_expire, churn_risk) AS facts"""

INCREMENTAL_MART_REFRESH = f"""
SELECT school_id,
    CASE WHEN was.school_id IS NULL THEN 'inserted' WHEN became.school_id IS NULL THEN 'removed'
        WHEN was.facts IS DISTINCT FROM became.facts THEN 'updated' ELSE 'unchanged' END AS action,
    unnest(coalesce(became.facts, was.facts))
FROM ({_REPORTED} FROM ({SCHOOL_MART})) was
FULL JOIN ({_REPORTED} FROM ({mart(EDITED_SCHOOLS)})) became USING (school_id)"""

ALERT_STATE_MERGE = f"""
WITH raised AS (
    SELECT *, {CLOCK} AS run FROM ({SCHOOL_ALERTS})
    UNION ALL BY NAME
    SELECT *, {FOLLOW_UP_CLOCK} AS run
    FROM ({numbered_alerts_sql(mart(EDITED_SCHOOLS, FOLLOW_UP_CLOCK))}))
SELECT school_id, alert_type,
    CASE WHEN count(*) = 2 THEN 'open' WHEN max(run) = {CLOCK} THEN 'resolved' ELSE 'new'
        END AS state,
    last(severity ORDER BY run) AS severity, last(days_to_expire ORDER BY run) AS days_to_expire,
    min(run) AS first_seen, max(run) AS last_seen
FROM raised GROUP BY school_id, alert_type"""
