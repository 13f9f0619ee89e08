"""DuckDB SQL equivalents of the ``usage`` reports that have exact results."""

from schoolpulse.queries.schools_sql import (
    CLEAN_SCHOOLS,
    CLOCK,
    ELIGIBLE_USERS,
    SCHOOL_MART,
    days,
    to_utc_sql,
)

DATED_ACTIVITY = f"""
SELECT * FROM (
    SELECT user_id, last_active AS moment, true AS is_login, NULL AS duration FROM login_records
    UNION ALL
    SELECT user_id, created_at, false, duration FROM study_records)
JOIN ({ELIGIBLE_USERS}) USING (user_id) WHERE moment IS NOT NULL"""

ACTIVITY = f"SELECT * FROM ({DATED_ACTIVITY}) WHERE moment <= {CLOCK}"

ROLLING_ACTIVE_USERS = f"""
WITH visits AS (SELECT DISTINCT school_id, user_id, {to_utc_sql("moment")}::DATE AS seen FROM ({ACTIVITY}))
SELECT school_id, activity_date,
    count(DISTINCT user_id) FILTER (seen = activity_date) AS users_1d,
    count(DISTINCT user_id) FILTER (seen > activity_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT school_id, seen AS activity_date FROM visits) JOIN visits USING (school_id)
WHERE seen BETWEEN activity_date - 29 AND activity_date GROUP BY ALL"""

USER_COHORT_RETENTION = f"""
WITH visits AS (
    SELECT user_id, date_trunc('month', {to_utc_sql("moment")}) AS seen,
        min(seen) OVER (PARTITION BY user_id) AS cohort
    FROM ({ACTIVITY})),
cohorts AS (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, seen)::INT AS months_since, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM visits JOIN cohorts USING (cohort) GROUP BY cohort, seen, cohort_users"""

ACTIVATION_FUNNEL = f"""
WITH activity AS ({ACTIVITY}),
logged_in AS (SELECT user_id, min(moment) AS first_login FROM activity WHERE is_login GROUP BY ALL),
studied AS (
    SELECT user_id, {days("min(moment)", "max(moment)")} >= 7 AS came_back
    FROM activity JOIN logged_in USING (user_id)
    WHERE NOT is_login AND moment >= first_login GROUP BY user_id)
SELECT school_id, count(user_id) AS registered, count(first_login) AS logged_in,
    count(came_back) AS studied, count(*) FILTER (came_back) AS returned,
    {days("active_date", "min(first_login)")} AS days_to_first_login
FROM ({CLEAN_SCHOOLS}) LEFT JOIN ({ELIGIBLE_USERS}) USING (school_id)
LEFT JOIN logged_in USING (user_id) LEFT JOIN studied USING (user_id)
GROUP BY school_id, active_date"""

STUDY_SESSIONS = f"""
WITH lessons AS (
    SELECT DISTINCT user_id, school_id, moment, duration
    FROM ({DATED_ACTIVITY}) WHERE NOT is_login),
gaps AS (
    SELECT *, epoch_us(moment) - epoch_us(lag(moment) OVER (PARTITION BY user_id ORDER BY moment))
        AS gap
    FROM lessons),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_id ORDER BY moment)
        AS sitting
    FROM gaps)
SELECT user_id, school_id, min(moment) AS session_start, max(moment) AS session_end,
    count(*) AS records, sum(if(duration > 0, duration, 0))::BIGINT AS study_seconds
FROM numbered GROUP BY user_id, school_id, sitting"""

NET_STUDY_TIME = f"""
WITH records AS (
    SELECT *, duration BETWEEN 1 AND 86400 AND created_at <= {CLOCK} AS plausible
    FROM study_records JOIN ({ELIGIBLE_USERS}) USING (user_id)
    SEMI JOIN ({CLEAN_SCHOOLS}) USING (school_id)),
edges AS (
    SELECT school_id, user_id, unnest([1, -1]) AS step,
        unnest([epoch_us(created_at) - duration * 1000000, epoch_us(created_at)]) AS moment
    FROM records WHERE plausible),
depths AS (
    SELECT school_id, moment, sum(step) AS steps,
        sum(sum(step)) OVER (PARTITION BY user_id ORDER BY moment) AS depth
    FROM edges GROUP BY school_id, user_id, moment),
crowds AS (
    SELECT school_id, moment, lead(moment) OVER in_time - moment AS lasting,
        sum(sum(sign(depth) - sign(depth - steps))) OVER in_time AS present
    FROM depths GROUP BY school_id, moment
    WINDOW in_time AS (PARTITION BY school_id ORDER BY moment)),
net AS (
    SELECT school_id, sum(present * lasting) / 1e6 AS seconds, max(present) AS peak,
        first(moment ORDER BY present DESC, moment) AS peak_moment
    FROM crowds GROUP BY ALL)
SELECT school_id, coalesce(sum(duration), 0)::BIGINT AS recorded_seconds,
    coalesce(sum(duration) FILTER (plausible), 0)::BIGINT AS plausible_seconds,
    coalesce(seconds, 0) AS net_seconds, coalesce(peak, 0)::BIGINT AS peak_users,
    make_timestamp(peak_moment) AT TIME ZONE 'UTC' AS peak_at
FROM records LEFT JOIN net USING (school_id) GROUP BY ALL"""

ENGAGEMENT_DECLINE = f"""
SELECT school_id, earlier_users, recent_users, 1 - recent_users / earlier_users AS drop_share,
    {days(CLOCK, "expired_date")} AS days_to_expire
FROM (
    SELECT school_id, count(DISTINCT user_id) FILTER (age BETWEEN 30 AND 59) AS earlier_users,
        count(DISTINCT user_id) FILTER (age < 30) AS recent_users
    FROM (SELECT *, {days("moment", CLOCK)} AS age FROM ({ACTIVITY})) GROUP BY ALL)
JOIN ({CLEAN_SCHOOLS}) USING (school_id)
WHERE expired_date >= {CLOCK} AND earlier_users > 0 AND 2 * recent_users <= earlier_users"""

TOP_STUDENTS_PER_SCHOOL = f"""
SELECT school_id,
    row_number() OVER (PARTITION BY school_id ORDER BY total_seconds DESC, user_id)::INT
        AS position,
    user_id, total_seconds,
    total_seconds / sum(total_seconds) OVER (PARTITION BY school_id) AS school_share
FROM (
    SELECT school_id, user_id, sum(duration)::BIGINT AS total_seconds
    FROM study_records JOIN ({ELIGIBLE_USERS}) USING (user_id) WHERE user_type_id = 1 GROUP BY ALL)
WHERE total_seconds > 0 QUALIFY position <= 15"""

USAGE_OUTSIDE_CONTRACT = f"""
SELECT school_id, if(moment < active_date, 'before', 'after') AS phase,
    count(*) FILTER (is_login) AS logins, count(*) FILTER (NOT is_login) AS study_count,
    count(DISTINCT user_id) AS users, min(moment) AS first_at, max(moment) AS last_at
FROM ({ACTIVITY}) JOIN ({CLEAN_SCHOOLS}) USING (school_id)
WHERE moment < active_date OR moment > expired_date GROUP BY ALL"""

PEER_BENCHMARK = f"""
SELECT school_id, degree, school_size, study_hours, count(*) OVER peers AS peer_count,
    median(study_hours) OVER peers AS peer_median,
    percent_rank() OVER (peers ORDER BY study_hours) AS share_below
FROM ({SCHOOL_MART}) WINDOW peers AS (PARTITION BY degree, school_size)"""

APPROX_HEAVY_ACCOUNTS = """
SELECT user_id, school_id, approx_records, total_records
FROM (
    SELECT user_id, count(*) AS approx_records, (sum(count(*)) OVER ())::BIGINT AS total_records
    FROM study_records WHERE user_id IS NOT NULL GROUP BY user_id)
LEFT JOIN app_users ON id = user_id WHERE 1000 * approx_records >= total_records"""
