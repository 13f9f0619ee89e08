"""DuckDB SQL equivalents of the ``history`` reports."""

from schoolpulse.queries.schools_sql import (
    CHURN_RISK,
    CLEAN_SCHOOLS,
    CLOCK,
    ENGAGEMENT_TIER,
    days,
    to_utc_sql,
)
from schoolpulse.queries.usage_sql import DATED_ACTIVITY

MART_BACKFILL = f"""
WITH clocks AS (
    SELECT to_timestamp(epoch(TIMESTAMP '2025-04-01 12:00:00' + to_months(n::INT))) AS as_of
    FROM range(12) steps (n)),
measured AS (
    SELECT as_of, s.school_id, has_package,
        count(DISTINCT user_id) FILTER (is_login) AS users_ever_login,
        round(greatest(sum(duration), 0) / 3600, 4) AS study_hours,
        {days("max(moment) FILTER (is_login)", "as_of")} AS days_since_last_active,
        if(expired_date >= as_of, 'aktif', 'expired') AS contract_status,
        {days("as_of", "expired_date")} AS days_to_expire
    FROM clocks JOIN ({CLEAN_SCHOOLS}) s ON active_date IS NULL OR active_date <= as_of
    LEFT JOIN ({DATED_ACTIVITY}) a ON a.school_id = s.school_id AND moment <= as_of
    GROUP BY as_of, s.school_id, has_package, expired_date)
SELECT as_of, school_id, users_ever_login, study_hours, contract_status,
    {ENGAGEMENT_TIER} AS engagement_tier, {CHURN_RISK} AS churn_risk
FROM measured"""

RISK_TRANSITIONS = f"""
WITH snapshots AS ({MART_BACKFILL}),
moves AS (
    SELECT later.as_of, coalesce(earlier.churn_risk, 'New') AS from_risk,
        later.churn_risk AS to_risk, count(*) AS n
    FROM snapshots later LEFT JOIN snapshots earlier ON earlier.school_id = later.school_id
        AND {to_utc_sql("earlier.as_of")} + INTERVAL 1 MONTH = {to_utc_sql("later.as_of")}
    WHERE later.as_of > TIMESTAMPTZ '2025-04-01 12:00:00+00' GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY as_of, from_risk) AS share FROM moves"""

RENEWAL_RATE_BY_TIER = f"""
WITH assessed AS (
    SELECT strftime({to_utc_sql("term_end")}, '%Y-%m') AS term_month, renewed,
        CASE WHEN sum(duration) > 0 THEN 'High'
            WHEN {days("max(moment) FILTER (is_login)", "term_end")} < 91 THEN 'Medium'
            WHEN bool_or(is_login) THEN 'Low' ELSE 'Ghost' END AS engagement_tier
    FROM renewal_outcomes o
    LEFT JOIN ({DATED_ACTIVITY}) a ON a.school_id = o.school_id AND moment < term_end
    WHERE term_end IS NOT NULL AND renewed IS NOT NULL
        AND o.school_id IN (SELECT school_id FROM ({CLEAN_SCHOOLS}))
    GROUP BY outcome_id, term_end, renewed)
SELECT term_month, engagement_tier, count(*) AS terms, count(*) FILTER (renewed) AS renewals,
    renewals / terms AS renewal_rate
FROM assessed GROUP BY term_month, engagement_tier"""

CONTRACT_SURVIVAL = f"""
WITH tenures AS (
    SELECT school_type, {days("active_date", f"least(expired_date, {CLOCK})")} AS tenure_days,
        expired_date < {CLOCK} AS has_ended,
        count(*) OVER (PARTITION BY school_type ORDER BY tenure_days DESC) AS at_risk
    FROM ({CLEAN_SCHOOLS})
    WHERE school_type IN ('B2B', 'B2G') AND expired_date IS NOT NULL AND active_date <= {CLOCK})
SELECT school_type, tenure_days, at_risk, count(*) AS ended,
    product(1 - count(*) / at_risk) OVER (PARTITION BY school_type ORDER BY tenure_days) AS survival
FROM tenures WHERE has_ended GROUP BY school_type, tenure_days, at_risk"""
