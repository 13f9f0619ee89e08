"""DuckDB reference SQL for the panels and selections in ``dashboard``."""

from schoolpulse.queries.alerts_sql import numbered_alerts_sql
from schoolpulse.queries.schools_sql import SCHOOL_MART, to_utc_sql

SHOWN_SCHOOLS = f"SELECT * FROM ({SCHOOL_MART}) WHERE school_type IN ('B2B', 'B2G')"

PORTFOLIO_SUMMARY = f"""
SELECT count(*) AS total_schools, count(*) FILTER (contract_status = 'aktif') AS aktif,
    count(*) FILTER (contract_status = 'expired') AS expired,
    count(*) FILTER (is_ghost_school) AS ghost_schools,
    coalesce(sum(total_real_users), 0)::BIGINT AS total_real_users,
    coalesce(sum(users_ever_login), 0)::BIGINT AS users_ever_login
FROM ({SCHOOL_MART})"""

HEADLINE_KPIS = f"""
SELECT count(*) FILTER (contract_status = 'aktif') AS active_schools,
    count(*) FILTER (contract_status = 'expired') AS expired_schools,
    count(*) FILTER (is_ghost_school) AS ghost_schools,
    count(*) FILTER (engagement_tier = 'High') AS high_engagement,
    count(*) FILTER (days_to_expire BETWEEN 0 AND 30) AS expire_30_days,
    coalesce(sum(users_ever_login), 0)::BIGINT AS users_ever_login
FROM ({SHOWN_SCHOOLS})"""

CONTRACT_STATUS_SHARE = f"""
SELECT contract_status, n, (sum(n) OVER ())::BIGINT AS total_schools,
    100 * n / sum(n) OVER () AS pct,
    row_number() OVER (ORDER BY n DESC, contract_status)::INT AS position
FROM (SELECT contract_status, count(*) AS n FROM ({SHOWN_SCHOOLS}) GROUP BY ALL)"""

TYPE_BY_STATUS = f"""
SELECT school_type, contract_status, count(*) AS n FROM ({SHOWN_SCHOOLS}) GROUP BY ALL"""

DEGREE_BY_STATUS = f"""
SELECT degree, contract_status, count(*) AS n,
    list_position(['SD', 'SMP', 'SMA/SMK', 'Lainnya'], degree)::INT AS position
FROM ({SHOWN_SCHOOLS}) GROUP BY ALL"""

CHURN_RISK_HISTOGRAM = f"""
SELECT churn_risk, count(school_id) AS n, position
FROM (VALUES ('Critical', 1), ('High', 2), ('Medium', 3), ('Low', 4)) levels (churn_risk, position)
LEFT JOIN ({SHOWN_SCHOOLS}) USING (churn_risk) GROUP BY ALL"""

ENGAGEMENT_HISTOGRAM = f"""
SELECT engagement_tier, count(school_id) AS n,
    row_number() OVER (ORDER BY count(school_id) DESC, engagement_tier)::INT AS position
FROM (VALUES ('High'), ('Medium'), ('Low'), ('Ghost')) tiers (engagement_tier)
LEFT JOIN ({SHOWN_SCHOOLS}) USING (engagement_tier) GROUP BY engagement_tier"""

ACQUISITION_COHORTS = f"""
SELECT acquisition_year, count(*) AS n
FROM ({SHOWN_SCHOOLS}) WHERE acquisition_year >= 2021 GROUP BY ALL"""

ACQUISITION_BY_TYPE = f"""
SELECT acquisition_year, school_type, count(*) AS n
FROM ({SHOWN_SCHOOLS}) WHERE acquisition_year >= 2021 GROUP BY ALL"""

ACQUISITION_GROWTH = f"""
WITH cohorts AS (
    SELECT acquisition_year, school_type, count(*) AS n,
        round_even(1000 * count(*) FILTER (contract_status = 'expired') / n, 0) / 10 AS churn_pct,
        count(*) FILTER (strftime({to_utc_sql("active_date")}, '%m-%d') <= '03-01') AS early
    FROM ({SHOWN_SCHOOLS}) GROUP BY acquisition_year, school_type)
SELECT later.* EXCLUDE (early),
    CASE WHEN later.acquisition_year < 2026 THEN later.n / earlier.n
        WHEN later.acquisition_year = 2026 THEN later.early / nullif(earlier.early, 0)
    END AS growth,
    later.acquisition_year < 2026 AS year_complete
FROM cohorts later LEFT JOIN cohorts earlier ON earlier.school_type = later.school_type
    AND earlier.acquisition_year = later.acquisition_year - 1
WHERE later.acquisition_year >= 2021"""

CHURN_RATE_BY_TYPE = f"""
SELECT school_type, count(*) AS total_schools,
    count(*) FILTER (contract_status = 'expired') AS expired_schools,
    round_even(1000 * expired_schools / total_schools, 0) / 10 AS churn_pct
FROM ({SHOWN_SCHOOLS}) GROUP BY school_type"""

STUDY_LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY study_hours DESC, active_date NULLS LAST, school_id)::INT
        AS position,
    school_id, school_name, substring(school_name, 1, 30) AS label, degree, study_hours,
    total_real_users
FROM ({SHOWN_SCHOOLS}) WHERE study_hours > 0 ORDER BY 1 LIMIT 15"""

RENEWAL_WINDOWS = f"""
SELECT window_days, count(school_id) AS n
FROM (VALUES (30), (60), (90)) windows (window_days)
LEFT JOIN ({SCHOOL_MART}) ON days_to_expire BETWEEN 0 AND window_days GROUP BY ALL"""

FACET_VALUES = f"""
SELECT 'degree' AS facet, degree AS facet_value,
    row_number() OVER (ORDER BY degree)::INT AS position
FROM ({SCHOOL_MART}) GROUP BY degree
UNION ALL
SELECT 'alert_type', alert_type, row_number() OVER (ORDER BY min(position))::INT
FROM ({numbered_alerts_sql()}) GROUP BY alert_type"""

PASSES_FACETS = """list_contains(statuses, contract_status) AND list_contains(degrees, degree)
    AND list_contains(school_types, school_type) AND list_contains(tiers, engagement_tier)"""

FACET_FILTER = f"""
SELECT filter_id, school_id, contract_status, degree, school_type, engagement_tier
FROM saved_filters JOIN ({SCHOOL_MART}) ON {PASSES_FACETS}"""

SAVED_SEARCH_HITS = f"""
SELECT filter_id, count(school_id) AS facet_rows,
    CASE WHEN concat(search_text) = '' THEN count(school_id)
        WHEN try(regexp_matches('', search_text)) IS NOT NULL
        THEN count(*) FILTER (try(regexp_matches(school_name, search_text, 'i'))) END AS hits
FROM saved_filters LEFT JOIN ({SCHOOL_MART}) ON {PASSES_FACETS}
GROUP BY filter_id, search_text"""

FACET_KPI_CUBE = f"""
SELECT coalesce(s.contract_status, 'ALL') AS contract_status, coalesce(s.degree, 'ALL') AS degree,
    coalesce(s.school_type, 'ALL') AS school_type,
    coalesce(s.engagement_tier, 'ALL') AS engagement_tier,
    count(*) AS total_schools, count(*) FILTER (is_ghost_school) AS ghost_schools,
    count(*) FILTER (churn_risk = 'Critical') AS critical_schools,
    count(*) FILTER (days_to_expire BETWEEN 0 AND 30) AS expire_30_days,
    sum(users_ever_login)::BIGINT AS users_ever_login
FROM ({SHOWN_SCHOOLS}) s
GROUP BY CUBE (s.contract_status, s.degree, s.school_type, s.engagement_tier)
HAVING count(*) > 0"""
