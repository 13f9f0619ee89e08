"""DuckDB reference SQL for the alert rules and the reports in ``alerts``."""

from schoolpulse.queries.schools_sql import SCHOOL_MART


def numbered_alerts_sql(mart: str = SCHOOL_MART) -> str:
    """Build the SQL for a mart's alerts, with each alert's sort rank in ``position``."""
    return f"""
    WITH alert_rules (rule, alert_type, severity, wording) AS (VALUES
        (1, 'RENEWAL_URGENT', 'HIGH', 'Kontrak habis dalam # hari'),
        (2, 'RENEWAL_WARNING', 'MEDIUM', 'Kontrak habis dalam # hari'),
        (3, 'GHOST_SCHOOL', 'MEDIUM', 'Sekolah aktif tapi tidak ada aktivitas siswa'),
        (4, 'CHURN_CRITICAL', 'CRITICAL',
            'Sekolah expired — pernah punya package, belum perpanjang')),
    fired AS (
        SELECT *, unnest([
            if(contract_status = 'aktif' AND days_to_expire <= 30, 1, NULL),
            if(contract_status = 'aktif' AND days_to_expire BETWEEN 31 AND 90, 2, NULL),
            if(is_ghost_school, 3, NULL),
            if(churn_risk = 'Critical', 4, NULL)]) AS rule
        FROM ({mart}))
    SELECT row_number() OVER (ORDER BY rule, active_date NULLS LAST, school_id)::INT AS position,
        school_id, school_name, degree, school_type, days_to_expire, engagement_tier,
        total_real_users, alert_type, severity,
        replace(wording, '#', concat(days_to_expire)) AS alert_message,
        mart_updated_at AS generated_at
    FROM fired JOIN alert_rules USING (rule)"""


def _escape_markdown_sql(text: str) -> str:
    return rf"regexp_replace(concat({text}), '[_*\[\]()~`>#+\-=|{{}}.!]', '\\\0', 'g')"


SCHOOL_ALERTS = f"SELECT * EXCLUDE (position) FROM ({numbered_alerts_sql()})"

ALERTS_BY_SEVERITY = f"""
SELECT severity, count(school_id) AS n
FROM (VALUES ('CRITICAL'), ('HIGH'), ('MEDIUM')) levels (severity)
LEFT JOIN ({SCHOOL_ALERTS}) USING (severity) GROUP BY ALL"""

TOP_ALERTS = f"""
SELECT position, position <= 5 AS in_message, * EXCLUDE (position)
FROM ({numbered_alerts_sql()}) WHERE position <= 10"""

ALERT_FEED = f"""
SELECT row_number() OVER (ORDER BY alerts.position)::INT AS position, * EXCLUDE (position),
    count(*) OVER () AS matching, least(count(*) OVER (), 100) AS shown
FROM ({numbered_alerts_sql()}) alerts WHERE severity IN ('HIGH', 'CRITICAL')
ORDER BY 1 LIMIT 100"""

ALERT_NOTIFICATION_TEXT = rf"""
SELECT school_id, alert_type, {_escape_markdown_sql("school_name")} AS escaped_name,
    concat('*', escaped_name, '* \(', {_escape_markdown_sql("degree")}, ', ', {_escape_markdown_sql("school_type")}, '\)',
        chr(10), '   ⏰ ', coalesce(days_to_expire::VARCHAR, 'None'), ' days left \- ',
        if(total_real_users > 0, '👥 ', '👻 '), coalesce(total_real_users, 0), ' users \- ',
        engagement_tier, chr(10), '   → ', {_escape_markdown_sql("alert_message")}) AS entry
FROM ({SCHOOL_ALERTS})"""

ALERT_DISPLAY_LABELS = f"""
SELECT school_id, alert_type,
    CASE severity WHEN 'CRITICAL' THEN '🔴' WHEN 'HIGH' THEN '🟠' WHEN 'MEDIUM' THEN '🟡'
        END AS severity_icon,
    CASE alert_type WHEN 'RENEWAL_URGENT' THEN '⏰ Renewal Urgent'
        WHEN 'RENEWAL_WARNING' THEN '🔔 Renewal Warning'
        WHEN 'GHOST_SCHOOL' THEN '👻 Ghost School'
        WHEN 'CHURN_CRITICAL' THEN '💀 Churn Critical' END AS type_label,
    CASE WHEN days_to_expire >= 0 THEN concat('Expire ', days_to_expire, ' hari lagi')
        WHEN days_to_expire < 0 THEN concat('Expired ', -days_to_expire, ' hari lalu')
        ELSE '—' END AS expiry_label,
    coalesce(total_real_users, 0) AS users
FROM ({SCHOOL_ALERTS})"""
