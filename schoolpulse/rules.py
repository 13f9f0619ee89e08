"""Category labels and the thresholds used to assign them.

Some labels are in Indonesian because downstream consumers of the published files depend on them:
*aktif* means active, *Lainnya* means other, and *SD*, *SMP* and *SMA/SMK* are primary, junior
secondary, and senior secondary or vocational schools.
"""

from dataclasses import dataclass

ACTIVE = "aktif"
EXPIRED = "expired"
CONTRACT_STATUSES = (ACTIVE, EXPIRED)

# Education level by degree_id; any other ID maps to OTHER_DEGREE.
DEGREE_LABELS = {1: "SD", 2: "SMP", 3: "SMA/SMK"}
OTHER_DEGREE = "Lainnya"
DEGREES = (*DEGREE_LABELS.values(), OTHER_DEGREE)

# Private and state schools.
SCHOOL_TYPES = ("B2B", "B2G")

ENGAGEMENT_TIERS = ("High", "Medium", "Low", "Ghost")
CHURN_RISKS = ("Critical", "High", "Medium", "Low")
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM")

# Severity by alert type. Key order defines the sort order of alerts.
ALERT_SEVERITIES = {
    "RENEWAL_URGENT": "HIGH",
    "RENEWAL_WARNING": "MEDIUM",
    "GHOST_SCHOOL": "MEDIUM",
    "CHURN_CRITICAL": "CRITICAL",
}
ALERT_TYPES = tuple(ALERT_SEVERITIES)


@dataclass(frozen=True)
class Rules:
    """Configurable thresholds for cleaning, scoring, alerting and reporting."""

    # Name substrings that identify a test account.
    test_keywords: tuple[str, ...] = (
        "testing",
        "dummy",
        "uji coba",
        "trial",
        "percobaan",
        "test school",
    )
    student_types: tuple[int, ...] = (1,)
    teacher_types: tuple[int, ...] = (4, 5)
    urgent_days: int = 30
    warning_days: int = 90
    recent_login_days: int = 90
    renewal_windows: tuple[int, ...] = (30, 60, 90)
    # (minimum number of users who have logged in, size label) pairs, in descending order.
    size_bands: tuple[tuple[int, str], ...] = (
        (500, "Large (500+)"),
        (100, "Medium (100-499)"),
        (10, "Small (10-99)"),
        (1, "Micro (<10)"),
        (0, "No Students"),
    )
    first_cohort_year: int = 2021
    digest_alerts: int = 10
    message_alerts: int = 5
    feed_alerts: int = 100
    leaderboard_size: int = 15


DEFAULT_RULES = Rules()
