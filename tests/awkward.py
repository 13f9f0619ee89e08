"""Edge-case source tables. All names, numbers and addresses are synthetic.

Values are sampled from short lists of boundary cases, so ties and duplicates are common. Keys are
skewed: one school and one user account for about a third of the rows that reference either.
"""

import random
from datetime import timedelta, timezone

from schoolpulse.queries.portfolio import DEFAULT_AS_OF, FOLLOW_UP_AS_OF
from schoolpulse.rules import CONTRACT_STATUSES, DEGREES, ENGAGEMENT_TIERS
from tests.rows import DAY, HOUR, MINUTE, MICROSECOND, at

SCHOOLS, USERS = 150, 400
FIRST_USER_ID = 2**40

EDGE_CASE_NAMES = (
    None,
    "",
    "NULL",
    "---",
    " SD Negeri 1 ",
    "SD Negeri 1",
    "sd negeri 11",
    "SD NEGERI 12",
    "SD Negeri 21",
    "SMK Industrial",
    "Uji  Coba",
    'SMP "Élan", Pusat\\',
    "SMP e\u0301lan",
    "Yayasan\r\nSD Negeri (Pusat) *_!",
    "🌱" * 40,
    "a" * 63,
    "a" * 64,
    "a" * 65,
    "a" * 64 + "b",
)
BAD_DATES = (
    None,
    "",
    "belum ada",
    "2026",
    "2026-02-30",
    "31/12/2026",
    "2026-03-01 25:00:00",
)


def tables(seed=7):
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    choice, randint = rng.choice, rng.randint

    def random_flag(default):
        return choice([default] * 10 + [not default, None])

    def random_school_id():
        return choice(
            [1] * 4 + [randint(1, SCHOOLS)] * 7 + [choice([None, 0, -1, SCHOOLS + 1])]
        )

    def random_user_id():
        valid_id = FIRST_USER_ID + int(USERS * rng.random() ** 3)
        return choice([FIRST_USER_ID] * 4 + [valid_id] * 7 + [choice([None, 5])])

    def random_timestamp():
        if randint(1, 40) == 1:
            return choice(
                [
                    None,
                    None,
                    at("1969-12-31 23:45:00"),
                    DEFAULT_AS_OF + MICROSECOND,
                    DEFAULT_AS_OF + 900 * DAY,
                ]
            )
        days_ago = choice(
            [0, 1, 7, 14, 29, 30, 59, 60, 90, 91, 181, 182, 400, randint(1, 500)]
        )
        offset = choice([0, 0, 30, 60, 12 * 60, 12 * 60 + 30, randint(0, 900)]) * MINUTE
        return DEFAULT_AS_OF - days_ago * DAY - offset - choice([0, 0, 1]) * MICROSECOND

    def random_attributes():
        days_left = choice([-300, -60, -1, 0, 30, 31, 60, 61, 90, 91, 500])
        expiry = (
            choice([DEFAULT_AS_OF, DEFAULT_AS_OF, FOLLOW_UP_AS_OF])
            + days_left * DAY
            - choice([0, 1]) * MICROSECOND
        )
        short_duration = choice([-HOUR, 0 * DAY, DAY - MICROSECOND, DAY])
        start = expiry - choice(
            [short_duration, 90 * DAY, 365 * DAY, 730 * DAY, 730 * DAY, 2000 * DAY]
        )
        return {
            "degree_id": choice([1, 1, 2, 3, 4, 9, None]),
            "name": choice(EDGE_CASE_NAMES),
            "address": choice([None, "", "Jl. Satu,\n2", "\tx\r", '""', "#1", "\\N"]),
            "phone_number": choice(
                [None, "-", "000", f"(0) {randint(1, 90)}", f"0-{randint(1, 90)}"]
            ),
            "email": choice(
                [
                    None,
                    "",
                    f"{randint(1, 60)}@x.example",
                    f" {randint(1, 60)}@X.example",
                ]
            ),
            "has_package": choice([True, True, False, None]),
            "school_type": choice(["B2B"] * 4 + ["B2G"] * 4 + ["b2b", "B2G ", None]),
            "active_date": choice([start] * 12 + [None]),
            "expired_date": choice([expiry] * 12 + [None]),
            "npsn": choice(
                ["007", "007", choice([None, "", "0"])] + [f"0{randint(1, 90)}"] * 3
            ),
            "is_delete": random_flag(False),
        }

    def random_date_string(value):
        if value is None or randint(1, 8) == 1:
            return choice(BAD_DATES)
        naive_iso = value.replace(tzinfo=None).isoformat(" ")
        offset_iso = value.astimezone(timezone(timedelta(hours=7))).isoformat()
        return choice(
            [naive_iso, f" {naive_iso}Z ", offset_iso, value.date().isoformat()]
        )

    def make_change(change_id, row):
        changed_at = DEFAULT_AS_OF + choice([randint(0, 25), randint(0, 3000)]) * MINUTE
        return {
            **row,
            "change_id": change_id,
            "changed_at": choice([changed_at] * 15 + [None]),
            "school_id": random_school_id(),
            "active_date": random_date_string(row["active_date"]),
            "expired_date": random_date_string(row["expired_date"]),
        }

    def make_study_record():
        created_at = random_timestamp()
        delay = choice([0 * DAY, DAY, DAY + MICROSECOND, 75 * DAY])
        synced_at = choice([(created_at or DEFAULT_AS_OF) + delay] * 9 + [None])
        return (
            random_user_id(),
            choice([None, -600, 0, 1, 300, 600, 600, 2**32]),
            created_at,
            synced_at,
        )

    def sample_values(values):
        sampled = [choice(values) for _ in range(2 * len(values))]
        return choice([sampled] * 12 + [[*values, None], [], None])

    def add_duplicates(rows):
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        return rows

    def random_headcount():
        return choice([None, -1, 0, 1, 1, 2, 3, 16])

    schools = [{"id": key, **random_attributes()} for key in range(1, SCHOOLS + 1)]
    schools[0] |= {"name": "SD Besar", "is_delete": False, "school_type": "B2B"}
    schools[0] |= {
        "active_date": DEFAULT_AS_OF - 181 * DAY,
        "expired_date": DEFAULT_AS_OF - 7 * DAY,
    }
    user_types = [1, 1, 1, 2, 4, 5, None]
    users = [
        (
            FIRST_USER_ID + key,
            random_school_id(),
            choice(user_types),
            random_flag(True),
            random_flag(False),
            random_timestamp(),
        )
        for key in range(1, USERS)
    ]
    common_attributes = [random_attributes(), random_attributes()]
    search_patterns = [
        None,
        "",
        "^sd ",
        "ÉLAN",
        "(pusat",
        r"\(pusat\)",
        "yayasan.+sd",
        "[",
        ".",
    ]
    return {
        "schools": schools,
        "app_users": [(FIRST_USER_ID, 1, 1, True, False, None), *users],
        "login_records": add_duplicates(
            [(random_user_id(), random_timestamp()) for _ in range(1200)]
        ),
        "study_records": add_duplicates([make_study_record() for _ in range(500)]),
        "school_changes": add_duplicates(
            [
                make_change(key, choice([*common_attributes, random_attributes()]))
                for key in range(240)
            ]
        ),
        "roster_reports": [
            (
                key,
                random_school_id(),
                choice(user_types),
                random_headcount(),
                random_headcount(),
                random_headcount(),
                random_timestamp(),
            )
            for key in range(300)
        ],
        "renewal_outcomes": [
            (
                key,
                random_school_id(),
                random_timestamp(),
                choice([True, True, False, None]),
            )
            for key in range(300)
        ],
        "saved_filters": [
            (
                key,
                sample_values(CONTRACT_STATUSES),
                sample_values(DEGREES),
                sample_values(["B2B", "B2G", "b2b"]),
                sample_values(ENGAGEMENT_TIERS),
                pattern,
            )
            for key, pattern in enumerate(search_patterns * 2)
        ],
        "class_attendance": add_duplicates(
            [(random_user_id(), random_timestamp()) for _ in range(600)]
        ),
        "holidays": [
            (key, "day off", (ts := random_timestamp()) and ts.date())
            for key in range(40)
        ],
    }
