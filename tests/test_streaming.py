"""Test streaming jobs against brute-force results with late, duplicate and failed batches."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from schoolpulse import schemas, streaming
from schoolpulse.queries.portfolio import DEFAULT_AS_OF
from schoolpulse.sources.tables import MAX_CHANGES
from tests import awkward
from tests.plans import get_shuffle_row_counts
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    MICROSECOND,
    at,
    make_school_change,
    make_df,
    make_school,
    collect_tuples,
    make_user,
    write_rows,
)

ROWS_BY_TABLE = awkward.tables()
LOGINS = ROWS_BY_TABLE["login_records"]
STUDY = ROWS_BY_TABLE["study_records"]
SCHOOL_ID_BY_USER = {
    user_id: school_id
    for user_id, school_id, _, _, dummy, _ in ROWS_BY_TABLE["app_users"]
    if (school_id or 0) > 0 and dummy is False
}


@pytest.fixture
def users(spark):
    return make_df(spark, schemas.APP_USERS, ROWS_BY_TABLE["app_users"])


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file per table, runs a job and collects its result.

    If ``crash_at`` is given as (table, write method name), the job fails in that method
    and is then restarted.
    """
    file_counts = Counter()

    def run(job, crash_at=None, **tables):
        for table, rows in tables.items():
            file_counts[table] += 1
            write_rows(tmp_path / table / f"{file_counts[table]}.parquet", table, rows)
        streams = [
            streaming.read_stream(spark, f"{tmp_path}/{table}", table)
            for table in tables
        ]
        if crash_at:
            failure_patch = patch.object(*crash_at, side_effect=OSError("power cut"))
            with failure_patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                job.start(*streams).awaitTermination()
        job.start(*streams).awaitTermination()
        return collect_tuples(job.result())

    return run


def test_login_rollup(users, tmp_path, deliver):
    job = streaming.LoginRollupStream(users, f"{tmp_path}/job")
    deliver(job, login_records=LOGINS[::2])
    deliver(job, (job.rollup, "upsert"), login_records=LOGINS[1::2])
    result = deliver(job, login_records=LOGINS[::5])

    expected = []
    for school_id in set(SCHOOL_ID_BY_USER.values()):
        school_logins = [
            login for login in LOGINS if SCHOOL_ID_BY_USER.get(login[0]) == school_id
        ]
        times = [time for _, time in school_logins if time]
        if school_logins:
            time_bounds = max(times, default=None), min(times, default=None)
            expected.append((school_id, len(dict(school_logins)), *time_bounds))
    assert result == sorted(expected)


def test_replaying_written_batch_is_idempotent(users, tmp_path, deliver):
    class FailAfterWriteStream(streaming.LoginRollupStream):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            self.confirm()

        def confirm(self):
            pass

    job = FailAfterWriteStream(users, f"{tmp_path}/job")
    login = (awkward.FIRST_USER_ID, DEFAULT_AS_OF)
    deliver(job, (job, "confirm"), login_records=[login])
    assert deliver(job, login_records=[login]) == [(1, 1, DEFAULT_AS_OF, DEFAULT_AS_OF)]


def test_study_ingest(users, tmp_path, deliver):
    job = streaming.StudyIngestStream(users, f"{tmp_path}/job", DEFAULT_AS_OF)
    deliver(job, study_records=STUDY[::2])
    resent_records = [(*record[:3], DEFAULT_AS_OF) for record in STUDY[::3]]
    result = deliver(
        job, (job.quarantine, "append"), study_records=STUDY[1::2] + resent_records
    )

    def get_expected_status(user_id, duration, created_at):
        if all(user_id != user_row[0] for user_row in ROWS_BY_TABLE["app_users"]):
            return "unknown_user"
        if created_at is None or created_at > DEFAULT_AS_OF:
            return "bad_time"
        return "ok" if (duration or 0) > 0 else "bad_duration"

    assert Counter(result) == Counter(
        {(*record[:3], get_expected_status(*record[:3])) for record in STUDY}
    )


def test_study_ingest_scans_batch_at_most_twice(spark, users, tmp_path):
    write_rows(tmp_path / "study_records/1.parquet", "study_records", STUDY)
    job = streaming.StudyIngestStream(users, f"{tmp_path}/job", DEFAULT_AS_OF)
    query = job.start(
        streaming.read_stream(spark, f"{tmp_path}/study_records", "study_records")
    )
    query.awaitTermination()
    # Spark adds a batch's rows to numInputRows on every scan.
    assert len(STUDY) <= query.recentProgress[0].numInputRows <= 2 * len(STUDY)


@pytest.mark.parametrize("small_batch", [0, 100])
def test_study_ingest_handles_nulls_duplicates_and_user_changes(
    spark, tmp_path, small_batch
):
    def ingest_batch(batch_id, user_ids, records):
        users = make_df(
            spark, schemas.APP_USERS, [make_user(user_id, 1) for user_id in user_ids]
        )
        job = streaming.StudyIngestStream(users, tmp_path, DEFAULT_AS_OF)
        with patch("schoolpulse.streaming.study.MAX_BROADCAST_KEYS", small_batch):
            job.apply(
                make_df(spark, schemas.STUDY_RECORDS, [row[:3] for row in records]),
                batch_id,
            )
        return job

    initial_records = [
        (1, 60, DEFAULT_AS_OF, "ok"),
        (1, None, DEFAULT_AS_OF, "bad_duration"),
        (1, 60, None, "bad_time"),
        (2, 60, DEFAULT_AS_OF, "unknown_user"),
        (None, None, None, "unknown_user"),
    ]
    new_records = [
        (1, 0, DEFAULT_AS_OF, "unknown_user"),
        (None, 60, DEFAULT_AS_OF, "unknown_user"),
    ]
    duplicate_user_records = [(2, 61, DEFAULT_AS_OF, "ok")]
    ingest_batch(0, [1, None], initial_records * 2)
    ingest_batch(1, [1], [])
    job = ingest_batch(
        2, [2, 2], initial_records + new_records + duplicate_user_records
    )
    assert Counter(collect_tuples(job.result())) == Counter(
        initial_records + new_records + duplicate_user_records * 2
    )


def test_study_ingest_detects_hot_keys_including_null_user_id(spark, users, tmp_path):
    job = streaming.StudyIngestStream(users, tmp_path, DEFAULT_AS_OF)
    records = (
        [(7, 60, DEFAULT_AS_OF)] * 4
        + [(None, 60, None)] * 3
        + [(8, 60, DEFAULT_AS_OF - DAY)]
    )
    with patch("schoolpulse.streaming.study.ROWS_PER_SALT", 2):
        row_count, days, months, hot_users = job._tally(
            make_df(spark, schemas.STUDY_RECORDS, records)
        )
    assert (row_count, hot_users) == (len(records), [(4, 7), (3, None)])
    assert sorted(days) == ["2026-02-28", "2026-03-01", "undated"]
    assert sorted(months) == ["2026-02", "2026-03", "undated"]


def test_daily_study(users, tmp_path, deliver):
    job = streaming.DailyStudyStream(users, f"{tmp_path}/job")
    assert deliver(job, study_records=[]) == []
    deliver(job, study_records=STUDY[::2])
    result = deliver(job, (job.days, "upsert"), study_records=STUDY[1::2])

    daily_metrics = defaultdict(list)
    for user_id, duration, created_at, synced_at in STUDY:
        if user_id in SCHOOL_ID_BY_USER and created_at:
            is_late = synced_at is not None and synced_at - created_at > DAY
            daily_metrics[SCHOOL_ID_BY_USER[user_id], created_at.date()].append(
                (1, duration or 0, is_late)
            )
    assert result == sorted(
        (*key, *map(sum, zip(*metrics))) for key, metrics in daily_metrics.items()
    )


def test_inactivity_gaps(users, tmp_path, deliver):
    job = streaming.SilenceStream(users, f"{tmp_path}/job", DEFAULT_AS_OF)
    deliver(job, login_records=LOGINS[::2])
    result = deliver(job, (job.silences, "upsert"), login_records=LOGINS[1::2])

    login_times_by_school = defaultdict(set)
    for user_id, time in LOGINS:
        if user_id in SCHOOL_ID_BY_USER and time and time <= DEFAULT_AS_OF:
            login_times_by_school[SCHOOL_ID_BY_USER[user_id]].add(time)
    gaps = (
        (school_id, start, end, ((end or DEFAULT_AS_OF) - start).days)
        for school_id, times in login_times_by_school.items()
        for start, end in pairwise([*sorted(times), None])
    )
    assert result == sorted(gap for gap in gaps if gap[-1] > 90)


def test_advancing_as_of_detects_inactivity_without_new_logins(
    spark, tmp_path, deliver
):
    users = make_df(spark, schemas.APP_USERS, [make_user(7, 1)])
    last_login = DEFAULT_AS_OF - 91 * DAY + MICROSECOND
    job = streaming.SilenceStream(users, f"{tmp_path}/job", DEFAULT_AS_OF)
    assert deliver(job, login_records=[(7, last_login)]) == []
    next_day_job = streaming.SilenceStream(
        users, f"{tmp_path}/job", DEFAULT_AS_OF + DAY
    )
    assert deliver(next_day_job, login_records=[]) == [(1, last_login, None, 91)]


def test_future_login_closes_inactivity_gap_once_as_of_advances(
    spark, tmp_path, deliver
):
    users = make_df(spark, schemas.APP_USERS, [make_user(7, 1)])
    before = DEFAULT_AS_OF - 100 * DAY
    after = DEFAULT_AS_OF + MINUTE
    logins = [
        (7, before),
        (7, after),
        (7, DEFAULT_AS_OF + 2 * DAY),
        (7, DEFAULT_AS_OF + 900 * DAY),
    ]
    job = streaming.SilenceStream(users, f"{tmp_path}/job", DEFAULT_AS_OF)
    assert deliver(job, login_records=logins) == [(1, before, None, 100)]
    next_day_job = streaming.SilenceStream(
        users, f"{tmp_path}/job", DEFAULT_AS_OF + DAY
    )
    assert deliver(next_day_job, login_records=[]) == [(1, before, after, 100)]


def watch_reads(table):
    """Spy on ``table.read`` and return a list that records the input files of each call."""
    files_per_read, original_read = [], table.read

    def read_spy(*partitions):
        df = original_read(*partitions)
        files_per_read.append(df.inputFiles())
        return df

    table.read = read_spy
    return files_per_read


def get_partition_values(files):
    return {re.search("part=([^/]+)", path)[1] for path in files}


def test_batch_with_late_record_reads_only_affected_partitions(spark, tmp_path):
    users = make_df(spark, schemas.APP_USERS, [make_user(7, 1)])
    ingest = streaming.StudyIngestStream(users, f"{tmp_path}/ingest", DEFAULT_AS_OF)
    conversion = streaming.LoginConversionStream(users, f"{tmp_path}/conversion")
    read_logs = list(
        map(watch_reads, (ingest.accepted, ingest.quarantine, conversion.spans))
    )
    history = [
        (7, seconds, DEFAULT_AS_OF - days * DAY)
        for days in range(35)
        for seconds in (0, 60)
    ]
    for batch_id, rows in enumerate(
        [history, [(7, 5, DEFAULT_AS_OF), (7, 5, at("2026-02-15 00:10"))]]
    ):
        study_df = make_df(spark, schemas.STUDY_RECORDS, rows)
        ingest.apply(study_df, batch_id)
        conversion.apply(
            conversion.prepare(make_df(spark, schemas.LOGIN_RECORDS), study_df),
            batch_id,
        )
    batch_days = {"2026-03-01", "2026-02-15"}
    batch_months = {"2026-03", "2026-02"}
    assert [get_partition_values(log[-1]) for log in read_logs] == [
        batch_days,
        batch_months,
        batch_days | {"2026-02-14"},
    ]


def test_small_daily_partitions_are_written_in_parallel_as_one_file_each(
    spark, tmp_path, deliver
):
    users = make_df(spark, schemas.APP_USERS, [make_user(7, 1)])
    original_conf = spark.conf.getAll
    job = streaming.StudyIngestStream(users, f"{tmp_path}/job", DEFAULT_AS_OF)
    study_rows = [
        (7, i + 1, DEFAULT_AS_OF - i % 12 * DAY - i**2 * MICROSECOND)
        for i in range(12_000)
    ]
    assert len(deliver(job, study_records=study_rows)) == len(study_rows)
    files = job.accepted.read().inputFiles()
    task_ids = {re.search(r"/part-(\d+)", path)[1] for path in files}
    assert len(files) == len(get_partition_values(files)) == 12
    assert len(task_ids) >= min(spark.sparkContext.defaultParallelism, 2)
    assert spark.conf.getAll == original_conf


def test_many_batches_produce_exact_results_with_bounded_file_reads(spark, tmp_path):
    users = make_df(spark, schemas.APP_USERS, [make_user(7, 1)])
    num_batches = MAX_CHANGES + 2
    login_times = [at("2026-01-01") + hour * HOUR for hour in range(num_batches)]
    for batch_id, (login_time, study_base_time) in enumerate(
        zip(login_times, reversed(login_times))
    ):
        study_rows = [
            (7, 60, study_base_time + (batch_id % 2) * 31 * MINUTE),
            (7, 1, login_times[0] + 45 * MINUTE),
        ]
        write_rows(
            tmp_path / f"login_records/{batch_id}.parquet",
            "login_records",
            [(7, login_time)],
        )
        write_rows(
            tmp_path / f"study_records/{batch_id}.parquet", "study_records", study_rows
        )
    login_stream, study_stream = (
        streaming.read_stream(spark, f"{tmp_path}/{table}", table, files_per_batch=1)
        for table in ("login_records", "study_records")
    )
    ingest = streaming.StudyIngestStream(users, f"{tmp_path}/ingest", DEFAULT_AS_OF)
    daily = streaming.DailyStudyStream(users, f"{tmp_path}/daily")
    conversion = streaming.LoginConversionStream(users, f"{tmp_path}/conversion")
    read_logs = list(map(watch_reads, (ingest.accepted, daily.days, conversion.spans)))
    study_queries = [job.start(study_stream) for job in (ingest, daily)]
    for query in [conversion.start(login_stream, study_stream), *study_queries]:
        query.awaitTermination()

    day = login_times[0].date()
    assert ingest.result().count() == num_batches + 1
    assert collect_tuples(daily.result()) == [
        (1, day, 2 * num_batches, 61 * num_batches, 0)
    ]
    assert collect_tuples(conversion.result()) == [
        (1, day, num_batches, num_batches // 2)
    ]
    for log in read_logs:
        directory_counts = [
            len({path.rpartition("/")[0] for path in files}) for files in log
        ]
        assert max(directory_counts) <= MAX_CHANGES and directory_counts[-1] <= 4


def test_login_conversion(users, tmp_path, deliver):
    job = streaming.LoginConversionStream(users, f"{tmp_path}/job")
    deliver(job, login_records=LOGINS[::2], study_records=STUDY[1::2])
    result = deliver(
        job, (job.spans, "append"), login_records=LOGINS, study_records=STUDY[::2]
    )

    def is_converted(user_id, time):
        starts = (
            created_at
            for study_user_id, _, created_at, _ in STUDY
            if study_user_id == user_id
        )
        return any(start and time <= start <= time + 30 * MINUTE for start in starts)

    conversion_flags = defaultdict(list)
    for user_id, time in set(LOGINS):
        if user_id in SCHOOL_ID_BY_USER and time:
            conversion_flags[SCHOOL_ID_BY_USER[user_id], time.date()].append(
                is_converted(user_id, time)
            )
    assert result == sorted(
        (*key, len(flags), sum(flags)) for key, flags in conversion_flags.items()
    )


def test_conversion_matches_across_daily_partitions_in_either_arrival_order(
    spark, tmp_path, deliver
):
    boundary = at("2026-01-01")
    login_time = boundary - MINUTE
    study_time = boundary + 29 * MINUTE
    users = make_df(
        spark, schemas.APP_USERS, [make_user(user_id, user_id) for user_id in (1, 2, 3)]
    )
    job = streaming.LoginConversionStream(users, f"{tmp_path}/job")
    deliver(job, login_records=[(1, login_time), (3, login_time)], study_records=[])
    study_rows = [
        (1, 60, study_time),
        (2, 60, study_time),
        (3, 60, study_time + MICROSECOND),
    ]
    deliver(job, login_records=[], study_records=study_rows)
    result = deliver(job, login_records=[(2, login_time)], study_records=[])
    assert result == [
        (1, login_time.date(), 1, 1),
        (2, login_time.date(), 1, 1),
        (3, login_time.date(), 1, 0),
    ]


def apply_conversion(spark, job, batch_id, logins, study_rows):
    study_df = make_df(spark, schemas.STUDY_RECORDS, study_rows)
    job.apply(
        job.prepare(make_df(spark, schemas.LOGIN_RECORDS, logins), study_df), batch_id
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_conversion_shuffles_new_and_stored_study_records_once(spark, tmp_path):
    job = streaming.LoginConversionStream(
        make_df(spark, schemas.APP_USERS, [make_user(7, 1)]), tmp_path
    )
    noon = at("2026-01-01 12:00")
    shuffle_row_counts = []
    study_rows = [
        (user_id, 60, noon + hour * HOUR) for user_id in range(20) for hour in range(10)
    ]
    apply_conversion(spark, job, 0, [], study_rows)

    def fake_accumulate(table, increments, combine, batch_id):
        assert increments.collect() == [(1, noon.date(), 1, 1)]
        shuffle_row_counts.extend(get_shuffle_row_counts(increments))

    with patch("schoolpulse.streaming.conversion.accumulate", fake_accumulate):
        apply_conversion(spark, job, 1, [(7, noon)], study_rows)
    assert max(shuffle_row_counts) == 2 * len(study_rows) + 1


@pytest.mark.parametrize("window", [30 * MINUTE, 31 * HOUR])
def test_conversion_handles_large_batches_with_duplicates_and_ties(
    spark, tmp_path, window
):
    rng = random.Random(4)
    midnight = at("2026-01-01")
    user_ids = range(1, 30)
    times = [
        midnight + step * window / 2 + offset * MICROSECOND
        for step in range(-5, 5)
        for offset in (0, 1)
    ]
    users = make_df(
        spark, schemas.APP_USERS, [make_user(user_id, user_id) for user_id in user_ids]
    )
    job = streaming.LoginConversionStream(users, tmp_path, window)
    logins = [(rng.choice(user_ids), rng.choice(times)) for _ in range(600)]
    study_rows = [(rng.choice(user_ids), 60, rng.choice(times)) for _ in range(90)]
    with patch("schoolpulse.streaming.conversion.MAX_BROADCAST_KEYS", 0):
        for batch_id in range(3):
            apply_conversion(
                spark, job, batch_id, logins[batch_id::3], study_rows[batch_id::3]
            )

    conversion_flags = defaultdict(list)
    for user_id, time in set(logins):
        starts = (
            start for study_user_id, _, start in study_rows if study_user_id == user_id
        )
        conversion_flags[user_id, time.date()].append(
            any(time <= start <= time + window for start in starts)
        )
    assert collect_tuples(job.result()) == sorted(
        (*key, len(flags), sum(flags)) for key, flags in conversion_flags.items()
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_late_records_in_large_batch_recompute_only_affected_user_days(spark, tmp_path):
    job = streaming.LoginConversionStream(
        make_df(spark, schemas.APP_USERS, [make_user(7, 1)]), tmp_path
    )
    noon = at("2026-01-01 12:00")
    shuffle_row_counts = []
    history = [
        (user_id, noon + days * DAY) for user_id in range(100) for days in (0, 1)
    ]
    apply_conversion(spark, job, 0, history, [])
    late_rows = [(7, 60, noon), (8, 60, noon + DAY)]
    on_time_rows = [(user_id, 60, noon + 5 * DAY) for user_id in range(20)]

    def fake_accumulate(table, increments, combine, batch_id):
        assert increments.collect() == [(1, noon.date(), 0, 1)]
        shuffle_row_counts.extend(get_shuffle_row_counts(increments))

    with patch.multiple(
        streaming.conversion, accumulate=fake_accumulate, MAX_BROADCAST_KEYS=10
    ):
        apply_conversion(spark, job, 1, [], late_rows + on_time_rows)
    assert max(shuffle_row_counts) == len(on_time_rows) + 2 * len(late_rows)


def test_conversion_handles_skewed_days_with_nulls_and_duplicates(
    spark, tmp_path, deliver
):
    user_rows = [
        make_user(1, 1),
        make_user(2, 2),
        make_user(2, 2),
        make_user(3, None),
        make_user(None, 4),
    ]
    users = make_df(spark, schemas.APP_USERS, user_rows)
    midnight = at("2026-01-01")
    job = streaming.LoginConversionStream(users, f"{tmp_path}/job")
    before = midnight - MINUTE
    after = midnight + MINUTE
    logins = [
        (user_id, time)
        for user_id in (1, 2, 3, None)
        for time in (before, after, after, None)
    ]
    study_rows = [
        (user_id, None, time)
        for user_id in (1, 2, None)
        for time in (midnight, midnight, None)
    ]
    extra_logins = [(user_id, midnight + 12 * HOUR) for user_id in range(10, 40)]
    with patch("schoolpulse.streaming.conversion.MAX_BROADCAST_KEYS", 20):
        assert deliver(job, login_records=[], study_records=[]) == []
        deliver(job, login_records=logins, study_records=[(1, 60, after)])
        result = deliver(
            job, login_records=logins + extra_logins, study_records=study_rows
        )
        assert deliver(job, login_records=[], study_records=[]) == result
    previous_day, day = before.date(), after.date()
    assert result == [
        (1, previous_day, 1, 1),
        (1, day, 1, 1),
        (2, previous_day, 2, 2),
        (2, day, 2, 0),
    ]


def test_renewal_alerts_are_created_updated_and_cleared(spark, tmp_path, deliver):
    school_rows = [
        make_school(1, expired_date=DEFAULT_AS_OF + 10 * DAY),
        make_school(2),
        make_school(3, expired_date=None),
        make_school(4, expired_date=DEFAULT_AS_OF + 40 * DAY),
    ]
    schools_df = make_df(spark, schemas.SCHOOLS, school_rows)
    job = streaming.RenewalAlertStream(schools_df, f"{tmp_path}/job", DEFAULT_AS_OF)
    renewed = make_school_change(11, 1, DEFAULT_AS_OF + HOUR)
    shortened = make_school_change(
        12, 2, DEFAULT_AS_OF, expired_date="2026-04-01 12:00:00"
    )
    undated = make_school_change(13, 3, None)
    assert deliver(job, school_changes=[renewed, shortened, undated]) == [
        (2, "RENEWAL_WARNING", "MEDIUM", 31, 12),
        (3, "CHURN_CRITICAL", "CRITICAL", None, None),
        (4, "RENEWAL_WARNING", "MEDIUM", 40, None),
    ]

    second_batch = [
        make_school_change(14, 1, DEFAULT_AS_OF, expired_date="2026-03-02"),
        make_school_change(15, 2, DEFAULT_AS_OF, expired_date="2026-03-02"),
        make_school_change(
            16, 4, DEFAULT_AS_OF, expired_date="2026-03-02", is_delete=True
        ),
        make_school_change(17, 5, DEFAULT_AS_OF, expired_date="no date"),
        shortened,
        undated,
    ]
    assert deliver(job, (job.alerts, "upsert"), school_changes=second_batch) == [
        (2, "RENEWAL_URGENT", "HIGH", 0, 15),
        (3, "CHURN_CRITICAL", "CRITICAL", None, None),
        (5, "CHURN_CRITICAL", "CRITICAL", None, 17),
    ]
    assert collect_tuples(job.master.quarantine.read(), "change_id", "reason") == [
        (13, "no_time")
    ]
