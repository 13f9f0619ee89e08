"""Tests for table storage, file formats and schema validation."""

import csv
import random
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.session import SPARK_ERRORS
from schoolpulse.sources.files import SchemaMismatch, conform_to_schema
from schoolpulse.sources.folders import Folder
from schoolpulse.sources.formats import CSV, JSON
from schoolpulse.sources.tables import (
    DatedTable,
    KeyedTable,
    MissingTable,
    PartitionedTable,
    Table,
)
from tests.rows import MICROSECOND, at, make_df, collect_tuples

KEY_VALUE_SCHEMA = schemas.make_schema(key=schemas.LONG, value=schemas.STRING)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, KEY_VALUE_SCHEMA, rows)


def make_failing_df(spark):
    value = F.when(F.col("id") < 90, "fine").otherwise(F.raise_error(F.lit("broken")))
    return spark.range(100, numPartitions=4).select(
        F.col("id").alias("key"), value.alias("value")
    )


def test_reading_missing_table_raises_error_with_folder_name(spark, tmp_path):
    table = Table(spark, tmp_path / "absent", KEY_VALUE_SCHEMA)
    with pytest.raises(MissingTable, match="absent"):
        table.read()
    assert table.read_or_empty().isEmpty()


def test_failed_write_preserves_existing_rows_and_can_be_retried(
    spark, tmp_path, pairs
):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.replace(pairs((1, "old")))
    for write in (table.replace, table.upsert):
        with pytest.raises(SPARK_ERRORS):
            write(make_failing_df(spark), batch=5)
        assert collect_tuples(table.read()) == [(1, "old")]
    table.replace(pairs((2, "new")), batch=5)
    assert collect_tuples(table.read()) == [(2, "new")]


def test_replace_preserves_reader_snapshot_and_unrelated_files(spark, tmp_path, pairs):
    (tmp_path / "notes.txt").write_text("mine")
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    table.replace(pairs((1, "old")))
    snapshot_df = table.read()
    table.replace(pairs())
    assert (collect_tuples(snapshot_df), collect_tuples(table.read())) == (
        [(1, "old")],
        [],
    )
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_upserts_match_dict_semantics_across_compactions(spark, tmp_path, pairs):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], max_changes=3)
    rng, expected = random.Random(1), {}
    for batch in range(5):
        upserts = {
            key: rng.choice([None, str(batch)]) for key in rng.sample(range(12), 5)
        }
        deleted_keys = rng.sample(range(12), 3)
        table.upsert(
            pairs(*upserts.items()), pairs(*((key,) for key in deleted_keys)), batch
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert collect_tuples(table.read()) == sorted(expected.items())
        assert dict(collect_tuples(table.upserted_by(batch))) == upserts
    table.upsert(pairs((99, "replayed")), batch=0)
    assert collect_tuples(table.read()) == sorted(expected.items())


def test_rewrites_only_changed_date_partitions_and_splits_large_ones(spark, tmp_path):
    session = spark.newSession()
    small_day = date(2026, 1, 1)
    large_day = date(2026, 1, 2)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    schema = schemas.make_schema(key=schemas.LONG, day=schemas.DATE, value=schemas.LONG)
    table = DatedTable(session, tmp_path, schema, ["key", "day"], "day", max_changes=2)
    expected = {}

    def upsert(batch, day, keys):
        expected.update({(key, day): batch for key in keys})
        table.upsert(
            make_df(session, schema, [(key, day, batch) for key in keys]), batch
        )

    upsert(0, small_day, range(5))
    upsert(1, large_day, range(5))
    small_day_files = table.settled.read([small_day]).inputFiles()
    upsert(2, large_day, range(3, 20_000))
    with patch.object(table.recent, "replace", side_effect=OSError), pytest.raises(
        OSError
    ):
        upsert(3, large_day, range(10, 20))
    upsert(3, large_day, range(10, 20))
    assert table.recent.pending_changes() == 0
    upsert(4, small_day, range(4, 7))

    assert collect_tuples(table.read()) == sorted(
        (*key, value) for key, value in expected.items()
    )
    assert (
        small_day_files
        and table.settled.read([small_day]).inputFiles() == small_day_files
    )
    assert len(table.settled.read([large_day]).inputFiles()) > 1


def test_partitions_are_appended_to_and_replaced_independently(spark, tmp_path, pairs):
    table = PartitionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, F.col("value"))
    table.append(pairs((1, "a"), (2, "b"), (3, "c")), batch=0)
    table.append(pairs((9, "a")), batch=0)
    table.replace_partitions(pairs((4, "b")), ["b", "c"])
    table.append(pairs((5, "b")), batch=1)
    assert collect_tuples(table.read()) == [(1, "a"), (4, "b"), (5, "b")]
    assert all("part=b" in path for path in table.read(["b", "z"]).inputFiles())

    table.compact(["b"])
    assert collect_tuples(table.read()) == [(1, "a"), (4, "b"), (5, "b")]
    assert len(table.read(["b"]).inputFiles()) == 1


def test_subfolder_listing_treats_glob_characters_literally(spark, tmp_path):
    root = tmp_path / "lake [1] {a,b}"
    names = ["a", "ab", "a*", "a,ab", "{a}"]
    for index, name in enumerate(names):
        (root / "rows" / name / f"write-{index}").mkdir(parents=True)
    folder = Folder(spark, root)
    assert folder.names_in_each("rows", ["a"]) == {"a": ["write-0"]}
    assert folder.names_in_each("rows", [*names[2:], "absent"]) == {
        "a*": ["write-2"],
        "a,ab": ["write-3"],
        "{a}": ["write-4"],
        "absent": [],
    }
    assert folder.names_in_each("rows", []) == {}
    assert folder.names_in_each("absent", ["a"]) == {"a": []}


def test_read_ignores_partitions_without_success_marker(spark, tmp_path, pairs):
    table = PartitionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, F.col("value"))
    original_make = table.folder.make

    def fail_on_success_marker(name):
        if name.endswith("_SUCCESS"):
            raise OSError("power cut")
        original_make(name)

    with patch.object(table.folder, "make", fail_on_success_marker), pytest.raises(
        OSError
    ):
        table.append(pairs((1, "a")), batch=0)
    assert table.read().isEmpty()
    table.append(pairs((1, "a")), batch=0)
    assert collect_tuples(table.read()) == [(1, "a")]


def test_csv_round_trips_edge_case_strings_and_timestamps(spark, tmp_path):
    # Synthetic test data: the text is deliberately malformed.
    fragments = [*'",\\\n\r\t\0 #é🌱\N{BYTE ORDER MARK}', '""', "\r\n", "NULL"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(600)]
    texts += [*fragments, None, "text", "007", "x" * 200_000]
    timestamps = [
        None,
        at("1969-12-31 23:59:59.000001"),
        at("2099-12-31") - MICROSECOND,
        at("1500-01-01"),
    ]
    schema = schemas.make_schema(
        text=schemas.STRING,
        key=schemas.LONG,
        moment=schemas.TIMESTAMP,
        last=schemas.STRING,
    )
    df = make_df(
        spark, schema, [(t, key, timestamps[key % 4], t) for key, t in enumerate(texts)]
    )
    table = Table(spark, tmp_path, schema, CSV)
    table.replace(df.repartition(7))
    assert collect_tuples(table.read()) == collect_tuples(df)

    csv.field_size_limit(1_000_000)
    parsed_texts = {}
    for path in Path(table.current_path()).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            parsed_texts |= {
                int(row["key"]): row["text"] for row in csv.DictReader(file)
            }
    assert parsed_texts == {key: text or "" for key, text in enumerate(texts)}


def test_csv_read_rejects_mismatched_header(spark, tmp_path, pairs):
    Table(spark, tmp_path, KEY_VALUE_SCHEMA, CSV).replace(pairs((1, "a")))
    mismatched_schema = schemas.make_schema(key=schemas.LONG, other=schemas.STRING)
    with pytest.raises(SPARK_ERRORS):
        Table(spark, tmp_path, mismatched_schema, CSV).read().collect()


def test_json_preserves_null_fields_and_non_ascii_text(spark, tmp_path, pairs):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA, JSON)
    table.replace(pairs((None, "Élan —")))
    text = "".join(
        path.read_text("utf-8") for path in Path(table.current_path()).glob("*.json")
    )
    assert text == '{"key":null,"value":"Élan —"}\n'


def test_conform_to_schema_casts_compatible_types_and_reads_timestamps_as_utc(
    spark, tmp_path
):
    source_data = {
        "TEXT": ["2026-03-01 12:00:00", "soon"],
        "day": [date(2026, 3, 1), None],
        "naive": [datetime(2026, 3, 8, 2, 30, 0, 1), None],
        "count": [7.0, float("nan")],
        "code": [12, None],
        "extra": [1, 2],
    }
    pq.write_table(pa.table(source_data), tmp_path / "near.parquet")
    timestamp_fields = dict.fromkeys(["text", "day", "naive"], schemas.TIMESTAMP)
    schema = schemas.make_schema(
        **timestamp_fields, count=schemas.LONG, code=schemas.STRING
    )
    assert collect_tuples(
        conform_to_schema(spark.read.parquet(str(tmp_path)), schema, "near")
    ) == [
        (
            at("2026-03-01 12:00"),
            at("2026-03-01"),
            at("2026-03-08 02:30") + MICROSECOND,
            7,
            "12",
        ),
        (None,) * 5,
    ]


@pytest.mark.parametrize(
    ("declared", "complaint"),
    [
        ({"other": schemas.LONG}, "lacks the columns other"),
        ({"value": schemas.LONG}, "is string"),
    ],
)
def test_conform_to_schema_rejects_missing_columns_and_incompatible_types(
    pairs, declared, complaint
):
    with pytest.raises(SchemaMismatch, match=complaint):
        conform_to_schema(pairs(), schemas.make_schema(**declared), "pairs")
