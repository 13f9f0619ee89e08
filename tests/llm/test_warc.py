"""Test writing WARC archives and reading them in byte-range splits. All pages are synthetic."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from schoolpulse.llm import warc
from schoolpulse.llm.queries import archived_pages, read_table
from schoolpulse.llm.queries_sql import ARCHIVED_PAGES
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, run_sql, table
from tests.rows import at, collect_dicts, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string, digest string, payload string"
CAPTURED_AT = at("2026-03-01")


def member(block, level=6):
    """Build a gzip member containing one WARC record, as a third-party tool might write it."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\nCONTENT-LENGTH: {len(block)}"
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", level)


def test_sample_pages_round_trip(spark, sample_folder):
    expected = run_sql(ARCHIVED_PAGES, pages=read_table(spark, sample_folder, "pages"))
    assert_same_rows(archived_pages(spark, sample_folder), expected)


def test_round_trips_edge_case_pages_and_resolves_revisits(
    spark, tmp_path, nothing_broadcast
):
    long_text = generate_text(1, 30_000)
    injection_payload = "é\r\n\r\nWARC/1.1\r\n\0"
    pages = [
        (3, "http://a.example/ x\r\nWARC-Type: revisit", injection_payload),
        (5, None, injection_payload),
        (None, "http://b.example", injection_payload),
        (7, "http://c.example", long_text),
        (7, "http://c.example", long_text),
        (8, "http://d.example", long_text),
        (1, None, None),
        (2, "", ""),
    ]
    folder = f"{tmp_path}/with space"
    manifest_df = warc.write_archives(
        table(spark, PAGES_SCHEMA, pages), folder, CAPTURED_AT
    )
    assert sum(row["records"] for row in collect_dicts(manifest_df)) == len(pages)

    columns = {
        "id": F.col("headers")["warc-page-id"],
        "html": F.col("payload").cast("string"),
    }
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, folder, split_bytes=700), columns
    )
    original_id = F.col("original.id").alias("original_id")
    assert collect_tuples(
        resolved_df, "id", "record_type", original_id, "original.html"
    ) == [
        ("1", "response", "1", ""),
        ("2", "revisit", "1", ""),
        ("3", "response", "3", injection_payload),
        ("5", "revisit", "3", injection_payload),
        ("7", "response", "7", long_text),
        ("7", "response", "7", long_text),
        ("8", "revisit", "7", long_text),
        (None, "revisit", "3", injection_payload),
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, PAGES_SCHEMA, pages), folder, CAPTURED_AT)


def test_small_duplicates_are_written_as_responses_in_standard_gzip(spark, tmp_path):
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(1, "http://a.example", "hi"), (2, "http://b.example", "hi")],
    )
    warc.write_archives(pages, str(tmp_path), CAPTURED_AT, min_revisit_bytes=3)
    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    digest = base64.b32encode(hashlib.sha1(b"hi").digest())
    assert data.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 2
    assert data.count(b"WARC-Payload-Digest: sha1:" + digest) == 2


@pytest.mark.parametrize("split_bytes", [997, 50_000, 1 << 30])
def test_reads_each_record_exactly_once_with_nested_archives(
    spark, tmp_path, split_bytes
):
    rng = random.Random(2)
    nested_archive = b"".join(member(rng.randbytes(3000)) for _ in range(50))
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 200,
        nested_archive,
        member(b"inner"),
        rng.randbytes(90_000),
        b"end",
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member(block, level=0) for block in blocks)
    )
    (tmp_path / "empty.warc.gz").touch()
    records = warc.read_archives(spark, str(tmp_path), split_bytes)
    actual = collect_tuples(records, "offset", "payload", F.col("headers")["note"])
    assert [row[1:] for row in actual] == [(block, "one two") for block in blocks]


def test_split_can_start_at_any_byte_offset(spark, tmp_path):
    blocks = [b"one", b"two", b"three"]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(member, blocks)))
    actual = collect_tuples(
        warc.read_archives(spark, str(tmp_path), split_bytes=1), "offset", "payload"
    )
    assert [payload for _, payload in actual] == blocks


def test_corrupt_archive_raises_error(spark, tmp_path):
    # Truncate the middle record to simulate corruption.
    (tmp_path / "a.warc.gz").write_bytes(
        member(b"one") + member(b"two")[:-9] + member(b"three")
    )
    with pytest.raises(PythonException, match="a.warc.gz is damaged"):
        warc.read_archives(spark, str(tmp_path), split_bytes=50).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        warc.write_archives(
            table(spark, PAGES_SCHEMA), f"{tmp_path}/a", CAPTURED_AT
        ).collect()
        == []
    )
    assert warc.read_archives(spark, f"{tmp_path}/a").collect() == []
