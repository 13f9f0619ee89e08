"""Write web pages to WARC archives and read archives of any size in parallel.

Each record is a separate gzip member, which makes the files splittable: a task scans its byte range
for the gzip magic number, accepts a candidate that decodes to a WARC record, and reads the records
that start inside the range. Tasks access the archives through ``pyarrow.fs``.
"""

import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm.batches import SLICE_BYTES, Batches, Columns, map_partitions
from schoolpulse.llm.frames import join_lookup, stored
from schoolpulse.session import get_shuffle_partitions
from schoolpulse.sources.folders import Folder

PAGE_ID_HEADER = "WARC-Page-ID"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_AHEAD, _CHUNK = 4 << 20, 8 << 10

# Maximum size in bytes of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK = 65_535

_RECORD_SCHEMA = "path string, offset long, headers map<string, string>, payload binary"


def base32_sha1(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(chunks, lambda x: F.lpad(F.conv(x, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row.

    Returns each archive's ``path`` and its number of ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response and the others as revisits that refer to it. Each task writes one
    archive to a hidden temporary file and renames it on completion, so task retries leave no
    partial or duplicate records.

    Null html becomes an empty payload and a null url becomes ``about:blank``. A null id is omitted
    from the headers and sorts last; ties on id are broken by url, and duplicate rows produce
    duplicate records. Other columns are ignored, and empty input produces no archives. Raises
    ``FileExistsError`` if ``folder`` is not empty.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    target.make(".")
    base_uri = target.uri()
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = _resolve_file_system(base_uri)
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        count = 0
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, None, _READ_AHEAD) as archive:
            for batch in chain([first_batch], batches):
                for page in batch.to_struct_array():
                    archive.write(
                        zlib.compress(
                            _serialize_record(page.as_py(), date), wbits=_GZIP_WBITS
                        )
                    )
                count += len(batch)
        fs.move(temp_path, f"{root}/{name}")
        yield [f"{base_uri}/{name}"], [count]

    records = _with_originals(pages, min_revisit_bytes)
    return stored(map_partitions(records, write_partition, "path string, records long"))


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 64 << 20
) -> DataFrame:
    """Read the records of all ``*.warc.gz`` files in a folder, in splits of ``split_bytes``.

    Each row has the record's ``path`` and ``offset``, its ``headers`` keyed by lowercase name, and
    its ``payload``: the content block without any HTTP headers. Records may span splits. A corrupt
    archive fails the job with its path and an offset; records are never dropped silently.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = listing.filter(F.col("length") > 0).select(
        "path", F.explode(starts).alias("start")
    )

    def read_splits(batches: Batches) -> Iterator[Columns]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = _resolve_file_system(split["path"])
            with fs.open_input_file(path) as file:
                rows, size = [], 0
                for record in _ArchiveReader(file, path).records(
                    split["start"], split_bytes
                ):
                    rows.append(
                        (split["path"], record.offset, record.headers, record.payload())
                    )
                    size += len(record.block) + record.end - record.offset
                    if size >= SLICE_BYTES:
                        yield list(zip(*rows))
                        rows, size = [], 0
                if rows:
                    yield list(zip(*rows))

    return map_partitions(
        splits.repartition(get_shuffle_partitions(spark)), read_splits, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Return each record's ``record_type`` and ``fields``, resolving revisits to their originals.

    ``fields`` maps output names to expressions over the columns of ``read_archives``. For a
    revisit, the ``original`` struct holds their values for the referenced record, or null if it is
    missing. For any other record it holds the record's own values. The archives are read once, and
    only the requested fields are retained.
    """
    headers = F.col("headers")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    projected = stored(
        records.select(
            headers["warc-type"].alias("record_type"),
            headers["warc-record-id"].alias("record_id"),
            headers["warc-refers-to"].alias("target"),
            F.struct(*(expr.alias(name) for name, expr in fields.items())).alias(
                "facts"
            ),
        )
    )
    revisits = projected.filter(is_revisit)
    non_revisits = projected.filter(~is_revisit)
    referenced_ids = revisits.select(F.col("target").alias("record_id")).distinct()
    originals = (
        non_revisits.join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("target"))
        .agg(F.first("facts").alias("original"))
    )
    resolved = join_lookup(revisits, stored(originals), "target", "left")
    all_records = resolved.unionByName(
        non_revisits.withColumn("original", F.col("facts"))
    )
    return all_records.select("record_type", "facts.*", "original")


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    page_id = F.col("page_id").cast("long")
    page = F.struct(
        page_id.isNull().alias("unnumbered"),
        page_id.alias("id"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        base32_sha1(payload).alias("digest"),
    )
    duplicates = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
    )
    return join_lookup(hashed_pages, stored(duplicates.drop("pages")), "digest", "left")


def _serialize_record(row: dict, date: str) -> bytes:
    def make_record_id(page: dict) -> str:
        name = f"{page['id']} {row['digest']} {date} {page['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def escape_uri(page: dict) -> str:
        return re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), page["url"])

    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    is_revisit = original not in (None, page)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": escape_uri(page),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        PAGE_ID_HEADER: page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": escape_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return _serialize_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _serialize_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@=+"))


@dataclass(frozen=True)
class _Record:
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        if self.headers.get("content-type", "").startswith("application/http"):
            return b"".join(re.split(rb"\r?\n\r?\n", self.block, maxsplit=1)[1:])
        return self.block


class _ArchiveReader:
    """A buffered random-access reader for an open WARC archive."""

    def __init__(self, file: pa.NativeFile, path: str):
        self._file = file
        self._path = path
        self._size = file.size()
        self._buffer, self._buffered_from = b"", 0

    def records(self, start: int, length: int) -> Iterator[_Record]:
        """Yield the records that start within a byte range."""
        end = min(start + length, self._size)
        valid_offsets = filter(self._starts_a_run, self._candidates(start, end))
        offset = next(valid_offsets, None) if start else 0
        if offset is None:
            return
        while offset < end and (record := self._record_at(offset)):
            yield record
            offset = record.end
        # The next split would silently skip corruption near its start, so check for it here.
        if not self._starts_a_run(offset):
            raise ValueError(
                f"{self._path} is damaged at or shortly after byte {offset}."
            )

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _CHUNK):
            chunk = self._read(offset, min(_CHUNK, end - offset) + len(_GZIP_MAGIC) - 1)
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
            )

    def _starts_a_run(self, start: int) -> bool:
        """Check whether consecutive valid records span more than a stored block or reach EOF.

        A single valid record can be a false positive: a payload may itself be an archive, embedded
        verbatim in a stored deflate block.
        """
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK:
            if not (record := self._record_at(offset)):
                return False
            offset = record.end
        return True

    def _record_at(self, start: int) -> _Record | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        data = bytearray()
        offset = start
        while not decompressor.eof:
            chunk = self._read(offset, _CHUNK)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(data[:5]):
                return None
            offset += len(chunk) - len(decompressor.unused_data)
        head, _, body = bytes(data).partition(_BLANK_LINE)
        _, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
            "\r\n"
        )
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip() for name, _, value in fields}
        length = headers.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
            return None
        return _Record(start, offset, headers, body[: int(length)])

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if offset < self._buffered_from or end > self._buffered_from + len(
            self._buffer
        ):
            self._buffer = self._file.read_at(
                min(_READ_AHEAD, self._size - offset), offset
            )
            self._buffered_from = offset
        return self._buffer[offset - self._buffered_from : end - self._buffered_from]
