"""Utilities for merging half-open word spans ``[start, end)`` and removing them from text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.frames import join_findings

SPANS = "array<struct<start: int, end: int>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans."""

    def merge_sorted(bounds: Column) -> Column:
        # With starts and ends sorted independently, a start beyond the previous end marks a gap.
        starts, ends = bounds["starts"], bounds["ends"]
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        new_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.arrays_zip(new_starts, new_ends).cast(SPANS)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return _evaluate_once(
        F.struct(starts.alias("starts"), ends.alias("ends")), merge_sorted
    )


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by ``spans``, which must already be merged."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def without_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words in merged ``spans`` from ``text``. Null ``spans`` leave it unchanged.

    ``separators`` is the body of a regex character class. Each word is removed with its trailing
    separators, but the line break is preserved when a span ends a line.
    """

    def rebuild_text(words: Column) -> Column:
        def segment_before(span: Column, i: Column) -> Column:
            start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
            segment = F.array_join(F.slice(words, start + 1, span["start"] - start), "")
            ends_line = F.get(words, span["end"] - 1).contains("\n")
            needs_newline = ends_line & (segment != "") & ~segment.endswith("\n")
            return F.when(
                needs_newline, F.concat(F.rtrim(segment), F.lit("\n"))
            ).otherwise(segment)

        last_end = F.coalesce(F.array_max(spans["end"]), F.lit(0))
        prefix = F.regexp_extract(text, f"^[{separators}]*", 0)
        trailing_words = F.slice(words, last_end + 1, F.size(words))
        return F.concat_ws(
            "", prefix, F.transform(spans, segment_before), trailing_words
        )

    words = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    return F.when(spans.isNull(), text).otherwise(_evaluate_once(words, rebuild_text))


def remove_spans(docs: DataFrame, findings: DataFrame, separators: str) -> DataFrame:
    """Remove each ``document``'s ``spans`` in the materialised ``findings`` from its text.

    All columns are preserved, and ``n_chars``, if present, is recomputed for modified text.
    Documents with all their words removed are dropped. Documents without spans are unchanged.
    """
    spans = F.col("spans")
    text = F.col("text")
    no_spans = F.col("spans").isNull()
    cleaned_text = without_spans(F.col("row.text"), spans, separators)
    cleaned_docs = join_findings(docs, findings).select(
        "row", spans, cleaned_text.alias("text")
    )
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(no_spans, F.col("row.n_chars")).otherwise(length)
        )
    remaining = cleaned_docs.filter(no_spans | text.rlike(f"[^{separators}]"))
    return remaining.select(row.alias("row")).select("row.*")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often lambdas reference it."""
    return F.transform(F.array(value), func)[0]
