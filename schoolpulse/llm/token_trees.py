"""Incremental token counting for edited documents, without re-encoding the full text.

Each document has a segment tree over chunks of its pre-tokens, where every node stores the
character and token counts of its subtree. An edit re-encodes only the text of the affected leaves
and then updates their ancestors' sums. A pre-token boundary depends only on the character on either
side, so one character of context around an edit is sufficient.

A tree is stored as two arrays in heap order: the root is node 1, the children of ``n`` are ``2n``
and ``2n + 1``, and the leaves occupy the second half.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.batches import (
    Batches,
    Columns,
    as_bytes,
    split_at_offsets,
    map_partitions,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from schoolpulse.llm.encoding import Encoder, broadcast_tokenizer
from schoolpulse.llm.frames import doc_id, text_or_empty

LEAF_SEGMENTS = 32

_TREE_SCHEMA = "doc_id long, text string, char_sums array<int>, token_sums array<int>"

Edit = tuple[int, int, str]
Leaves = tuple[list[int], list[int]]


def token_count() -> Column:
    """Return a document's total token count, read from the root of its tree."""
    return F.col("token_sums")[1].cast("long")


def build_trees(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    leaf_segments: int = LEAF_SEGMENTS,
) -> DataFrame:
    """Encode each document once and return ``doc_id, text, char_sums, token_sums``.

    Null text becomes an empty string with zero tokens. Every row gets a tree, regardless of its id
    or length. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def build_partition(batches: Batches) -> Iterator[Columns]:
        encoder = Encoder(tokenizer)
        for batch in slice_batches(batches):
            chars, tokens = zip(
                *_build_leaves(encoder, as_bytes(batch["text"]), leaf_segments)
            )
            yield *batch.columns, list(map(_build_sum_tree, chars)), list(
                map(_build_sum_tree, tokens)
            )

    return map_partitions(
        docs.select(doc_id(), text_or_empty()), build_partition, _TREE_SCHEMA
    )


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    tokenizer_path: str | None = None,
    leaf_segments: int = LEAF_SEGMENTS,
) -> DataFrame:
    """Apply edits to the texts and their trees, adding ``previous_tokens`` and ``reencoded_chars``.

    Each edit is a ``doc_id, start, end, replacement`` row that replaces the code points in
    ``[start, end)``. Offsets are zero-based and refer to the text before any of these edits. The
    result can be edited again. The tokenizer must be the one used to build the trees.

    Offsets are clamped to the text, and an ``end`` that is null or less than ``start`` is treated
    as an insertion. A null replacement is treated as empty. Edits are deduplicated and applied in
    order of start, end and replacement; overlapping ranges are deleted once. Edits with a null
    start or an unknown id are ignored, and rows that share an id all receive its edits.
    """
    tokenizer = broadcast_tokenizer(trees.sparkSession, tokenizer_path)
    edit_struct = F.struct(
        F.col("start").cast("long").alias("start"),
        F.greatest("start", "end").cast("long").alias("end"),
        F.coalesce("replacement", F.lit("")).alias("replacement"),
    )
    edits_by_doc = (
        edits.filter(F.col("doc_id").isNotNull() & F.col("start").isNotNull())
        .groupBy(doc_id())
        .agg(F.sort_array(F.collect_set(edit_struct)).alias("edits"))
    )

    def update_partition(batches: Batches) -> Iterator[Columns]:
        encoder = Encoder(tokenizer)
        for batch in slice_batches(batches):
            yield batch["doc_id"], *zip(
                *_apply_batch_edits(batch, encoder, leaf_segments)
            )

    current = trees.select("doc_id", "text", "char_sums", "token_sums")
    schema = f"{_TREE_SCHEMA}, previous_tokens long, reencoded_chars long"
    return map_partitions(
        current.join(edits_by_doc, "doc_id", "left"), update_partition, schema
    )


@dataclass
class _EditRegion:
    """A contiguous range of leaves affected by edits, and the character span it covers."""

    leaves: range
    start: int
    end: int
    edits: list[Edit]

    def rewritten(self, text: str) -> str:
        return _splice_text(text, self.edits, self.start, self.end)


class _TokenTree:
    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    def touched(self, edits: Sequence[Edit]) -> list[_EditRegion]:
        """Group sorted edits into non-overlapping regions, including one character of context."""
        regions, length = [], self.chars[1]
        for start, end, replacement in edits:
            start, end = (min(max(offset, 0), length) for offset in (start, end))
            first_leaf, span_start, _ = self._leaf_at(max(start - 1, 0))
            last_leaf, _, span_end = self._leaf_at(min(end, max(length - 1, 0)))
            if not regions or first_leaf >= regions[-1].leaves.stop:
                regions.append(
                    _EditRegion(
                        range(first_leaf, last_leaf + 1), span_start, span_end, []
                    )
                )
            region = regions[-1]
            region.leaves = range(
                region.leaves.start, max(region.leaves.stop, last_leaf + 1)
            )
            region.end = max(region.end, span_end)
            region.edits.append((start, end, replacement))
        return regions

    def replace(self, leaves: range, new_leaves: Leaves) -> None:
        """Replace a range of leaves. The indices of preceding leaves are unchanged."""
        width = len(self.chars) // 2
        if len(new_leaves[0]) > 2 * len(leaves):
            self._regrow(leaves, new_leaves)
            return
        for sums, values in zip((self.chars, self.tokens), new_leaves):
            if len(values) > len(leaves):
                values = _parent_sums([*values, 0])
            low = width + leaves.start
            high = width + leaves.stop - 1
            sums[low : high + 1] = values + [0] * (len(leaves) - len(values))
            while low > 1:
                low, high = low // 2, high // 2
                sums[low : high + 1] = _parent_sums(sums[2 * low : 2 * high + 2])

    def _regrow(self, leaves: range, new_leaves: Leaves) -> None:
        """Rebuild the tree from the stored leaf counts to fit a large insertion."""
        width = len(self.chars) // 2
        trailing = [
            node for node in range(width + leaves.stop, 2 * width) if self.chars[node]
        ]
        self.chars, self.tokens = (
            _build_sum_tree(
                sums[width : width + leaves.start]
                + values
                + [sums[node] for node in trailing]
            )
            for sums, values in zip((self.chars, self.tokens), new_leaves)
        )

    def _leaf_at(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing a character offset."""
        node, start, width = 1, 0, len(self.chars) // 2
        while node < width:
            node *= 2
            if offset >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node - width, start, start + self.chars[node]


def _apply_batch_edits(
    batch: pa.RecordBatch, encoder: Encoder, leaf_segments: int
) -> Iterator[tuple]:
    texts = batch["text"].to_pylist()
    trees = list(
        map(_TokenTree, _to_lists(batch["char_sums"]), _to_lists(batch["token_sums"]))
    )
    edits = (
        [tuple(edit.values()) for edit in row or []]
        for row in batch["edits"].to_pylist()
    )
    affected = list(map(_TokenTree.touched, trees, edits))
    rewritten = [
        [region.rewritten(text) for region in row] for text, row in zip(texts, affected)
    ]
    leaves = _build_leaves(
        encoder, [chunk.encode() for row in rewritten for chunk in row], leaf_segments
    )
    for text, tree, regions, chunks in zip(texts, trees, affected, rewritten):
        previous_tokens = tree.tokens[1]
        for region, new_leaves in reversed(list(zip(regions, leaves))):
            tree.replace(region.leaves, new_leaves)
        region_edits = [
            (region.start, region.end, chunk) for region, chunk in zip(regions, chunks)
        ]
        edited_text = _splice_text(text, region_edits, 0, len(text))
        yield edited_text, tree.chars, tree.tokens, previous_tokens, sum(
            map(len, chunks)
        )


def _build_leaves(
    encoder: Encoder, texts: Sequence[bytes], leaf_segments: int
) -> Iterator[Leaves]:
    """Return each text's character and token counts per chunk of ``leaf_segments`` segments."""
    encoded = encoder.encode(texts)
    counts = (np.diff(encoded.text_bounds) + leaf_segments - 1) // leaf_segments
    starts = np.repeat(
        encoded.text_bounds[:-1], counts
    ) + leaf_segments * concat_ranges(0, counts)
    bounds = np.append(starts, encoded.text_bounds[-1])
    leaf_texts = split_at_offsets(encoded.data, encoded.byte_bounds[bounds]).view(
        pa.large_string()
    )
    chars = pc.utf8_length(leaf_texts).to_numpy().tolist()
    tokens = np.diff(encoded.id_bounds[bounds]).tolist()
    return (
        (chars[a:b], tokens[a:b])
        for a, b in pairwise(lengths_to_offsets(counts).tolist())
    )


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a sum tree, zero-padding the leaves to a power of two."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = level = leaves + [0] * (width - len(leaves))
    while level := _parent_sums(level):
        nodes = level + nodes
    return [0, *nodes]


def _parent_sums(level: list[int]) -> list[int]:
    return list(map(add, level[::2], level[1::2]))


def _splice_text(text: str, edits: Sequence[Edit], start: int, end: int) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = max(start, edit_end)
    return "".join([*parts, text[start:end]])


def _to_lists(column: pa.Array) -> list[list[int]]:
    return [values.tolist() for values in column.to_numpy(zero_copy_only=False)]
