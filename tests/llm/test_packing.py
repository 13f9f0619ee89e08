"""Test segment-based tokenization and sum-of-squares sequence packing."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from schoolpulse.llm.encoding import Encoder, broadcast_tokenizer
from schoolpulse.llm.packing import OpenSequences, assemble_sequences, pack_documents
from schoolpulse.llm.queries import packing_layout
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text, tokenizer
from tests.rows import collect_dicts, collect_tuples


def test_segment_encoding_matches_full_text_encoding(spark):
    rng = random.Random(1)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *whitespace,
        *"  \n\n.,!?'\"(s1é🌱\0\u200b\u180e",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(4000)]
    encoder = Encoder(broadcast_tokenizer(spark))
    ref_tokenizer = tokenizer()
    for batch in ([], [""], texts, texts[::-1]):
        encoded = encoder.encode([text.encode() for text in batch])
        bounds = pairwise(encoded.id_bounds[encoded.text_bounds])
        expected = [
            encoding.ids
            for encoding in ref_tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert [encoded.ids[start:end].tolist() for start, end in bounds] == expected


def test_rejects_tokenizer_incompatible_with_segment_encoding(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_placement_minimizes_sum_of_squares():
    rng = random.Random(2)
    sequences = OpenSequences(20)
    gaps = {}

    def compute_placement_cost(sequence_id, length):
        counts = Counter((gaps | {sequence_id: gaps[sequence_id] - length}).values())
        return sum(count**2 for gap, count in counts.items() if gap)

    for length in (rng.randint(1, 20) for _ in range(600)):
        costs = {
            candidate: compute_placement_cost(candidate, length)
            for candidate, gap in gaps.items()
            if gap >= length
        }
        sequence_id, offset = sequences.place(length)
        assert (
            costs[sequence_id] == min(costs.values())
            if costs
            else sequence_id not in gaps
        )
        assert offset == 20 - gaps.get(sequence_id, 20)
        gaps[sequence_id] = 20 - offset - length


def test_packs_every_token_exactly_once_including_edge_cases(spark):
    capacity, ref_tokenizer = 64, tokenizer()
    boundary_rows = [(10 + n, " a" * n) for n in (62, 63, 64, 127)]
    rows = [
        *edge_case_rows(),
        *boundary_rows,
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(1, 30)),
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows), capacity, docs_per_pool=20
    ).cache()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*ref_tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        split_points = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece, (start, end) in enumerate(pairwise(split_points)):
            expected[doc_id, piece, start, ids[start:end].tobytes()] += 1

    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = Counter()
    for row in collect_dicts(packed_df):
        ids = sequences[row["sequence_id"]][4 * row["offset"] :][: 4 * row["length"]]
        assert zlib.crc32(ids) == row["ids_crc32"]
        actual[row["doc_id"], row["piece"], row["start"], ids] += 1
    assert actual == expected
    assert max(map(len, sequences.values())) == 4 * capacity

    reordered_df = pack_documents(
        make_documents_df(spark, rows[::-1]), capacity, docs_per_pool=20
    )
    assert collect_tuples(reordered_df) == collect_tuples(packed_df)

    def collect_filtered_max_offsets(df):
        return collect_tuples(
            df.filter("doc_id > 20").groupBy("sequence_id").max("offset")
        )

    assert collect_filtered_max_offsets(reordered_df) == collect_filtered_max_offsets(
        packed_df
    )


def test_sample_sequence_count_is_near_optimal(spark, sample_folder):
    sequence_lengths = defaultdict(int)
    layout = packing_layout(spark, sample_folder)
    for sequence_id, offset, length in collect_tuples(
        layout, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= 1.005 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents_df(spark)).collect() == []
