"""Byte-level BPE encoding with a cache that avoids retokenizing repeated text segments.

Pre-tokens never span a transition from non-whitespace to whitespace or from alphanumeric to
punctuation, and do not depend on preceding text. A text can therefore be split at those boundaries
into segments whose concatenated token ids equal those of the full text.
"""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from schoolpulse.llm.batches import as_bytes, split_at_offsets, lengths_to_offsets
from schoolpulse.llm.words import WHITESPACE

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_PUNCTUATION = b'!"#$%&()*,.:;?'
_BOUNDARY_BYTES = WHITESPACE + _PUNCTUATION

# A segment boundary occurs where a byte's end flags and the next byte's start flags share a bit.
_AT_SPACE, _AT_PUNCTUATION = 1, 2
_SEGMENT_START_FLAGS = bytes(
    _AT_SPACE * (byte in WHITESPACE) | _AT_PUNCTUATION * (byte in _PUNCTUATION)
    for byte in range(256)
)
_SEGMENT_END_FLAGS = bytes(
    _AT_SPACE * (byte > 0x20) | _AT_PUNCTUATION * bytes([byte]).isalnum()
    for byte in range(256)
)
_UNICODE_SPACES = tuple(
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
)

_MAX_CACHE_BYTES = 80 << 20
_CACHE_ENTRY_BYTES = 120
_SEGMENTS_PER_CALL = 512


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` file for ``Encoder``, loaded from ``$TOKENIZER_DIR`` by default.

    Raises ``ValueError`` unless it is plain byte-level BPE, which exact segmented encoding needs.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    spec = json.loads(tokenizer.to_str())
    if not _can_be_segmented(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    lengths = {
        token_id: len(token) for token, token_id in spec["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in spec["added_tokens"]
    }
    token_bytes = np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
    )
    return spark.sparkContext.broadcast((tokenizer, token_bytes))


def _can_be_segmented(spec: dict) -> bool:
    pre_tokenizer = {"use_regex": True, **(spec["pre_tokenizer"] or {})}
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    crosses_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"].encode()) & set(_BOUNDARY_BYTES)
        for token in spec["added_tokens"]
    )
    return (
        required.items() <= pre_tokenizer.items()
        and not spec["normalizer"]
        and not any(crosses_boundary)
    )


@dataclass(frozen=True)
class EncodedBatch:
    """A batch of texts and their token ids, stored as flat buffers with offsets.

    Text ``t`` starts with segment ``text_bounds[t]``. Segment ``s`` starts at byte
    ``byte_bounds[s]`` of ``data`` and at index ``id_bounds[s]`` of ``ids``.
    """

    data: bytes
    ids: np.ndarray
    text_bounds: np.ndarray
    byte_bounds: np.ndarray
    id_bounds: np.ndarray


class Encoder:
    """Per-task tokenizer with a size-limited cache of encoded segments."""

    def __init__(self, tokenizer_broadcast: Broadcast):
        self._tokenizer, self._token_bytes = tokenizer_broadcast.value
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: Sequence[bytes]) -> EncodedBatch:
        """Encode texts to the same ids as tokenizing each in full, adding no special tokens."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        bounds = _segment_bounds(data, text_offsets)
        segments = split_at_offsets(data, bounds).dictionary_encode()
        ids = self._ids_of(as_bytes(segments.dictionary)).take(segments.indices)
        _, id_offsets, id_data = ids.buffers()
        id_bounds = np.frombuffer(id_offsets, np.int64, len(bounds)) // ID_TYPE.itemsize
        flat_ids = np.frombuffer(id_data or b"", ID_TYPE, id_bounds[-1])
        return EncodedBatch(
            data, flat_ids, np.searchsorted(bounds, text_offsets), bounds, id_bounds
        )

    def _ids_of(self, segments: list[bytes]) -> pa.Array:
        if self._memo_bytes > _MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        for uncached in batched(
            [s for s in segments if s not in self._memo], _SEGMENTS_PER_CALL
        ):
            self._learn(uncached)
        return pa.array(list(map(self._memo.get, segments)), pa.large_binary())

    def _learn(self, segments: Sequence[bytes]) -> None:
        # Most segments keep their boundaries when concatenated and encode faster as one string.
        joinable, standalone = [], []
        for segment in segments:
            ends_in_space = segment[-1] <= 0x20 or segment.endswith(_UNICODE_SPACES)
            (
                joinable
                if segment[0] in WHITESPACE and not ends_in_space
                else standalone
            ).append(segment)
        parts = [part.decode() for part in (b"".join(joinable), *standalone)]
        (encoding,) = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        ordered = joinable + standalone
        byte_bounds = lengths_to_offsets([len(segment) for segment in ordered])
        id_bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_bounds
        )
        self._memo.update(
            zip(ordered, as_bytes(split_at_offsets(ids, id_bounds * ID_TYPE.itemsize)))
        )
        self._memo_bytes += (
            _CACHE_ENTRY_BYTES * len(ordered) + byte_bounds[-1] + ids.nbytes
        )


def _segment_bounds(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    end_flags = np.frombuffer(b"\0" + data.translate(_SEGMENT_END_FLAGS), np.uint8)
    start_flags = np.frombuffer(data.translate(_SEGMENT_START_FLAGS) + b"\0", np.uint8)
    is_boundary = (end_flags & start_flags) > 0
    # Detect non-ASCII whitespace by its last two bytes. Skipping a boundary is always safe.
    padded = np.frombuffer(b"\0\0" + data, np.uint8)
    after_non_ascii = np.flatnonzero(is_boundary & (padded[1:] > 0x7F))
    last_two = padded[after_non_ascii].astype(int) << 8 | padded[after_non_ascii + 1]
    is_boundary[after_non_ascii] = ~np.isin(
        last_two, [int.from_bytes(space[-2:]) for space in _UNICODE_SPACES]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
