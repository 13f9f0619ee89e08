"""Vectorized word splitting and shingle hashing for batches of texts, using flat arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from schoolpulse.llm.batches import split_at_offsets, lengths_to_offsets, parent_indices

WHITESPACE = b" \t\n\x0b\x0c\r"
WHITESPACE_CLASS = r"\x20\x09-\x0D"

# All non-alphanumeric ASCII characters.
ASCII_SEPARATOR_CLASS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

_IS_WORD_BYTE = bytes(byte not in WHITESPACE for byte in range(256))
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# The five XXH64 prime constants.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


class Words:
    """The words in a batch of UTF-8 texts, split on ASCII whitespace and indexed across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``bounds[t]``. In ``data``, each text is preceded by a newline at ``text_bounds[t]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"\n".join([b"", *texts])
        is_word_byte = np.frombuffer(self.data.translate(_IS_WORD_BYTE) + b"\0", bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_bounds = lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def values(self) -> pa.Array:
        """Return the words as an Arrow array."""
        return split_at_offsets(
            self.data.translate(None, WHITESPACE),
            lengths_to_offsets(self.ends - self.starts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = map(xxhash.xxh3_64_intdigest, self.data.split())
        return np.fromiter(hashes, np.uint64, len(self.starts))

    def line_bounds(self) -> np.ndarray:
        """Return word offsets like ``bounds``, but per line instead of per text."""
        newlines = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        return np.append(np.searchsorted(self.starts, newlines), len(self.starts))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word window contained in a single text."""
        text_ids = parent_indices(self.counts)
        end_text_ids = text_ids[length - 1 :]
        return np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)


def split_normalized_words(texts: Sequence[bytes]) -> Words:
    """Split texts into words, lowercasing A-Z and treating ASCII punctuation as whitespace."""
    return Words([text.translate(_NORMALIZATION_TABLE) for text in texts])


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine each window of ``length`` consecutive word hashes into a shingle hash."""
    combined = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        combined *= _PRIMES[0]
        combined += hashes[offset : offset + len(combined)]
    return _avalanche(combined)


def xxhash64(values: np.ndarray, seed: np.ndarray | int = 42) -> np.ndarray:
    """Hash 64-bit integers with XXH64, matching Spark's ``xxhash64`` on longs bit for bit."""
    state = np.atleast_1d(np.asarray(seed, np.uint64)) + _PRIMES[4] + 8
    state = state ^ _rotate_left(values.astype(np.uint64) * _PRIMES[1], 31) * _PRIMES[0]
    return _avalanche(_rotate_left(state, 27) * _PRIMES[0] + _PRIMES[3])


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _avalanche(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 33) * _PRIMES[1]
    values = (values ^ values >> 29) * _PRIMES[2]
    return values ^ values >> 32
