"""Character, word and repetition counts shared by the quality rules and the quality classifier."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from schoolpulse.llm.batches import parent_indices, segment_sums
from schoolpulse.llm.words import WHITESPACE, Words, shingle_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Leading bytes of word characters: everything except whitespace and UTF-8 continuation bytes.
_WORD_CHARACTERS = bytes(
    b for b in range(256) if b not in WHITESPACE and not 0x80 <= b < 0xC0
)


class TextStatistics:
    """Per-text statistics for a batch of UTF-8 texts. Words are split on ASCII whitespace."""

    def __init__(self, texts: Sequence[bytes]):
        self._texts = texts
        self.words = Words(texts)
        self._bytes = np.array(
            [np.bincount(np.frombuffer(t, np.uint8), None, 256) for t in texts]
        )

    def count(self, characters: bytes) -> np.ndarray:
        """Count the bytes in each text that appear in ``characters``."""
        return self._bytes[:, list(characters)].sum(axis=1)

    def word_chars(self) -> np.ndarray:
        """Count the code points in each text's words."""
        return self.count(_WORD_CHARACTERS)

    def duplicate_lines(self) -> np.ndarray:
        """Count the non-blank lines that duplicate an earlier line in the same text."""
        non_blank = (
            list(filter(bytes.strip, text.split(b"\n"))) for text in self._texts
        )
        return np.array([len(lines) - len(set(lines)) for lines in non_blank])

    def repeated_words(self) -> np.ndarray:
        """Count the words in n-grams that repeat within a text, including first occurrences."""
        words = self.words
        starts = words.window_starts(REPEAT_WINDOW)
        text_indices = parent_indices(words.counts).view(np.uint64)
        ngram_keys = (
            shingle_hashes(words.hashes(), REPEAT_WINDOW)[starts] + text_indices[starts]
        )
        sorted_keys = np.sort(ngram_keys)
        duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        repeat_starts = starts[
            pc.is_in(ngram_keys, duplicate_keys).to_numpy(zero_copy_only=False)
        ]
        is_repeated = np.zeros(len(text_indices), bool)
        for offset in range(REPEAT_WINDOW):
            is_repeated[repeat_starts + offset] = True
        return segment_sums(is_repeated, words.bounds)
