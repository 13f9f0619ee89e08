"""MinHash LSH band keys for paragraphs and sliding windows, computed per slice of documents."""

import math
from dataclasses import dataclass

import numpy as np
import xxhash

from schoolpulse.llm.batches import lengths_to_offsets, concat_ranges
from schoolpulse.llm.words import Words, shingle_hashes, xxhash64


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if all ``rows`` MinHash values match in any band."""

    rows: int
    bands: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at the given similarity."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("Similarity must lie in (0, 1] and recall in (0, 1).")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(rows, bands).recall(similarity) >= recall:
                    return cls(rows, bands)
        return cls(1, math.ceil(math.log(1 - recall, 1 - similarity)))

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with this Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(
        self, shingles: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute one row of band keys for each non-empty range of shingle hashes."""
        hashes = shingles[concat_ranges(starts, counts)]
        offsets = lengths_to_offsets(counts)[:-1]
        permutations = (
            xxhash64(np.arange(self.bands * self.rows)).reshape(self.bands, -1) | 1
        )
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(starts), 1))
        for band, multipliers in enumerate(permutations):
            for multiplier in multipliers:
                min_hashes = np.minimum.reduceat(hashes * multiplier, offsets)
                keys[:, band] = xxhash64(min_hashes, keys[:, band])
        return keys


def find_window_runs(
    words: Words, hashes: np.ndarray, window_size: int, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and key of each run of consecutive word windows with the same MinHash.

    Identical windows get the same key regardless of position. Adjacent windows usually share a
    key, so a few runs cover all windows of a text.
    """
    min_hashes = shingle_hashes(hashes, shingle_words)
    width = shingle_words
    while step := min(width - shingle_words + 1, window_size - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    starts = words.window_starts(window_size)
    keys = min_hashes[starts]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (keys[1:] != keys[:-1]) | (np.diff(starts) > 1)
    return (
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + window_size,
        keys[is_boundary[:-1]],
    )


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Compute a 64-bit hash of each run's exact word sequence."""
    data, itemsize = hashes.tobytes(), hashes.itemsize
    byte_ranges = zip((itemsize * starts).tolist(), (itemsize * ends).tolist())
    return np.array(
        [xxhash.xxh3_64_intdigest(data[start:end], seed) for start, end in byte_ranges],
        np.uint64,
    )
