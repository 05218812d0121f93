"""Build shingle sets and partition the shingle universe into segments for the Jaccard join.

Two sets that meet the similarity threshold differ in at most ``H`` shingles, where ``H`` depends on the smaller
set's size. By the pigeonhole principle, hashing the shingles into more than ``H`` segments guarantees a matching
segment. Sets of similar size share a band and its partitioning; a pair is compared in the band of its smaller set.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from panelwright.llm.texts import TokenizedTexts, run_start_mask, ngram_hashes, mix64

# Extra segments beyond the required minimum, so that a set can skip those that are very frequent in the corpus.
SPARE_SEGMENT_RATIO = Fraction(1, 5)
MIN_BAND_RATIO = Fraction(13, 10)
MAX_SET_SIZE = 1 << 31


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles of the ASCII-lowercased text.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hashed_shingles(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield the ``shingles`` of each text as sorted 64-bit hashes."""
    words = TokenizedTexts.of([text.lower() for text in texts])
    all_hashes = ngram_hashes(words.hashes(), width)
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count >= width:
            hashes = np.sort(all_hashes[start : start + count - width + 1])
            yield hashes[run_start_mask(hashes)]
        else:
            full_text = words.data[words.starts[start] : words.starts[start + count]]
            yield np.frombuffer(
                hashlib.blake2b(full_text, digest_size=8).digest() if count else b"",
                np.uint64,
            )


@dataclass(frozen=True)
class SegmentedSet:
    """A shingle set partitioned into the segments of one size band."""

    band: int
    is_home: bool
    max_distance: int
    hashes: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    @property
    def must_agree(self) -> int:
        """The minimum number of segments that a similar set must share with this one."""
        return len(self.keys) - self.max_distance

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment index and the key of that segment with the shingle removed."""
        segment_ids = np.repeat(np.arange(len(self.keys)), self.sizes)
        return segment_ids, self.keys[segment_ids] - self.hashes


class SegmentationScheme:
    """The size bands and their partitioning for a given similarity threshold."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        self.numerator, self.denominator = Fraction(str(similarity)).as_integer_ratio()
        band_ratio = max(
            Fraction(self.denominator, self.numerator) ** 2, MIN_BAND_RATIO
        )
        self.floors = [1]
        while self.floors[-1] <= MAX_SET_SIZE:
            self.floors.append(math.floor(self.floors[-1] * band_ratio) + 1)
        self.segment_counts = [
            math.ceil(
                (self._max_distance(lower_bound - 1) + 1) * (1 + SPARE_SEGMENT_RATIO)
            )
            for lower_bound in self.floors[1:]
        ]

    def _max_distance(self, smaller_size: int) -> int:
        return smaller_size * (self.denominator - self.numerator) // self.numerator

    @property
    def keys_per_shingle(self) -> float:
        """A deliberately high estimate of segment keys per shingle, used to size the shuffle."""
        return 2.5 * (self.denominator - self.numerator) / self.numerator

    def are_similar(self, left: set, right: set) -> bool:
        """Check the Jaccard threshold using exact integer arithmetic. Empty sets never match."""
        smaller_size, larger_size = sorted((len(left), len(right)))
        if (
            smaller_size == 0
            or smaller_size * self.denominator < larger_size * self.numerator
        ):
            return False
        overlap = len(left & right)
        return (
            overlap * self.denominator
            >= (smaller_size + larger_size - overlap) * self.numerator
        )

    def segment(self, hashes: np.ndarray) -> Iterator[SegmentedSet]:
        """Segment a set for its own size band, and for the band below if that could contain a similar set.

        A segment is a range of hash values. Its key is the sum of the set's hashes in that range, offset by a hash
        of the band and segment index, so that a shingle can be deleted by subtracting its hash.
        """
        size = len(hashes)
        if size == 0:
            return
        home_band = bisect_right(self.floors, size) - 1
        min_band = (
            bisect_right(self.floors, -(-size * self.numerator // self.denominator)) - 1
        )
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(hashes, out=prefix_sums[1:])
        for band in range(min_band, home_band + 1):
            num_segments = self.segment_counts[band]
            indices = np.arange(num_segments + 1, dtype=np.uint64)
            bounds = np.searchsorted(
                hashes, indices * np.uint64(((1 << 64) - 1) // num_segments)
            )
            bounds[-1] = size
            keys = (
                prefix_sums[bounds[1:]]
                - prefix_sums[bounds[:-1]]
                + mix64(indices[1:] + np.uint64(band << 40))
            )
            max_distance = self._max_distance(min(size, self.floors[band + 1] - 1))
            yield SegmentedSet(
                band,
                band == home_band,
                max_distance,
                hashes,
                bounds[1:] - bounds[:-1],
                keys,
            )
