"""Task-level kernels for the Jaccard join: MinHash, Bayesian pruning and exact verification."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from basketrank.llm.arrays import (
    hash_columns,
    hash_words,
    mix64,
    factorize_rows,
    sizes_to_offsets,
    concat_ranges,
    iter_runs,
)

# Number of MinHash values compared between successive posterior checks.
_STEP = 32


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace and compared without normalisation. A text with fewer than
    ``shingle_words`` words, including an empty text, is treated as a single shingle.

    :param band_rows: MinHash values per LSH band. Texts that match on a whole band are candidates.
    :param miss_rate: probability that a pair at the threshold shares no band. Sets the band count.
    :param tolerance: prune a candidate once its probability of meeting the threshold is below this.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6
    tolerance: float = 1e-9

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and 0 < self.tolerance < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and miss_rate and tolerance in (0, 1)"
            )
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be positive")

    @cached_property
    def n_bands(self) -> int:
        """The minimum number of LSH bands needed to satisfy ``miss_rate``."""
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches a pair needs to survive pruning, keyed by number of values compared.

        With a uniform prior, ``m`` matches in ``n`` give the posterior ``Beta(m + 1, n - m + 1)``.
        Its mass above the threshold ``t`` equals the CDF of ``Binomial(n + 1, t)`` at ``m``.
        """
        n_hashes = self.n_bands * self.band_rows
        t = self._exact_threshold
        min_matches = {}
        for n in [*range(_STEP, n_hashes, _STEP), n_hashes]:
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(cdf < self.tolerance for cdf in accumulate(pmf))
        return min_matches

    def sign(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's signature (one byte per MinHash value) and LSH bucket per band.

        One-byte values can collide, but a collision can only delay the pruning of a candidate.
        """
        words, starts, n_shingles = self._windows(*hash_words(texts))
        n_windows = len(words) - self.shingle_words + 1
        hashes = hash_columns(
            words[n : n_windows + n] for n in range(self.shingle_words)
        )
        shingles = hashes[starts].astype(np.uint32)
        offsets = sizes_to_offsets(n_shingles)[:-1]

        seeds = np.arange(self.n_bands * self.band_rows, dtype=np.uint64)
        multipliers = mix64(seeds).astype(np.uint32) | 1
        minhashes = np.stack(
            [np.minimum.reduceat(shingles * m, offsets) for m in multipliers], 1
        )
        rows = np.split(minhashes, self.band_rows, axis=1)
        buckets = hash_columns([seeds[: self.n_bands], *rows]).view(np.int64)
        return hash_columns([minhashes]).astype(np.uint8), buckets

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally and return the row pairs that survive pruning."""
        matches = np.zeros(len(left), np.int32)
        n_compared = 0
        for n_hashes, min_matches in self.least_matches.items():
            chunk = signatures[:, n_compared:n_hashes]
            matches += (chunk[left] == chunk[right]).sum(axis=1, dtype=np.uint8)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
            n_compared = n_hashes
        return left, right

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as small, collision-free integer ids."""
        tokenized = [text.split() for text in texts]
        flat_words = pa.array(
            [word for words in tokenized for word in words], pa.large_binary()
        )
        codes = flat_words.dictionary_encode().indices.to_numpy() + 1
        words, starts, n_shingles = self._windows(
            codes, np.array([len(doc) for doc in tokenized])
        )
        windows = np.lib.stride_tricks.sliding_window_view(words, self.shingle_words)
        shingle_ids = factorize_rows(windows[starts])
        return [
            np.unique(ids)
            for ids in np.split(shingle_ids, sizes_to_offsets(n_shingles)[1:-1])
        ]

    def verify(
        self,
        sizes: np.ndarray,
        diffs: list[np.ndarray],
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of sets that meet the threshold, using exact integer arithmetic.

        Sets are represented by their ``sizes`` and their ``diffs`` from :func:`diff_from_majority`.
        Two sets have the same symmetric difference as their diffs, so the diff sizes alone resolve
        most near-duplicate pairs.
        """
        t = self._exact_threshold
        total_size = sizes[left] + sizes[right]
        max_distance = (
            total_size * (t.denominator - t.numerator) // (t.denominator + t.numerator)
        )
        n_diffs = np.array([len(diff) for diff in diffs])
        distance = n_diffs[left] + n_diffs[right]
        ambiguous = (distance > max_distance) & (
            abs(n_diffs[left] - n_diffs[right]) <= max_distance
        )
        distance[ambiguous] -= 2 * _intersection_sizes(
            diffs, left[ambiguous], right[ambiguous]
        )
        return left[distance <= max_distance], right[distance <= max_distance]

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def _windows(
        self, words: np.ndarray, n_words: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Zero-pad short texts and return the words, shingle offsets and shingle count per text."""
        lengths = np.maximum(n_words, self.shingle_words)
        offsets = sizes_to_offsets(lengths)
        padded = np.zeros(offsets[-1], words.dtype)
        padded[concat_ranges(offsets[:-1], n_words)] = words
        n_shingles = lengths - self.shingle_words + 1
        return padded, concat_ranges(offsets[:-1], n_shingles), n_shingles


def diff_from_majority(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Return each set's symmetric difference with the shingles found in over half of the sets."""
    shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
    majority = shingles[2 * doc_freqs > len(sets)]
    return [np.setxor1d(ids, majority, assume_unique=True) for ids in sets]


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sorted sets. Paired sets must be non-empty."""
    sizes = np.array([len(ids) for ids in sets])
    in_left = np.zeros(max((ids[-1] for ids in sets if len(ids)), default=0) + 1, bool)
    counts = np.zeros(len(left), np.int64)
    for run in iter_runs(left):
        left_set, right_idx = sets[left[run.start]], right[run]
        in_left[left_set] = True
        hits = in_left[np.concatenate([sets[i] for i in right_idx.tolist()])]
        counts[run] = np.add.reduceat(
            hits, sizes_to_offsets(sizes[right_idx])[:-1], dtype=np.int64
        )
        in_left[left_set] = False
    return counts
