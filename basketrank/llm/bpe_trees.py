"""Executor-side byte-pair encoding (BPE), computed as a tree reduction over each regex match.

Encodings form a monoid: ``join(encode(x), encode(y)) == encode(x + y)``. Each match of the split
pattern is therefore split recursively into short leaves, and their encodings are joined bottom-up.

A join only needs to re-encode a window around the split point. A token sequence is the encoding of
its bytes if and only if every adjacent pair encodes to itself, because the first merge across any
boundary would also occur for that pair in isolation. If re-encoding the window preserves its first
and last tokens, every adjacent pair lies within the window or within one half, so no token outside
the window can change.
"""

import heapq
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd

from basketrank.llm.arrays import sizes_to_offsets, concat_ranges

TokenIds = tuple[int, ...]

_LEAF_BYTES = 4
# Matches up to this length are encoded in a vectorized batch; longer ones are encoded one by one.
_WORD_BYTES = 64
# Sentinels for the rank of an unmergeable pair and for a byte position that starts no token.
_NEVER, _INSIDE = 2**31 - 1, -1
# LRU cache size for subtrees and windows, and the length threshold for caching them.
_REMEMBERED, _SHORT = 1 << 16, 32


def build_merge_table(ranks: dict[bytes, int]) -> np.ndarray:
    """Return ``(left, right, merged)`` ids for each token pair whose concatenation is a token."""
    merges = [
        (ranks[token[:i]], ranks[token[i:]], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    return np.array(merges, np.int64).reshape(-1, 3)


class TreeEncoder:
    """BPE encoder for one byte string. A token's id in ``ranks`` is also its merge priority."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._reduce_short = lru_cache(_REMEMBERED)(self.reduce)
        self._redo_short = lru_cache(_REMEMBERED)(self._redo)

    def reduce(self, data: bytes) -> TokenIds:
        """Recursively encode both halves of ``data`` and join the results."""
        if len(data) <= _LEAF_BYTES:
            return self.merge(data)
        mid = len(data) // 2
        encode = self._reduce_short if mid < _SHORT else self.reduce
        return self.join(encode(data[:mid]), encode(data[mid:]))

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Return the encoding of the concatenated bytes of ``left`` and ``right``."""
        radius = 1
        while True:
            prefix, suffix = left[:-radius], right[radius:]
            window = left[-radius:] + right[:radius]
            merged = self._redo_short(window) if radius < _SHORT else self._redo(window)
            if (not prefix or merged[0] == window[0]) and (
                not suffix or merged[-1] == window[-1]
            ):
                return prefix + merged + suffix
            radius *= 2

    def merge(self, data: bytes) -> TokenIds:
        """Encode a leaf or window by repeatedly merging the leftmost lowest-rank adjacent pair."""
        ranks, size = self._ranks, len(data)
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < size:
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := ranks.get(data[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(1, size):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if end_by_start.get(start) == boundary and end_by_start[boundary] == end:
                del end_by_start[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return tuple(ranks[data[start:end]] for start, end in end_by_start.items())

    def _redo(self, ids: TokenIds) -> TokenIds:
        return self.merge(b"".join([self._tokens[token_id] for token_id in ids]))


class ForestEncoder:
    """Vectorized BPE encoder that reduces the trees of many matches one level at a time.

    The matches are concatenated. At each byte position, ``byte_ids`` holds the single-byte token id
    and ``tokens`` the id of the token starting there. Nodes and windows are ranges of positions.
    """

    def __init__(self, ranks: dict[bytes, int], merges: np.ndarray) -> None:
        self._ranks = ranks
        self._tree = TreeEncoder(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        left, right, merged = merges.T
        # A missing pair gets index -1, which selects the trailing sentinel.
        self._pairs = pd.Index(left << 32 | right)
        self._merged = np.append(merged, _NEVER)

    def encode(self, matches: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty ``matches`` and return the flattened token ids and per-match offsets.

        A match that is already in the vocabulary is emitted as a single token.
        """
        offsets = sizes_to_offsets([len(match) for match in matches])
        starts, ends = offsets[:-1], offsets[1:]
        byte_ids = self._byte_ids[np.frombuffer(b"".join(matches), np.uint8)]
        tokens = np.full(len(byte_ids), _INSIDE)
        tokens[starts] = [self._ranks.get(match, _INSIDE) for match in matches]

        pending = tokens[starts] == _INSIDE
        is_short = ends - starts <= _WORD_BYTES
        for i in np.flatnonzero(pending & ~is_short):
            ids = self._tree.reduce(matches[i])
            tokens[starts[i] : starts[i] + len(ids)] = ids
        # Encode short matches last, because a token's end is inferred from the next token's start.
        self._reduce(
            byte_ids, tokens, starts[pending & is_short], ends[pending & is_short]
        )
        boundaries = np.flatnonzero(tokens != _INSIDE)
        return tokens[boundaries], np.searchsorted(boundaries, offsets)

    def _reduce(
        self,
        byte_ids: np.ndarray,
        tokens: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        is_leaf = ends - starts <= _LEAF_BYTES
        self._merge(byte_ids, tokens, starts[is_leaf], ends[is_leaf])
        starts, ends = starts[~is_leaf], ends[~is_leaf]
        if len(starts):
            mids = (starts + ends) // 2
            self._reduce(byte_ids, tokens, np.r_[starts, mids], np.r_[mids, ends])
            self._join(byte_ids, tokens, np.stack([starts, mids, ends]))

    def _join(
        self, byte_ids: np.ndarray, tokens: np.ndarray, nodes: np.ndarray
    ) -> None:
        """Re-encode a growing window around each split point until its edge tokens are stable."""
        original = tokens.copy()
        bounds = np.append(np.flatnonzero(original != _INSIDE), len(original))
        nodes, radius = np.searchsorted(bounds, nodes), 1
        while nodes.size:
            first, mid, last = nodes
            low, high = np.maximum(mid - radius, first), np.minimum(mid + radius, last)
            self._merge(byte_ids, tokens, bounds[low], bounds[high])
            left, right = (
                tokens[pos] != original[pos] for pos in (bounds[low], bounds[high - 1])
            )
            nodes = nodes[:, left & (low > first) | right & (high < last)]
            radius = radius * 2

    def _merge(
        self,
        byte_ids: np.ndarray,
        tokens: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Re-encode the windows in place, applying one merge per active window in each pass."""
        sizes = ends - starts
        positions = concat_ranges(starts, sizes)
        tokens[positions] = byte_ids[positions]
        while len(sizes):
            ids = tokens[positions]
            offsets = sizes_to_offsets(sizes)
            merged = self._merged[self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))]
            merged[offsets[1:] - 1] = _NEVER
            best_merges = np.minimum.reduceat(
                merged << 32 | np.arange(len(ids)), offsets[:-1]
            )
            is_active = best_merges >> 32 != _NEVER
            idx = best_merges[is_active] % 2**32
            tokens[positions[idx]], tokens[positions[idx + 1]] = merged[idx], _INSIDE
            keep_mask = np.repeat(is_active, sizes)
            keep_mask[idx + 1] = False
            positions = positions[keep_mask]
            sizes = sizes[is_active] - 1
