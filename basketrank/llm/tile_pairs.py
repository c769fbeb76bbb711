"""Candidate pair generation within the tiles of the Jaccard join.

A one-sided tile compares all of its members pairwise. Other tiles cross join the near and far sides.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from basketrank.llm.arrays import slice_by_size, concat_ranges, find_run_starts

Pairs = tuple[np.ndarray, np.ndarray]

_PAIRS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class TileLayout:
    """Parallel arrays giving the tile and side of each member of several concatenated tiles."""

    tile: np.ndarray
    one_sided: np.ndarray
    is_far: np.ndarray

    def pairs(self) -> Iterator[Pairs]:
        """Yield every candidate pair exactly once, in batches."""
        all_members = np.ones(len(self.tile), bool)
        return self._pairs_with(all_members, among=all_members)

    def witnesses(
        self, blocks: np.ndarray, filter_pairs: Callable[..., Pairs]
    ) -> Iterator[Pairs]:
        """Yield enough pairs passing ``filter_pairs`` to find all blocks where a member has a match.

        Members are first compared with each block's first member, its pivot. Two members that match
        all pivots need not be compared, so near-duplicates cost one comparison per member and block.
        """
        side = 2 * self.tile + self.is_far
        is_pivot = np.zeros(len(blocks), bool)
        is_pivot[np.r_[find_run_starts(side), find_run_starts(blocks)]] = True
        n_unmatched = (
            _count_flagged_by_group(self.tile, is_pivot)
            - _count_flagged_by_group(side, is_pivot) * ~self.one_sided
        )
        for pairs in self._pairs_with(is_pivot, among=np.ones_like(is_pivot)):
            matches = filter_pairs(*pairs)
            n_unmatched -= np.bincount(
                np.concatenate(matches), minlength=len(n_unmatched)
            )
            yield matches
        yield from (
            filter_pairs(*pairs)
            for pairs in self._pairs_with(n_unmatched > 0, among=~is_pivot)
        )

    def _pairs_with(self, is_target: np.ndarray, among: np.ndarray) -> Iterator[Pairs]:
        """Yield the candidate pairs within the ``among`` mask that include at least one target."""
        # Sort targets first on the near side and last on the far side, so that each member's
        # partners form a contiguous range at the end of its tile.
        order = np.lexsort((is_target == self.is_far, self.is_far, self.tile))
        order = order[among[order]]
        tile = self.tile[order]
        is_far = self.is_far[order]
        is_target = is_target[order]
        tile_ends = np.searchsorted(tile, tile, "right")
        n_following = (tile_ends - np.arange(len(order)) - 1) * is_target
        n_far_partners = np.where(
            is_target,
            _count_flagged_by_group(tile, is_far),
            _count_flagged_by_group(tile, is_far & is_target),
        )
        n_partners = np.where(
            self.one_sided[order], n_following, n_far_partners * ~is_far
        )
        for batch in slice_by_size(n_partners, _PAIRS_PER_BATCH):
            n = n_partners[batch]
            yield np.repeat(order[batch], n), order[
                concat_ranges(tile_ends[batch] - n, n)
            ]


def _count_flagged_by_group(groups: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Return the number of flagged items in each item's group."""
    return np.bincount(groups, flags).astype(np.int64)[groups]
