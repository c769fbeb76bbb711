"""Tests for the per-tile optimizations of the Jaccard join against brute-force pair comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from basketrank.llm.minhash import JaccardMatcher, diff_from_majority
from basketrank.llm.tile_pairs import TileLayout

# Each member is (tile, is_right, block). Even tiles are self-joins, so they have no right side.
MEMBERS = st.lists(
    st.tuples(st.integers(0, 3), st.booleans(), st.integers(0, 2)),
    min_size=1,
    max_size=40,
).map(
    lambda members: sorted(
        (tile, is_right and tile % 2 == 1, block) for tile, is_right, block in members
    )
)


def build_tile_inputs(members):
    tile, is_right, blocks = map(np.array, zip(*members))
    return TileLayout(tile, tile % 2 == 0, is_right), blocks


def expected_pairs(members):
    return [
        (a, b)
        for (a, (tile, is_right, _)), (b, other) in combinations(enumerate(members), 2)
        if tile == other[0] and (tile % 2 == 0 or is_right != other[1])
    ]


def listed(batches):
    return sorted(
        tuple(sorted(pair)) for left, right in batches for pair in zip(left, right)
    )


@settings(deadline=None)
@given(MEMBERS)
def test_each_candidate_pair_is_generated_once(members):
    assert listed(build_tile_inputs(members)[0].pairs()) == expected_pairs(members)


@settings(deadline=None, max_examples=300)
@given(MEMBERS, st.integers(0, 1000), st.sampled_from([0, 0.3, 0.8, 1]))
def test_witness_pairs_cover_every_matching_block(members, seed, match_rate):
    layout, blocks = build_tile_inputs(members)
    is_match = np.triu(
        np.random.default_rng(seed).random((len(members),) * 2) < match_rate
    )
    is_match, compared = is_match | is_match.T, []

    def filter_matches(left, right):
        compared.append((left, right))
        return left[is_match[left, right]], right[is_match[left, right]]

    def to_member_block_pairs(pairs):
        return {
            (member, blocks[other])
            for pair in pairs
            for member, other in (pair, pair[::-1])
        }

    witness_pairs = listed(layout.witnesses(blocks, filter_matches))
    assert to_member_block_pairs(witness_pairs) == to_member_block_pairs(
        pair for pair in expected_pairs(members) if is_match[pair]
    )
    assert len(set(listed(compared))) == len(listed(compared))


def test_near_duplicate_cluster_needs_one_witness_per_member():
    layout, blocks = build_tile_inputs(
        [(0, False, 7)] * 500 + [(1, False, 7)] * 500 + [(1, True, 8)] * 500
    )
    assert len(listed(layout.witnesses(blocks, lambda *pairs: pairs))) < len(blocks)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(1, 14), max_size=5), min_size=2, max_size=8),
    st.sampled_from(["0.5", "0.8", "1"]),
)
def test_verification_on_majority_diffs_matches_full_set_jaccard(edits, threshold):
    sets = [set(range(10)) ^ edit for edit in edits]
    diffs = diff_from_majority([np.array(sorted(shingles)) for shingles in sets])
    sizes = np.array([len(shingles) for shingles in sets])
    pairs = np.triu_indices(len(sets), 1)
    assert listed([JaccardMatcher(float(threshold)).verify(sizes, diffs, *pairs)]) == [
        (a, b)
        for a, b in zip(*pairs)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        >= Fraction(threshold)
    ]
    assert sum(map(len, diffs)) <= sum(map(len, edits))
