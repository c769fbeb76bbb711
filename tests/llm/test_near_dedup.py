"""Tests for the Jaccard similarity join against a brute-force comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from basketrank.llm.minhash import JaccardMatcher
from basketrank.llm.near_dedup import TEXTS_PER_TILE, find_near_duplicates
from basketrank.llm.queries import near_copies
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    prose,
    split_words,
)
from tests.support import rows


def shingles(text):
    words = split_words(text)
    return set(zip(*(words[n:] for n in range(5)))) or {tuple(words)}


def reference_near_dedup(records):
    records = sorted(records, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [shingles(row[1]) for row in records]
    roots, n_links = list(range(len(records))), [0] * len(records)
    for a, b in combinations(range(len(records)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            n_links[a] += 1
            n_links[b] += 1
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    result = [
        (records[n][0], records[r][0], n_links[n], r == n) for n, r in enumerate(roots)
    ]
    return sort_nulls_first(result)


def numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_sample_near_duplicates_match_reference(spark, sample_dir, sample_texts):
    assert rows(near_copies(spark, sample_dir)) == reference_near_dedup(
        sample_texts.items()
    )


def test_assigns_cluster_to_all_edge_case_rows(odd_docs):
    assert rows(find_near_duplicates(odd_docs)) == reference_near_dedup(EDGE_CASE_ROWS)


def test_small_tiles_find_all_links_in_dense_clusters_chains_and_ties(
    spark, as_if_huge, configure
):
    configure({TEXTS_PER_TILE.key: 16})
    rng, dense_cluster = random.Random(1), []
    for _ in range(150):
        words = prose(120, 1).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(120)] = f"x{rng.randrange(1000)}"
        dense_cluster.append(" ".join(words))
    chain = [numbered_words(n, n + 100) for n in range(0, 300, 8)]
    threshold_cases = [numbered_words(1000, 1000 + n) for n in (104, 84, 67)]
    shared_prefix_texts = [
        f"{numbered_words(2000, 2030)} {prose(8, n)}" for n in range(60)
    ]
    texts = dense_cluster + chain + threshold_cases + shared_prefix_texts
    records = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert rows(
        find_near_duplicates(documents(spark, records))
    ) == reference_near_dedup(records)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    matcher = JaccardMatcher()
    starts = range(0, 200_000, 200)
    texts = [
        numbered_words(n, n + length).encode()
        for length in (104, 84, 44)
        for n in starts
    ]
    signatures, buckets = matcher.sign(texts)
    full, four_fifths, two_fifths = np.arange(len(texts)).reshape(3, -1)
    assert (signatures[full] == signatures[four_fifths]).mean() == pytest.approx(
        0.8, abs=0.01
    )
    assert (buckets[full] == buckets[four_fifths]).mean() == pytest.approx(
        0.8**5, abs=0.01
    )
    assert len(matcher.prune(signatures, full, four_fifths)[0]) == len(starts)
    assert len(matcher.prune(signatures, full, two_fifths)[0]) == 0


def test_pruning_thresholds_are_where_posterior_crosses_tolerance():
    similarity = np.linspace(0, 1, 200_001)

    def posterior_tail(n_matches, n_compared):
        likelihood = similarity**n_matches * (1 - similarity) ** (
            n_compared - n_matches
        )
        return likelihood[similarity >= 0.8].sum() / likelihood.sum()

    for n_compared, min_matches in JaccardMatcher(tolerance=1e-4).least_matches.items():
        assert (
            posterior_tail(min_matches - 1, n_compared)
            < 1e-4
            <= posterior_tail(min_matches, n_compared)
        )


def test_empty_input_returns_no_rows(no_docs):
    assert rows(find_near_duplicates(no_docs)) == []
