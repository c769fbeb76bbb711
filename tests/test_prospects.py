"""Tests comparing each product's top-k prospects with a brute-force reference."""

import numpy as np
import pyarrow as pa

from basketrank.operators.scoring import top_k_prospects
from basketrank.plans import block_kernel
from basketrank.plans.cells import CellRule
from basketrank.plans.limits import BLOCK_ENTRIES
from tests.shuffles import measure_shuffle_bytes
from tests.support import rows, table


def assert_best_prospects(spark, counts, similarity, k):
    ratings = [(u, i, float(counts[u, i])) for u, i in np.argwhere(counts).tolist()]
    neighbours = [
        (i, j, float(similarity[i, j])) for i, j in np.argwhere(similarity).tolist()
    ]
    actual = top_k_prospects(
        table(spark, ratings, "customer_id long, product_id long, value double"),
        table(spark, neighbours, "product_id long, similar_id long, similarity double"),
        k,
    )
    history_sizes = (counts > 0).sum(axis=1, keepdims=True).clip(min=1)
    scores = (counts @ similarity / history_sizes * (counts == 0)).T
    assert rows(actual) == sorted(
        (product, customer, product_scores[customer], rank)
        for product, product_scores in enumerate(scores)
        for rank, customer in enumerate(
            np.argsort(-product_scores, kind="stable")[:k].tolist(), 1
        )
        if product_scores[customer]
    )


def test_best_seller_prospects_are_pruned_before_shuffle(spark, configure):
    configure({BLOCK_ENTRIES.key: 20_000})
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 4, (10_000, 100)) * (rng.random((10_000, 100)) < 0.025)
    similarity = rng.integers(1, 9, (100, 100)) / 8 * (1 - np.eye(100))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: assert_best_prospects(spark, counts, similarity, 5)
    )
    assert 0 < shuffle_bytes < 2 * counts.size


def test_prospects_are_exact_when_history_exceeds_block_size(spark, configure):
    configure({BLOCK_ENTRIES.key: 120})
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 3, (40, 30)) * (rng.random((40, 30)) < 0.1)
    counts[0, :20] = 5
    similarity = rng.integers(1, 3, (30, 30)) / 2 * (rng.random((30, 30)) < 0.2)
    assert_best_prospects(spark, counts, similarity, 3)


def test_running_threshold_pruning_preserves_top_k_per_column(monkeypatch):
    monkeypatch.setattr(block_kernel, "_BATCH_TERMS", 10)
    monkeypatch.setattr(block_kernel, "_POOLED_CELLS", 20)
    x = np.random.default_rng(2).integers(-30, 30, 500).astype(float)
    ids = np.arange(len(x))
    nulls = pa.nulls(len(x), pa.int64())
    left = pa.table(
        {"row": ids, "key": ids * 0, "x": x, "excluded": nulls, "wanted": nulls}
    )
    right = pa.table({"key": [0], "column": [[1, -1]], "y": [[1.0, -1.0]]})
    rule = CellRule({"xy": lambda x, y: x * y}, lambda cell: cell["xy"], by_column=True)
    cells = block_kernel.multiply_block(left, right, rule, 3).to_pylist()
    expected_top_k = {
        (row, sign)
        for sign in (1, -1)
        for row in np.argsort(-sign * x, kind="stable")[:3]
    }
    assert expected_top_k <= {(cell["row"], cell["column"]) for cell in cells}
    assert len(cells) < 50
