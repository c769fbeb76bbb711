import random

import numpy as np
import pytest

from basketrank.operators.graph import (
    find_product_families,
    connected_components,
    compute_pagerank,
)
from basketrank.queries import sql
from basketrank.queries.patterns import product_walk_rank
from tests.support import PAIRS_SCHEMA, rows, collect_sets_by, sql_rows, table


def stationary_distribution(products, edges, damping=0.85):
    """Compute reference PageRank scores by solving the random walk's balance equations."""
    n = len(products)
    node_index = {product: index for index, product in enumerate(products)}
    weights = np.zeros((n, n))
    for source, target, similarity, *_ in edges:
        weights[node_index[source], node_index[target]] = similarity
    transitions = np.array(
        [row / row.sum() if row.any() else np.full(n, 1 / n) for row in weights]
    )
    scores = np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )
    return dict(zip(products, scores))


def assert_walk_matches_reference(pagerank_df, products, edges):
    actual = pagerank_df.collect()
    scores = {row.product_id: row.visit_share for row in actual}
    assert scores == pytest.approx(stationary_distribution(products, edges), rel=1e-7)
    targets = [edge[1] for edge in edges]
    assert all(row.listed_by == targets.count(row.product_id) for row in actual)


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    assert rows(connected_components(table(spark, edges, "a long, b long"))) == [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 150), 200]),
    ]


def test_product_family_cosine_threshold_is_inclusive(spark):
    buyers = {
        "A": range(10),
        "B": range(7, 17),
        "C": range(14, 25),
        "D": [30, 31],
        "E": [30, 31],
    }
    purchases = table(
        spark, [(u, i) for i, group in buyers.items() for u in group], PAIRS_SCHEMA
    )
    expected = [
        ("A", "A", 2),
        ("B", "A", 2),
        ("C", "C", 1),
        ("D", "D", 1),
        ("E", "E", 1),
    ]
    assert rows(find_product_families(purchases)) == expected


def test_pagerank_converges_with_dangling_nodes_isolated_nodes_and_cycles(spark):
    edges = [
        ("A", "B", 0.9),
        ("A", "C", 0.1),
        ("B", "A", 0.9),
        ("C", "A", 0.1),
        ("D", "E", 0.5),
    ]
    products = table(
        spark, [(product_id,) for product_id in "ABCDEF"], "product_id string"
    )
    neighbours = table(
        spark, edges, "product_id string, similar_id string, similarity double"
    )
    assert_walk_matches_reference(
        compute_pagerank(products, neighbours), list("ABCDEF"), edges
    )


def test_pagerank_raises_when_not_converged(spark):
    edges = [(f"p{n}", f"p{n + 1}", 1.0) for n in range(40)]
    neighbours = table(
        spark, edges, "product_id string, similar_id string, similarity double"
    )
    products = table(spark, [(f"p{n}",) for n in range(41)], "product_id string")
    with pytest.raises(RuntimeError, match="did not settle"):
        compute_pagerank(products, neighbours, max_passes=1)


def test_pagerank_query_matches_reference(spark, awkward_shop):
    edges = sql_rows(sql.statement(sql.neighbours(), ratings=sql.COUNTS), awkward_shop)
    products = list(collect_sets_by("i", "u", awkward_shop))
    assert_walk_matches_reference(
        product_walk_rank(spark, awkward_shop), products, edges
    )
