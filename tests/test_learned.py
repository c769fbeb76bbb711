"""Tests for learned models, evaluated on held-out purchases or against a random baseline."""

from collections import Counter

import numpy as np
import pytest
from basketrank.operators import least_squares, scoring, vector_search
from basketrank.operators.least_squares import ImplicitAls
from basketrank.operators.ratings import Ratings
from basketrank.operators.vector_search import top_k_by_dot_product
from basketrank.plans.limits import BLOCK_ENTRIES, TILE_ROWS
from basketrank.plans.scratch import materialize
from basketrank.queries import sql
from tests.shops import skewed_counts
from tests.support import COUNTS_SCHEMA, collect_ranked_lists, table

TRAIN = sql.train(sql.COUNTS)
TEST = sql.held_out(sql.COUNTS)


@pytest.fixture(scope="module")
def shop(data_root):
    return str(data_root / "sf0.01")


def count_hits(ranked_lists, held_out):
    return sum(
        len(held_out.get(customer, set()) & set(products))
        for customer, products in ranked_lists.items()
    )


def popularity_baseline(histories):
    buyer_counts = Counter(
        product for history in histories.values() for product in history
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    return {
        u: [i for i in ranking if i not in history][:10]
        for u, history in histories.items()
    }


def cosine_matrix(sets):
    """Return the pairwise cosine similarity matrix in input order, with NaN on the diagonal."""
    member_index = {member: n for n, member in enumerate(set().union(*sets))}
    vectors = np.zeros((len(sets), len(member_index)))
    for vector, members in zip(vectors, sets):
        vector[[member_index[member] for member in members]] = len(members) ** -0.5
    return vectors @ vectors.T + np.diag(np.full(len(sets), np.nan))


def assert_full_lists_of_new_products(recommendations, histories):
    ranked_lists = collect_ranked_lists(recommendations)
    catalogue = set().union(*histories.values())
    for customer, products in ranked_lists.items():
        unpurchased = catalogue - histories.get(customer, set())
        assert (
            len(unpurchased.intersection(products))
            == len(products)
            == min(10, len(unpurchased))
        )
    scores = recommendations.toPandas().sort_values("rank").groupby("customer_id").score
    assert scores.is_monotonic_decreasing.all()
    return ranked_lists


@pytest.mark.parametrize(("size", "centre"), [(4, 0), (24, 0), (4, -3)])
def test_vector_search_returns_exact_top_k_including_negative_scores(
    spark, size, centre
):
    rng = np.random.default_rng(0)
    queries = rng.normal(centre, size=(50, size))
    products = rng.normal(-centre, size=(3000, size))
    rankings = np.argsort(-queries @ products.T, axis=1).tolist()
    excluded = [
        (query, product)
        for query, ranked in enumerate(rankings)
        for product in ranked[:7]
    ]
    actual = top_k_by_dot_product(
        table(
            spark, list(enumerate(queries.tolist())), "query long, vector array<double>"
        ),
        table(
            spark,
            list(enumerate(products.tolist())),
            "product_id long, vector array<double>",
        ),
        table(spark, excluded, "query long, product_id long"),
        k=10,
        cell_size=50,
    )
    assert collect_ranked_lists(actual) == {
        query: ranked[7:17] for query, ranked in enumerate(rankings)
    }


def assert_exact_with_bounded_materialization(spark, monkeypatch, queries, products):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(vector_search, "materialize", materialize_spy)
    rankings = np.argsort(-queries @ products.T, axis=1, kind="stable").tolist()
    excluded = [
        (query, product)
        for query, ranked in enumerate(rankings)
        for product in ranked[: query % 3]
    ]
    actual = top_k_by_dot_product(
        table(
            spark, list(enumerate(queries.tolist())), "query long, vector array<double>"
        ),
        table(
            spark,
            list(enumerate(products.tolist())),
            "product_id long, vector array<double>",
        ),
        table(spark, excluded, "query long, product_id long"),
        k=3,
        cell_size=20,
    )
    assert collect_ranked_lists(actual) == {
        query: ranked[query % 3 :][:3] for query, ranked in enumerate(rankings)
    }
    assert max(df.count() for df in materialized) <= 3 * len(queries)


def test_unnormalized_vector_search_avoids_per_cell_replication(
    spark, configure, monkeypatch
):
    configure({TILE_ROWS.key: 730})
    rng = np.random.default_rng(0)
    queries, products = (
        1.0 * rng.integers(-1, 2, (n, 24)) * rng.integers(0, 4, (n, 1))
        for n in (2_000, 1_600)
    )
    assert_exact_with_bounded_materialization(spark, monkeypatch, queries, products)


def test_unit_vector_search_avoids_per_cell_replication(spark, configure, monkeypatch):
    configure({TILE_ROWS.key: 250})
    vectors = np.random.default_rng(0).normal(size=(900, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert_exact_with_bounded_materialization(spark, monkeypatch, vectors, vectors)


def test_als_factors_solve_normal_equations_with_partial_aggregation_of_hot_keys(
    spark, configure
):
    counts = [
        (customer + 2**40, product, n) for customer, product, n in skewed_counts(0)
    ]
    ratings = Ratings.of(table(spark, counts, COUNTS_SCHEMA)).rows
    configure({TILE_ROWS.key: 10})
    customer_factors, product_factors = (
        dict(df.collect()) for df in ImplicitAls(4, 1).fit(ratings)
    )

    product_matrix = np.array(list(product_factors.values()))
    assert customer_factors.keys() == {customer for customer, _, _ in counts}
    for customer, vector in customer_factors.items():
        history = {product: n for buyer, product, n in counts if buyer == customer}
        values = np.array([history.get(product, 0) for product in product_factors])
        weighted = product_matrix.T * (1 + 10 * values)
        normal_matrix = weighted @ product_matrix + 0.3 * len(history) * np.eye(4)
        expected = np.linalg.solve(normal_matrix, weighted @ (values > 0))
        np.testing.assert_allclose(vector, expected, rtol=1e-5)

    for id_cols in (("customer_id", "product_id"), ("product_id", "customer_id")):
        part_sizes = (
            least_squares._Side.of(ratings, *id_cols)
            .rows.groupBy("owner", "part")
            .count()
        )
        assert max(row["count"] for row in part_sizes.collect()) <= 20
