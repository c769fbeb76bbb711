"""Tests comparing approximate query results with exact results."""

from itertools import combinations
from math import sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketrank.operators import sketches
from basketrank.queries import estimates, sql
from tests.support import rows, collect_sets_by, sql_rows, table


@pytest.fixture(params=["sample", "awkward"])
def shop(request, data_root, awkward_shop):
    return awkward_shop if request.param == "awkward" else str(data_root / "sf0.01")


def product_totals(data_dir):
    return dict(
        sql_rows(f"SELECT i, sum(r)::BIGINT FROM ({sql.COUNTS}) GROUP BY i", data_dir)
    )


def pairwise_overlaps(sets, min_size):
    """Map ``(a, b)`` to ``(overlap, size_a, size_b)`` for intersecting sets of at least ``min_size``."""
    eligible_keys = sorted(
        key for key, members in sets.items() if len(members) >= min_size
    )
    return {
        (a, b): (overlap, len(sets[a]), len(sets[b]))
        for a, b in combinations(eligible_keys, 2)
        if (overlap := len(sets[a] & sets[b]))
    }


def assert_finds_similar_products(actual, buyers):
    cosines = {
        pair: n / sqrt(a * b)
        for pair, (n, a, b) in pairwise_overlaps(buyers, 5).items()
    }
    expected = {(*pair, cosine) for pair, cosine in cosines.items() if cosine >= 0.3}
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.98 * len(expected) > 0


def assert_finds_similar_customers(actual, histories):
    jaccard_rows = {
        (*pair, n, n / (a + b - n))
        for pair, (n, a, b) in pairwise_overlaps(histories, 8).items()
    }
    expected = {row for row in jaccard_rows if row[-1] >= 0.5}
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected) > 0


def test_approx_profile_is_within_tolerance(spark, shop):
    profile = estimates.approx_interaction_profile(spark, shop).first()
    totals = product_totals(shop)
    lengths = np.array([len(h) for h in collect_sets_by("u", "i", shop).values()])
    assert profile.n_purchases == sum(totals.values())
    assert profile[1:4] == pytest.approx(
        (len(lengths), len(totals), lengths.sum()), rel=0.03
    )
    for quantile, value in zip((0.5, 0.9, 0.99), profile[4:]):
        assert (
            np.mean(lengths < value) - 0.005
            <= quantile
            <= np.mean(lengths <= value) + 0.005
        )


def test_monthly_summaries_count_returning_buyers_once(spark, shop, tmp_path):
    totals = product_totals(shop)
    buyers = collect_sets_by("i", "u", shop)
    actual = estimates.approx_item_popularity(spark, shop, str(tmp_path)).collect()
    (summaries_path,) = tmp_path.iterdir()
    summaries = spark.read.parquet(str(summaries_path))
    assert rows(sketches.popularity_from_summaries(summaries).select("product_id")) == [
        (product_id,) for product_id in sorted(totals)
    ]
    assert {row.product_id: row.total_purchases for row in actual} == totals
    for row in actual:
        assert row.buyers == pytest.approx(len(buyers[row.product_id]), rel=0.03)
        assert row.score == row.total_purchases / row.buyers


def test_approx_best_sellers_satisfy_support_and_error_bounds(spark, shop):
    totals = product_totals(shop)
    n = sum(totals.values())
    actual = rows(estimates.approx_best_sellers(spark, shop))
    assert {
        product_id for product_id, total in totals.items() if total >= 0.002 * n
    } <= {r[0] for r in actual}
    for product_id, estimate, total_purchases in actual:
        assert total_purchases == n
        assert totals[product_id] >= 0.001 * n >= abs(estimate - totals[product_id])


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    frequent_id = F.when(row_id % 500 == 0, "spread").when(row_id < 1_010, "early")
    id_expr = frequent_id.when(row_id % 1_001 == 1, "rare")
    purchases = spark.range(500_000).select(
        id_expr.otherwise(row_id.cast("string")).alias("product_id")
    )
    actual = {
        product_id: estimate
        for product_id, estimate, _ in rows(sketches.frequent_products(purchases))
    }
    assert actual == pytest.approx({"spread": 1_000, "early": 1_007}, abs=500)


def test_approx_cosine_pairs_precision_and_recall(spark, shop):
    actual = rows(estimates.approx_cosine_pairs(spark, shop))
    assert_finds_similar_products(actual, collect_sets_by("i", "u", shop))


def test_approx_similar_customers_precision_and_recall(spark, shop):
    actual = rows(estimates.approx_similar_customers(spark, shop))
    assert_finds_similar_customers(actual, collect_sets_by("u", "i", shop))
