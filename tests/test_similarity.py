import pytest
from pyspark.sql import functions as F

from basketrank.operators import similarity
from basketrank.operators.ratings import Ratings
from basketrank.operators.similarity import MEASURES, find_nearest_products
from basketrank.operators.targets import with_purchase_dummy
from basketrank.plans.limits import LONG_HISTORY
from basketrank.queries import sql
from tests.shops import skewed_counts
from tests.support import (
    COUNTS_SCHEMA,
    assert_same_table,
    rows,
    run_sql_on_ratings,
    table,
)

EXPECTED_SIMILARITIES = {
    "cosine": {
        "AB": 0.426006,
        "AC": 0.948683,
        "AD": 0.547723,
        "BC": 0.288675,
        "BD": 0.333333,
        "CD": 0.577350,
    },
    "cosine_corated": {
        "AB": 0.763763,
        "AC": 0.981981,
        "AD": 1,
        "BC": 0.948683,
        "BD": 1,
        "CD": 1,
    },
    "pearson": {"AB": -0.866025, "AC": 0.866025},
}


def assert_equals_brute_force(spark, counts, measure, k=3, min_support=1):
    ratings = Ratings.of(table(spark, counts, COUNTS_SCHEMA))
    actual = find_nearest_products(
        ratings, measure, k, min_support=min_support
    ).toArrow()
    statement = sql.statement(
        sql.neighbours(measure, k, min_support), ratings="FROM given"
    )
    assert_same_table(
        actual,
        run_sql_on_ratings(statement, counts).rename_columns(actual.column_names),
    )


@pytest.mark.parametrize("measure", MEASURES)
def test_similarities_are_symmetric_and_match_hand_computed_values(
    small_counts, measure
):
    neighbours_df = find_nearest_products(
        Ratings.of(small_counts), measure, min_similarity=-1
    )
    expected = EXPECTED_SIMILARITIES[measure] | {
        pair[::-1]: s for pair, s in EXPECTED_SIMILARITIES[measure].items()
    }
    assert {a + b: s for a, b, s, *_ in rows(neighbours_df)} == pytest.approx(
        expected, abs=1e-6
    )


def test_thresholds_apply_before_ranking_and_sources_filter_rows(spark, small_counts):
    sources_df = table(spark, [("B",), ("D",)], "product_id string")
    neighbours_df = find_nearest_products(
        Ratings.of(small_counts), "cosine", 5, 0.3, 2, sources_df
    )
    assert rows(neighbours_df.drop("similarity")) == [("B", "A", 3, 1)]


def test_pearson_returns_no_neighbours_for_constant_ratings(spark, small_counts):
    all_ones = Ratings.of(with_purchase_dummy(small_counts), "purchase_dummy")
    assert find_nearest_products(all_ones, "pearson").isEmpty()

    fractional_rows = [(9, "A", 1.0)]
    for customer in range(7):
        fractional_rows += [(customer, "A", 1 / 3), (customer, "B", customer / 7)]
    ratings = Ratings.of(
        table(spark, fractional_rows, "customer_id long, product_id string, v double"),
        "v",
    )
    assert find_nearest_products(ratings, "pearson", min_similarity=-1).isEmpty()


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("measure", MEASURES)
def test_plans_for_large_skewed_input_return_exact_neighbours(spark, measure):
    assert_equals_brute_force(spark, skewed_counts(1), measure)


@pytest.mark.parametrize(
    ("measure", "min_support"), [*((m, 1) for m in MEASURES), ("cosine", 2)]
)
def test_long_histories_give_exact_results_without_generating_all_pairs(
    spark, configure, monkeypatch, measure, min_support
):
    configure({LONG_HISTORY.key: 50})
    paired_entry_counts = []
    original_top_cells = similarity.top_cells

    def spy_top_cells(left, right, *args, **kwargs):
        paired_entry_counts.append(right.filter(F.col("key") == 0).count())
        return original_top_cells(left, right, *args, **kwargs)

    monkeypatch.setattr(similarity, "top_cells", spy_top_cells)
    assert_equals_brute_force(
        spark, skewed_counts(2, products=400), measure, 3, min_support
    )
    assert paired_entry_counts[0] < 30


def test_long_history_pruning_preserves_rounding_ties(spark, configure):
    """All similarities to ``faint`` tie at nine decimals, so the lowest product codes rank first."""
    configure({LONG_HISTORY.key: 10})
    counts = [(0, "faint", 1), (1, "faint", 10_000_000)]
    for n in range(30):
        counts += [(0, f"p{n:02}", 100 + n), (10 + n, f"p{n:02}", 1)]
    assert_equals_brute_force(spark, counts, "cosine")


def test_long_history_with_negative_ratings_is_not_pruned(spark, configure):
    configure({LONG_HISTORY.key: 10})
    counts = [(u, i, r - 4) for u, i, r in skewed_counts(3, products=40)]
    assert_equals_brute_force(spark, counts, "cosine")
