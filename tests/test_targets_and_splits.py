import hashlib
from datetime import datetime
from math import ceil

import pytest

from basketrank.operators.holdout import (
    mark_exact_holdout,
    mark_folds,
    mark_holdout,
    split_train_test,
    split_by_time,
)
from basketrank.operators.targets import (
    compute_count_ranges,
    scale_counts,
    with_scaled_frequency,
)
from tests.shops import skewed_counts
from tests.support import COUNTS_SCHEMA, rows, table


def draw(customer, product, seed=42):
    return int(hashlib.md5(f"{seed}:{customer}:{product}".encode()).hexdigest()[:8], 16)


def test_min_max_scales_per_product_and_drops_constant_products(small_counts):
    expected = {
        "A": {1: 0.5, 2: 0, 3: 1, 6: 0},
        "B": {1: 0, 2: 1, 4: 0.5, 6: 0.5},
        "C": {1: 0, 3: 1, 6: 0},
    }
    assert rows(scale_counts(small_counts)) == sorted(
        (customer, product, value)
        for product, values in expected.items()
        for customer, value in values.items()
    )


def test_scaling_does_not_clip_values_outside_fitted_range(spark, small_counts):
    new_counts_df = table(spark, [(9, "A", 5), (9, "D", 4), (9, "Z", 1)], COUNTS_SCHEMA)
    scaled_df = with_scaled_frequency(
        new_counts_df, compute_count_ranges(small_counts), constant_value=1.0
    )
    assert rows(scaled_df) == [(9, "A", 5, 2.0), (9, "D", 4, 1.0), (9, "Z", 1, None)]


@pytest.mark.parametrize(("test_size", "seed"), [(0.2, 42), (0.5, 1)])
def test_split_assignment_depends_only_on_customer_product_hash(spark, test_size, seed):
    counts = sorted(skewed_counts(0))
    shuffled_df = table(spark, counts, COUNTS_SCHEMA).repartition(5)
    train_df, test_df = split_train_test(mark_holdout(shuffled_df, test_size, seed))
    assert rows(test_df) == [
        row for row in counts if draw(*row[:2], seed) < test_size * 2**32
    ]
    assert rows(train_df.union(test_df)) == counts


@pytest.mark.parametrize("n", [1, 14, 15, 301])
def test_exact_holdout_selects_lowest_20_percent_by_hash(spark, n):
    counts = [(customer, "A", 1) for customer in range(n)]
    expected = sorted(counts, key=lambda row: draw(*row[:2]))[: ceil(n / 5)]
    assert rows(
        split_train_test(mark_exact_holdout(table(spark, counts, COUNTS_SCHEMA))).test
    ) == sorted(expected)


def test_first_of_five_folds_matches_default_holdout(spark):
    folds_df = mark_folds(
        mark_holdout(table(spark, skewed_counts(0), COUNTS_SCHEMA)), 5
    )
    assignments = rows(folds_df.select("fold", "split").distinct())
    assert assignments == [(0, "test"), *((fold, "train") for fold in range(1, 5))]


def test_time_split_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    cutoff = datetime(2025, 12, 1)
    events = [(1, datetime(2025, 11, 30, 23, 59)), (2, cutoff), (3, None)]
    splits = split_by_time(
        table(spark, events, "id long, at timestamp_ntz"), "at", cutoff
    )
    assert [rows(split_df.select("id")) for split_df in splits] == [[(1,)], [(2,)]]


def test_invalid_split_parameters_raise_value_error(small_counts):
    with pytest.raises(ValueError, match="test_size"):
        mark_holdout(small_counts, 1.0)
    with pytest.raises(ValueError, match="two folds"):
        mark_folds(small_counts, 1)
