import pytest

from basketrank.operators.baskets import (
    count_order_lines,
    count_purchases,
    explode_baskets,
    pivot_baskets,
)
from tests.support import TRANSACTIONS_SCHEMA, rows, table


def test_aggregates_counts_across_and_within_baskets(small_counts):
    counts = {
        (customer, product): count for customer, product, count in rows(small_counts)
    }
    assert (len(counts), sum(counts.values())) == (14, 22)
    assert (counts[1, "A"], counts[2, "B"], counts[3, "A"], counts[5, "E"]) == (
        2,
        3,
        3,
        1,
    )


def test_preserves_product_codes_and_skips_rows_with_nulls(spark):
    baskets = [(1, "007|7"), (2, "A||B|"), (3, " A|a"), (4, None), (None, "A"), (5, "")]
    assert rows(count_purchases(table(spark, baskets, TRANSACTIONS_SCHEMA))) == [
        (1, "007", 1),
        (1, "7", 1),
        (2, "", 2),
        (2, "A", 1),
        (2, "B", 1),
        (3, " A", 1),
        (3, "a", 1),
        (5, "", 1),
    ]


def test_separator_is_literal_not_regex(spark):
    purchases_df = explode_baskets(
        table(spark, [(1, "A|B.C")], TRANSACTIONS_SCHEMA), separator="."
    )
    assert rows(purchases_df) == [(1, 0, "A|B"), (1, 1, "C")]


def test_pivot_preserves_overflow_products(spark):
    baskets_df = table(
        spark,
        [(1, "A"), (2, "A|B"), (3, "A|B|"), (None, "A|B|C|D")],
        TRANSACTIONS_SCHEMA,
    )
    assert rows(pivot_baskets(baskets_df, 2)) == [
        (None, 4, "A", "B", "C|D"),
        (1, 1, "A", None, None),
        (2, 2, "A", "B", None),
        (3, 3, "A", "B", ""),
    ]
    with pytest.raises(ValueError, match="width"):
        pivot_baskets(baskets_df, 0)


def test_order_lines_are_joined_to_orders_and_counted_per_customer(spark):
    orders = table(
        spark, [(1, 10), (2, 10), (3, None)], "order_id long, customer_id long"
    )
    lines = [(1, "A"), (1, "A"), (2, "A"), (2, None), (3, "B"), (4, "C")]
    lines = table(spark, lines, "order_id long, product_id string")
    assert rows(count_order_lines(orders, lines, "order_id")) == [(10, "A", 3)]
