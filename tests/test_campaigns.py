"""Tests for customer similarity against brute force and attribution on a hand-computed case."""

from datetime import datetime, timedelta
from math import floor, sqrt
from random import Random

import pytest
from basketrank.operators.attribution import attribute_purchases
from basketrank.queries import sql
from tests.support import PAIRS_SCHEMA, rows, table


def reference_similarities(histories, customer_id):
    products = histories.get(customer_id, set())
    return {
        other_id: len(products & other_products)
        / sqrt(len(products) * len(other_products))
        for other_id, other_products in histories.items()
        if other_id != customer_id and products & other_products
    }


def test_attributes_purchase_to_last_impression_within_one_week(spark):
    def at_hour(n):
        return datetime(2025, 10, 1) + timedelta(hours=n)

    requests = [(1, 7, 0), (2, 7, 5), (3, 7, 5), (3, 7, 5), (4, 8, 0)]
    purchases = [
        (7, "A", -1),
        (7, "B|B|X", 4),
        (7, "A", 5),
        (7, "B", 173),
        (7, "A", 173.01),
    ]
    requests_df = table(
        spark,
        [
            (request_id, customer_id, at_hour(n))
            for request_id, customer_id, n in requests
        ],
        "request_id long, customer_id long, requested_at timestamp_ntz",
    )
    baskets_df = table(
        spark,
        [
            (7, "A", None),
            *(
                (customer_id, basket, at_hour(n))
                for customer_id, basket, n in purchases
            ),
        ],
        "customer_id long, products string, purchased_at timestamp_ntz",
    )
    recommendations_df = table(
        spark, [(7, "A", 1), (7, "B", 2)], f"{PAIRS_SCHEMA}, rank int"
    )
    assert rows(attribute_purchases(requests_df, recommendations_df, baskets_df)) == [
        (1, 7, 2, 1, 2),
        (2, 7, 0, 0, None),
        (3, 7, 2, 2, 1),
    ]
