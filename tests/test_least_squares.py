"""Tests for shuffle size during ALS training."""

import numpy as np
from pyspark.sql import functions as F

from basketrank.operators import least_squares
from basketrank.operators.least_squares import ImplicitAls
from basketrank.plans.limits import BLOCK_ENTRIES
from basketrank.plans.scratch import materialize
from tests.shuffles import measure_shuffle_bytes
from tests.support import rows


def test_als_half_step_shuffles_less_than_one_vector_per_rating(spark, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 40}
    )
    pairs = spark.range(60_000).select(
        F.col("id") % 2_000, F.pmod(F.xxhash64("id"), F.lit(300))
    )
    pairs = pairs.toDF("customer_id", "product_id").distinct()
    ratings = materialize(pairs.withColumn("value", F.lit(1.0)))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: ImplicitAls(rank=24, iterations=1).fit(ratings)
    )
    half_steps, vector_bytes = 2, 4 * 24
    assert 0 < shuffle_bytes < half_steps * ratings.count() * vector_bytes / 3


def test_best_sellers_share_one_copy_of_each_customer_vector(spark):
    pairs = spark.range(20_000).select(
        F.floor(F.col("id") / 10), F.col("id") % 10, F.lit(1.0)
    )
    ratings = materialize(pairs.toDF("customer_id", "product_id", "value"))
    routing = least_squares._Side.of(ratings, "product_id", "customer_id").needs
    assert rows(routing.select("other", F.size("block"))) == [
        (customer, 1) for customer in range(2_000)
    ]


def test_customers_with_same_rare_products_are_colocated(spark, configure):
    customer = F.floor(F.col("id") / 3)
    pairs = spark.range(1_800).select(
        customer, customer % 100 * 3 + F.col("id") % 3, customer % 7 + 1.0
    )
    ratings = materialize(pairs.toDF("customer_id", "product_id", "value"))
    hash_partitioned_factors = ImplicitAls(rank=4, iterations=1).fit(ratings)
    configure({BLOCK_ENTRIES.key: 1_000})
    routing = least_squares._Side.of(ratings, "customer_id", "product_id").needs
    assert rows(routing.select("other", F.size("block"))) == [
        (product, 1) for product in range(300)
    ]
    for actual, expected in zip(
        ImplicitAls(rank=4, iterations=1).fit(ratings), hash_partitioned_factors
    ):
        (ids, vectors), (expected_ids, expected_vectors) = zip(*rows(actual)), zip(
            *rows(expected)
        )
        assert ids == expected_ids
        np.testing.assert_allclose(vectors, expected_vectors, atol=1e-6)
