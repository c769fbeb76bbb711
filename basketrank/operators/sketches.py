"""Approximate aggregations using bounded-size sketches that can be merged in any order.

Each function takes one row per purchase, as returned by ``operators.baskets.explode_baskets``.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import BUYERS, CUSTOMER, PRODUCT, RECEIVED_AT, SCORE

TOTAL_PURCHASES = "total_purchases"

# HyperLogLog with 2**14 registers: at most 16 KiB, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_PERCENTILES = (50, 90, 99)
_PERCENTILE_ACCURACY = 10_000

# The error of a frequent-items sketch with m counters is at most this factor times total / m.
_SKETCH_ERROR_FACTOR = 3.5

# Per-partition sketches are first merged into this many groups so that no single task receives
# them all. The error bound above holds for any merge order.
_MERGE_GROUPS = 1_024


def estimate_profile(purchases: DataFrame) -> DataFrame:
    """Estimate the interaction matrix dimensions and history length percentiles as a single row.

    Each customer's products are stored in an HLL sketch, which is nearly exact for typical histories
    and stays small for long ones. The only shuffle is by customer; there is no grouping by pair or
    product.
    """
    histories = purchases.groupBy(CUSTOMER).agg(
        F.count("*").alias("purchases"),
        # Hash first, because the sketch would ignore an empty product ID.
        F.hll_sketch_agg(F.xxhash64(PRODUCT), _HLL_LG_CONFIG_K).alias("sketch"),
    )
    totals = histories.withColumn("length", F.hll_sketch_estimate("sketch")).agg(
        F.zeroifnull(F.sum("purchases")).alias("n_purchases"),
        F.count("*").alias("n_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_products"),
        F.zeroifnull(F.sum("length")).alias("n_interactions"),
        F.percentile_approx(
            "length", [p / 100 for p in _PERCENTILES], _PERCENTILE_ACCURACY
        ).alias("at"),
    )
    percentiles = {f"history_p{p}": F.get("at", n) for n, p in enumerate(_PERCENTILES)}
    return totals.withColumns(percentiles).drop("at")


def monthly_summaries(purchases: DataFrame) -> DataFrame:
    """Compute the exact purchase count and an HLL sketch of buyers per product and month received."""
    month = F.trunc(F.to_date(RECEIVED_AT), "month").alias("month")
    return purchases.groupBy(PRODUCT, month).agg(
        F.count("*").alias(TOTAL_PURCHASES),
        F.hll_sketch_agg(CUSTOMER, _HLL_LG_CONFIG_K).alias("buyer_sketch"),
    )


def popularity_from_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the given monthly summaries into ``product_id, total_purchases, buyers, score``.

    Buyers are deduplicated across months.
    """
    total_purchases = F.sum(TOTAL_PURCHASES)
    estimated_buyers = F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch"))
    merged = summaries.groupBy(PRODUCT).agg(
        total_purchases.alias(TOTAL_PURCHASES),
        F.least(F.greatest(estimated_buyers, F.lit(1)), total_purchases).alias(BUYERS),
    )
    return merged.withColumn(SCORE, F.col(TOTAL_PURCHASES) / F.col(BUYERS))


def frequent_products(purchases: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all products with at least ``share`` of purchases, and none below ``share / 2``.

    The sketch is sized for a maximum error of ``0.25 * share``, regardless of row order. A product
    is returned if its estimated share is at least ``0.75 * share``.
    """
    if not 0.001 <= share <= 1:
        raise ValueError(f"share must lie between 0.001 and 1, not {share}")
    threshold = 0.75 * share
    n_counters = ceil(_SKETCH_ERROR_FACTOR / (0.25 * share))
    sketch = F.expr(f"approx_top_k_accumulate({PRODUCT}, {n_counters})").alias("sketch")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias(
        "sketch"
    )
    top_products = F.expr(f"approx_top_k_estimate(sketch, {ceil(2 / share)})").alias(
        "leaders"
    )
    return (
        purchases.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch, F.count("*").alias("purchases"))
        .groupBy(F.lit(True))
        .agg(merged_sketch, F.sum("purchases").alias("all_purchases"))
        .select(top_products, "all_purchases")
        .select(
            F.inline("leaders").alias(PRODUCT, "estimated_purchases"), "all_purchases"
        )
        .filter(F.col("estimated_purchases") >= threshold * F.col("all_purchases"))
    )
