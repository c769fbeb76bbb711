"""Co-purchase statistics for product pairs and association rules for product triples."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import (
    BUYERS,
    COUNT,
    CUSTOMER,
    PAIR_KEYS,
    PRODUCT,
    PRODUCT_A,
    PRODUCT_B,
    SUPPORT,
)
from basketrank.operators.baskets import distinct_customers
from basketrank.plans.joins import lookup_join, pairs_within_group, tiled_join
from basketrank.plans.scratch import materialize

_FIRST, _SECOND = f"{PRODUCT}_a", f"{PRODUCT}_b"
_X, _Y, _Z = "product_x", "product_y", "product_z"


def compute_pair_statistics(counts: DataFrame) -> DataFrame:
    """Compute ``support`` and ``dot_product`` for every product pair with a common buyer.

    The output size is quadratic in the longest purchase history. The models do not need this
    table; see ``operators.similarity``.
    """
    pairs = pairs_within_group(counts.select(*PAIR_KEYS, COUNT), CUSTOMER, PRODUCT)
    return pairs.groupBy(
        F.col(_FIRST).alias(PRODUCT_A), F.col(_SECOND).alias(PRODUCT_B)
    ).agg(
        F.count("*").alias(SUPPORT),
        F.sum(F.col(f"{COUNT}_a") * F.col(f"{COUNT}_b")).alias("dot_product"),
    )


def compute_support_delta(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Compute each product pair's support gain from adding ``new`` interactions to ``existing``.

    Pairs of existing interactions are not recomputed, so the cost scales with the new ones.
    """
    history = lookup_join(
        existing.select(PAIR_KEYS), distinct_customers(new), CUSTOMER, "left_semi"
    )
    combined = history.withColumn("is_new", F.lit(False)).union(
        new.select(*PAIR_KEYS, F.lit(True))
    )
    pairs = tiled_join(
        new.select(PAIR_KEYS), combined.withColumnRenamed(PRODUCT, "partner"), CUSTOMER
    )
    unique_pairs = pairs.filter(~F.col("is_new") | (F.col(PRODUCT) < F.col("partner")))
    sorted_pair = F.least(PRODUCT, "partner"), F.greatest(PRODUCT, "partner")
    return (
        unique_pairs.groupBy(*sorted_pair).count().toDF(PRODUCT_A, PRODUCT_B, SUPPORT)
    )


def mine_triple_rules(
    interactions: DataFrame,
    min_support: int = 5,
    min_share: Fraction = Fraction(1, 200),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules ``{x, y} -> z``, with ``support``, ``confidence`` and ``lift``.

    A rule must be supported by at least ``min_support`` customers and ``min_share`` of all
    customers. Only frequent itemsets are extended, one product at a time (Apriori; Agrawal and
    Srikant, VLDB 1994). ``min_share`` bounds the number of frequent products, and therefore the
    number of candidates generated by even the longest purchase history.
    """
    num_customers = distinct_customers(interactions).count()
    support_threshold = max(min_support, ceil(min_share * num_customers))

    def find_frequent_itemsets(df: DataFrame, count_col: str) -> DataFrame:
        itemset_counts = df.groupBy(df.drop(CUSTOMER).columns).agg(
            F.count("*").alias(count_col)
        )
        return materialize(itemset_counts.filter(F.col(count_col) >= support_threshold))

    products = find_frequent_itemsets(interactions.select(PAIR_KEYS), BUYERS)
    itemsets = materialize(
        lookup_join(interactions.select(PAIR_KEYS), products, PRODUCT, "left_semi")
    )

    itemsets = materialize(pairs_within_group(itemsets, CUSTOMER, PRODUCT)).toDF(
        CUSTOMER, _X, _Y
    )
    pairs = find_frequent_itemsets(itemsets, "pair_buyers")
    itemsets = materialize(lookup_join(itemsets, pairs, [_X, _Y], "left_semi"))

    a, b, c = _X, f"{_Y}_a", f"{_Y}_b"
    triples = find_frequent_itemsets(
        pairs_within_group(itemsets, [CUSTOMER, _X], _Y), SUPPORT
    )
    candidate_rules = F.stack(F.lit(3), *(a, b, c), *(a, c, b), *(b, c, a)).alias(
        _X, _Y, _Z
    )
    confidence = F.col(SUPPORT) / F.col("pair_buyers")
    return (
        triples.select(candidate_rules, SUPPORT)
        .join(pairs, [_X, _Y])
        .filter(confidence >= min_confidence)
        .join(products.withColumnRenamed(PRODUCT, _Z), _Z)
        .select(
            _X,
            _Y,
            _Z,
            SUPPORT,
            confidence.alias("confidence"),
            (confidence * num_customers / F.col(BUYERS)).alias("lift"),
        )
    )
