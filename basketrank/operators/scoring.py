"""Score products for a customer using the neighbours of the products they purchased.

Each purchased product contributes one term to each of its neighbours: the similarity multiplied by
the customer's value for that purchase. The two scoring rules differ in how they normalize the sum.

``history_mean``
    Divides by the number of products purchased. Favours products similar to many purchases,
    following Deshpande and Karypis, "Item-Based Top-N Recommendation Algorithms" (ACM TOIS 2004).
``weighted_avg``
    Divides by the sum of the similarities, giving an estimate of the value itself.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import (
    CUSTOMER,
    PAIR_KEYS,
    PRODUCT,
    RANK,
    SCORE,
    SIMILAR,
    SIMILARITY,
    VALUE,
)
from basketrank.functions.numeric import (
    UNIT,
    ColumnOrArray,
    to_fixed_point,
    null_unless,
    absolute_value,
    safe_divide,
)
from basketrank.plans.cells import (
    COLUMN,
    EXCLUDED,
    KEY,
    ROW,
    ROW_SIZE,
    WANTED_RANK,
    CellRule,
    Cells,
    FusionFn,
    X,
    Y,
)
from basketrank.plans.joins import lookup_join, tiled_join
from basketrank.plans.ranking import number_rows
from basketrank.plans.scratch import materialize
from basketrank.plans.sparse_product import top_cells

CONTRIBUTORS = "contributors"
HISTORY_MEAN = "history_mean"
WEIGHTED_AVG = "weighted_avg"


def _score_contribution(
    value: ColumnOrArray, similarity: ColumnOrArray
) -> ColumnOrArray:
    return to_fixed_point(similarity * value)


SCORING_RULES = {
    HISTORY_MEAN: CellRule(
        terms={"total": _score_contribution},
        score=lambda cell: safe_divide(cell["total"], cell[ROW_SIZE] * UNIT),
    ),
    # Both sums are rounded, so mathematically equal averages match to fewer decimal places.
    WEIGHTED_AVG: CellRule(
        terms={
            "total": _score_contribution,
            "weight": lambda _, similarity: to_fixed_point(absolute_value(similarity)),
        },
        score=lambda cell: safe_divide(cell["total"], cell["weight"]),
        decimals=6,
    ),
}


class Scores(NamedTuple):
    """Top-k (``best``) and requested (``asked``) pairs with a ``score`` and contributor count."""

    best: DataFrame
    asked: DataFrame


def score_products(
    history: DataFrame,
    neighbours: DataFrame,
    k: int,
    scoring: str = HISTORY_MEAN,
    exclude_known: bool = True,
    pairs: DataFrame | None = None,
) -> Scores:
    """Rank each customer's top ``k`` products and score the requested ``pairs`` in a single pass.

    Pairs with no contributing purchase are omitted.
    """
    requested = (
        None
        if pairs is None
        else materialize(pairs.select(PAIR_KEYS).distinct()).toDF(ROW, COLUMN)
    )
    cells = top_cells(
        history.select(CUSTOMER, PRODUCT, VALUE).toDF(ROW, KEY, X),
        neighbours.select(PRODUCT, SIMILAR, SIMILARITY).toDF(KEY, COLUMN, Y),
        SCORING_RULES[scoring],
        k,
        exclude=KEY if exclude_known else None,
        wanted=requested,
    )
    scores = materialize(cells.toDF(*PAIR_KEYS, SCORE, CONTRIBUTORS, RANK))
    is_requested = F.col(RANK) == WANTED_RANK
    return Scores(scores.filter(~is_requested), scores.filter(is_requested).drop(RANK))


def top_k_by_fused_score(
    history: DataFrame,
    neighbours: Sequence[DataFrame],
    products: DataFrame,
    tiebreak_col: str,
    fusion_fn: FusionFn,
    k: int,
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products by fused score.

    The output columns are ``customer_id, product_id, score``. ``fusion_fn`` receives every
    candidate's ``history_mean`` score and rank under both models. It runs where the scores are
    aggregated, so the candidates are never materialized.

    :param neighbours: the neighbour tables of the two models, with positive similarities.
    :param products: all products, with the numeric attributes that ``fusion_fn`` reads.
    :param tiebreak_col: the attribute that breaks ties between fused scores, highest first.
    """
    indexed_products = number_rows(products, [PRODUCT], COLUMN)
    product_keys = indexed_products.select(PRODUCT, F.col(COLUMN).alias(KEY))
    # Both models share one matrix; the sign of each similarity identifies its model.
    signs = (1, -1)
    first_edges, second_edges = (
        df.select(PRODUCT, SIMILAR, (sign * F.col(SIMILARITY)).alias(Y))
        for sign, df in zip(signs, neighbours, strict=True)
    )
    edges = lookup_join(first_edges.union(second_edges), product_keys, PRODUCT).drop(
        PRODUCT
    )
    edges = lookup_join(
        edges, indexed_products.withColumnRenamed(PRODUCT, SIMILAR), SIMILAR
    ).drop(SIMILAR)
    purchases = (
        lookup_join(history, product_keys, PRODUCT)
        .select(CUSTOMER, KEY, VALUE)
        .toDF(ROW, KEY, X)
    )

    def extract_weight(
        sign: int, _: ColumnOrArray, signed_similarity: ColumnOrArray
    ) -> ColumnOrArray:
        return (absolute_value(signed_similarity) + sign * signed_similarity) / 2

    def compute_contribution(
        sign: int, value: ColumnOrArray, signed_similarity: ColumnOrArray
    ) -> ColumnOrArray:
        return _score_contribution(
            value, extract_weight(sign, value, signed_similarity)
        )

    def compute_score(n: int, cell: Cells) -> ColumnOrArray:
        return null_unless(
            cell[f"weight{n}"] > 0,
            safe_divide(cell[f"total{n}"], cell[ROW_SIZE] * UNIT),
        )

    terms = {
        f"weight{n}": partial(extract_weight, sign) for n, sign in enumerate(signs)
    }
    terms |= {
        f"total{n}": partial(compute_contribution, sign) for n, sign in enumerate(signs)
    }
    rule = CellRule(
        terms,
        [partial(compute_score, n) for n in range(len(signs))],
        fuse=fusion_fn,
        prefer=tiebreak_col,
    )
    cells = materialize(
        top_cells(materialize(purchases), materialize(edges), rule, k, exclude=KEY)
    )
    with_product_ids = lookup_join(cells, product_keys.toDF(PRODUCT, COLUMN), COLUMN)
    return with_product_ids.select(ROW, PRODUCT, SCORE).toDF(*PAIR_KEYS, SCORE)


def top_k_prospects(history: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` customers for each product among those who have not purchased it.

    The output columns are ``product_id, customer_id, score, rank``. Scores use ``history_mean`` and
    are ranked per product instead of per customer. Each block of customers emits only its top
    results for a product, so a best seller's full candidate set is never expanded into rows.
    """
    cells = top_cells(
        history.select(CUSTOMER, PRODUCT, VALUE).toDF(ROW, KEY, X),
        neighbours.select(PRODUCT, SIMILAR, SIMILARITY).toDF(KEY, COLUMN, Y),
        replace(SCORING_RULES[HISTORY_MEAN], by_column=True),
        k,
        exclude=KEY,
    )
    return cells.select(COLUMN, ROW, SCORE, RANK).toDF(PRODUCT, CUSTOMER, SCORE, RANK)


def recommend_from_peers(
    peers: DataFrame, interactions: DataFrame, k: int
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products based on their peers' purchases.

    A product's score is the summed similarity of the peers who purchased it.

    :param peers: a materialized DataFrame of customer, peer and similarity.
    """
    cells = top_cells(
        _append_exclusions(peers.toDF(ROW, KEY, X), interactions.select(PAIR_KEYS)),
        interactions.select(*PAIR_KEYS, F.lit(1.0)).toDF(KEY, COLUMN, Y),
        CellRule({"total": _score_contribution}, lambda cell: cell["total"] / UNIT),
        k,
        exclude=EXCLUDED,
    )
    return cells.select(ROW, COLUMN, SCORE, RANK).toDF(*PAIR_KEYS, SCORE, RANK)


def _append_exclusions(left: DataFrame, exclusions: DataFrame) -> DataFrame:
    return left.unionByName(exclusions.toDF(ROW, EXCLUDED), allowMissingColumns=True)


def find_top_contributors(
    candidates: DataFrame, history: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return each ranked candidate's top contributing purchase and its share of the score.

    Each customer has few candidates, so joining back from them is much cheaper than scoring.
    """
    purchases = history.withColumnRenamed(PRODUCT, "because_of")
    edges = neighbours.select(PRODUCT, SIMILAR, SIMILARITY).toDF(
        "because_of", PRODUCT, SIMILARITY
    )
    candidate_pairs = tiled_join(
        purchases, candidates.select(*PAIR_KEYS, RANK), CUSTOMER
    )
    contribution = _score_contribution(F.col(VALUE), F.col(SIMILARITY))
    return (
        lookup_join(candidate_pairs, edges, ["because_of", PRODUCT])
        .groupBy(CUSTOMER, RANK, PRODUCT)
        .agg(
            F.min(F.struct(-contribution, "because_of"))["because_of"].alias(
                "because_of"
            ),
            F.try_divide(F.max(contribution), F.sum(contribution)).alias("share"),
            F.count("*").alias(CONTRIBUTORS),
        )
    )
