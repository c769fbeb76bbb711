"""Pad recommendation lists from a global ranking without a customer-product cross join.

The head of the ranking has a fixed size, is broadcast, and holds enough eligible products for
almost every customer. Only customers with most of the head excluded fall back to the full
ranking, where the search depth is bounded by their number of excluded products plus ``k``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrank.columns import BUYERS, CUSTOMER, PAIR_KEYS, PRODUCT, RANK, SCORE
from basketrank.functions.numeric import to_fixed_point
from basketrank.plans.joins import lookup_join
from basketrank.plans.limits import RANKING_HEAD, partitions_to_multiply
from basketrank.plans.ranking import top_n_rows, number_rows, top_per_group
from basketrank.plans.scratch import materialize

_POSITION = "position"
_LISTED = "listed"
_BLOCKED = "blocked"
_PAGE_SIZE = 10_000


def ranking_order(score_col: str = SCORE) -> list[Column]:
    """Return the sort keys: score descending at nine decimal places, then product ID ascending."""
    return [to_fixed_point(F.col(score_col)).desc(), F.col(PRODUCT)]


def pad_with_popular_products(
    recommended: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    k: int,
    known: DataFrame | None,
) -> DataFrame:
    """Pad ``recommended`` with the ``products`` that have the most ``buyers``, at score 0."""
    popularity = products.select(PRODUCT, F.col(BUYERS).alias(SCORE))
    padding = fill_recommendations(popularity, customers, k, known, recommended)
    return recommended.unionByName(padding.withColumn(SCORE, F.lit(0.0)))


def fill_recommendations(
    ranking: DataFrame,
    customers: DataFrame,
    k: int,
    known: DataFrame | None = None,
    recommended: DataFrame | None = None,
) -> DataFrame:
    """Return ``customer_id, product_id, score, rank`` rows that pad each list to ``k`` products.

    A list stays shorter only if the ranking has too few eligible products.

    :param ranking: ``product_id, score`` for all available products.
    :param customers: customers to pad. ``known`` and ``recommended`` must contain no others.
    :param known: customer-product pairs that must not be recommended.
    :param recommended: pairs that are already recommended; new rows rank after them.
    """
    excluded = _get_excluded_pairs(ranking, customers, known, recommended)
    buffer_size = RANKING_HEAD.of(ranking)
    head = top_n_rows(
        ranking.select(PRODUCT, SCORE), ranking_order(), k + buffer_size, _POSITION
    )
    incomplete_lists = materialize(
        excluded.join(F.broadcast(head), PRODUCT, "left")
        .filter(F.col(_LISTED) | F.col(_POSITION).isNotNull())
        .unionByName(customers.select(CUSTOMER), allowMissingColumns=True)
        .groupBy(CUSTOMER)
        .agg(
            F.count_if(_LISTED).cast("int").alias(_LISTED),
            F.collect_set(_POSITION).alias(_BLOCKED),
        )
        .filter(F.col(_LISTED) < k)
    )

    can_fill_from_head = F.size(_BLOCKED) <= buffer_size
    eligible_positions = F.array_except(
        F.sequence(F.lit(1), F.size(_BLOCKED) + k), _BLOCKED
    )
    positions = F.posexplode(F.slice(eligible_positions, 1, k - F.col(_LISTED))).alias(
        "pick", _POSITION
    )
    padding = (
        incomplete_lists.filter(can_fill_from_head)
        .select(CUSTOMER, _LISTED, positions)
        .join(F.broadcast(head), _POSITION)
        .select(*PAIR_KEYS, SCORE, (F.col(_LISTED) + F.col("pick") + 1).alias(RANK))
    )
    remaining_customers = incomplete_lists.filter(~can_fill_from_head).select(CUSTOMER)
    if not remaining_customers.count():
        return padding
    remaining_excluded = materialize(
        lookup_join(excluded, materialize(remaining_customers), CUSTOMER, "left_semi")
    )
    return padding.unionByName(_fill_from_full_ranking(ranking, remaining_excluded, k))


def _get_excluded_pairs(
    ranking: DataFrame,
    customers: DataFrame,
    known: DataFrame | None,
    recommended: DataFrame | None,
) -> DataFrame:
    """Return the pairs excluded from padding, flagging those that are already recommended."""
    null_product = F.lit(None).cast(ranking.schema[PRODUCT].dataType).alias(PRODUCT)
    excluded = customers.select(
        CUSTOMER, null_product, F.lit(False).alias(_LISTED)
    ).limit(0)
    for pairs, is_recommended in ((known, False), (recommended, True)):
        if pairs is not None:
            excluded = excluded.union(pairs.select(*PAIR_KEYS, F.lit(is_recommended)))
    return excluded


def _fill_from_full_ranking(
    ranking: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Pad from the full ranking. With ``n`` exclusions, searching the top ``n + k`` is enough."""
    numbered = number_rows(ranking.select(PRODUCT, SCORE), ranking_order(), _POSITION)
    depths = excluded.groupBy(CUSTOMER).agg(
        (F.count("*") + k).alias("depth"),
        F.count_if(_LISTED).cast("int").alias(_LISTED),
    )
    # Generate positions in pages to spread each customer's rows across tasks and avoid skew.
    pages = depths.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "depth", F.lit(_PAGE_SIZE)))
    )
    page_positions = F.sequence(
        "first", F.least(F.col("first") + _PAGE_SIZE - 1, "depth")
    )
    positions = pages.repartition(
        partitions_to_multiply(excluded), CUSTOMER, "first"
    ).select(CUSTOMER, _LISTED, F.explode(page_positions).alias(_POSITION))
    candidates = lookup_join(positions, numbered, _POSITION).join(
        excluded, PAIR_KEYS, "left_anti"
    )
    top_k = top_per_group(candidates, [CUSTOMER], [_POSITION], k)
    ranked = top_k.select(*PAIR_KEYS, SCORE, (F.col(_LISTED) + F.col(RANK)).alias(RANK))
    return ranked.filter(F.col(RANK) <= k)
