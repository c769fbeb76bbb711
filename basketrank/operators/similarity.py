"""Item-to-item similarity: each product's nearest neighbours based on common buyers.

The measures are those of Sarwar, Karypis, Konstan and Riedl, "Item-Based Collaborative Filtering
Recommendation Algorithms" (WWW 2001). Below, x and y are a common buyer's ratings of the two
products.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import (
    BUYERS,
    CUSTOMER,
    PAIR_KEYS,
    PRODUCT,
    SCORE,
    SIMILAR,
    SIMILARITY,
    SUPPORT,
    VALUE,
)
from basketrank.functions.numeric import (
    DECIMALS,
    UNIT,
    ColumnOrArray,
    to_fixed_point,
    null_unless,
    safe_divide,
    square_root,
)
from basketrank.operators import long_histories
from basketrank.operators.ratings import (
    HIGHEST,
    LOWEST,
    SQUARES,
    Ratings,
    materialize_sorted_by_product,
)
from basketrank.plans.cells import (
    COLUMN,
    KEY,
    RANKING,
    ROW,
    CellRule,
    Cells,
    ScoreFn,
    X,
    Y,
)
from basketrank.plans.joins import lookup_join
from basketrank.plans.limits import fits_broadcast
from basketrank.plans.scratch import materialize_with_cleanup, materialize
from basketrank.plans.sparse_product import top_cells

# A variance below this fraction of the sum of squares is floating-point error on constant values.
_ROUNDING_RESIDUE = 1e-12

_DOT = {"xy": lambda x, y: x * y}
_SQUARES = {"xx": lambda x, y: x * x, "yy": lambda x, y: y * y}
_SUMS = {"x_sum": lambda x, y: x, "y_sum": lambda x, y: y}

# Per product, a rescaled target equals its minimum plus a slope times the shared base value.
_SLOPE = "slope"
_RESCALING = (LOWEST, _SLOPE, SQUARES)


def _cosine(pair: Cells) -> ColumnOrArray:
    """Compute cosine similarity, with each norm taken over all of the product's buyers."""
    return safe_divide(
        pair["xy"], square_root(pair["row_squares"] * pair["column_squares"])
    )


def _corated_cosine(pair: Cells) -> ColumnOrArray:
    """Compute cosine similarity over common buyers only; a single common buyer gives 1."""
    return safe_divide(pair["xy"], square_root(pair["xx"] * pair["yy"]))


def _pearson(pair: Cells) -> ColumnOrArray:
    """Compute Pearson correlation over common buyers; null if either side has zero variance."""
    n = pair[SUPPORT]

    def scaled_variance(
        sum_of_squares: ColumnOrArray, total: ColumnOrArray
    ) -> ColumnOrArray:
        variance = n * sum_of_squares - total * total
        return null_unless(variance > n * sum_of_squares * _ROUNDING_RESIDUE, variance)

    variance_product = scaled_variance(pair["xx"], pair["x_sum"]) * scaled_variance(
        pair["yy"], pair["y_sum"]
    )
    return safe_divide(
        n * pair["xy"] - pair["x_sum"] * pair["y_sum"], square_root(variance_product)
    )


def _rescaled_cosine(target: int, pair: Cells) -> ColumnOrArray:
    """Compute cosine similarity for one rescaled target from the sums of the shared base values."""
    (a, b, row_squares), (c, d, column_squares) = (
        [pair[f"{axis}_{name}{target}"] for name in _RESCALING]
        for axis in (ROW, COLUMN)
    )
    dot = a * (c * pair[SUPPORT] + d * pair["y_sum"]) + b * (
        c * pair["x_sum"] + d * pair["xy"]
    )
    return safe_divide(dot, square_root(row_squares * column_squares))


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity formula, the aggregates it requires, and its rules for pruning pairs."""

    formula: Callable[[Cells], ColumnOrArray]
    terms: Mapping[str, Callable[[ColumnOrArray, ColumnOrArray], ColumnOrArray]]
    uses_lengths: bool = False
    needs_variance: bool = False
    outranked: long_histories.OutrankedFn | None = None


MEASURES = {
    "cosine": SimilarityMeasure(
        _cosine, _DOT, uses_lengths=True, outranked=long_histories.by_weight
    ),
    "cosine_corated": SimilarityMeasure(
        _corated_cosine, _DOT | _SQUARES, outranked=long_histories.by_code
    ),
    "pearson": SimilarityMeasure(
        _pearson, _DOT | _SQUARES | _SUMS, needs_variance=True
    ),
}


def find_nearest_products(
    ratings: Ratings,
    measure: str = "cosine",
    max_neighbours: int | None = 50,
    min_similarity: float = 0.0,
    min_support: int = 1,
    sources: DataFrame | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return ``product_id, similar_id, similarity, support, rank`` for each product's neighbours.

    Similarities are compared at nine decimal places and ties are broken by ascending product ID.
    The result is exact regardless of purchase history length.

    :param max_neighbours: neighbours kept per product; ``None`` keeps all and omits the rank.
    :param min_similarity: exclusive lower bound on similarity.
    :param min_support: minimum number of common buyers.
    :param sources: a table of ``product_id``; if given, only these products get neighbours.
    :param among: a table of ``product_id``; if given, only these products can be neighbours.
    """
    if measure not in MEASURES:
        raise ValueError(f"Unknown measure {measure!r}; choose from {sorted(MEASURES)}")
    if max_neighbours is not None and max_neighbours < 1:
        raise ValueError(f"max_neighbours must be positive, not {max_neighbours}")
    spec = MEASURES[measure]
    min_support = max(min_support, 2 if spec.needs_variance else 1)

    entries = _get_eligible_entries(ratings, spec, min_support)
    norm_columns = [SQUARES] if spec.uses_lengths else []
    left = _to_sparse_matrix(
        _filter_by_products(entries, sources), ROW, X, norm_columns
    )
    right = _to_sparse_matrix(
        _filter_by_products(entries, among), COLUMN, Y, norm_columns
    )
    rule = CellRule(
        spec.terms,
        _with_thresholds(spec.formula, min_similarity, min_support),
        DECIMALS,
    )

    if skewed_histories := long_histories.find(entries):
        candidates = _filter_by_products(skewed_histories.entries, among)
        if min_support > 1:
            left, right, rule = skewed_histories.defer(candidates, left, right, rule)
        elif (
            max_neighbours and min_similarity >= 0 and _has_no_negative_ratings(ratings)
        ):
            outranked = spec.outranked(candidates, max_neighbours)
            left, right, rule = skewed_histories.defer(outranked, left, right, rule)

    return _as_neighbours(top_cells(left, right, rule, max_neighbours, exclude=ROW))


def find_pearson_and_cosine_neighbours(
    ratings: Ratings, targets: Sequence[Ratings], max_neighbours: int = 50
) -> list[DataFrame]:
    """Return the Pearson neighbours of ``ratings``, followed by each target's cosine neighbours.

    Within a product, a target must be a non-decreasing, non-negative linear function of
    ``ratings``, as counts, the purchase flag and scaled counts are. It may omit entire products.
    Every cosine can then be derived from the Pearson aggregates, so products are paired only once.
    """
    target_indices = range(len(targets))

    def compute_neighbours() -> DataFrame:
        rows = ratings.rows
        coefficients = _compute_rescaling_coefficients(ratings, targets)
        if fits_broadcast(coefficients):
            # A broadcast join doesn't co-locate a product's rows, so every file would repeat its many attributes.
            rows = rows.repartitionByRange(PRODUCT, CUSTOMER)
        entries = lookup_join(rows, coefficients, PRODUCT)
        entries = materialize_sorted_by_product(
            entries.withColumn(VALUE, F.col(VALUE) - F.col(LOWEST))
        )
        attributes = [f"{name}{n}" for n in target_indices for name in _RESCALING]
        score_fns = [
            _with_thresholds(_pearson),
            *(_with_thresholds(partial(_rescaled_cosine, n)) for n in target_indices),
        ]
        rule = CellRule(MEASURES["pearson"].terms, score_fns, DECIMALS)
        search_args = (
            _to_sparse_matrix(entries, ROW, X, attributes),
            _to_sparse_matrix(entries, COLUMN, Y, attributes),
            rule,
        )
        if skewed_histories := long_histories.find(entries):
            search_args = skewed_histories.defer(
                _find_outranked_in_all_targets(
                    skewed_histories.entries, target_indices, max_neighbours
                ),
                *search_args,
            )
        return _as_neighbours(top_cells(*search_args, max_neighbours, exclude=ROW))

    neighbours = materialize_with_cleanup(ratings.rows.sparkSession, compute_neighbours)
    return [
        neighbours.filter(F.col(RANKING) == n).drop(RANKING)
        for n in range(len(targets) + 1)
    ]


def _compute_rescaling_coefficients(
    ratings: Ratings, targets: Sequence[Ratings]
) -> DataFrame:
    """Compute each product's minimum rating and the linear map from min-shifted ratings to each target."""
    value_range = F.col(HIGHEST) - F.col(LOWEST)
    products = ratings.products.select(PRODUCT, LOWEST, value_range.alias("span"))
    for n, target in enumerate(targets):
        target_stats = target.products.select(PRODUCT, LOWEST, value_range, SQUARES)
        renamed_stats = target_stats.toDF(
            PRODUCT, *(f"{name}{n}" for name in _RESCALING)
        )
        slope = F.zeroifnull(F.try_divide(f"{_SLOPE}{n}", "span"))
        products = products.join(renamed_stats, PRODUCT, "left").withColumn(
            f"{_SLOPE}{n}", slope
        )
    return materialize(products.drop("span"))


def _find_outranked_in_all_targets(
    entries: DataFrame, target_indices: Sequence[int], k: int
) -> DataFrame:
    """Return the long-history entries that are outranked in every target containing them."""
    outranked = entries
    for n in target_indices:
        intercept, slope, squares = (F.col(f"{name}{n}") for name in _RESCALING)
        rescaled = entries.select(*PAIR_KEYS, intercept + slope * F.col(VALUE), squares)
        rescaled = rescaled.toDF(*PAIR_KEYS, VALUE, SQUARES).dropna()
        top_entries = rescaled.join(
            materialize(long_histories.by_weight(rescaled, k)), PAIR_KEYS, "left_anti"
        )
        outranked = outranked.join(top_entries, PAIR_KEYS, "left_anti")
    return outranked


def _as_neighbours(cells: DataFrame) -> DataFrame:
    return cells.withColumnsRenamed(
        {ROW: PRODUCT, COLUMN: SIMILAR, SCORE: SIMILARITY}
    ).withColumn(SIMILARITY, F.greatest(F.lit(-1.0), F.least(SIMILARITY, F.lit(1.0))))


def _filter_by_products(entries: DataFrame, products: DataFrame | None) -> DataFrame:
    if products is None:
        return entries
    return materialize(
        lookup_join(entries, products.select(PRODUCT), PRODUCT, "left_semi")
    )


def _get_eligible_entries(
    ratings: Ratings, measure: SimilarityMeasure, min_support: int
) -> DataFrame:
    """Return ratings and statistics for products that meet the support and variance requirements."""
    products = ratings.products.filter(F.col(BUYERS) >= min_support)
    if measure.needs_variance:
        products = products.filter(F.col(LOWEST) < F.col(HIGHEST))
    statistics = products.select(PRODUCT, BUYERS, SQUARES)
    return materialize_sorted_by_product(lookup_join(ratings.rows, statistics, PRODUCT))


def _to_sparse_matrix(
    entries: DataFrame, axis: str, value_column: str, attributes: Sequence[str]
) -> DataFrame:
    selected = entries.select(PRODUCT, CUSTOMER, VALUE, *attributes)
    return selected.toDF(
        axis, KEY, value_column, *(f"{axis}_{name}" for name in attributes)
    )


def _with_thresholds(
    formula: ScoreFn, min_similarity: float = 0.0, min_support: int = 1
) -> ScoreFn:
    threshold = round(min_similarity * UNIT)

    def score(pair: Cells) -> ColumnOrArray:
        similarity = formula(pair)
        return null_unless(
            (to_fixed_point(similarity) > threshold) & (pair[SUPPORT] >= min_support),
            similarity,
        )

    return score


def _has_no_negative_ratings(ratings: Ratings) -> bool:
    return ratings.products.filter(F.col(LOWEST) < 0).isEmpty()
