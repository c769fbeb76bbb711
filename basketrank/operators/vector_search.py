"""Exact top-k maximum inner product search over the catalogue, with norm-based pruning.

A dot product is bounded by the product of the two norms. Products are therefore scanned by
descending norm, and a query stops once no remaining product can enter its top k (Teflioudi, Gemulla
and Mykytiuk, SIGMOD 2015).

Spark splits the sorted products into large shards. Every query searches the first shard to get a
score threshold, then only the shards that could reach it. A task scans its shard in small blocks
(cells), so a query is shuffled once per shard and only its top products are returned. Vectors of
equal norm cannot be pruned: all their pairs are scored, in tiles of bounded size.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketrank.columns import PRODUCT, RANK, SCORE
from basketrank.plans.cogroups import SHARD, apply_to_cogroups, search_tiles
from basketrank.plans.joins import lookup_join
from basketrank.plans.limits import TILE_ROWS, get_parallelism
from basketrank.plans.ranking import number_rows, top_per_group
from basketrank.plans.scratch import materialize

QUERY, VECTOR = "query", "vector"

_LENGTH = "length"
_POSITION = "position"
_BLOCKED = "blocked"
_BAR = "bar"
_DEPTH = "depth"

# Queries per batch, sized so that the score matrix for one cell fits in the CPU cache.
_BATCH_QUERIES = 512

# Relative tolerance added to every upper bound to cover floating-point error.
_SLACK = 1e-6


def top_k_by_dot_product(
    queries: DataFrame,
    products: DataFrame,
    excluded: DataFrame,
    k: int,
    cell_size: int = 500,
) -> DataFrame:
    """Return ``query, product_id, score, rank`` for each query's top ``k`` products by dot product.

    :param queries: ``query, vector``.
    :param products: ``product_id, vector``.
    :param excluded: ``query, product_id`` pairs that must not be returned.
    :param cell_size: number of products a task scores at once. Affects performance, not the result.
    """
    schema = StructType([queries.schema[QUERY], products.schema[PRODUCT]]).add(
        SCORE, "double"
    )
    tile_size = TILE_ROWS.of(products)
    norm = _length(F.col(VECTOR).cast("array<double>"))
    products_with_norms = products.select(PRODUCT, VECTOR, norm.alias(_LENGTH))
    indexed_products = number_rows(
        products_with_norms, [F.desc(_LENGTH), PRODUCT], _POSITION, start=0
    )
    indexed_products = indexed_products.withColumn(
        SHARD, F.floor(F.col(_POSITION) / tile_size)
    )
    excluded_positions = lookup_join(
        excluded, indexed_products.select(PRODUCT, _POSITION), PRODUCT
    )
    excluded_positions = excluded_positions.groupBy(QUERY).agg(
        F.collect_list(_POSITION).alias(_BLOCKED)
    )
    all_queries = materialize(queries.join(excluded_positions, QUERY, "left"))

    def search_shards(asking: DataFrame, first_shard: int) -> DataFrame:
        """Return each query's top products in every shard from ``first_shard`` to its ``depth``."""
        n_queries, last_shard = asking.agg(
            F.count("*"), F.greatest(F.max(_DEPTH), F.lit(first_shard))
        ).first()
        n_shards = last_shard - first_shard + 1
        tiles = search_tiles(
            asking.withColumn(SHARD, F.explode(F.sequence(F.lit(first_shard), _DEPTH))),
            indexed_products.filter(F.col(SHARD).between(first_shard, last_shard)),
            QUERY,
            strips=max(
                ceil(n_queries / tile_size), ceil(get_parallelism(asking) / n_shards)
            ),
            shards=n_shards,
        )
        return apply_to_cogroups(*tiles, partial(_search_tile, k, cell_size), schema)

    def select_top_k(scored: DataFrame) -> DataFrame:
        return top_per_group(scored, [QUERY], [F.desc(SCORE), PRODUCT], k)

    initial_top_k = select_top_k(
        search_shards(
            all_queries.withColumns({_BAR: F.lit(-np.inf), _DEPTH: F.lit(0)}),
            first_shard=0,
        )
    )
    shard_starts = indexed_products.filter(
        (F.col(_POSITION) % tile_size == 0) & (F.col(SHARD) > 0)
    )
    if not (
        shard_max_norms := [
            row[_LENGTH] for row in shard_starts.select(_LENGTH).collect()
        ]
    ):
        return initial_top_k
    initial_top_k = materialize(initial_top_k)
    kth_scores = initial_top_k.filter(F.col(RANK) == k).select(QUERY, SCORE)
    threshold = F.coalesce(SCORE, F.lit(-np.inf))
    depth = F.size(
        F.filter(
            F.lit(shard_max_norms),
            lambda max_norm: max_norm * norm * (1 + _SLACK) >= threshold,
        )
    )
    bounded_queries = (
        all_queries.join(kth_scores, QUERY, "left")
        .withColumns({_BAR: threshold, _DEPTH: depth})
        .drop(SCORE)
    )
    return select_top_k(
        initial_top_k.drop(RANK).union(
            search_shards(
                materialize(bounded_queries.filter(F.col(_DEPTH) > 0)), first_shard=1
            )
        )
    )


def l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit L2 norm; a zero vector is returned unchanged."""
    norms = F.array_repeat(_length(vector), F.size(vector))
    return F.zip_with(
        vector, norms, lambda x, norm: F.zeroifnull(F.try_divide(x, norm))
    )


def _length(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _search_tile(
    k: int, cell_size: int, asking: pa.Table, products: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` products in one shard that meet its score threshold."""
    if not asking.num_rows or not products.num_rows or k < 1:
        return pa.table({QUERY: [], PRODUCT: [], SCORE: []})
    shard = _Shard(products, cell_size)
    batches = asking.combine_chunks().to_batches(_BATCH_QUERIES)
    return pa.concat_tables(shard.best(batch, k) for batch in batches)


class _Shard:
    """Products sorted by descending norm. A product's code is its index in the sorted IDs."""

    def __init__(self, products: pa.Table, cell_size: int):
        products = products.sort_by(_POSITION)
        id_order = pc.sort_indices(products[PRODUCT])
        self.ids = products[PRODUCT].take(id_order)
        self.codes = np.argsort(id_order)
        self.vectors = _as_matrix(products[VECTOR])
        self.lengths = products[_LENGTH].to_numpy()
        self.first_position = products[_POSITION][0].as_py()
        self.cell_size = cell_size

    def best(self, asking: pa.RecordBatch, k: int) -> pa.Table:
        """Scan the cells for each query's top ``k``, raising its threshold to the running k-th score."""
        vectors = _as_matrix(asking[VECTOR])
        thresholds = asking[_BAR].to_numpy().copy()
        norm_bounds = np.linalg.norm(vectors, axis=1) * (1 + _SLACK)
        n_excluded = pc.list_value_length(asking[_BLOCKED]).fill_null(0).to_numpy()
        exclusion_queries = np.repeat(np.arange(len(thresholds)), n_excluded)
        excluded_positions = asking[_BLOCKED].flatten().to_numpy() - self.first_position
        scores = np.full((len(thresholds), k), -np.inf)
        codes = np.zeros((len(thresholds), k), dtype=np.int64)

        for start in range(0, len(self.codes), self.cell_size):
            end = min(start + self.cell_size, len(self.codes))
            is_active = norm_bounds * self.lengths[start] >= thresholds
            if not len(active_queries := np.flatnonzero(is_active)):
                break
            cell_scores = vectors[active_queries] @ self.vectors[start:end].T
            in_cell = (
                (start <= excluded_positions)
                & (excluded_positions < end)
                & is_active[exclusion_queries]
            )
            cell_scores[
                np.searchsorted(active_queries, exclusion_queries[in_cell]),
                excluded_positions[in_cell] - start,
            ] = -np.inf
            has_candidates = cell_scores.max(axis=1) >= thresholds[active_queries]
            to_update = active_queries[has_candidates]
            candidates = cell_scores[has_candidates], self.codes[start:end]
            scores[to_update], codes[to_update] = _merge(
                scores[to_update], codes[to_update], *candidates, thresholds[to_update]
            )
            thresholds[to_update] = np.maximum(
                thresholds[to_update], scores[to_update, -1]
            )

        result_indices = np.nonzero(scores > -np.inf)
        columns = (
            asking[QUERY].take(result_indices[0]),
            self.ids.take(codes[result_indices]),
            scores[result_indices],
        )
        return pa.table(list(columns), [QUERY, PRODUCT, SCORE])


def _merge(
    scores: np.ndarray,
    codes: np.ndarray,
    cell_scores: np.ndarray,
    cell_codes: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a cell's scores into each row's top k, breaking ties by ascending code."""
    rows, k = np.arange(len(scores)), scores.shape[1]
    if cell_scores.shape[1] > k:
        thresholds = np.maximum(
            thresholds, np.partition(cell_scores, -k, axis=1)[:, -k]
        )
    row, column = np.nonzero(cell_scores >= thresholds[:, None])
    scores = np.append(scores, cell_scores[row, column])
    codes = np.append(codes, cell_codes[column])
    row = np.append(np.repeat(rows, k), row)
    order = np.lexsort((codes, -scores, row))
    top_k_indices = order[np.searchsorted(row[order], rows)[:, None] + np.arange(k)]
    return scores[top_k_indices], codes[top_k_indices]


def _as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
