"""Alternating least squares for implicit feedback (Hu, Koren and Volinsky, ICDM 2008).

With one side's factor vectors fixed, each vector on the opposite side is the solution of a small
linear system whose terms are sums over its ratings. ``owner`` is the id being solved for, and
``other`` is the id on the fixed side. Ratings are partitioned once into blocks of bounded size, and
each half-iteration sends every block one copy of the vectors it requires. Each vector is stored
with its *route*, the list of its destination blocks, so no join is needed to distribute it.

An owner with few ratings has them all in one block, co-located with owners that require the same
low-frequency vectors. Ratings of hot keys, such as best sellers or walk-in accounts, are split into
parts by ``other``, so all hot keys share a single copy of each vector and only their partial sums
are shuffled. No ratings are dropped, and ids of any type work without reindexing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructType

from basketrank.columns import CUSTOMER, PRODUCT, VALUE
from basketrank.functions.hashing import DEFAULT_SEED, bucket
from basketrank.operators.vector_search import VECTOR, l2_normalize
from basketrank.plans.cogroups import apply_to_cogroups
from basketrank.plans.concurrency import run_concurrently
from basketrank.plans.joins import lookup_join
from basketrank.plans.limits import BLOCK_ENTRIES, TILE_ROWS, get_parallelism
from basketrank.plans.parcels import (
    BLOCK,
    PAYLOAD_SCHEMA,
    pack_rows,
    group_indices_by_value,
    serialize_payload,
    deserialize_payloads,
)
from basketrank.plans.scratch import materialize

_OWNER = "owner"
_OTHER = "other"
_PART = "part"
_N_PARTS = "n_parts"
_SUMS = "sums"
_PLACE = "place"
_ROUTE = "route"
_ANCHOR = "anchor"

# Task memory used by one rating and its share of the vectors, measured in matrix entries.
_RATING_WEIGHT = 4

# A vector with more ratings than this per block is sent to every block regardless of co-location.
_MAX_RARE = 8

# Co-locate owners only if their combined ratings are guaranteed to fit in this fraction of a block.
_SHARED_CAPACITY_FRACTION = 0.25

# Materializing and shuffling one part's partial sums costs about as much as sending 50 vectors.
# Splitting an owner is only worthwhile when each part has significantly more ratings than that.
_MIN_PART_SIZE = 100

# Target number of ratings and maximum number of parts per aggregation batch.
_BATCH_RATINGS, _BATCH_PARTS = 1 << 14, 512


class _RoutingTables(NamedTuple):
    """``owner, route`` rows for all owners, plus the routes of unsplit owners packed by block."""

    rows: DataFrame
    parcels: DataFrame


@dataclass(frozen=True)
class _Side:
    """Ratings partitioned into ``blocks`` for solving one side's factor vectors.

    :param homes: ``owner, n_parts, block`` for owners that are split or not assigned by hash.
    :param rows: ``owner, n_parts, part, other, value, block``.
    :param parcels: the same rows, materialized as one serialized payload per block.
    :param needs: each ``other`` id with the list of blocks that require its vector.
    :param has_parts: whether any owner is split into multiple parts.
    """

    blocks: int
    homes: DataFrame
    rows: DataFrame
    parcels: DataFrame
    needs: DataFrame
    has_parts: bool

    @classmethod
    def of(cls, ratings: DataFrame, owner_col: str, other_col: str) -> "_Side":
        df = ratings.select(owner_col, other_col, VALUE).toDF(_OWNER, _OTHER, VALUE)
        n_blocks = max(
            ceil(df.count() * _RATING_WEIGHT / BLOCK_ENTRIES.of(df)),
            get_parallelism(df),
        )
        n_ratings = F.col("count")
        max_part_size = TILE_ROWS.of(df)
        hot_keys = (
            df.groupBy(_OWNER)
            .count()
            .filter(n_ratings > min(max_part_size, _MIN_PART_SIZE * n_blocks))
        )
        # Use a multiple of the block count so that all ratings in a part hash to the same block.
        n_parts = n_blocks * F.ceil(n_ratings / (max_part_size * n_blocks))
        hot_keys = materialize(
            hot_keys.select(_OWNER, n_parts.cast("int").alias(_N_PARTS))
        )
        assignments = hot_keys.withColumn(BLOCK, F.lit(None).cast("int"))
        if n_blocks > get_parallelism(df):
            assignments = materialize(
                hot_keys.join(_colocate_owners(df, n_blocks), _OWNER, "full")
            )

        part = bucket([_OTHER], F.col(_N_PARTS))
        block = F.when(F.col(_N_PARTS) > 1, part % n_blocks).otherwise(F.col(BLOCK))
        df = _assign_blocks(df, assignments, n_blocks).withColumns(
            {_PART: part, BLOCK: block}
        )
        packed = pack_rows(df.dropna(subset=_OTHER)).repartitionById(n_blocks, BLOCK)
        payloads = materialize(
            packed.groupBy(BLOCK).applyInArrow(_encode_rating_block, PAYLOAD_SCHEMA)
        )
        required = payloads.mapInArrow(
            _list_required_vectors, df.select(_OTHER, BLOCK).schema
        )
        routes = materialize(
            required.groupBy(_OTHER).agg(F.collect_list(BLOCK).alias(BLOCK))
        )
        return cls(n_blocks, assignments, df, payloads, routes, not hot_keys.isEmpty())

    def routes_to(self, opposite: "_Side") -> _RoutingTables:
        """Map this side's vectors to the blocks of the ``opposite`` side that require them."""
        routes = opposite.needs.toDF(_OWNER, _ROUTE)
        unsplit = _assign_blocks(routes, self.homes, self.blocks).filter(
            F.col(_N_PARTS) == 1
        )
        return _RoutingTables(routes, materialize(pack_rows(unsplit.drop(_N_PARTS))))


def _colocate_owners(ratings: DataFrame, n_blocks: int) -> DataFrame:
    """Return ``owner, block``, co-locating owners that share their most-rated rare vector."""
    n_ratings = F.col("count")
    is_rare = F.col("count").between(2, _MAX_RARE * n_blocks)
    rare_keys = materialize(ratings.groupBy(_OTHER).count().filter(is_rare))
    owners = (
        lookup_join(ratings.select(_OWNER, _OTHER), rare_keys, _OTHER, "left")
        .groupBy(_OWNER)
        .agg(F.max(n_ratings * n_blocks + bucket([_OTHER], n_blocks)), F.count("*"))
        .toDF(_OWNER, _ANCHOR, "count")
    )
    capacity = BLOCK_ENTRIES.of(ratings) / _RATING_WEIGHT * _SHARED_CAPACITY_FRACTION
    eligible = owners.filter(F.floor(F.col(_ANCHOR) / n_blocks) * n_ratings <= capacity)
    return eligible.select(_OWNER, (F.col(_ANCHOR) % n_blocks).cast("int").alias(BLOCK))


def _assign_blocks(df: DataFrame, assignments: DataFrame, n_blocks: int) -> DataFrame:
    """Add each owner's ``n_parts`` and the ``block`` it is assigned to if unsplit."""
    joined = lookup_join(df, assignments, _OWNER, "left").fillna({_N_PARTS: 1})
    return joined.withColumn(BLOCK, F.coalesce(BLOCK, bucket([_OWNER], n_blocks)))


def _encode_rating_block(parcels: pa.Table) -> pa.Table:
    """Merge a block's ratings into one dictionary-encoded payload, grouped by owner and part."""
    ratings = pa.Table.from_batches(deserialize_payloads(parcels))
    columns = {name: ratings[name].combine_chunks() for name in ratings.column_names}
    columns |= {
        name: columns[name].dictionary_encode("encode")
        for name in (_OWNER, _OTHER, VALUE)
    }
    # Sort each part's ratings by id to make floating-point sums deterministic.
    other_rank = pc.rank(columns[_OTHER].dictionary).take(columns[_OTHER].indices)
    order = np.lexsort(
        [
            key.to_numpy()
            for key in (other_rank, columns[_PART], columns[_OWNER].indices)
        ]
    )
    return pa.table(
        serialize_payload(
            parcels[BLOCK][0].as_py(), pa.record_batch(columns).take(order)
        )
    )


def _list_required_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield ``other, block`` for every vector required by an encoded rating block."""
    for batch in batches:
        for block, ratings in zip(
            batch[BLOCK], deserialize_payloads(batch), strict=True
        ):
            other_ids = ratings[_OTHER].dictionary
            yield pa.record_batch(
                {_OTHER: other_ids, BLOCK: pa.repeat(block, len(other_ids))}
            )


@dataclass(frozen=True)
class ImplicitAls:
    """Learns vectors of length ``rank`` with dot products near 1 for purchased pairs, else near 0.

    :param regularisation: L2 penalty on each vector, scaled by its number of ratings.
    :param confidence: purchased pairs have weight ``1 + confidence * value``; others have weight 1.
    """

    rank: int = 24
    iterations: int = 6
    regularisation: float = 0.3
    confidence: float = 10.0

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.regularisation, self.confidence) <= 0:
            raise ValueError(
                "rank, iterations, regularisation and confidence must be positive"
            )

    def fit(self, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Fit the model and return the ``customer_id, vector`` and ``product_id, vector`` factors.

        ``ratings`` must be materialized and non-negative.
        """
        spark = ratings.sparkSession
        side_cols = [(PRODUCT, CUSTOMER), (CUSTOMER, PRODUCT)]
        by_product, by_customer = run_concurrently(
            spark, lambda cols: _Side.of(ratings, *cols), side_cols
        )
        product_routes = by_product.routes_to(by_customer)
        customer_routes = by_customer.routes_to(by_product)
        customer_factors = materialize(self._start(customer_routes.rows))
        for _ in range(self.iterations):
            product_factors = self._refit(by_product, product_routes, customer_factors)
            customer_factors = self._refit(
                by_customer, customer_routes, product_factors
            )
        return tuple(
            materialize(factors.select(F.col(_OWNER).alias(id_col), VECTOR))
            for factors, id_col in (
                (customer_factors, CUSTOMER),
                (product_factors, PRODUCT),
            )
        )

    def _start(self, owners: DataFrame) -> DataFrame:
        """Initialize pseudo-random unit vectors from id hashes, so retries are deterministic."""
        dimensions = F.sequence(F.lit(1), F.lit(self.rank))
        components = F.transform(
            dimensions, lambda i: F.xxhash64(F.lit(DEFAULT_SEED), _OWNER, i) / 2.0**63
        )
        factors = owners.withColumn(VECTOR, components)
        return factors.withColumn(
            VECTOR, l2_normalize(F.col(VECTOR)).cast("array<float>")
        )

    def _refit(
        self, side: _Side, routes: _RoutingTables, fixed_factors: DataFrame
    ) -> DataFrame:
        """Solve one side with the other fixed, returning materialized ``owner, vector, route``."""
        equations = _NormalEquations(
            _compute_gram_matrix(fixed_factors, self.rank),
            self.regularisation,
            self.confidence,
        )
        replicated = fixed_factors.select(
            F.col(_OWNER).alias(_OTHER), VECTOR, F.explode(_ROUTE).alias(BLOCK)
        )
        blocks = (
            payloads.repartitionById(side.blocks, BLOCK).groupBy(BLOCK)
            for payloads in (side.parcels.union(routes.parcels), pack_rows(replicated))
        )
        vector_schema = StructType([side.rows.schema[_OWNER]]).add(
            VECTOR, ArrayType(FloatType())
        )
        result_schema = (
            vector_schema[:]
            .add(routes.rows.schema[_ROUTE])
            .add(_SUMS, ArrayType(DoubleType()))
        )
        results = materialize(
            apply_to_cogroups(*blocks, equations.sum_or_solve, result_schema)
        )
        if not side.has_parts:
            return results.drop(_SUMS)
        is_solved = F.size(VECTOR) > 0
        partial_sums = (
            results.filter(~is_solved)
            .groupBy(_OWNER)
            .agg(F.collect_list(_SUMS).alias(_SUMS))
        )
        solved = materialize(
            partial_sums.mapInArrow(equations.solve_parts, vector_schema)
        )
        with_routes = materialize(solved.join(routes.rows, _OWNER))
        return results.filter(is_solved).drop(_SUMS).union(with_routes)


@dataclass(frozen=True, eq=False)
class _NormalEquations:
    """Executor-side normal equation solver. ``gram`` is the Gram matrix shared by all owners."""

    gram: np.ndarray
    regularisation: float
    confidence: float

    def sum_or_solve(self, parcels: pa.Table, factor_payloads: pa.Table) -> pa.Table:
        """Return solved vectors for a block's unsplit owners and partial sums for split owners."""
        batches = list(deserialize_payloads(parcels))
        (ratings,) = (batch for batch in batches if _ROUTE not in batch.column_names)
        fixed_factors = pa.Table.from_batches(deserialize_payloads(factor_payloads))
        vectors = np.asarray(pc.list_flatten(fixed_factors[VECTOR])).reshape(
            -1, len(self.gram)
        )
        owner_ids = ratings[_OWNER]
        other_ids = ratings[_OTHER]
        vector_indices = pc.index_in(
            other_ids.dictionary, fixed_factors[_OTHER].combine_chunks()
        )
        vector_indices = vector_indices.take(other_ids.indices).to_numpy()
        routes = _lookup_routes(owner_ids.dictionary, batches)
        part_keys = (
            owner_ids.indices.to_numpy().astype(np.int64) << 32
            | ratings[_PART].to_numpy()
        )
        weights = self.confidence * ratings[VALUE].dictionary_decode().to_numpy()
        n_parts = ratings[_N_PARTS].to_numpy()

        results = []
        for indices in _batch_parts_by_size(part_keys):
            sums = _compute_normal_equation_terms(
                vectors[vector_indices[indices]], weights[indices]
            )
            starts = indices[:, 0]
            is_unsplit = n_parts[starts] == 1
            columns = {
                _OWNER: owner_ids.take(starts).dictionary_decode(),
                VECTOR: _as_list_array(self._solve(sums[is_unsplit]), is_unsplit),
                _ROUTE: routes.take(owner_ids.indices.take(starts)),
                _SUMS: _as_list_array(sums[~is_unsplit], ~is_unsplit),
            }
            results.append(pa.record_batch(columns))
        return pa.Table.from_batches(results)

    def solve_parts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Combine each split owner's partial sums and solve for its vector."""
        for batch in batches:
            partial_sums = batch[_SUMS].flatten()
            n_parts = pc.list_value_length(batch[_SUMS]).to_numpy()
            totals = np.add.reduceat(
                _as_matrix(partial_sums, len(partial_sums[0])),
                n_parts.cumsum() - n_parts,
            )
            vectors = _as_list_array(self._solve(totals), n_parts > 0)
            yield batch.select([_OWNER]).append_column(VECTOR, vectors)

    def _solve(self, sums: np.ndarray) -> np.ndarray:
        rank = len(self.gram)
        (row, column), diagonal = np.triu_indices(rank), np.arange(rank)
        packed_indices = np.empty((rank, rank), dtype=np.int64)
        packed_indices[row, column] = packed_indices[column, row] = np.arange(len(row))
        systems = self.gram + sums.take(packed_indices, axis=1)
        systems[:, diagonal, diagonal] += self.regularisation * sums[:, -1:]
        return np.linalg.solve(systems, sums[:, len(row) : -1, None])[:, :, 0].astype(
            np.float32
        )


def _lookup_routes(owner_ids: pa.Array, parcels: list[pa.RecordBatch]) -> pa.ListArray:
    """Return each owner's route, or null if none of the batches contains it."""
    route_batches = [batch for batch in parcels if _ROUTE in batch.column_names]
    if not route_batches:
        return pa.nulls(len(owner_ids), pa.list_(pa.int32()))
    routes = pa.Table.from_batches(route_batches)
    indices = pc.index_in(owner_ids, routes[_OWNER].combine_chunks())
    return routes[_ROUTE].combine_chunks().take(indices)


def _compute_gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Return the sum of each vector's outer product with itself."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _as_matrix(batch[VECTOR], rank)
            sums = (matrix.T @ matrix).ravel()
            yield pa.record_batch({_PLACE: np.arange(len(sums)), VALUE: sums})

    partial_sums = vectors.select(VECTOR).mapInArrow(
        compute_partial_gram, f"{_PLACE} long, {VALUE} double"
    )
    gram = np.zeros((rank, rank))
    for flat_index, total in partial_sums.groupBy(_PLACE).sum(VALUE).collect():
        gram.flat[flat_index] = total
    return gram


def _as_matrix(vectors: pa.ListArray, rank: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, rank)


def _batch_parts_by_size(part_keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield bounded-size index matrices with one row per part. ``part_keys`` must be sorted."""
    _, starts, sizes = np.unique(part_keys, return_index=True, return_counts=True)
    for size, part_indices in group_indices_by_value(sizes):
        batch_size = min(ceil(_BATCH_RATINGS / size), _BATCH_PARTS)
        for offset in range(0, len(part_indices), batch_size):
            yield starts[part_indices[offset : offset + batch_size], None] + np.arange(
                size
            )


def _compute_normal_equation_terms(
    vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each part's upper-triangle terms, right-hand side terms and rating count."""
    n_parts, size, rank = vectors.shape
    vectors = vectors.astype(np.float64)
    weights = weights[:, None, :]
    matrices = (vectors.transpose(0, 2, 1) * weights) @ vectors
    rhs = ((1 + weights) @ vectors)[:, 0]
    sizes = np.full((n_parts, 1), size)
    return np.hstack([matrices[:, *np.triu_indices(rank)], rhs, sizes])


def _as_list_array(matrix: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    """Build a list array with the matrix rows where ``mask`` is true and empty lists elsewhere."""
    offsets = np.append(0, np.cumsum(mask)) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
