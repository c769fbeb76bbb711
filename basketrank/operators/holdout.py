"""Deterministic train/test splits.

Each pair is assigned to a split by hashing the seed, the customer and the product. The assignment
is stable across targets, row orders and task retries.
"""

from datetime import datetime
from fractions import Fraction
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrank.columns import PAIR_KEYS, RANK
from basketrank.functions.hashing import (
    DEFAULT_SEED,
    HASH_BITS,
    HASH_RANGE,
    portable_hash,
)
from basketrank.plans.ranking import number_rows

SPLIT, TRAIN, TEST = "split", "train", "test"
FOLD = "fold"

# Number of leading hash bits used to bucket rows for the exact split's histogram.
_BAND_BITS = 12


class Split(NamedTuple):
    """Disjoint train and test subsets of a DataFrame."""

    train: DataFrame
    test: DataFrame


def mark_holdout(
    interactions: DataFrame, test_size: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column: ``test`` for about ``test_size`` of the pairs, else ``train``."""
    _validate_test_size(test_size)
    return _mark(interactions, portable_hash(PAIR_KEYS, seed) < test_size * HASH_RANGE)


def mark_exact_holdout(
    interactions: DataFrame, test_size: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Like :func:`mark_holdout`, but with exactly ``ceil(test_size * n)`` test rows.

    The test set is the first rows ordered by hash, customer and product. A histogram of the hashes
    locates the bucket containing the cutoff row, so only that bucket needs sorting.
    """
    _validate_test_size(test_size)
    pair_hash = portable_hash(PAIR_KEYS, seed)
    bucket = F.shiftright(pair_hash, HASH_BITS - _BAND_BITS)
    histogram = sorted(interactions.groupBy(bucket).count().collect())
    remaining = ceil(Fraction(str(test_size)) * sum(size for _, size in histogram))
    for bucket_id, size in histogram:
        if remaining <= size:
            rows = interactions.filter(bucket == bucket_id).select(
                pair_hash.alias("draw"), *PAIR_KEYS
            )
            cutoff_row = (
                number_rows(rows, rows.columns)
                .filter(F.col(RANK) == remaining)
                .drop(RANK)
                .first()
            )
            cutoff = F.struct(*map(F.lit, cutoff_row)).cast(rows.schema)
            return _mark(
                interactions, F.struct(pair_hash.alias("draw"), *PAIR_KEYS) <= cutoff
            )
        remaining -= size
    return _mark(interactions, F.lit(False))


def mark_folds(
    interactions: DataFrame, folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. With five folds, fold 0 matches the default holdout."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}")
    fold = F.shiftright(portable_hash(PAIR_KEYS, seed) * folds, HASH_BITS)
    return interactions.withColumn(FOLD, fold.cast("int"))


def split_train_test(df: DataFrame) -> Split:
    """Separate a DataFrame into train and test sets using its ``split`` column."""
    return Split(
        *(df.filter(F.col(SPLIT) == label).drop(SPLIT) for label in (TRAIN, TEST))
    )


def split_by_time(
    df: DataFrame, time_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the rows before ``cutoff`` and those at or after it, dropping null timestamps."""
    boundary = F.lit(cutoff.isoformat()).cast(df.schema[time_col].dataType)
    return df.filter(F.col(time_col) < boundary), df.filter(F.col(time_col) >= boundary)


def _mark(interactions: DataFrame, is_test: Column) -> DataFrame:
    return interactions.withColumn(SPLIT, F.when(is_test, TEST).otherwise(TRAIN))


def _validate_test_size(test_size: float) -> None:
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
