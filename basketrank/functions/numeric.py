"""Numeric functions that accept both Spark columns and NumPy arrays.

Similarity and scoring formulas are written once with these helpers. Spark evaluates them in joins
and aggregations, and NumPy evaluates them inside block matrix multiplication tasks. Missing values
are null in columns and NaN in arrays.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrArray = Column | np.ndarray

# Decimal places used when comparing scores and summing their terms.
DECIMALS = 9
UNIT = 10.0**DECIMALS

# Arrays store doubles, which represent integers of up to this many bits exactly.
EXACT_BITS = 53

_INTEGRAL_FLOAT_THRESHOLD = 2.0**52
_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)], dtype=np.uint8)


def to_fixed_point(value: ColumnOrArray, decimals: int = DECIMALS) -> ColumnOrArray:
    """Convert ``value`` to fixed point in units of ``10**-decimals``, rounding half up.

    Integer sums are order-independent, so rankings do not depend on partitioning. Results are
    stored as doubles, which lose precision rather than overflow.
    """
    scaled = value * 10.0**decimals
    if isinstance(scaled, np.ndarray):
        return np.floor(scaled + 0.5)
    return F.when(
        F.abs(scaled) < _INTEGRAL_FLOAT_THRESHOLD, F.floor(scaled + 0.5)
    ).otherwise(scaled)


def safe_divide(numerator: ColumnOrArray, denominator: ColumnOrArray) -> ColumnOrArray:
    """Return the quotient, or null/NaN where the denominator is zero."""
    if isinstance(numerator, np.ndarray):
        return numerator / np.where(denominator == 0, np.nan, denominator)
    return F.try_divide(numerator, denominator)


def square_root(value: ColumnOrArray) -> ColumnOrArray:
    """Return the square root of a non-negative value."""
    return np.sqrt(value) if isinstance(value, np.ndarray) else F.sqrt(value)


def log1p(value: ColumnOrArray) -> ColumnOrArray:
    """Return the natural logarithm of ``1 + value``."""
    return np.log1p(value) if isinstance(value, np.ndarray) else F.log1p(value)


def logistic(log_odds: ColumnOrArray) -> ColumnOrArray:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (
        1
        + (np.exp(-log_odds) if isinstance(log_odds, np.ndarray) else F.exp(-log_odds))
    )


def absolute_value(value: ColumnOrArray) -> ColumnOrArray:
    """Return the absolute value."""
    return np.abs(value) if isinstance(value, np.ndarray) else F.abs(value)


def count_common_bits(left: ColumnOrArray, right: ColumnOrArray) -> ColumnOrArray:
    """Return the popcount of ``left & right`` for integers of at most ``EXACT_BITS`` bits."""
    if isinstance(left, np.ndarray):
        common_bits = left.astype(np.int64) & right.astype(np.int64)
        # An integer is congruent to the sum of its bytes mod 255, so this sums the byte popcounts.
        return _POPCOUNT_TABLE.take(common_bits.view(np.uint8)).view(np.int64) % 255
    return F.bit_count(left.bitwiseAND(right))


def null_unless(condition: ColumnOrArray, value: ColumnOrArray) -> ColumnOrArray:
    """Return ``value`` where the condition is true, and null/NaN otherwise."""
    if isinstance(condition, np.ndarray):
        return np.where(condition, value, np.nan)
    return F.when(condition, value)


def zero_if_missing(
    guard: ColumnOrArray, value: ColumnOrArray | float
) -> ColumnOrArray:
    """Return zero where ``guard`` is missing, and ``value`` otherwise."""
    if isinstance(guard, np.ndarray):
        return np.where(np.isnan(guard), 0.0, value)
    return F.when(guard.isNull(), 0.0).otherwise(value)


def select_by_index(
    index: ColumnOrArray, options: Sequence[ColumnOrArray]
) -> ColumnOrArray:
    """Return the option at the zero-based ``index``, or null/NaN where the index is missing."""
    if isinstance(index, np.ndarray):
        return np.select([index == i for i in range(len(options))], options, np.nan)
    return F.get(F.array(*options), index.cast("int"))
