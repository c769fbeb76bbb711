"""Repeatable stand-ins for random numbers.

A hash of a row's key gives the row the same draw under any partitioning and on any task retry.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
HASH_BITS = 32
HASH_RANGE = 2**HASH_BITS


def portable_hash(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """The first 32 bits of the MD5 of ``seed:key:key``, which any other tool can reproduce."""
    text = F.concat_ws(
        ":", F.lit(str(seed)), *(F.col(key).cast("string") for key in keys)
    )
    return F.conv(F.substring(F.md5(text), 1, HASH_BITS // 4), 16, 10).cast("long")


def uniform_hash(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """A number in [0, 1) that depends only on the seed and the keys."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(HASH_RANGE)) / HASH_RANGE


def bucket(keys: Sequence[Column | str], buckets: Column | int) -> Column:
    """One of ``buckets`` numbers from 0, the same for equal keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
