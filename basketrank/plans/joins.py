"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive query execution (AQE) splits join partitions by input size. It cannot detect a small input
with high fan-out, such as a self-join of one long history, and it skips joins where one side comes
directly from an aggregate. These joins measure key frequencies and salt the hot keys.

A hot key's matches (left rows by right rows) are split into a grid of tiles. Each row gets a salt
by hash and is replicated across the other side's salts, so two rows match in exactly one tile.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrank.functions.hashing import DEFAULT_SEED, bucket
from basketrank.plans.limits import (
    TILE_ROWS,
    fits_broadcast,
    partitions_to_multiply,
    get_shuffle_partitions,
)
from basketrank.plans.scratch import materialize

log = logging.getLogger(__name__)

# Salt columns that identify a row's tile. In the hot-key table, they hold the salt bucket counts.
_LEFT, _RIGHT = TILE = ("_left_strip", "_right_strip")
_HOT_KEY = "_hot_key"

# Caps the broadcast table of hot keys. Keys beyond the cap are joined unsalted, and each produces
# less than 1 / _MAX_HOT_KEYS of the output.
_MAX_HOT_KEYS = 50_000

# Expected number of sampled fact rows for each tile a key fills. Determines the sampling fraction.
_SAMPLES_PER_TILE = 50

# The Bloom filter uses one 64-bit word per two keys, up to _MAX_SIEVE_WORDS. It becomes ineffective
# above _MAX_KEYS_PER_WORD keys per word.
_MAX_SIEVE_WORDS, _MAX_KEYS_PER_WORD = 1 << 21, 16


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``facts`` with a lookup table that has few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise the facts are sampled to find hot
    keys to salt. Sampling only affects the plan; every row is still joined.

    :param how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join")
    keys = _as_list(on)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)

    tile_rows = TILE_ROWS.of(facts)
    fraction = min(1.0, _SAMPLES_PER_TILE / tile_rows)
    sample_counts = (
        facts.select(keys).sample(fraction, seed=DEFAULT_SEED).groupBy(keys).count()
    )
    n_salts = F.least(
        F.ceil(F.col("count") / fraction / tile_rows),
        F.lit(4 * get_shuffle_partitions(facts)),
    )
    hot_keys = materialize(_find_hot_keys(sample_counts, keys, n_salts, F.lit(1)))
    if not (n_hot_keys := hot_keys.count()):
        return facts.join(lookup, keys, how)
    log.info("Splitting %d hot keys of a join on %s", n_hot_keys, keys)
    return _join_tiles(*_salt_both_sides(facts, lookup, hot_keys, keys), keys, how)


def split_by_bloom_filter(
    facts: DataFrame, lookup: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into possible matches and definite non-matches without shuffling them.

    Builds and broadcasts a bounded-size Bloom filter of the keys in the stored ``lookup`` table.
    The join key must have the same type on both sides.
    """
    n_keys = lookup.count()
    if n_keys > _MAX_SIEVE_WORDS * _MAX_KEYS_PER_WORD:
        return facts, facts.limit(0)
    key_hash = F.xxhash64(on)
    word_idx = F.pmod(
        F.shiftright(key_hash, 18), min(n_keys // 2 + 1, _MAX_SIEVE_WORDS)
    )
    bits = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63),
        )
        for shift in (0, 6, 12)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = lookup.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = facts.join(F.broadcast(bloom_filter), word_idx == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )


def sparse_join(
    facts: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join` on large facts with few matches, shuffling only possible matches."""
    if fits_broadcast(lookup):
        return lookup_join(facts, lookup, on, how)
    candidates, unmatched = split_by_bloom_filter(facts, lookup, on)
    joined = lookup_join(candidates, lookup, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def tiled_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys. Both inputs are scanned twice."""
    keys = _as_list(on)
    return _join_tiles(*tile(left, right, keys, TILE_ROWS.of(left)), keys, "inner")


def pairs_within_group(
    df: DataFrame, group_cols: str | Sequence[str], member_col: str
) -> DataFrame:
    """Return each unordered pair of members within a group once, with the smaller member first.

    Every non-grouping column appears twice, with the suffixes ``_a`` and ``_b``. Intended for
    groups that are already pruned, or whose pairs are the final output.

    Each group is salted into buckets of bounded size, and each pair of buckets maps to one tile, so
    no duplicate pairs are generated. Computing the group sizes takes one extra scan of the input.
    """
    keys = _as_list(group_cols)
    value_cols = [name for name in df.columns if name not in keys]
    df = df.dropna(subset=[*keys, member_col])
    salt_count_expr = (
        F.ceil(F.count("*") / TILE_ROWS.of(df) ** 0.5).cast("int").alias("_strips")
    )
    large_groups = materialize(
        df.groupBy(keys).agg(salt_count_expr).filter(F.col("_strips") > 1)
    )

    n_salts = F.coalesce("_strips", F.lit(1))
    replicated = lookup_join(df, large_groups, keys, "left").select(
        *keys,
        F.struct(value_cols).alias("_row"),
        bucket(df.columns, n_salts).alias("_own"),
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_other"),
    )
    is_left = F.col("_own") == F.col(_LEFT)
    tiles = (
        replicated.withColumns(
            {_LEFT: F.least("_own", "_other"), _RIGHT: F.greatest("_own", "_other")}
        )
        .withColumn("_route", F.xxhash64(*keys, *TILE))
        .repartition(partitions_to_multiply(df), "_route")
        .groupBy("_route", *keys, *TILE)
        .agg(
            F.collect_list(F.when(is_left, F.col("_row"))).alias("_near"),
            F.collect_list(F.when(~is_left, F.col("_row"))).alias("_far"),
        )
    )

    following_rows = F.slice("_near", F.col("_place") + 2, F.size("_near"))
    candidates = F.when(F.col(_LEFT) == F.col(_RIGHT), following_rows).otherwise(
        F.col("_far")
    )
    left, right = F.col("_one"), F.col("_two")
    is_ordered = left[member_col] < right[member_col]
    pair = {
        "a": F.when(is_ordered, left).otherwise(right),
        "b": F.when(is_ordered, right).otherwise(left),
    }
    return (
        tiles.select("*", F.posexplode("_near").alias("_place", "_one"))
        .select(*keys, left, F.explode(candidates).alias("_two"))
        .filter(left[member_col] != right[member_col])
        .select(
            *keys,
            *(
                pair[suffix][name].alias(f"{name}_{suffix}")
                for suffix in pair
                for name in value_cols
            ),
        )
    )


def tile(
    left: DataFrame, right: DataFrame, keys: list[str], size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt and co-partition both sides by keys and ``TILE``, at about ``size`` matches per tile."""
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(keys).agg(
        F.greatest(F.count_if("_is_left"), F.lit(1)).alias("_n_left"),
        F.greatest(F.count_if(~F.col("_is_left")), F.lit(1)).alias("_n_right"),
    )

    def count_salts(count_col: str, other_count_col: str) -> Column:
        return F.ceil(
            F.col(count_col)
            / F.greatest(F.lit(size**0.5), size / F.col(other_count_col))
        )

    hot_keys = _find_hot_keys(
        key_counts,
        keys,
        count_salts("_n_left", "_n_right"),
        count_salts("_n_right", "_n_left"),
    )
    return _salt_both_sides(left, right, hot_keys, keys)


def _find_hot_keys(
    key_counts: DataFrame, keys: list[str], n_left_salts: Column, n_right_salts: Column
) -> DataFrame:
    """Return the keys that need more than one tile, with the salt bucket count for each side."""
    salt_counts = key_counts.select(
        F.struct(keys), n_left_salts.cast("int"), n_right_salts.cast("int")
    ).toDF(_HOT_KEY, *TILE)
    n_tiles = F.col(_LEFT).cast("long") * F.col(_RIGHT)
    return (
        salt_counts.filter(n_tiles > 1)
        .orderBy(n_tiles.desc(), _HOT_KEY)
        .limit(_MAX_HOT_KEYS)
    )


def _salt_both_sides(
    left: DataFrame, right: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    n_partitions = partitions_to_multiply(left, right)
    is_hot = F.struct(keys).cast(hot_keys.schema[_HOT_KEY].dataType) == F.col(_HOT_KEY)

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_salt_counts = df.join(F.broadcast(hot_keys), is_hot, "left").fillna(
            dict.fromkeys(TILE, 1)
        )
        return with_salt_counts.select(
            *df.columns,
            bucket(df.columns, F.col(salt_col)).alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)).alias(
                other_salt_col
            ),
        ).repartition(n_partitions, *keys, *TILE)

    return add_salt(left, _LEFT, _RIGHT), add_salt(right, _RIGHT, _LEFT)


def _join_tiles(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    # Force a sort-merge join: size estimates ignore replicated rows and could trigger a broadcast.
    return left.join(right.hint("merge"), [*keys, *TILE], how).drop(*TILE)


def _as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
