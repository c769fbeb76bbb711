import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketrank.plans.joins import (
    TILE,
    lookup_join,
    pairs_within_group,
    split_by_bloom_filter,
    sparse_join,
    tile,
    tiled_join,
)
from basketrank.plans.limits import (
    TILE_ROWS,
    partitions_to_multiply,
    get_shuffle_partitions,
)
from basketrank.plans.ranking import top_n_rows, number_rows
from basketrank.plans.scratch import materialize
from tests.support import rows, table


@pytest.fixture
def sides(spark):
    """Return skewed join inputs. Hot keys: 0 and null on both sides, 1 on the left, 2 on the right."""
    rng = random.Random(3)
    left = [(rng.choice([0, 0, 1, None, rng.randrange(40)]), n) for n in range(300)]
    right = [(rng.choice([0, 2, None, rng.randrange(2, 40)]), n) for n in range(100)]
    return table(spark, left, "key long, a long"), table(
        spark, right, "key long, b long"
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_skewed_keys_matches_plain_join(sides, how):
    left, right = sides
    assert rows(lookup_join(left, right, "key", how)) == rows(
        left.join(right, "key", how)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_tiled_join_matches_plain_join(sides):
    left, right = sides
    assert rows(tiled_join(left, right, "key")) == rows(left.join(right, "key"))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, configure, hot_key):
    configure({"spark.sql.shuffle.partitions": 8})
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id")).alias("key")
    facts = spark.range(9_000).select(join_key, "id")
    lookup = spark.range(9_000).toDF("key")
    joined = lookup_join(facts, lookup, "key", "left")
    partition_sizes = [
        n for _, n in rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 9_000
    assert max(partition_sizes) < 9_000 / 5


def test_tile_size_is_bounded_for_hot_key(spark):
    skewed = spark.range(3_000).select(
        (F.col("id") % 3 * F.col("id")).alias("key"), "id"
    )
    left, right = tile(
        skewed, skewed.withColumnRenamed("id", "other"), ["key"], size=10_000
    )
    tile_sizes = left.join(right, ["key", *TILE]).groupBy("key", *TILE).count()
    max_tile_size, total_rows = tile_sizes.agg(F.max("count"), F.sum("count")).first()
    assert total_rows > 1_000_000
    assert max_tile_size < 20_000


def test_lookup_is_broadcast_only_within_threshold(sides, configure, capsys):
    facts, lookup = map(materialize, sides)
    lookup_join(facts, lookup, "key").explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    configure({"spark.sql.autoBroadcastJoinThreshold": 100})
    lookup_join(facts, lookup, "key").explain()
    assert "SortMergeJoin" in capsys.readouterr().out


@pytest.mark.usefixtures("as_if_huge")
def test_pairs_within_group_emits_each_pair_once(spark):
    groups = {1: range(40), 2: range(2), 3: range(1)}
    members = [(group, member) for group, values in groups.items() for member in values]
    pairs = pairs_within_group(
        table(spark, members, "team long, member long"), "team", "member"
    )
    assert rows(pairs) == [
        (g, *pair) for g in groups for pair in combinations(groups[g], 2)
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_pairs_preserve_columns_and_skip_nulls_and_equal_members(sides):
    members = sides[0].withColumn("member", F.nullif(F.col("a") % 30, F.lit(7)))
    left, right = (
        members.toDF("key", f"a_{suffix}", f"member_{suffix}") for suffix in "ab"
    )
    expected = left.join(right, "key").filter("member_a < member_b")
    pairs = pairs_within_group(members, "key", "member")
    assert (pairs.columns, rows(pairs)) == (expected.columns, rows(expected))


def test_large_group_pairs_are_distributed_across_partitions(spark, configure):
    configure({TILE_ROWS.key: 2_500})
    pairs = pairs_within_group(
        spark.range(1_000).withColumn("team", F.lit(1)), "team", "id"
    )
    partition_sizes = [
        n for _, n in rows(pairs.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 1_000 * 999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_partition_count_scales_with_input_size_but_not_join_estimates(spark, sides):
    small = spark.range(100_000)
    huge = spark.range(10**11)
    assert partitions_to_multiply(huge) > 5_000
    assert partitions_to_multiply(small.join(small, "id")) == get_shuffle_partitions(
        small
    )
    assert partitions_to_multiply(*sides) <= get_shuffle_partitions(small)


def test_rows_are_numbered_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered = number_rows(
        spark.range(1_000).repartition(7), [F.desc("id")], "n", start=0
    )
    assert len(numbered.inputFiles()) > 1
    assert rows(numbered) == [(n, 999 - n) for n in range(1_000)]


def test_top_n_rows_are_ranked_in_order(spark):
    top_rows = top_n_rows(spark.range(1_000).repartition(7), [F.desc("id")], 3)
    assert rows(top_rows) == [(997, 3), (998, 2), (999, 1)]


def test_top_n_ranks_are_consecutive_with_fewer_than_n_rows(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert rows(top_n_rows(spark.range(3), [F.desc("id")], 10)) == [
        (0, 3),
        (1, 2),
        (2, 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join_and_prefilters_unmatched_facts(
    spark, as_if_huge, how
):
    facts = spark.range(3000).select(
        F.nullif("id", F.lit(7)).alias("key"), F.col("id").alias("n")
    )
    lookup = spark.range(0, 4000, 40).select(
        F.col("id").alias("key"), F.lit("x").alias("note")
    )
    assert rows(sparse_join(facts, lookup, "key", how)) == rows(
        facts.join(lookup, "key", how)
    )
    assert split_by_bloom_filter(facts, lookup, "key")[0].count() < 100
