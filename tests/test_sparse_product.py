"""Compare sparse block matrix multiplication against a brute-force implementation."""

import random
import tracemalloc
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketrank.functions.numeric import null_unless
from basketrank.plans import block_kernel, limits, sparse_product
from basketrank.plans.cells import CellRule
from basketrank.plans.sparse_product import top_cells
from tests.shuffles import measure_shuffle_bytes
from tests.support import rows, table

# Exercises a summed term, the row size and a null score.
RULE = CellRule(
    terms={"xy": lambda x, y: x * y},
    score=lambda cell: null_unless(cell["xy"] != 0, cell["xy"] / cell["row_size"]),
)


def brute_force(left, right, k, requested):
    """Return each row's top-k cells not present in ``left``, plus requested cells at rank 0."""
    row_sizes = Counter(row for row, _ in left)
    terms = defaultdict(list)
    for (row, left_key), x in left.items():
        for (right_key, column), y in right.items():
            if left_key == right_key:
                terms[row, column].append(x * y)
    ranks, cells = Counter(), []
    for (row, column), values in sorted(
        terms.items(), key=lambda cell: (-sum(cell[1]), cell[0])
    ):
        cell = (row, column, sum(values) / row_sizes[row], len(values))
        if sum(values) and (row, column) in requested:
            cells.append((*cell, 0))
        if sum(values) and (row, column) not in left and (k is None or ranks[row] < k):
            ranks[row] += 1
            cells.append((*cell, ranks[row]))
    return sorted(cells)


coordinates = st.tuples(st.integers(-3, 6), st.integers(-3, 6))
matrices = st.dictionaries(coordinates, st.integers(-2, 3).map(float), min_size=1)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    matrices,
    matrices,
    st.sampled_from([None, 0, 1, 3]),
    st.sets(coordinates),
    st.integers(1, 40),
)
def test_multiply_block_matches_brute_force(left, right, k, requested, batch_terms):
    entries = [(row, key, x, key, None) for (row, key), x in left.items()]
    entries += [
        (row, None, None, None, column) for row, column in {*requested, (99, 99)}
    ]
    column_names = ["row", "key", "x", "excluded", "wanted"]
    lists = {key: {"key": key, "column": [], "y": []} for key, _ in right}
    for (key, column), y in right.items():
        lists[key]["column"].append(column)
        lists[key]["y"].append(y)
    block = pa.table(list(zip(*entries)), column_names), pa.Table.from_pylist(
        list(lists.values())
    )
    with mock.patch.object(block_kernel, "_BATCH_TERMS", batch_terms):
        result = block_kernel.multiply_block(*block, RULE, k)
    cells = sorted(tuple(cell.values()) for cell in result.to_pylist())
    assert cells == brute_force(left, right, k, requested)


def skewed_matrix(seed, n_entries):
    """Generate a sparse matrix, sampling row 0 and column 0 about a third of the time each."""
    rng = random.Random(seed)

    def sample_index():
        return rng.choice([0, rng.randrange(60), rng.randrange(60)])

    return {
        (sample_index(), sample_index()): float(rng.randint(-1, 3))
        for _ in range(n_entries)
    }


@pytest.mark.parametrize(
    ("capacity", "right_entries"),
    [(10_000, 300), (100, 60), (160, 300), (1, 300)],
    ids=[
        "all fits",
        "only the right side fits",
        "some rows are heavy",
        "all rows are heavy",
    ],
)
def test_all_execution_strategies_match_brute_force(
    spark, configure, capacity, right_entries
):
    configure({limits.BLOCK_ENTRIES.key: capacity, limits.TILE_ROWS.key: 50})
    left = skewed_matrix(1, 300)
    right = skewed_matrix(2, right_entries)
    matrix_dfs = (
        table(
            spark,
            [(*coord, x) for coord, x in left.items()],
            "row long, key long, x double",
        ),
        table(
            spark,
            [(*coord, y) for coord, y in right.items()],
            "key long, column long, y double",
        ),
    )
    requested = {*skewed_matrix(3, 200), (99, 0), (None, 0), (0, None)}
    requested_df = table(spark, list(requested), "row long, column long")
    for k in (0, 3):
        result_df = top_cells(*matrix_dfs, RULE, k, exclude="key", wanted=requested_df)
        assert rows(result_df) == brute_force(left, right, k, requested)


def test_long_lists_are_replicated_by_multiple_tasks_with_exact_results(
    spark, configure, monkeypatch
):
    configure({limits.BLOCK_ENTRIES.key: 500})
    monkeypatch.setattr("basketrank.plans.joins.partitions_to_multiply", lambda *_: 50)
    right = {
        (key, 100 + n): float(1 + (key + n) % 7)
        for key in range(20)
        for n in range(100)
    }
    left = {(row, 0 if row < 200 else row % 20): 1.0 for row in range(400)}
    matrix_dfs = (
        table(
            spark,
            [(*coord, x) for coord, x in left.items()],
            "row long, key long, x double",
        ),
        table(
            spark,
            [(*coord, y) for coord, y in right.items()],
            "key long, column long, y double",
        ),
    )
    with mock.patch.object(
        sparse_product, "_by_blocks", wraps=sparse_product._by_blocks
    ) as spy:
        assert rows(top_cells(*matrix_dfs, RULE, 3)) == brute_force(
            left, right, 3, set()
        )
    replicated_df = (
        spy.call_args.args[1]
        .filter("key = 0")
        .withColumn("task", F.spark_partition_id())
    )
    entries_per_task = [
        n for _, n in rows(replicated_df.groupBy("task").agg(F.sum(F.size("column"))))
    ]
    assert sum(entries_per_task) > 6_000 > 3 * max(entries_per_task)


def test_rows_sharing_rare_keys_are_colocated_to_avoid_replication(spark, configure):
    configure({limits.BLOCK_ENTRIES.key: 500})
    right = {
        (key, 1_000 + key + n): float(1 + n) for key in range(120) for n in range(6)
    }
    left = {(row, row % 40 * 3 + n): 1.0 for row in range(240) for n in range(3)}
    matrix_dfs = (
        table(
            spark,
            [(*coord, x) for coord, x in left.items()],
            "row long, key long, x double",
        ),
        table(
            spark,
            [(*coord, y) for coord, y in right.items()],
            "key long, column long, y double",
        ),
    )
    with mock.patch.object(
        sparse_product, "_by_blocks", wraps=sparse_product._by_blocks
    ) as spy:
        assert rows(top_cells(*matrix_dfs, RULE, 3)) == brute_force(
            left, right, 3, set()
        )
    assert spy.call_args.args[1].count() == 120


def test_task_memory_per_entry_is_bounded_for_wide_entries():
    n_batches, n_keys, list_length = 100, 200, 100
    codes = pa.array([f"a rather long product code {n}" for n in range(1_000)])

    def make_batch(batch_index):
        """Build a batch of per-key lists followed by one left-matrix entry per key."""
        keys = np.tile(np.arange(n_keys) + batch_index * n_keys, 2)
        column = np.arange(n_keys * list_length) % len(codes)
        offsets = np.arange(len(keys) + 1).clip(max=n_keys) * list_length
        values = {"column": codes.take(column), "y": column + 1.0}
        values |= {f"attribute{n}": column / 2 for n in range(9)}
        lists = {
            name: pa.ListArray.from_arrays(offsets, array)
            for name, array in values.items()
        }
        nulls = pa.nulls(len(keys), pa.string())
        left = {
            "row": keys,
            "key": keys,
            "x": np.ones(len(keys)),
            "excluded": nulls,
            "wanted": nulls,
        }
        return pa.record_batch(left | lists)

    arrow_baseline = pa.total_allocated_bytes()
    arrow_peak = 0
    n_cells = 0
    tracemalloc.start()
    try:
        for cells in block_kernel.multiply_stream(
            map(make_batch, range(n_batches)), RULE, None
        ):
            arrow_peak = max(arrow_peak, pa.total_allocated_bytes() - arrow_baseline)
            n_cells += cells.num_rows
        _, traced_peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_cells == n_batches * n_keys * list_length
    assert traced_peak + arrow_peak < 32 * n_cells


def test_large_rows_are_spread_across_blocks_within_capacity(spark, configure):
    configure({limits.BLOCK_ENTRIES.key: 400})
    right = {
        (key, 1_000 + n): float(1 + (key + n) % 7)
        for key in range(80)
        for n in range(100)
    }
    left = {(row, row): 1.0 for row in range(80)}
    matrix_dfs = (
        table(
            spark,
            [(*coord, x) for coord, x in left.items()],
            "row long, key long, x double",
        ),
        table(
            spark,
            [(*coord, y) for coord, y in right.items()],
            "key long, column long, y double",
        ),
    )
    with mock.patch.object(
        sparse_product, "_by_blocks", wraps=sparse_product._by_blocks
    ) as spy:
        assert rows(top_cells(*matrix_dfs, RULE, 3)) == brute_force(
            left, right, 3, set()
        )
    block_sizes_df = spy.call_args.args[1].groupBy("block").agg(F.sum(F.size("column")))
    assert max(n_entries for _, n_entries in rows(block_sizes_df)) <= 400


def test_shuffle_bytes_per_term_are_bounded_with_many_blocks(spark, configure):
    configure({limits.BLOCK_ENTRIES.key: 20_000})
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (400, 200)) * (rng.random((400, 200)) < 0.3)
    codes = sorted(rng.bytes(8).hex() for _ in matrix.T)
    entries = [
        (codes[n], key, float(matrix[key, n]))
        for key, n in np.argwhere(matrix).tolist()
    ]
    left_df = table(spark, entries, "row string, key long, x double")
    rule = CellRule(RULE.terms, lambda cell: cell["xy"])
    actual = []

    def multiply():
        actual.extend(
            rows(
                top_cells(
                    left_df, left_df.toDF("column", "key", "y"), rule, 1, exclude="row"
                )
            )
        )

    assert (
        0
        < measure_shuffle_bytes(spark, multiply)
        < 4 * ((matrix > 0).sum(axis=1) ** 2).sum()
    )
    dot_products = matrix.T @ matrix * (1 - np.eye(len(codes)))
    expected = [
        (code, codes[scores.argmax()], scores.max())
        for code, scores in zip(codes, dot_products)
    ]
    assert [cell[:3] for cell in actual] == expected


def test_pack_lists_deduplicates_columns_and_their_attributes():
    rng = np.random.default_rng(0)
    codes = pa.array([rng.bytes(8).hex() for _ in range(200)])
    weights = rng.random(200)
    column = np.concatenate([rng.permutation(200)[:20] for _ in range(1_000)])
    values = {
        "column": codes.take(column),
        "y": column % 3 + 1.0,
        "weight": weights[column],
    }
    offsets = np.arange(0, len(column) + 1, 20)
    lists = {
        name: pa.ListArray.from_arrays(offsets, array) for name, array in values.items()
    }
    batch = pa.record_batch(
        lists | {"key": np.arange(1_000), "blocks": [[0, 2]] * 1_000}
    )
    packed = pa.Table.from_batches(block_kernel.pack_lists([batch])).to_pydict()
    assert packed["block"] == [0, 2]
    assert max(map(len, packed["parcel"])) < 3 * len(column)


def make_matrix_dfs(spark, left, right):
    return (
        table(
            spark,
            [(*coord, x) for coord, x in left.items()],
            "row long, key long, x double",
        ),
        table(
            spark,
            [(*coord, y) for coord, y in right.items()],
            "key long, column long, y double",
        ),
    )


def test_rows_exceeding_block_capacity_are_not_assigned_to_blocks(spark, configure):
    configure({limits.BLOCK_ENTRIES.key: 4_000})
    left = {
        (row, key): float(1 + (row + key) % 3) for row in range(5) for key in range(900)
    }
    left |= {(row, row): 1.0 for row in range(5, 50)}
    right = {(key, 1_000 + key % 37): float(1 + key % 5) for key in range(900)}
    with mock.patch.object(
        sparse_product, "_by_blocks", wraps=sparse_product._by_blocks
    ) as spy:
        actual = rows(top_cells(*make_matrix_dfs(spark, left, right), RULE, 3))
    assert actual == brute_force(left, right, 3, set())
    block_sizes = rows(spy.call_args.args[0].groupBy("block").count())
    assert (
        max(n_entries for _, n_entries in block_sizes) * sparse_product._LEFT_WEIGHT
        <= 4_000
    )


@pytest.mark.parametrize("k", [None, 3])
def test_partitioned_heavy_rows_match_brute_force(spark, configure, monkeypatch, k):
    configure({limits.BLOCK_ENTRIES.key: 1})
    partitioning = sparse_product._Cut(
        capacity=100, rows=400, blocks=5, bands=2, strips=3
    )
    monkeypatch.setattr(sparse_product._Cut, "of", lambda *_: partitioning)
    left = skewed_matrix(1, 300) | {(row, row % 7): 2.0 for row in range(60, 400)}
    right = skewed_matrix(2, 300)
    requested = {*skewed_matrix(3, 200), (999, 0)}
    requested_df = table(spark, list(requested), "row long, column long")
    result_df = top_cells(
        *make_matrix_dfs(spark, left, right),
        RULE,
        k,
        exclude="key",
        wanted=requested_df,
    )
    expected = brute_force(left, right, k, requested)
    assert rows(result_df) == [cell[: len(result_df.columns)] for cell in expected]


def test_shuffle_bytes_per_cell_are_bounded_for_heavy_rows(spark, configure):
    configure({limits.BLOCK_ENTRIES.key: 39_000})
    rng = np.random.default_rng(0)
    x = rng.integers(1, 4, (60, 100))
    y = rng.integers(1, 4, (400, 100))
    left = {coord: float(value) for coord, value in np.ndenumerate(x)}
    right = {
        (key, 1_000 + 100 * key + n): float(value)
        for (key, n), value in np.ndenumerate(y)
    }
    matrix_dfs = make_matrix_dfs(spark, left, right)
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(rows(top_cells(*matrix_dfs, RULE, 1)))
    )
    cells = (x[:, :, None] * y[:100]).reshape(len(x), -1)
    assert [cell[:2] for cell in actual] == list(
        enumerate(1_000 + cells.argmax(axis=1))
    )
    assert 0 < shuffle_bytes < 3 * cells.size


def test_keys_shared_by_all_rows_do_not_inflate_block_count(spark, configure):
    configure({limits.BLOCK_ENTRIES.key: 4_000})
    right = {
        (key, 1_000 + key + n): float(1 + n % 9)
        for key in range(50)
        for n in range(100)
    }
    left = {
        (row, key): float(1 + (row + key) % 3) for row in range(300) for key in range(4)
    }
    with mock.patch.object(
        sparse_product, "_by_blocks", wraps=sparse_product._by_blocks
    ) as spy:
        actual = rows(top_cells(*make_matrix_dfs(spark, left, right), RULE, 3))
    assert actual == brute_force(left, right, 3, set())
    assert spy.call_args.args[1].filter("key = 0").count() == 5


def test_lists_for_unmatched_keys_are_not_shuffled(spark, configure):
    configure({limits.BLOCK_ENTRIES.key: 10_000})
    entries_df = spark.range(200_000).select(
        F.floor(F.col("id") / 50), F.xxhash64("id"), F.lit(1.0)
    )
    right_df = entries_df.toDF("key", "column", "y")
    left = {(row, 7 * row + n): 1.0 + n for row in range(20) for n in range(2)}
    left_df = make_matrix_dfs(spark, left, {})[0]
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(rows(top_cells(left_df, right_df, RULE, 3)))
    )
    right_subset = {
        (key, column): y for key, column, y in rows(right_df.filter("key < 140"))
    }
    assert actual == brute_force(left, right_subset, 3, set())
    assert 0 < shuffle_bytes < right_df.count()
