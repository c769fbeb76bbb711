"""Top-k sparse matrix multiplication without materializing the full product.

Fitting multiplies products-by-customers with customers-by-products, and scoring multiplies
customers-by-products with products-by-neighbours. Either result is tens of times larger than its
input, and only a few cells per row are needed. Rows are therefore hash-partitioned into blocks of
bounded size, each block receives the right matrix's per-key entry lists that it needs, and one task
aggregates the block and selects its top cells. Only those cells become Spark rows. With many blocks
the replicated lists dominate the shuffle, so they are sent as packed payloads; see
``plans.parcels``.

A row too heavy for a block, such as a product bought by a third of all customers, is computed from
partial sums instead. All such rows are partitioned by key, so they share a single copy of each list.
Their partial sums are merged in tiles of bounded size, and each tile emits only its top cells. Rules
that need all cells of a row at once fall back to a tiled join and an aggregation for these rows.

See ``plans.cells`` for the schemas of the two matrices. Both are read several times, so they should
be materialized tables or cheap projections of them.
"""

import logging
from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketrank.columns import RANK, SCORE, SUPPORT
from basketrank.functions.hashing import bucket
from basketrank.plans.block_kernel import (
    BAND,
    BLOCKS,
    NUMBER,
    STRIP,
    merge_parts,
    multiply_parcels,
    multiply_stream,
    pack_lists,
    sum_parts,
)
from basketrank.plans.cells import (
    COLUMN,
    EXCLUDED,
    KEY,
    RANKING,
    ROW,
    ROW_SIZE,
    WANTED,
    WANTED_RANK,
    CellRule,
    X,
    Y,
)
from basketrank.plans.joins import (
    TILE,
    lookup_join,
    split_by_bloom_filter,
    tile,
    tiled_join,
)
from basketrank.plans.limits import BLOCK_ENTRIES, get_parallelism
from basketrank.plans.parcels import BLOCK, PAYLOAD_SCHEMA, pack_rows
from basketrank.plans.ranking import number_rows, top_per_group
from basketrank.plans.scratch import materialize

log = logging.getLogger(__name__)

_LOAD = "load"
_USERS = "users"
_ANCHOR = "anchor"
_SPREAD = "_spread"

# An anchor (co-location key) stores a key's hash in this many low bits and its row count above them.
_ANCHOR_BITS = 31

# Maximum number of blocks that receive a full copy of a right matrix that fits in one block.
_MAX_COPIES = 32

# A row is heavy when its load exceeds this fraction of block capacity.
_HEAVY_SHARE = 0.25

# Rows above this fraction of block capacity are bulky: too few for hashing to distribute evenly.
_BULKY_SHARE = 0.02

# Lists needed by most blocks count once per block if they total at most this fraction of capacity.
_COMMON_SHARE = 0.16

# Unused lists are pruned before any shuffle once they make up this fraction of the right matrix.
_UNUSED_SHARE = 0.25

# Approximate task memory cost of one left-matrix entry, relative to one list entry.
_LEFT_WEIGHT = 16

# The same relative cost for an entry of either matrix in a key-partitioned block.
_PART_WEIGHT = 4

# Bulky rows with more keys than this also use partial sums, so no task expands a whole row at once.
_LONG_ROW = 200

# Maximum fraction of a tile that one column's partial sums may occupy.
_COLUMN_SHARE = 0.125

# Minimum capacity of a key-partitioned block or tile; smaller ones do not justify the task overhead.
_MIN_CAPACITY = 4_096


class _Cut(NamedTuple):
    """Heavy-row partitioning: sum in ``blocks`` by key, merge in ``bands`` by ``strips`` tiles."""

    capacity: int
    rows: int
    blocks: int
    bands: int
    strips: int

    @classmethod
    def of(cls, left: DataFrame, rows: int, n_entries: int, terms: int) -> "_Cut":
        """Choose the block, band and strip counts for the given workload.

        A column has at most one partial sum per row and block; bands split these across tiles.
        """
        capacity = max(BLOCK_ENTRIES.of(left), _MIN_CAPACITY)
        min_partitions = min(get_parallelism(left), _MAX_COPIES)
        blocks = max(ceil(n_entries * _PART_WEIGHT / capacity), min_partitions)
        tiles = max(ceil(terms / capacity), min_partitions)
        bands = min(ceil(rows * blocks / (capacity * _COLUMN_SHARE)), rows, tiles)
        return cls(capacity, rows, blocks, bands, ceil(tiles / bands))


def top_cells(
    left: DataFrame,
    right: DataFrame,
    rule: CellRule,
    k: int | None,
    exclude: str | None = None,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return the product's top ``k`` cells per row as ``row, column, score, support, rank``.

    Ties are broken by ascending column. With ``k=None``, all scored cells are returned unranked.
    A rule with several scores returns the top cells for each score, identified by ``ranking``.
    A rule that ranks by column returns the top cells per column, with ties broken by ascending row.

    :param exclude: a column of ``left`` holding the column IDs to exclude from each row's ranking.
    :param wanted: distinct ``row, column`` cells to look up. Those with a score are added with
        rank 0, whether or not they also appear in the top ``k``.
    """
    if rule.fuse and wanted is not None:
        raise ValueError("A fused score is only defined for the cells that are ranked")
    if rule.by_column and not (
        callable(rule.score) and wanted is None and rule.prefer is None
    ):
        raise ValueError(
            "Columns are ranked by a single score, without wanted or preferred cells"
        )
    column_type = right.schema[COLUMN].dataType
    typed_null = F.lit(None).cast(column_type)
    excluded = F.col(exclude).cast(column_type) if exclude else typed_null
    left = left.withColumns({EXCLUDED: excluded, WANTED: typed_null})
    if wanted is not None:
        wanted_cells = wanted.select(
            ROW, F.col(COLUMN).cast(column_type).alias(WANTED)
        ).dropna()
        left = left.unionByName(wanted_cells, allowMissingColumns=True)

    capacity = BLOCK_ENTRIES.of(left)
    n_left, n_right = _count_entries(left, right)
    if not n_left or not n_right:
        cells = _multiply_small(left, right, rule, k, n_left=0).limit(0)
    elif max(n_left, n_right) <= capacity:
        cells = _multiply_small(left, right, rule, k, n_left)
    else:
        cells = _multiply_large(left, right, rule, k, n_right)
    if k is None:
        return cells.drop(RANK)
    if rule.by_column:
        order = [rule.comparable(F.col(SCORE)).desc(), ROW]
        return top_per_group(cells.drop(RANK), [COLUMN], order, k)
    return cells


def _multiply_small(
    left: DataFrame, right: DataFrame, rule: CellRule, k: int | None, n_left: int
) -> DataFrame:
    """Multiply small matrices by replicating the right matrix to every block.

    No row can overflow a block, and replicating every list is cheaper than finding those needed.
    """
    blocks = _choose_num_blocks(left, n_left, load=0)
    all_block_ids = F.lit(list(range(blocks)))
    lists = _explode_blocks(
        _collect_lists(right.repartition(blocks, KEY), KEY).withColumn(
            BLOCKS, all_block_ids
        )
    )
    bucketed_left = left.withColumn(BLOCK, bucket([ROW], blocks))
    return _by_blocks(bucketed_left, lists, blocks, rule, k, packed=False)


def _multiply_large(
    left: DataFrame, right: DataFrame, rule: CellRule, k: int | None, n_right: int
) -> DataFrame:
    """Estimate row loads, then multiply light rows in blocks and split heavy rows across tasks.

    A row's load is the memory it adds to its block: its own entries, plus the lists they reference
    unless the whole right matrix already fits in a block.
    """
    capacity = BLOCK_ENTRIES.of(left)
    right_fits = n_right <= capacity
    use_partial_sums = not (rule.fuse or rule.prefer)
    is_heavy = F.col(_LOAD) > capacity * _HEAVY_SHARE
    if right_fits:
        entry_loads = left.withColumns(
            {_LOAD: F.lit(1), _ANCHOR: F.lit(None).cast("long")}
        )
        light_right = right
    else:
        key_loads = _compute_key_loads(left, right)
        entry_loads = lookup_join(left.select(ROW, KEY), key_loads, KEY, "left").fillna(
            {_LOAD: 1}
        )
        right, n_right = _prune_unused_lists(right, key_loads, n_right)
        light_right = lookup_join(
            right, materialize(key_loads.where(is_heavy)), KEY, "left_anti"
        )
    row_loads = materialize(
        entry_loads.groupBy(ROW).agg(
            F.sum(_LOAD).alias(_LOAD),
            F.count(KEY).alias(ROW_SIZE),
            F.count("*").alias("entries"),
            F.max(_ANCHOR).alias(_ANCHOR),
        )
    )
    if use_partial_sums:
        is_heavy |= (F.col(_LOAD) > capacity * _BULKY_SHARE) & (
            F.col(ROW_SIZE) > _LONG_ROW
        )
    sum_exprs = (
        F.sum(F.when(condition, F.col(name)).otherwise(0))
        for condition in (~is_heavy, is_heavy)
        for name in ("entries", _LOAD)
    )
    totals = row_loads.agg(*sum_exprs, F.count_if(is_heavy)).first()
    light_entries, light_load, heavy_entries, heavy_load, n_heavy = totals
    heavy_rows = row_loads.where(is_heavy).select(ROW, ROW_SIZE)
    light_left = left
    if n_heavy:
        heavy_rows = number_rows(heavy_rows, [F.desc(ROW_SIZE), ROW], NUMBER, start=0)
        light_left = lookup_join(left, heavy_rows, ROW, "left_anti")

    if not right_fits:
        light_load = _estimate_deduplicated_load(light_load, key_loads)
    blocks = _choose_num_blocks(left, light_entries, light_load)
    log.info("Multiplying in %d blocks; %d heavy rows are spread out", blocks, n_heavy)
    if right_fits:
        light_left = light_left.withColumn(BLOCK, bucket([ROW], blocks))
    else:
        light_left = materialize(
            lookup_join(
                light_left,
                _assign_rows_to_blocks(row_loads.where(~is_heavy), blocks),
                ROW,
            )
        )
    key_blocks = materialize(light_left.select(KEY, BLOCK).dropna().distinct())
    packed = blocks > _MAX_COPIES or not right_fits
    cells = _by_blocks(
        light_left, _replicate_lists(light_right, key_blocks), blocks, rule, k, packed
    )
    if not n_heavy:
        return cells

    heavy_left = lookup_join(left, heavy_rows, ROW)
    if not use_partial_sums:
        heavy_cells = _multiply_by_join(
            materialize(heavy_left.drop(NUMBER)), right, rule, k
        )
        return cells.unionByName(heavy_cells, allowMissingColumns=True)
    if right_fits or heavy_load < n_right:
        key_loads = _compute_key_loads(heavy_left, right).where(F.col(_USERS) > 0)
        right = lookup_join(right, materialize(key_loads.select(KEY)), KEY, "left_semi")
        load_exprs = F.sum(_LOAD), F.sum(F.col(_LOAD) * F.col(_USERS))
        n_right, heavy_load = key_loads.agg(*map(F.zeroifnull, load_exprs)).first()
    layout = _Cut.of(left, n_heavy, heavy_entries + n_right, heavy_load)
    return cells.unionByName(
        _multiply_by_partial_sums(heavy_left, right, key_loads, layout, rule, k)
    )


def _assign_rows_to_blocks(row_loads: DataFrame, blocks: int) -> DataFrame:
    """Return ``row, block`` assignments for the light rows, balancing load across blocks.

    Rows with the same anchor tend to need the same lists, so they are co-located, provided their
    combined load is guaranteed to stay light. Other bulky rows are assigned round-robin, largest
    first, because with hashing the worst-case skew grows with the number of blocks.
    """
    capacity = BLOCK_ENTRIES.of(row_loads)
    anchor_load = F.col(_LOAD) * F.shiftright(_ANCHOR, _ANCHOR_BITS)
    is_anchored = F.coalesce(anchor_load <= capacity * _HEAVY_SHARE, F.lit(False))
    is_bulky = ~is_anchored & (F.col(_LOAD) > capacity * _BULKY_SHARE)
    hash_bucket = F.when(is_anchored, bucket([_ANCHOR], blocks)).otherwise(
        bucket([ROW], blocks)
    )
    hashed_rows = row_loads.where(~is_bulky).select(ROW, hash_bucket.alias(BLOCK))
    round_robin_rows = number_rows(
        row_loads.where(is_bulky).select(ROW, _LOAD), [F.desc(_LOAD), ROW]
    )
    return hashed_rows.union(
        round_robin_rows.select(ROW, (F.col(RANK) % blocks).cast("int"))
    )


def _choose_num_blocks(left: DataFrame, n_entries: int, load: int) -> int:
    """Choose a block count from the left entry count, total ``load`` and available parallelism."""
    required_blocks = ceil(max(n_entries * _LEFT_WEIGHT, load) / BLOCK_ENTRIES.of(left))
    return max(min(required_blocks, n_entries), min(get_parallelism(left), _MAX_COPIES))


def _estimate_deduplicated_load(load: int, key_loads: DataFrame) -> int:
    """Re-estimate ``load``, counting each common list once per block rather than once per row."""
    capacity = BLOCK_ENTRIES.of(key_loads)
    is_common = F.col(_USERS) > load / capacity
    load_exprs = F.when(is_common, F.col(_LOAD)), F.when(
        ~is_common, F.col(_LOAD) * F.col(_USERS)
    )
    common_load, other_load = key_loads.agg(
        *(F.zeroifnull(F.sum(expr)) for expr in load_exprs)
    ).first()
    if common_load > capacity * _COMMON_SHARE:
        return load
    return min(load, ceil(other_load * capacity / (capacity - common_load)))


def _compute_key_loads(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``key, load, users, anchor`` for each key of the right matrix.

    ``load`` and ``users`` count the key's right and left entries. A row's anchor is the maximum over
    its keys. A key with more rows than there are blocks has no anchor, as most blocks need it anyway.
    """
    is_left = F.col("is_left")
    tagged_keys = left.select(KEY, F.lit(True).alias("is_left")).union(
        right.select(KEY, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(KEY).agg(F.count_if(~is_left), F.count_if(is_left))
    key_counts = materialize(
        key_counts.toDF(KEY, _LOAD, _USERS).where(F.col(_LOAD) > 0)
    )
    terms = key_counts.agg(F.sum(F.col(_LOAD) * F.col(_USERS))).first()[0] or 0
    is_rare = F.col(_USERS).between(2, terms // BLOCK_ENTRIES.of(left))
    anchor = F.shiftleft(_USERS, _ANCHOR_BITS) + bucket([KEY], 2**_ANCHOR_BITS)
    return key_counts.withColumn(_ANCHOR, F.when(is_rare, anchor))


def _prune_unused_lists(
    right: DataFrame, key_loads: DataFrame, n_right: int
) -> tuple[DataFrame, int]:
    """Prune unreferenced lists with a Bloom filter if they make up enough of ``right``.

    Return the matrix and its approximate entry count. False positives may keep a few unused lists.
    """
    used_keys = key_loads.where(F.col(_USERS) > 0)
    n_used = used_keys.agg(F.zeroifnull(F.sum(_LOAD))).first()[0]
    if n_used > n_right * (1 - _UNUSED_SHARE):
        return right, n_right
    pruned, _ = split_by_bloom_filter(
        right, used_keys.select(F.col(KEY).cast(right.schema[KEY].dataType)), KEY
    )
    return materialize(pruned), n_used


def _by_blocks(
    left: DataFrame,
    lists: DataFrame,
    blocks: int,
    rule: CellRule,
    k: int | None,
    packed: bool,
) -> DataFrame:
    """Co-partition rows and lists by block, and multiply each block in one task."""
    if packed:
        # Keep only the first replica of each list; the others are created during packing.
        first_replicas = lists.where(F.col(BLOCK) == F.col(BLOCKS)[0]).drop(BLOCK)
        kernel_input = pack_rows(left).union(
            first_replicas.mapInArrow(pack_lists, PAYLOAD_SCHEMA)
        )
        kernel = multiply_parcels
    else:
        # Pad with empty arrays, because Spark is very slow to convert consecutive nulls to Arrow.
        list_schema = lists.drop(BLOCK, BLOCKS, KEY).schema
        empty_arrays = {
            field.name: F.array().cast(field.dataType) for field in list_schema
        }
        kernel_input = left.withColumns(empty_arrays).unionByName(
            lists.drop(BLOCKS), allowMissingColumns=True
        )
        kernel = multiply_stream
    return _run_kernel(kernel, kernel_input, blocks, left, rule, k)


def _run_kernel(
    kernel: Callable,
    kernel_input: DataFrame,
    blocks: int,
    left: DataFrame,
    rule: CellRule,
    k: int | None,
) -> DataFrame:
    """Run ``kernel`` on each block and return the selected cells, using ``left``'s ID types."""
    schema = (
        StructType()
        .add(ROW, left.schema[ROW].dataType)
        .add(COLUMN, left.schema[WANTED].dataType)
        .add(SCORE, "double")
        .add(SUPPORT, "long")
        .add(RANK, "integer")
    )
    if rule.has_rankings:
        schema.add(RANKING, "integer")
    arrow_schema = to_arrow_schema(schema)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (cells.cast(arrow_schema) for cells in kernel(batches, rule, k))

    # Each block is its own partition, so the task's input needs no sorting or grouping.
    return (
        kernel_input.repartitionById(blocks, BLOCK)
        .drop(BLOCK)
        .mapInArrow(multiply, schema)
    )


def _multiply_by_partial_sums(
    left: DataFrame,
    right: DataFrame,
    key_loads: DataFrame,
    layout: _Cut,
    rule: CellRule,
    k: int | None,
) -> DataFrame:
    """Multiply numbered rows of any load by summing per key block and merging per tile."""
    band_offset = (F.col(NUMBER) % layout.bands * layout.strips).cast("int")
    entries = left.dropna(subset=KEY)
    partial_sums = _copartition_by_key(
        entries.select(KEY, X, F.col(NUMBER).cast("int"), band_offset.alias(BAND)),
        right.dropna(subset=KEY).withColumn(STRIP, bucket([COLUMN], layout.strips)),
        key_loads,
        layout,
    ).mapInArrow(partial(sum_parts, rule=rule), PAYLOAD_SCHEMA)

    rows = entries.drop(KEY, X, EXCLUDED, WANTED).distinct()
    rows = rows.withColumn(
        BLOCK, F.explode(F.sequence(band_offset, band_offset + layout.strips - 1))
    )
    column = F.coalesce(EXCLUDED, WANTED)
    flagged_cells = left.where(column.isNotNull()).withColumn(
        BLOCK, band_offset + bucket([column], layout.strips)
    )
    flagged_cells = flagged_cells.select(ROW, EXCLUDED, WANTED, BLOCK).distinct()
    kernel_input = partial_sums.union(
        pack_rows(rows.unionByName(flagged_cells, allowMissingColumns=True))
    )
    cells = _run_kernel(
        merge_parts, kernel_input, layout.bands * layout.strips, left, rule, k
    )
    if k is None or rule.by_column:
        return cells

    # Give each wanted cell its own group, so the top-k filter across tiles always retains it.
    cells = cells.withColumn(WANTED, F.when(F.col(RANK) == WANTED_RANK, F.col(COLUMN)))
    group_cols = [ROW, WANTED, RANKING] if rule.has_rankings else [ROW, WANTED]
    top_k = top_per_group(
        cells, group_cols, [rule.comparable(F.col(SCORE)).desc(), COLUMN], max(k, 1)
    )
    rank = F.when(F.isnull(WANTED), F.col(RANK)).otherwise(WANTED_RANK)
    return top_k.withColumn(RANK, rank).drop(WANTED)


def _copartition_by_key(
    left: DataFrame, right: DataFrame, key_loads: DataFrame, layout: _Cut
) -> DataFrame:
    """Pack and co-partition both matrices so each left/right pair with the same key is co-located.

    Skewed keys are salted: a long list is split across several blocks, and the key's left entries
    are replicated to each.
    """
    weight = F.greatest(F.least(_USERS, F.lit(layout.rows)), F.lit(_PART_WEIGHT))
    n_salts = F.ceil(F.col(_LOAD) * weight / (layout.capacity * _HEAVY_SHARE))
    n_salts = F.least(n_salts, F.lit(layout.blocks)).cast("int")
    skewed_keys = materialize(
        key_loads.where(n_salts > 1).select(KEY, n_salts.alias(_SPREAD))
    )

    def salt_and_pack(entries: DataFrame, salt: Column) -> DataFrame:
        entries = lookup_join(entries, skewed_keys, KEY, "left").fillna({_SPREAD: 1})
        block = (bucket([KEY], layout.blocks) + F.col(BLOCK)) % layout.blocks
        return pack_rows(
            entries.withColumn(BLOCK, salt).withColumn(BLOCK, block).drop(_SPREAD)
        )

    all_salts = F.explode(F.sequence(F.lit(0), F.col(_SPREAD) - 1))
    payloads = salt_and_pack(left, all_salts).union(
        salt_and_pack(right, bucket([KEY, COLUMN], F.col(_SPREAD)))
    )
    return payloads.repartitionById(layout.blocks, BLOCK).drop(BLOCK)


def _multiply_by_join(
    left: DataFrame, right: DataFrame, rule: CellRule, k: int | None
) -> DataFrame:
    """Multiply using a tiled join and an aggregation, which handles rows of any load."""
    terms = tiled_join(left.drop(EXCLUDED, WANTED), right, KEY)
    sums = terms.groupBy(*terms.drop(KEY, X, Y).columns).agg(
        F.count("*").cast("double").alias(SUPPORT),
        *(
            F.sum(term(F.col(X), F.col(Y))).alias(name)
            for name, term in rule.terms.items()
        ),
    )
    scores, support = rule.evaluate({name: F.col(name) for name in sums.columns})
    if rule.fuse:
        sums = sums.join(
            left.select(ROW, EXCLUDED).toDF(ROW, COLUMN), [ROW, COLUMN], "left_anti"
        )
        ranks = [_rank_in_row(rule.comparable(score)) for score in scores]
        scores = [
            rule.fuse({name: F.col(name) for name in sums.columns}, scores, ranks)
        ]
    exploded_scores = F.posexplode(F.array(scores)).alias(RANKING, SCORE)
    score = exploded_scores if rule.has_rankings else scores[0].alias(SCORE)
    tiebreakers = [rule.prefer] if rule.prefer else []
    cells = sums.select(
        ROW, COLUMN, score, support.cast("long").alias(SUPPORT), *tiebreakers
    )

    def filter_scored_cells(filter_col: str, how: str) -> DataFrame:
        flagged_cells = left.select(ROW, F.col(filter_col).alias(COLUMN)).distinct()
        return cells.dropna(subset=SCORE).join(flagged_cells, [ROW, COLUMN], how)

    candidates = filter_scored_cells(EXCLUDED, "left_anti")
    if k is not None and not rule.by_column:
        group_cols = [ROW, RANKING] if rule.has_rankings else [ROW]
        order = [
            rule.comparable(F.col(SCORE)).desc(),
            *map(F.desc, tiebreakers),
            COLUMN,
        ]
        candidates = top_per_group(candidates, group_cols, order, k)
    wanted = filter_scored_cells(WANTED, "left_semi").withColumn(
        RANK, F.lit(WANTED_RANK)
    )
    return wanted.unionByName(candidates, allowMissingColumns=True).drop(*tiebreakers)


def _rank_in_row(score: Column) -> Column:
    window = Window.partitionBy(ROW).orderBy(score.desc(), COLUMN)
    return F.when(score.isNotNull(), F.row_number().over(window))


def _replicate_lists(right: DataFrame, key_blocks: DataFrame) -> DataFrame:
    """Replicate each key's list to every block that needs it.

    A long list needed by many blocks is replicated in tiles, each covering a subset of the entries
    and blocks, so that no task writes much more than one block's capacity for a single key.
    """
    entries, destinations = tile(right, key_blocks, [KEY], BLOCK_ENTRIES.of(right))
    destinations = destinations.groupBy(KEY, *TILE).agg(
        F.collect_list(BLOCK).alias(BLOCKS)
    )
    return _explode_blocks(
        _collect_lists(entries, KEY, *TILE)
        .hint("merge")
        .join(destinations, [KEY, *TILE])
        .drop(*TILE)
    )


def _explode_blocks(lists: DataFrame) -> DataFrame:
    """Explode ``blocks`` into one row per list and destination ``block``."""
    return lists.withColumn(BLOCK, F.explode(BLOCKS))


def _collect_lists(right: DataFrame, *group_cols: str) -> DataFrame:
    """Collect each group's entries into arrays. Callers must ensure each list fits in a block."""
    value_cols = right.drop(*group_cols).columns
    lists = right.groupBy(*group_cols).agg(
        F.collect_list(F.struct(value_cols)).alias("entries")
    )
    return lists.select(
        *group_cols, *(F.col("entries")[name].alias(name) for name in value_cols)
    )


def _count_entries(left: DataFrame, right: DataFrame) -> tuple[int, int]:
    tagged = left.select(F.lit(True).alias("is_left")).union(right.select(F.lit(False)))
    return tuple(
        tagged.agg(F.count_if("is_left"), F.count_if(~F.col("is_left"))).first()
    )
