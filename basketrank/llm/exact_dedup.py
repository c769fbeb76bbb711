"""Exact deduplication by block naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id
(its ``name``). Adjacent ids are paired and the pairs are assigned ids in the same way, level by
level, until each text has a single id. Ids are based on content comparison, so different texts
never collide.

Only the first level shuffles text. Each further level shuffles half as many rows as the one before.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrank.llm.arrays import concat_ranges, split_batches
from basketrank.llm.documents import (
    COPIES,
    DOC_ID,
    KEPT,
    KEY,
    KEY_TYPE,
    N_CHARS,
    TEXT,
    document_key,
    filter_kept_documents,
    expand_verdicts,
    text_bytes,
    text_or_empty,
)
from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize_with_cleanup, materialize

BLOCK_BYTES = 2048

_WHITE_SPACE = b" \t\n\v\f\r"
_IDENTITY = "identity"
_DIGEST = "digest"
_CONTENT = "content"
_NAME = "name"

# Document-level columns carried by every unit (a block or a pair of ids).
_OWNER = (KEY, N_CHARS, _DIGEST)
_BLOCKS = (
    f"{KEY} {KEY_TYPE}, {N_CHARS} int, {_DIGEST} binary, "
    f"n_units long, position long, {_CONTENT} binary"
)

# Low bits of a unit id that hold its sequence number. The bits above hold the partition id.
_NAME_BITS = 33
_BATCH_BYTES = 8 << 20


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row.

    Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one group.
    Each group keeps the row with the most code points, breaking ties by smallest id, nulls last.
    Duplicate rows all count toward the group size, and at most one is kept. Longer texts only
    require more levels. Other columns are dropped, and empty input produces no rows.

    ``text_sha256`` is the digest of the text with whitespace removed. It is not used for matching.
    """
    verdicts = expand_verdicts(_compute_dedup_verdicts(docs, block_bytes))
    digest = F.lower(F.hex(_DIGEST)).alias("text_sha256")
    return verdicts.select(DOC_ID, "keep_id", "group_size", KEPT, digest)


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` marks as kept, unchanged."""
    return filter_kept_documents(docs, _compute_dedup_verdicts(docs, block_bytes))


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``key, n_chars, digest, identity, copies``, with one identity per distinct text.

    An identity consists of the level at which a text was reduced to a single id, and that id.
    Identities are not comparable across calls.
    """
    if block_bytes < 1:
        raise ValueError(f"block_bytes must be positive, not {block_bytes}")
    texts = docs.select(
        document_key(), F.length(text_or_empty()).alias(N_CHARS), text_bytes()
    )
    blocks = texts.mapInArrow(partial(_split_into_blocks, block_bytes), _BLOCKS)
    levels = [_assign_unit_ids(blocks.withColumn(COPIES, F.lit(1).cast("long")))]
    max_blocks = levels[0].agg(F.max("n_units")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            _assign_unit_ids(
                _pair_adjacent_units(levels[-1].filter(F.col("n_units") > 1))
            )
        )

    roots_by_level = (
        units.filter(F.col("n_units") == 1).select(
            *_OWNER,
            F.struct(F.lit(level).alias("level"), _NAME).alias(_IDENTITY),
            COPIES,
        )
        for level, units in enumerate(levels)
    )
    content_ids = reduce(DataFrame.unionByName, roots_by_level)
    return content_ids.groupBy(*_OWNER, _IDENTITY).agg(F.sum(COPIES).alias(COPIES))


def _compute_dedup_verdicts(docs: DataFrame, block_bytes: int) -> DataFrame:
    def build_verdicts() -> DataFrame:
        content_ids = materialize(assign_content_ids(docs, block_bytes))
        keep_key = F.min_by(KEY, F.struct(-F.col(N_CHARS), KEY)).alias("keeper")
        groups = content_ids.groupBy(_IDENTITY).agg(
            keep_key, F.sum(COPIES).alias("group_size")
        )
        duplicate_groups = materialize(groups.filter(F.col("group_size") > 1))
        keep_key = F.coalesce("keeper", KEY)
        return lookup_join(content_ids, duplicate_groups, _IDENTITY, "left").select(
            KEY,
            COPIES,
            _DIGEST,
            keep_key[DOC_ID].alias("keep_id"),
            F.coalesce("group_size", COPIES).alias("group_size"),
            (keep_key == F.col(KEY)).alias(KEPT),
        )

    return materialize_with_cleanup(docs.sparkSession, build_verdicts)


def _split_into_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove whitespace and split each text into blocks. An empty text yields one empty block."""
    for batch in split_batches(batches, TEXT, _BATCH_BYTES):
        texts = [text.translate(None, _WHITE_SPACE) for text in batch[TEXT].to_pylist()]
        blocks = [
            [text[i : i + size] for i in range(0, len(text) or 1, size)]
            for text in texts
        ]
        n_blocks = np.array([len(doc) for doc in blocks])
        doc_idx = np.repeat(np.arange(len(texts)), n_blocks)
        yield pa.record_batch(
            {
                KEY: batch[KEY].take(doc_idx),
                N_CHARS: batch[N_CHARS].take(doc_idx),
                _DIGEST: pa.array(
                    [hashlib.sha256(text).digest() for text in texts]
                ).take(doc_idx),
                "n_units": n_blocks[doc_idx],
                "position": concat_ranges(np.zeros_like(n_blocks), n_blocks),
                _CONTENT: pa.array(
                    [block for doc in blocks for block in doc], pa.binary()
                ),
            }
        )


def _pair_adjacent_units(units: DataFrame) -> DataFrame:
    """Build the next level by concatenating adjacent ids. An unpaired last id is its own unit."""
    is_left = F.col("position") % 2 == 0
    left, right = (F.max(F.when(side, F.col(_NAME))) for side in (is_left, ~is_left))
    return units.groupBy(
        *_OWNER,
        F.shiftright(F.col("n_units") + 1, 1).alias("n_units"),
        F.shiftright("position", 1).alias("position"),
    ).agg(
        F.concat_ws(",", left, right).cast("binary").alias(_CONTENT),
        F.sum(F.when(is_left, F.col(COPIES))).alias(COPIES),
    )


def _assign_unit_ids(units: DataFrame) -> DataFrame:
    """Replace each unit's ``content`` with an integer id in the ``name`` column.

    The content hash only routes units to range partitions, which keeps the sampled range keys
    short. A salt spreads skewed content across partitions. Each of them assigns its own id, and
    these are then resolved to the smallest one.
    """
    salted_units = units.withColumns(
        {
            "route": _route(),
            "spread": F.xxhash64(KEY, "position", F.spark_partition_id()),
        }
    )
    sorted_units = (
        salted_units.repartitionByRange("route", "spread")
        .drop("spread")
        .sortWithinPartitions("route", _CONTENT)
    )
    schema = sorted_units.withColumnRenamed("route", _NAME).schema.simpleString()
    indexed_units = materialize(
        sorted_units.mapInArrow(_index_distinct_contents, schema)
    )

    boundaries = indexed_units.filter(F.col(_CONTENT).isNotNull())
    ids = boundaries.select(
        _NAME, F.min(_NAME).over(Window.partitionBy(_CONTENT)).alias("least")
    )
    id_mapping = materialize(ids.filter(F.col("least") < F.col(_NAME)))
    joined = lookup_join(indexed_units.drop(_CONTENT), id_mapping, _NAME, "left")
    return joined.withColumn(_NAME, F.coalesce("least", _NAME)).drop("least")


def _route() -> Column:
    return F.xxhash64(_CONTENT)


def _index_distinct_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign sequential ids to the distinct contents of a sorted partition.

    Content whose hash may also occur in another partition is retained on the first row with its id.
    All other content is set to null.
    """
    last_id = TaskContext.get().partitionId() << _NAME_BITS
    last_content = None
    for batch in filter(len, batches):
        contents = batch[_CONTENT]
        hashes = batch["route"].to_numpy()
        changes = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_new = np.append(contents[0].as_py() != last_content, changes)
        ids = last_id + np.cumsum(is_new)
        is_boundary = is_new & ((hashes == hashes[0]) | (hashes == hashes[-1]))
        columns = dict(zip(batch.schema.names, batch.columns))
        columns |= {_CONTENT: pc.if_else(is_boundary, contents, None), "route": ids}
        yield pa.record_batch(columns).rename_columns({"route": _NAME})
        last_id = ids[-1]
        last_content = contents[-1].as_py()
