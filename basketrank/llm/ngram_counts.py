"""N-gram counting for a Kneser-Ney model, with one shuffle per order.

Words are counted first and assigned ids so that frequent words get small ids. Tasks then aggregate
the highest-order n-grams of their texts and shuffle them to their shards as compressed blocks, a
few bytes per n-gram. Each shard's task merges the counts, writes its sorted hash array, and emits
the inputs for the next lower order: continuation counts per suffix and follower counts per context.

N-grams are partitioned by the hash of the full n-gram and pre-aggregated before every shuffle, so
frequent words and passages do not cause skew. No n-grams are pruned.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketrank.llm.arrays import (
    hash_columns,
    hash_words,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_runs,
    split_batches,
)
from basketrank.llm.documents import TEXT, text_bytes
from basketrank.llm.hash_arrays import ShardedHashTable, get_shard_ids, write_shard
from basketrank.plans.limits import get_parallelism
from basketrank.plans.scratch import materialize, scratch_scope, short_lived_shuffles

Columns = list[np.ndarray]

BATCH_BYTES = 4 << 20
# Number of batches aggregated and emitted together. Larger blocks use fewer bytes per n-gram.
BATCHES_PER_FLUSH = 4

# Hash of the end token appended to every text.
_END_TOKEN_HASH = 0
# Word ids: 0 is out-of-vocabulary, 1 is the start token, and vocabulary ids begin at 2.
_START, _FIRST_WORD = 1, 2
# Reserved order under which the vocabulary is stored alongside the n-grams.
_VOCABULARY_ORDER = 0

# Metadata for a written shard. ``histogram[k]`` is the number of entries with count ``k`` (the
# last bin covers five or more), and ``total`` is the sum of all counts in the shard.
_SHARD_METADATA_TYPE = pa.struct(
    {
        "order": pa.int32(),
        "shard": pa.int32(),
        "file": pa.string(),
        "total": pa.int64(),
        "histogram": pa.list_(pa.int64()),
    }
)
# Each row is either an n-gram block for a shard or shard metadata forwarded to the end of the job.
_MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "n_grams": pa.int64(),
        "block": pa.list_(pa.list_(pa.binary())),
        "receipt": _SHARD_METADATA_TYPE,
    }
)


@dataclass(frozen=True)
class NgramCounts:
    """Stored n-gram counts for orders 1 to ``order``, with per-shard metadata in ``receipts``.

    Highest-order n-grams store their raw ``count``. Lower orders store the continuation count
    (distinct preceding words), then the total count of the n-grams that extend them to the right,
    and the number of those extensions with a count of one, two, and three or more.
    """

    folder: str
    order: int
    shard_bits: int
    receipts: Sequence[dict] = ()

    def table(self, order: int) -> ShardedHashTable:
        """Return the count table for ``order``, keyed by the hash of each n-gram's word ids."""
        return self._open(order, width=1 if order == self.order else 5)

    def vocabulary(self) -> ShardedHashTable:
        """Return the table of token ids and counts, keyed by token hash."""
        return self._open(_VOCABULARY_ORDER, width=2)

    def histogram(self, order: int) -> np.ndarray:
        """Return the number of n-grams with a count of 0, 1, 2, 3, 4, and 5 or more."""
        return sum(
            (np.array(meta["histogram"]) for meta in self._of(order)),
            np.zeros(6, np.int64),
        )

    def total(self, order: int = _VOCABULARY_ORDER) -> int:
        """Return the sum of the counts for ``order``, or the total token count by default."""
        return sum(meta["total"] for meta in self._of(order))

    def number_tokens(
        self, vocabulary: ShardedHashTable, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts as word ids, left-padding each text with ``order - 1`` start tokens.

        Also return each token's position in the output, its corpus count, and the tokens per text.
        """
        tokens, n_tokens = _hash_tokens(texts)
        word_ids, counts = vocabulary.find(tokens).T
        offsets = sizes_to_offsets(n_tokens + self.order - 1)
        positions = concat_ranges(offsets[:-1] + self.order - 1, n_tokens)
        encoded = np.full(offsets[-1], _START, np.uint64)
        encoded[positions] = word_ids
        return encoded, positions, counts, n_tokens

    def _of(self, order: int) -> list[dict]:
        return [meta for meta in self.receipts if meta["order"] == order]

    def _open(self, order: int, width: int) -> ShardedHashTable:
        files = {meta["shard"]: meta["file"] for meta in self._of(order)}
        return ShardedHashTable(self.folder, files, self.shard_bits, width)


def count_ngrams(
    docs: DataFrame, folder: str, order: int, shard_tokens: int
) -> NgramCounts:
    """Count n-grams and write them to ``folder``, with one shard per ``shard_tokens`` tokens."""
    texts = docs.select(text_bytes())
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    with scratch_scope(docs.sparkSession), short_lived_shuffles(docs.sparkSession):
        partial_counts = texts.mapInArrow(_count_words, "word long, count long")
        words = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_tokens = words.agg(F.sum("count")).first()[0] or 0
        shard_bits = math.ceil(
            math.log2(max(n_tokens / shard_tokens, get_parallelism(docs), 2))
        )
        counts, n_shards = NgramCounts(folder, order, shard_bits), 1 << shard_bits
        shard = F.shiftrightunsigned("word", 64 - shard_bits).cast("int")
        partitioned = words.repartitionById(n_shards, shard)
        counts = _with_shard_metadata(
            counts,
            partitioned.mapInArrow(partial(_write_vocabulary_shard, counts), schema),
        )

    messages = texts.mapInArrow(partial(_emit_highest_order_ngrams, counts), schema)
    for n in range(order, 0, -1):
        partitioned = messages.repartitionById(n_shards, F.col("shard"))
        messages = partitioned.mapInArrow(
            partial(_write_ngram_shard, counts, n), schema
        )
    return _with_shard_metadata(counts, messages)


def _with_shard_metadata(counts: NgramCounts, messages: DataFrame) -> NgramCounts:
    metadata = [row.asDict() for row in messages.select("receipt.*").collect()]
    return replace(counts, receipts=[*counts.receipts, *metadata])


def _hash_tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, n_words = hash_words([text.lower() for text in texts])
    return np.insert(words, np.cumsum(n_words), _END_TOKEN_HASH), n_words + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, TEXT, BATCH_BYTES):
        words, counts = np.unique(
            _hash_tokens(batch[TEXT].to_pylist())[0], return_counts=True
        )
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _write_vocabulary_shard(
    model: NgramCounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if non_empty := list(filter(len, batches)):
        words, counts = (
            column.to_numpy() for column in pa.Table.from_batches(non_empty).columns
        )
        sort_idx = np.argsort(words.view(np.uint64))
        hashes = words.view(np.uint64)[sort_idx]
        counts = counts[sort_idx]
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        word_ids = (
            _FIRST_WORD + (ranks << model.shard_bits) + TaskContext.get().partitionId()
        )
        file = write_shard(
            model.folder, hashes, [word_ids, counts], model.shard_bits, False
        )
        yield _build_shard_metadata(_VOCABULARY_ORDER, file, counts)


def _emit_highest_order_ngrams(
    model: NgramCounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = model.vocabulary()

    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        encoded, positions, _, _ = model.number_tokens(
            vocabulary, batch[TEXT].to_pylist()
        )
        encoded = _downcast(encoded)
        return [encoded[positions - lag] for lag in reversed(range(model.order))]

    ngram_batches = map(extract_ngrams, split_batches(batches, TEXT, BATCH_BYTES))
    for batch_group in batched(ngram_batches, BATCHES_PER_FLUSH):
        words = [np.concatenate(parts) for parts in zip(*batch_group)]
        yield _build_shard_blocks(
            words, [np.ones(len(words[0]), np.uint8)], model.shard_bits
        )


def _write_ngram_shard(
    model: NgramCounts, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = []
    for batch in batches:
        yield batch.filter(batch["receipt"].is_valid())
        block_rows = batch.select(["n_grams", "block"]).drop_null().to_pylist()
        blocks += [_unpack_block(row["block"], row["n_grams"]) for row in block_rows]
    if not blocks:
        return
    columns = [np.concatenate(parts) for parts in zip(*blocks)]
    hashes, words, sums = _aggregate_ngram_counts(columns[:order], columns[order:])
    del blocks, columns
    counts = sums[0]
    yield _build_shard_metadata(
        order, write_shard(model.folder, hashes, sums, model.shard_bits, True), counts
    )
    # A run of start tokens is stored as a context, but never occurs as an n-gram.
    words, counts = [col[counts > 0] for col in words], counts[counts > 0]
    if order > 1 and len(counts):
        ones = np.ones(len(counts), np.uint8)
        zeros = np.zeros(len(counts), np.uint8)
        context_counts = [zeros, counts, counts == 1, counts == 2, counts >= 3]
        yield _build_shard_blocks(
            words[1:], [ones, zeros, zeros, zeros, zeros], model.shard_bits
        )
        yield _build_shard_blocks(words[:-1], context_counts, model.shard_bits)


def _build_shard_metadata(order: int, file: str, counts: np.ndarray) -> pa.RecordBatch:
    shard = TaskContext.get().partitionId()
    histogram = np.bincount(
        np.minimum(counts, 5).astype(np.int64), minlength=6
    ).tolist()
    metadata = (order, shard, file, int(counts.sum()), histogram)
    return pa.RecordBatch.from_pylist(
        [{"shard": shard, "receipt": metadata}], _MESSAGE_SCHEMA
    )


def _aggregate_ngram_counts(
    words: Columns, counts: Columns
) -> tuple[np.ndarray, Columns, Columns]:
    """Group n-grams by hash and return the sorted hashes, word columns and summed counts."""
    hashes = hash_columns(words)
    sort_idx = np.argsort(hashes)
    starts = find_run_starts(hashes[sort_idx])
    sums = [
        _downcast(np.add.reduceat(col[sort_idx], starts, dtype=np.uint64))
        for col in counts
    ]
    unique_idx = sort_idx[starts]
    return hashes[unique_idx], [col[unique_idx] for col in words], sums


def _build_shard_blocks(
    words: Columns, counts: Columns, shard_bits: int
) -> pa.RecordBatch:
    """Aggregate n-grams into one block per shard, sorting each block to improve compression."""
    hashes, words, counts = _aggregate_ngram_counts(words, counts)
    shards = get_shard_ids(hashes, shard_bits)
    sort_key = words[0].astype(np.uint64) << 32 | words[:2][-1]
    messages = []
    for run in iter_runs(shards):
        rows = run.start + np.argsort(sort_key[run])
        block = _pack_block([column[rows] for column in (*words, *counts)])
        messages.append(
            {"shard": int(shards[run.start]), "n_grams": len(rows), "block": block}
        )
    return pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _downcast(column: np.ndarray) -> np.ndarray:
    return column.astype(np.min_scalar_type(column.max()))


def _pack_block(columns: Columns) -> list[list[bytes]]:
    """Compress a block, delta-encoding the sorted first column since its deltas are mostly 0."""
    deltas = np.diff(columns[0].astype(np.uint64), prepend=np.uint64(0))
    return [_pack_column(column) for column in (deltas, *columns[1:])]


def _unpack_block(block: list[list[bytes]], n_rows: int) -> Columns:
    deltas, *other_columns = (_unpack_column(planes, n_rows) for planes in block)
    return [_downcast(np.cumsum(deltas, dtype=np.uint64)), *other_columns]


def _pack_column(column: np.ndarray) -> list[bytes]:
    """Split a column into byte planes, least significant first, and compress each separately."""
    shifts = range(0, int(column.max()).bit_length(), 8)
    return [
        pa.compress((column >> n).astype(np.uint8), "zstd", asbytes=True)
        for n in shifts
    ]


def _unpack_column(planes: list[bytes], n_rows: int) -> np.ndarray:
    column = np.zeros(n_rows, np.min_scalar_type(256 ** len(planes) - 1))
    for n, plane in enumerate(planes):
        byte_values = np.frombuffer(pa.decompress(plane, n_rows, "zstd"), np.uint8)
        column |= byte_values.astype(column.dtype) << 8 * n
    return column
