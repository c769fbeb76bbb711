"""Byte-level byte-pair encoding (BPE) and decoding of DataFrames using tree reductions.

Each task encodes uncached pre-tokens (regex matches) by splitting them in half and merging the
encoded halves (see ``bpe_trees``). Decoding recursively splits the token ids and concatenates the
decoded bytes.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.llm.arrays import slice_by_size, split_batches
from basketrank.llm.bpe_trees import ForestEncoder, build_merge_table
from basketrank.llm.chunk_cache import SPLIT_PATTERN, ChunkCache
from basketrank.llm.documents import DOC_ID, TEXT, doc_id, text_bytes

IDS = "ids"

_LEAF_IDS = 4096

# Batch sizes for encoding (bytes) and decoding (ids). A task that does both uses a worker for each.
_BATCH_BYTES, _BATCH_IDS = 1 << 20, 1 << 18


class BytePairCodec:
    """Encodes and decodes text using a BPE ranks file, without special tokens.

    The file has one ``<token in base64> <rank>`` line per token. It is read once and broadcast;
    its size depends on the vocabulary, not the corpus.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        lines = [
            line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
        ]
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{ranks_file} lacks a token for some single byte")
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._merges = spark.sparkContext.broadcast(build_merge_table(ranks))
        self._pattern = pattern

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize each row and return ``doc_id, ids``, without a shuffle.

        Null or empty text yields no ids. Texts and pre-tokens are never truncated, and the
        leftmost of two equal pairs merges first. Duplicate rows and null document ids are
        preserved, other columns are dropped, and empty input produces no rows.
        """
        ranks = self._ranks
        merges = self._merges
        pattern = self._pattern

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = ForestEncoder(ranks.value, merges.value)
            pretokenize = regex.compile(pattern).findall

            def encode_texts(texts: list[str]) -> pa.ListArray:
                pretokens, text_offsets = [], [0]
                for text in texts:
                    pretokens += filter(None, pretokenize(text))
                    text_offsets.append(len(pretokens))
                ids, offsets = encoder.encode(
                    [pretoken.encode() for pretoken in pretokens]
                )
                return pa.ListArray.from_arrays(
                    offsets[text_offsets], ids.astype(np.int32)
                )

            cache = ChunkCache(encode_texts, may_cut=pattern == SPLIT_PATTERN)
            for batch in split_batches(batches, TEXT, _BATCH_BYTES):
                ids = cache.encode(batch[TEXT].to_pylist())
                yield pa.record_batch({DOC_ID: batch[DOC_ID], IDS: ids})

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from encode_batches(batches)
            # Release memory, as Spark may reuse this worker to decode while another encodes.
            pa.default_memory_pool().release_unused()

        texts_df = docs_df.select(doc_id(), text_bytes())
        return texts_df.mapInArrow(encode_partition, f"{DOC_ID} long, {IDS} array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Null input returns null; unknown ids raise."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def decode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            id_to_token = {rank: token for token, rank in ranks.value.items()}
            vocab = pa.array(
                [id_to_token.get(i) for i in range(max(id_to_token) + 1)], pa.binary()
            )
            for batch in batches:
                sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
                for row_slice in slice_by_size(sizes, _BATCH_IDS):
                    id_arrays = (row.values for row in batch[row_slice])
                    texts = [
                        (
                            None
                            if token_ids is None
                            else _concat_token_bytes(vocab, token_ids)
                        )
                        for token_ids in id_arrays
                    ]
                    yield pa.array(texts, pa.binary())

        return decode_partition(ids)


def _concat_token_bytes(vocab: pa.BinaryArray, ids: pa.Array) -> bytes:
    if len(ids) > _LEAF_IDS:
        middle = len(ids) // 2
        return _concat_token_bytes(vocab, ids[:middle]) + _concat_token_bytes(
            vocab, ids[middle:]
        )
    tokens = vocab.take(ids)
    if tokens.null_count:
        raise IndexError("An id is not in the vocabulary")
    return (
        tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
        if len(tokens)
        else b""
    )
