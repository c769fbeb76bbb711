"""Harmonic bin packing (Lee and Lee, JACM 1985) of tokenized documents into training sequences.

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class ``k``,
and a sequence of that class is closed as soon as it holds ``k`` pieces. Size classes and tasks are
all independent, so a corpus is tokenized and packed in a single pass without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketrank.llm.arrays import split_batches
from basketrank.llm.chunk_cache import BATCH_BYTES, ChunkCache
from basketrank.llm.documents import DOC_ID, TEXT, doc_id, text_bytes
from basketrank.llm.tokenizer_files import TokenizerFile

# Token ids are stored contiguously as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_PLACEMENT_FIELDS = (DOC_ID, "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PLACEMENT_FIELDS, pa.int64()))),
    }
)

# Low bits of a sequence id used for the per-partition counter. The high bits hold the partition id.
_SEQUENCE_BITS = 33
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A span of ``length`` token ids from a document, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    :param max_padding: a piece is split to fit the next size class exactly if a sequence of
        same-length pieces would exceed this padding fraction. Set to 1 to split only documents
        longer than ``capacity``.
    :param pad_id: token id that pads a sequence to capacity, unless its length is a power of two.
    """

    capacity: int = 1024
    max_padding: float = 0.04
    end_id: int = 0
    pad_id: int = 0

    def __post_init__(self) -> None:
        if self.capacity < 1:
            raise ValueError(f"capacity must be positive, not {self.capacity}")

    def pack(self, docs: DataFrame, tokenizer_file: str) -> DataFrame:
        """Tokenize and pack documents into ``sequence_id, n_tokens, ids, pieces`` rows.

        Each row is one sequence, and ``n_tokens`` excludes padding. A null or empty text encodes to
        just ``end_id``, and a long text spans multiple sequences. Duplicate rows and rows with a
        null id are packed normally. Special token strings are tokenized as ordinary text. Other
        columns are dropped, and empty input returns no sequences.

        Each partition is sorted by id and text before packing, so task retries are deterministic.
        """
        tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
            vars(TokenizerFile.read(tokenizer_file))
        )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pieces = self._pieces(
                batches, TokenizerFile(**tokenizer_bc.value).encoder()
            )
            sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
            sequences = map(self._sequence, sequence_ids, self.fill(pieces))
            for rows in batched(sequences, _TOKENS_PER_BATCH // self.capacity + 1):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_SEQUENCE_SCHEMA))
                )

        texts = docs.select(doc_id(), text_bytes()).sortWithinPartitions(DOC_ID, TEXT)
        return texts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))

    def cut(self, n_tokens: int) -> Iterator[int]:
        """Yield the piece lengths for splitting a document of ``n_tokens`` tokens."""
        while n_tokens:
            length = min(n_tokens, self.capacity)
            k = self.capacity // length
            is_exact_fit = length == self.capacity // k
            if not is_exact_fit and k * length < (1 - self.max_padding) * self.capacity:
                length = self.capacity // (k + 1)
            yield length
            n_tokens -= length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Group pieces into sequences, keeping one open bin per size class.

        Pieces left in open bins at the end are repacked first-fit, so that small partitions do not
        emit a partially filled sequence for every size class.
        """
        open_bins: dict[int, list[Piece]] = {}
        for piece in pieces:
            k = self.capacity // piece.length
            open_bins.setdefault(k, []).append(piece)
            if len(open_bins[k]) == k:
                yield open_bins.pop(k)

        remaining = [piece for k in sorted(open_bins) for piece in open_bins[k]]
        while remaining:
            free_capacity = self.capacity
            packed = []
            deferred = []
            for piece in remaining:
                if piece.length <= free_capacity:
                    packed.append(piece)
                    free_capacity -= piece.length
                else:
                    deferred.append(piece)
            yield packed
            remaining = deferred

    def _pieces(
        self, batches: Iterator[pa.RecordBatch], tokenizer: ChunkCache
    ) -> Iterator[Piece]:
        for batch in split_batches(batches, TEXT, BATCH_BYTES):
            encoded = tokenizer.encode(batch[TEXT].to_pylist()).to_numpy(
                zero_copy_only=False
            )
            for document_id, text_ids in zip(batch[DOC_ID].to_pylist(), encoded):
                ids = np.append(text_ids, self.end_id).astype(ID_TYPE)
                start = 0
                for length in self.cut(len(ids)):
                    yield Piece(
                        document_id,
                        start,
                        length,
                        len(ids),
                        ids[start:][:length].tobytes(),
                    )
                    start += length

    def _sequence(self, sequence_id: int, pieces: list[Piece]) -> tuple:
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        n_padding = 0 if n_tokens.bit_count() == 1 else self.capacity - n_tokens
        padding = np.full(n_padding, self.pad_id, ID_TYPE).tobytes()
        placements = [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)]
        return (
            sequence_id,
            n_tokens,
            b"".join([*(piece.ids for piece in pieces), padding]),
            placements,
        )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one ``doc_id, start, length, doc_tokens, offset, sequence_id, ids`` row per piece."""
    exploded = sequences.select(F.inline("pieces"), "sequence_id", "ids")
    byte_offset, n_bytes = (
        F.col(name).cast("int") * ID_TYPE.itemsize for name in ("offset", "length")
    )
    return exploded.withColumn("ids", F.substring("ids", byte_offset + 1, n_bytes))
