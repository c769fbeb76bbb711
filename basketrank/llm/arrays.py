"""Array helpers for tasks that concatenate many texts into one flat array."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return each segment's start offset, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(values).tolist(), len(values)])
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    return iter_runs(sizes_to_offsets(sizes)[:-1] // limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about ``max_bytes`` in ``column``."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Return a zero-based code per row. Rows share a code if and only if they are equal."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    rows = pa.Array.from_buffers(row_type, len(matrix), [None, data])
    return rows.dictionary_encode().indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash for each row of the unsigned integer ``columns``."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(hashes + column)
    return hashes


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash per word and a word count per text."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read words in 8-byte blocks; the shift discards bytes past the end of the word.
    uint64_view = np.ndarray(len(data) - 7, "<u8", joined, strides=(1,))
    n_blocks = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
    remaining_bytes = np.repeat(lengths, n_blocks) - block_offsets
    excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    blocks = uint64_view[np.repeat(starts, n_blocks) + block_offsets] << excess_bits
    block_hashes = mix64(blocks + remaining_bytes.astype(np.uint64) * _GOLDEN)

    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    n_words = np.diff(np.searchsorted(starts, text_starts))
    return np.add.reduceat(block_hashes, sizes_to_offsets(n_blocks)[:-1]), n_words
