"""A per-task cache that avoids re-tokenizing repeated chunks of text.

The standard byte-level split pattern never matches across a boundary where whitespace follows
non-whitespace, or punctuation follows a letter. Splitting texts at these boundaries yields chunks,
typically a space and a word, that can be tokenized independently of their context.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketrank.llm.arrays import sizes_to_offsets, slice_by_size

EncodeFn = Callable[[list[str]], list[list[int]] | pa.ListArray]

# Matches contractions, words, numbers, other characters and whitespace, each encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Target size of each batch of text passed to the cache.
BATCH_BYTES = 4 << 20

# The cache stops growing at this many chunks, or once chunks and token ids reach this many bytes.
_MAX_CHUNKS, _MAX_BYTES = 1_000_000, 32 << 20

# Input size per tokenizer call, kept small because a tokenizer uses about 100x that in memory.
_ENCODED_BYTES = 128 << 10

_IDS = pa.list_(pa.int32())

# Lookup table of bytes that can end a UTF-8 whitespace character, the highest of which is U+3000.
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


class ChunkCache:
    """Encodes texts, calling ``encode_chunks`` only on cache misses.

    :param may_cut: whether the tokenizer uses the standard split pattern. If false, texts are
        encoded whole and bypass the cache.
    """

    def __init__(self, encode_chunks: EncodeFn, may_cut: bool) -> None:
        self._encode_chunks = encode_chunks
        self._may_cut = may_cut
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], _IDS)

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        if not self._may_cut:
            return pa.array(
                self._encode_chunks([text.decode() for text in texts]), _IDS
            )
        chunks, chunk_offsets = _split_into_chunks(texts)
        dict_array = chunks.dictionary_encode()
        ids = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(chunk_offsets), ids.values)

    def _ids_of(self, chunks: pa.LargeStringArray) -> pa.ListArray:
        """Return the token ids of each chunk. ``chunks`` must be distinct."""
        # Build the hash table on the input chunks so that it does not grow with the cache.
        indices = pc.index_in(self._chunks, chunks)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._ids.filter(indices.is_valid())
        misses = np.delete(np.arange(len(chunks)), hits)
        ids = pa.concat_arrays([cached_ids, *self._learn(chunks.take(misses))])
        return ids.take(np.argsort(np.append(hits, misses)))

    def _learn(self, chunks: pa.LargeStringArray) -> list[pa.ListArray]:
        """Encode new chunks in batches and cache the results unless the cache is full."""
        slices = slice_by_size(pc.binary_length(chunks).to_numpy(), _ENCODED_BYTES)
        batches = (
            chunks[span].to_numpy(zero_copy_only=False).tolist() for span in slices
        )
        ids = [pa.array(self._encode_chunks(batch), _IDS) for batch in batches]
        if (
            len(self._chunks) < _MAX_CHUNKS
            and self._chunks.nbytes + self._ids.nbytes < _MAX_BYTES
        ):
            self._chunks = pa.concat_arrays([self._chunks, chunks])[:_MAX_CHUNKS]
            self._ids = pa.concat_arrays([self._ids, *ids])[:_MAX_CHUNKS]
        return ids


def _split_into_chunks(
    texts: Sequence[bytes],
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts into chunks and return the flattened chunks and per-text offsets."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    starts_space = ((after == ord(" ")) | (after == ord("\n"))) & ~_MAY_END_SPACE[
        before
    ]
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_boundary[1:-1] = starts_space | is_letter & (
        (after == ord(".")) | (after == ord(","))
    )
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, joined))
    )
    return chunks, np.searchsorted(bounds, text_offsets)
