"""Lookup tables from 64-bit hashes to rows of counts, stored as memory-mapped sorted arrays.

A table is sharded by the leading bits of the hash. Each shard is one file containing a header, the
rows of counts, an index on the key prefixes, and the suffixes of the sorted keys. N-grams have few
distinct rows, so their shards are dictionary-encoded: each row is stored once and its id is packed
into the key's low bits (Pauls and Klein, ACL 2011). An n-gram then takes about six bytes.
"""

import os
import uuid
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import SparkFiles

from basketrank.llm.arrays import factorize_rows, iter_runs

_WORD, _OFFSET = np.dtype("<u8"), np.dtype("<u4")
_MAX_MAPPED_SHARDS = 4096


def get_shard_ids(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    """Return the shard id of each hash. Sorted hashes yield sorted shard ids."""
    return hashes >> (64 - shard_bits)


def write_shard(
    folder: str,
    hashes: np.ndarray,
    columns: list[np.ndarray],
    shard_bits: int,
    dedup_rows: bool,
) -> str:
    """Write one shard's sorted, distinct hashes with their counts, and return the file name.

    Every call writes a new file, so a retried task cannot overwrite one that is in use.
    """
    keys = hashes << shard_bits
    rows = np.stack(columns, 1)
    row_bits = 0
    if dedup_rows:
        row_ids = factorize_rows(rows)
        unique_idx = np.zeros(row_ids.max() + 1, np.int64)
        unique_idx[row_ids] = np.arange(len(rows))
        rows = rows[unique_idx]
        row_bits = len(unique_idx).bit_length()
        keys = keys >> row_bits << row_bits | row_ids.astype(np.uint64)

    # Index on the longest whole-byte prefix that averages at least four keys per entry.
    index_bits = max(len(keys).bit_length() - 3, 0) // 8 * 8
    index = np.searchsorted(
        keys >> 64 - index_bits, np.arange(2**index_bits + 1, dtype=np.uint64)
    )
    suffixes = (
        keys.astype(_WORD).view(np.uint8).reshape(-1, 8)[:, : 8 - index_bits // 8]
    )

    fs, path = arrow_fs.FileSystem.from_uri(folder)
    fs.create_dir(path)
    filename = f"{uuid.uuid4().hex}.hashes"
    with fs.open_output_stream(f"{path}/{filename}") as file:
        for section in ([*rows.shape, row_bits, index_bits], rows):
            file.write(np.ascontiguousarray(section, _WORD))
        file.write(
            index.astype(_OFFSET).tobytes() + suffixes.tobytes() + bytes(_WORD.itemsize)
        )
    return filename


class _Shard:
    """Array views over one memory-mapped shard file."""

    def __init__(self, data: pa.Buffer) -> None:
        n_rows, width, self._row_bits, self._index_bits = np.frombuffer(
            data, _WORD, 4
        ).tolist()
        offset = 4 * _WORD.itemsize
        self._rows = np.ndarray((n_rows, width), _WORD, data, offset)
        offset += self._rows.nbytes
        self._index = np.ndarray(2**self._index_bits + 1, _OFFSET, data, offset)
        offset += self._index.nbytes
        # Keys are read as overlapping 64-bit words; a shift drops the bytes of the next key.
        stride = 8 - self._index_bits // 8
        self._tails = np.ndarray(self._index[-1] + 1, _WORD, data, offset, (stride,))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and their rows, using a vectorized binary search."""
        index_bits = self._index_bits
        row_bits = self._row_bits
        prefixes = keys >> 64 - index_bits
        targets = keys >> row_bits << row_bits << index_bits
        lo = self._index[prefixes].astype(np.int64)
        hi = self._index[prefixes + 1].astype(np.int64)
        for power in reversed(range(int((hi - lo).max()).bit_length())):
            probe = np.minimum(lo + 2**power, hi)
            lo = np.where(self._tails[probe - 1] << index_bits < targets, probe, lo)
        diff_bits = (self._tails[lo] << index_bits ^ targets) >> index_bits
        hits = (lo < hi) & (diff_bits >> row_bits == 0)
        return hits, self._rows[(diff_bits if row_bits else lo)[hits]]


class ShardedHashTable:
    """Task-side reader for one table. ``files`` maps shard ids to file names in ``folder``.

    Shards are memory-mapped lazily, so the operating system loads only the pages that are
    searched and shares them between tasks on the same machine.
    """

    def __init__(
        self, folder: str, files: Mapping[int, str], shard_bits: int, width: int
    ) -> None:
        self._folder, self._files = folder, files
        self._shard_bits, self._width = shard_bits, width
        self._shard = lru_cache(_MAX_MAPPED_SHARDS)(self._map_shard)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if the hash is not in the table."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        counts = np.zeros((len(unique_hashes), self._width), np.int64)
        shard_ids = get_shard_ids(unique_hashes, self._shard_bits)
        for run in iter_runs(shard_ids):
            if (shard_id := int(shard_ids[run.start])) in self._files:
                hits, rows = self._shard(shard_id).find(
                    unique_hashes[run] << self._shard_bits
                )
                counts[run][hits] = rows
        return counts.take(inverse, axis=0)

    def _map_shard(self, shard_id: int) -> _Shard:
        fs, path = arrow_fs.FileSystem.from_uri(
            f"{self._folder}/{self._files[shard_id]}"
        )
        with pa.memory_map(resolve_mmap_path(fs, path)) as file:
            return _Shard(file.read_buffer())


def resolve_mmap_path(fs: arrow_fs.FileSystem, path: str) -> str:
    """Return a local path to memory-map, downloading remote files to Spark's file cache first."""
    if isinstance(fs, arrow_fs.LocalFileSystem):
        return path
    cache_path = Path(SparkFiles.getRootDirectory(), path.rpartition("/")[2]).absolute()
    if not cache_path.exists():
        tmp_path = f"{cache_path}.{uuid.uuid4().hex}"
        arrow_fs.copy_files(path, tmp_path, fs, arrow_fs.LocalFileSystem())
        os.replace(tmp_path, cache_path)
    return str(cache_path)
