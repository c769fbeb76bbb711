"""Per-task kernels for block matrix multiplication: multiply a row block and select its cells."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketrank.columns import RANK, SCORE, SUPPORT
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
from basketrank.plans.parcels import (
    buffer_batches,
    group_indices_by_value,
    serialize_payload,
    deserialize_payloads,
)

# Column listing the destination blocks of each posting list (a key's right-matrix entries).
BLOCKS = "blocks"

# Heavy rows are numbered. A cell's tile id is its row's band plus its column's strip.
NUMBER, BAND, STRIP = "_number", "_band", "_strip"

_LENGTH = "_length"
_CODE = "_code"
_STEP = "_step"

# Approximate buffer sizes in bytes for packing posting lists into payloads and unpacking them.
_PACKED_BYTES, _UNPACKED_BYTES = 32 << 20, 4 << 20

# Approximate number of terms per multiplication batch, sized to fit the CPU cache.
_BATCH_TERMS = 1 << 16

# When ranking by column, buffer about this many candidate cells before pruning to the top k.
_POOLED_CELLS = 1 << 19


def multiply_stream(
    batches: Iterable[pa.RecordBatch], rule: CellRule, k: int | None
) -> Iterator[pa.RecordBatch]:
    """Streaming version of :func:`multiply_block` that consumes and yields record batches.

    Input batches have the columns of both tables; a row with empty lists is a left entry.
    Posting lists are encoded on arrival, so neither they nor the result are held as full tables.
    """
    left_batches, lists = [], _Lists()
    for batch in batches:
        list_columns = [
            field.name for field in batch.schema if pa.types.is_nested(field.type)
        ]
        is_list = pc.list_value_length(batch[COLUMN]).to_numpy() > 0
        left_batches.append(
            batch.drop_columns(list_columns).take(np.flatnonzero(~is_list))
        )
        lists.add(batch.select([KEY, *list_columns]).filter(is_list))
    if left_batches:
        yield from _multiply_to_batches(
            pa.Table.from_batches(left_batches), lists, rule, k
        )


def pack_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack posting lists into payloads, replicating each list to all of its ``blocks``."""
    for buffered in buffer_batches(batches, _PACKED_BYTES):
        lists = _Lists()
        for batch in buffered:
            lists.add(batch.drop_columns(BLOCKS))
        yield from lists.parcels(
            pa.concat_arrays([batch[BLOCKS] for batch in buffered])
        )


def multiply_parcels(
    batches: Iterable[pa.RecordBatch], rule: CellRule, k: int | None
) -> Iterator[pa.RecordBatch]:
    """Like :func:`multiply_stream`, for left-entry payloads and :func:`pack_lists` payloads."""
    left_batches, lists = [], _Lists()
    for buffered in buffer_batches(
        (payload for batch in batches for payload in deserialize_payloads(batch)),
        _UNPACKED_BYTES,
    ):
        left_batches += [payload for payload in buffered if ROW in payload.column_names]
        if list_payloads := [
            payload for payload in buffered if ROW not in payload.column_names
        ]:
            lists.add_parcels(list_payloads)
    if left_batches:
        yield from _multiply_to_batches(
            pa.Table.from_batches(left_batches), lists, rule, k
        )


def sum_parts(
    batches: Iterable[pa.RecordBatch], rule: CellRule
) -> Iterator[pa.RecordBatch]:
    """Compute partial cell sums over one block of keys and yield them as payloads keyed by tile.

    The block contains the left entries of numbered rows and the right entries for the same keys.
    """
    sides = _split_payloads_by_column(batches, NUMBER)
    if not all(sides):
        return
    left, right = map(pa.Table.from_batches, sides)
    (key_ids, key), (column_ids, column) = _dictionary_encode(
        right[KEY]
    ), _dictionary_encode(right[COLUMN])
    attributes = _extract_attributes(
        right.drop_columns([KEY, COLUMN, Y, STRIP]), column
    )
    attributes = {name: _downcast_counts(values) for name, values in attributes.items()}
    left_key = _lookup_indices(left[KEY], key_ids)
    row = left[NUMBER].to_numpy()
    x = _to_float_array(left[X])
    strip = right[STRIP].to_numpy()
    y = _to_float_array(right[Y])
    height = int(row.max()) + 1
    right_order = np.lexsort((key, column, strip))

    for band, band_idx in group_indices_by_value(left[BAND].to_numpy()):
        band_idx = band_idx[left_key[band_idx] >= 0]
        band_idx = band_idx[np.argsort(left_key[band_idx])]
        lengths = np.bincount(left_key[band_idx], minlength=len(key_ids))
        starts = _start_offsets(lengths)
        matched = right_order[lengths[key[right_order]] > 0]
        batch_starts, _ = _find_runs(
            _start_offsets(lengths[key[matched]]) // _BATCH_TERMS + strip[matched]
        )
        for entries in np.split(matched, batch_starts)[1:]:
            fanout = lengths[key[entries]]
            left_idx = band_idx[_concat_ranges(starts[key[entries]], fanout)]
            right_idx = np.repeat(entries, fanout)
            cell = column[right_idx] * height + row[left_idx]
            cell, sums = _sum_cells(cell, x[left_idx], y[right_idx], rule)
            column_starts, sizes = _find_runs(cell // height)
            used_columns = cell[column_starts] // height
            row_numbers = (cell % height).astype(np.min_scalar_type(height))
            # Delta-encode each column's rows, as small deltas compress well. Deltas wrap around.
            deltas = np.diff(row_numbers, prepend=row_numbers.dtype.type(0))
            partial = {
                COLUMN: column_ids.take(used_columns),
                _LENGTH: _downcast_counts(sizes),
                _STEP: deltas,
            }
            partial |= {
                name: values[used_columns] for name, values in attributes.items()
            }
            partial |= {name: _downcast_counts(values) for name, values in sums.items()}
            yield serialize_payload(
                band + int(strip[entries[0]]), _to_single_row_batch(partial)
            )


def merge_parts(
    batches: Iterable[pa.RecordBatch], rule: CellRule, k: int | None
) -> Iterator[pa.RecordBatch]:
    """Merge one tile's row payloads and :func:`sum_parts` payloads, and yield the selected cells."""
    rows, partials = _split_payloads_by_column(batches, NUMBER)
    if partials:
        rows = pa.Table.from_batches(rows)
        yield from _to_batch_reader(
            _Tile(rows, partials, rule).multiply(rule, k), rows, rule
        )


def _split_payloads_by_column(
    batches: Iterable[pa.RecordBatch], name: str
) -> tuple[list, list]:
    """Deserialize payloads and split them into those with and without the column ``name``."""
    sides = [], []
    for batch in batches:
        for payload in deserialize_payloads(batch):
            sides[name not in payload.column_names].append(payload)
    return sides


def multiply_block(
    left: pa.Table, lists: pa.Table, rule: CellRule, k: int | None
) -> pa.Table:
    """Return each row's top ``k`` and ``wanted`` cells as ``row, column, score, support, rank``.

    A rule with multiple rankings adds a ``ranking`` column.

    :param left: all entries for a subset of the left matrix's rows.
    :param lists: the right matrix's posting lists for their keys, as list-typed columns. A key's
        entries may span multiple rows.
    """
    encoded_lists = _Lists()
    for batch in lists.to_batches():
        encoded_lists.add(batch)
    return _multiply_to_batches(left, encoded_lists, rule, k).read_all()


def _multiply_to_batches(
    left: pa.Table, lists: "_Lists", rule: CellRule, k: int | None
) -> pa.RecordBatchReader:
    results = (
        _Block(left, lists).multiply(rule, k) if left.num_rows and lists.keys else []
    )
    return _to_batch_reader(results, left, rule)


def _to_batch_reader(
    results: Iterable[list], left: pa.Table, rule: CellRule
) -> pa.RecordBatchReader:
    types = [left[ROW].type, left[WANTED].type, pa.float64(), pa.int64(), pa.int32()]
    schema = pa.schema(zip([ROW, COLUMN, SCORE, SUPPORT, RANK], types))
    if rule.has_rankings:
        schema = schema.append(pa.field(RANKING, pa.int32()))
    # Release the memory used for reading, or Arrow's pool retains it while NumPy allocates more.
    pa.default_memory_pool().release_unused()
    batches = (
        pa.record_batch(columns[: len(schema)], schema=schema) for columns in results
    )
    return pa.RecordBatchReader.from_batches(schema, batches)


class _Lists:
    """Dictionary-encoded posting lists of the right matrix, at 12 bytes per entry (value and code).

    Column codes are assigned in arrival order. Each column's id and attributes are stored once,
    regardless of how many entries reference it. The buffers grow in place.
    """

    def __init__(self) -> None:
        self.keys = []
        self.lengths = []
        self.column_ids = []
        self.codes = bytearray()
        self.y = bytearray()
        self.attributes = defaultdict(bytearray)

    def add(self, lists: pa.RecordBatch) -> None:
        """Copy the required data from the batch, since a view would keep all of it in memory."""
        if not lists.num_rows:
            return
        columns = lists[COLUMN].flatten().dictionary_encode()
        entry_idx = _representative_indices(columns.indices.to_numpy())
        attribute_names = lists.drop_columns([KEY, COLUMN, Y]).column_names
        encoded = {
            KEY: lists[KEY].take(np.arange(lists.num_rows)),
            _LENGTH: pc.list_value_length(lists[COLUMN]),
            _CODE: columns.indices,
            Y: lists[Y].flatten(),
            COLUMN: columns.dictionary,
        }
        self._add_coded(
            encoded
            | {name: lists[name].flatten().take(entry_idx) for name in attribute_names}
        )

    def parcels(self, blocks: pa.ListArray) -> Iterator[pa.RecordBatch]:
        """Yield one payload per block, given each posting list's destination ``blocks``.

        A payload is a single row holding the arrays that :meth:`_add_coded` expects. It has its
        own dictionary, so it stores each column's id and attributes only once.
        """
        keys = pa.concat_arrays(self.keys)
        ids = pa.concat_arrays(self.column_ids)
        lengths = np.concatenate(self.lengths)
        starts = _start_offsets(lengths)
        parent_idx = pc.list_parent_indices(blocks).to_numpy()
        codes = np.frombuffer(self.codes, np.int32)
        y = _downcast_counts(np.frombuffer(self.y))
        attributes = {
            name: _downcast_counts(np.frombuffer(buffer))
            for name, buffer in self.attributes.items()
        }
        for block, indices in group_indices_by_value(blocks.flatten().to_numpy()):
            list_idx = parent_idx[indices]
            entries = _concat_ranges(starts[list_idx], lengths[list_idx])
            used_codes = np.flatnonzero(np.bincount(codes[entries]))
            code_map = np.empty(len(ids), np.min_scalar_type(len(used_codes)))
            code_map[used_codes] = np.arange(len(used_codes))
            encoded = {
                KEY: keys.take(list_idx),
                _LENGTH: lengths[list_idx],
                _CODE: code_map[codes[entries]],
                Y: y[entries],
                COLUMN: ids.take(used_codes),
            } | {name: values[used_codes] for name, values in attributes.items()}
            yield serialize_payload(block, _to_single_row_batch(encoded))

    def add_parcels(self, payloads: list[pa.RecordBatch]) -> None:
        """Add payloads in bulk, since every addition looks up all known columns."""

        def get_arrays(name: str) -> list[pa.Array]:
            return [payload[name].flatten() for payload in payloads]

        def concat_values(name: str) -> np.ndarray:
            return np.concatenate([array.to_numpy() for array in get_arrays(name)])

        columns = pa.concat_arrays(get_arrays(COLUMN)).dictionary_encode()
        column = columns.indices.to_numpy()
        ends = np.cumsum([len(ids) for ids in get_arrays(COLUMN)])
        codes = [
            code_map[local_codes.to_numpy()]
            for code_map, local_codes in zip(np.split(column, ends), get_arrays(_CODE))
        ]
        encoded = {
            KEY: pa.concat_arrays(get_arrays(KEY)),
            _LENGTH: pa.array(concat_values(_LENGTH)),
            _CODE: pa.array(np.concatenate(codes)),
            Y: pa.array(concat_values(Y)),
            COLUMN: columns.dictionary,
        }
        entry_idx = _representative_indices(column)
        attribute_names = payloads[0].drop_columns([*encoded]).column_names
        self._add_coded(
            encoded
            | {
                name: pa.array(concat_values(name)[entry_idx])
                for name in attribute_names
            }
        )

    def _add_coded(self, encoded: dict[str, pa.Array]) -> None:
        """Append list keys and lengths, entry codes and values, and the column dictionary.

        The dictionary holds the distinct column ids. All remaining arrays are their attributes.
        """
        self.keys.append(encoded.pop(KEY))
        self.lengths.append(encoded.pop(_LENGTH).to_numpy())
        ids = encoded.pop(COLUMN)
        local_codes = encoded.pop(_CODE).to_numpy()

        known_idx = _lookup_indices(pa.chunked_array(self.column_ids or [ids[:0]]), ids)
        code_map = np.full(len(ids), -1, dtype=np.int32)
        code_map[known_idx[known_idx >= 0]] = np.flatnonzero(known_idx >= 0)
        new_idx = np.flatnonzero(code_map < 0)
        code_map[new_idx] = len(known_idx) + np.arange(len(new_idx))
        self.column_ids.append(ids.take(new_idx))
        self.codes += code_map[local_codes].tobytes()
        self.y += _to_float_array(encoded.pop(Y)).tobytes()
        for name, values in encoded.items():
            self.attributes[name] += _to_float_array(values)[new_idx].tobytes()


class _Submatrix(ABC):
    """A submatrix of the product whose cells are scored and pruned to the top k.

    Ids are encoded as indices in sorted order, so a smaller index means a smaller id. A cell's
    flat index is ``row * width + column``.
    """

    row_ids: pa.Array
    column_ids: pa.Array
    width: int
    row_attributes: dict[str, np.ndarray]
    column_attributes: dict[str, np.ndarray]
    excluded: np.ndarray
    wanted: np.ndarray

    def multiply(self, rule: CellRule, k: int | None) -> Iterator[list]:
        """Return an iterator over the result batches, each as a list of columns."""
        if rule.by_column and k:
            return self._best_of_columns(rule, k)
        return self._best_of_rows(rule, k)

    def _best_of_rows(self, rule: CellRule, k: int | None) -> Iterator[list]:
        for row, column, sums in self._cells(rule):
            scores, support = rule.evaluate(sums)
            cell = row * self.width + column
            is_allowed, is_wanted = ~_isin_sorted(cell, self.excluded), _isin_sorted(
                cell, self.wanted
            )
            if rule.fuse:
                ranks = [
                    _ranks(row, rule.comparable(score), is_allowed) for score in scores
                ]
                scores = [rule.fuse(sums, scores, ranks)]
            for ranking, score in enumerate(scores):
                has_score = ~np.isnan(score)
                allowed, wanted = map(
                    np.flatnonzero, (has_score & is_allowed, has_score & is_wanted)
                )
                tie_breakers = [sums[rule.prefer][allowed]] if rule.prefer else []
                top_idx, rank = _top_k_per_row(
                    row[allowed], rule.comparable(score[allowed]), k, *tie_breakers
                )
                selected = np.append(allowed[top_idx], wanted)
                rank = np.append(rank, np.full(len(wanted), WANTED_RANK))
                ids = self.row_ids.take(row[selected]), self.column_ids.take(
                    column[selected]
                )
                yield [
                    *ids,
                    score[selected],
                    support[selected],
                    rank,
                    np.full(len(selected), ranking),
                ]

    def _best_of_columns(self, rule: CellRule, k: int) -> Iterator[list]:
        """Yield a superset of each column's top ``k``, using its k-th score to prune later rows."""
        thresholds = np.full(self.width, -np.inf)

        def prune_candidates(buffer: list[tuple]) -> list:
            row, column, score, support = map(np.concatenate, zip(*buffer))
            order = np.argsort(column, kind="stable")
            sort_key = rule.comparable(score)
            top_idx, rank = _top_k_per_row(column[order], sort_key[order], k)
            selected = order[top_idx]
            kth_idx = order[top_idx[rank == k]]
            thresholds[column[kth_idx]] = sort_key[kth_idx]
            ids = self.row_ids.take(row[selected]), self.column_ids.take(
                column[selected]
            )
            return [*ids, score[selected], support[selected], rank]

        buffer, n_buffered = [], 0
        for row, column, sums in self._cells(rule):
            (score,), support = rule.evaluate(sums)
            is_allowed = ~_isin_sorted(row * self.width + column, self.excluded)
            candidates = np.flatnonzero(
                is_allowed & (rule.comparable(score) >= thresholds[column])
            )
            buffer.append(
                (
                    row[candidates],
                    column[candidates],
                    score[candidates],
                    support[candidates],
                )
            )
            n_buffered += len(candidates)
            if n_buffered >= _POOLED_CELLS:
                yield prune_candidates(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield prune_candidates(buffer)

    def _cells(self, rule: CellRule) -> Iterator[tuple[np.ndarray, np.ndarray, dict]]:
        """Yield batches of cells as row indices, column indices, and sums with attributes."""
        for row, column, sums in self._sums(rule):
            sums |= {name: values[row] for name, values in self.row_attributes.items()}
            sums |= {
                name: values[column] for name, values in self.column_attributes.items()
            }
            yield row, column, sums

    def _cells_named(self, row: np.ndarray, column_ids: pa.ChunkedArray) -> np.ndarray:
        if column_ids.null_count == len(column_ids):
            return row[:0].copy()
        column = _lookup_indices(column_ids, self.column_ids)
        return np.sort((row * self.width + column)[column >= 0])

    @abstractmethod
    def _sums(self, rule: CellRule) -> Iterator[tuple[np.ndarray, np.ndarray, dict]]:
        """Yield each cell's row, column and sums in ascending order, in batches of whole rows."""


class _Block(_Submatrix):
    """Complete rows of the left matrix and the right-matrix posting lists they reference."""

    def __init__(self, left: pa.Table, lists: _Lists):
        key_ids, chunk_key = _dictionary_encode(pa.chunked_array(lists.keys))
        self.row_ids, row = _dictionary_encode(left[ROW])
        column_ids = pa.concat_arrays(lists.column_ids)
        id_order = pc.sort_indices(column_ids).to_numpy()
        self.column_ids = column_ids.take(id_order)
        self.column_of_code = np.argsort(id_order)
        self.width = len(self.column_ids)
        self.codes = np.frombuffer(lists.codes, np.int32)
        self.y = np.frombuffer(lists.y)

        self.row_attributes = _extract_attributes(
            left.drop_columns([ROW, KEY, X, EXCLUDED, WANTED]), row
        )
        self.row_attributes[ROW_SIZE] = np.bincount(
            row, _to_float_array(left[KEY].is_valid())
        )
        self.column_attributes = {
            name: np.frombuffer(values)[id_order]
            for name, values in lists.attributes.items()
        }
        self.excluded = self._cells_named(row, left[EXCLUDED])
        self.wanted = self._cells_named(row, left[WANTED])

        # Sort each row's entries by key so that floating-point sums are deterministic.
        key = _lookup_indices(left[KEY], key_ids)
        matched = np.flatnonzero(key >= 0)
        matched = matched[np.argsort(row[matched] * len(key_ids) + key[matched])]

        # Leave each posting list's chunks in place and repeat the left entry once per chunk.
        n_chunks = np.bincount(chunk_key)
        matched_keys = key[matched]
        chunk_idx = np.argsort(chunk_key)[
            _concat_ranges(
                _start_offsets(n_chunks)[matched_keys], n_chunks[matched_keys]
            )
        ]
        matched = np.repeat(matched, n_chunks[matched_keys])
        lengths = np.concatenate(lists.lengths, dtype=np.int64)
        self.row = row[matched]
        self.x = _to_float_array(left[X])[matched]
        self.list_start = _start_offsets(lengths)[chunk_idx]
        self.list_length = lengths[chunk_idx]

    def _sums(self, rule: CellRule) -> Iterator[tuple[np.ndarray, np.ndarray, dict]]:
        return (self._sum_terms(entries, rule) for entries in self._batches())

    def _batches(self) -> Iterator[slice]:
        """Split the left entries into slices aligned to row boundaries."""
        row_starts, _ = _find_runs(self.row)
        batch_starts, _ = _find_runs(
            _start_offsets(self.list_length)[row_starts] // _BATCH_TERMS
        )
        bounds = [*row_starts[batch_starts], len(self.row)]
        return map(slice, bounds, bounds[1:])

    def _sum_terms(
        self, entries: slice, rule: CellRule
    ) -> tuple[np.ndarray, np.ndarray, dict]:
        """Return the row, column and sums of each cell the entries produce, in ascending order."""
        rows, local_row = np.unique(self.row[entries], return_inverse=True)
        fanout = self.list_length[entries]
        right_idx = _concat_ranges(self.list_start[entries], fanout)
        cell = (
            np.repeat(local_row * self.width, fanout)
            + self.column_of_code[self.codes[right_idx]]
        )
        cell, sums = _sum_cells(
            cell, np.repeat(self.x[entries], fanout), self.y[right_idx], rule
        )
        local_row, column = np.divmod(cell, self.width)
        return rows[local_row], column, sums


class _Tile(_Submatrix):
    """A subset of heavy rows and columns, with one partial sum per cell and contributing block.

    ``rows`` lists each row once with its number and attributes, and per excluded or wanted cell.
    """

    def __init__(self, rows: pa.Table, partials: list[pa.RecordBatch], rule: CellRule):
        def get_arrays(name: str) -> list[np.ndarray]:
            return [partial[name].values.to_numpy() for partial in partials]

        self.row_ids, row = _dictionary_encode(rows[ROW])
        self.column_ids, column = _dictionary_encode(
            pa.chunked_array(partial[COLUMN].values for partial in partials)
        )
        self.width = len(self.column_ids)
        self.excluded = self._cells_named(row, rows[EXCLUDED])
        self.wanted = self._cells_named(row, rows[WANTED])
        self.parts = {
            name: np.concatenate(get_arrays(name)) for name in (*rule.terms, SUPPORT)
        }

        numbered_idx = np.flatnonzero(_to_float_array(rows[NUMBER].is_valid()))
        rows = rows.take(numbered_idx)
        row = row[numbered_idx]
        entry_idx = _representative_indices(column)
        self.row_attributes = _extract_attributes(
            rows.drop_columns([ROW, NUMBER, EXCLUDED, WANTED]), row
        )
        self.column_attributes = {
            name: np.concatenate(get_arrays(name), dtype=np.float64)[entry_idx]
            for name in partials[0]
            .drop_columns([COLUMN, _LENGTH, _STEP, *self.parts])
            .column_names
        }

        row_numbers = rows[NUMBER].to_numpy()
        row_offsets = np.zeros(row_numbers.max() + 1, dtype=np.int64)
        row_offsets[row_numbers] = row * self.width
        decoded_rows = np.concatenate(
            [deltas.cumsum(dtype=deltas.dtype) for deltas in get_arrays(_STEP)]
        )
        self.cell = row_offsets[decoded_rows]
        self.cell += np.repeat(column, np.concatenate(get_arrays(_LENGTH)))

    def _sums(self, rule: CellRule) -> Iterator[tuple[np.ndarray, np.ndarray, dict]]:
        row_sizes = np.bincount(self.cell // self.width)
        row_starts = _start_offsets(row_sizes[row_sizes > 0])
        batch_starts, _ = _find_runs(row_starts // _BATCH_TERMS)
        for indices in np.split(np.argsort(self.cell), row_starts[batch_starts[1:]]):
            starts, _ = _find_runs(self.cell[indices])
            sums = {
                name: np.add.reduceat(values[indices].astype(np.float64), starts)
                for name, values in self.parts.items()
            }
            yield *np.divmod(self.cell[indices[starts]], self.width), sums


def _sum_cells(
    cell: np.ndarray, x: np.ndarray, y: np.ndarray, rule: CellRule
) -> tuple[np.ndarray, dict]:
    """Sum the terms of ``x`` and ``y`` by cell, returning the sorted distinct cells and sums."""
    # Packing cell and term index into one integer sorts several times faster than an argsort.
    bits = len(cell).bit_length()
    packed = np.sort((cell << bits) | np.arange(len(cell)))
    cell = packed >> bits
    term_idx = packed & ((1 << bits) - 1)

    x, y = x[term_idx], y[term_idx]
    starts, sizes = _find_runs(cell)
    group_ids = np.repeat(np.arange(len(starts)), sizes)
    sums = {
        name: np.bincount(group_ids, term_fn(x, y))
        for name, term_fn in rule.terms.items()
    }
    return cell[starts], sums | {SUPPORT: sizes.astype(np.float64)}


def _to_single_row_batch(arrays: dict) -> pa.RecordBatch:
    columns = [
        pa.ListArray.from_arrays([0, len(array)], array) for array in arrays.values()
    ]
    return pa.record_batch(columns, list(arrays))


def _top_k_per_row(
    row: np.ndarray, score: np.ndarray, k: int | None, *tie_breakers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices and ranks of each row's top ``k`` scores.

    Ties are broken by ``tie_breakers`` in descending order, then by input order.
    """
    k = len(row) if k is None else k
    starts, sizes = _find_runs(row)
    thresholds = np.full(len(starts), -np.inf)
    for i in np.flatnonzero(sizes > k):
        thresholds[i] = (
            np.partition(score[starts[i] : starts[i] + sizes[i]], -k)[-k]
            if k
            else np.inf
        )
    candidates = np.flatnonzero(score >= np.repeat(thresholds, sizes))
    descending_keys = [-values[candidates] for values in (*tie_breakers, score)]
    order = candidates[np.lexsort((*descending_keys, row[candidates]))]
    rank = np.arange(1, len(order) + 1) - np.repeat(*_find_runs(row[order]))
    return order[rank <= k], rank[rank <= k]


def _ranks(row: np.ndarray, score: np.ndarray, is_allowed: np.ndarray) -> np.ndarray:
    """Return each cell's rank within its row, or NaN if it is excluded or has no score."""
    eligible = np.flatnonzero(is_allowed & ~np.isnan(score))
    order, rank = _top_k_per_row(row[eligible], score[eligible], None)
    ranks = np.full(len(row), np.nan)
    ranks[eligible[order]] = rank
    return ranks


def _isin_sorted(cells: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Flag the ``cells`` found in ``targets``. Both must be ascending; faster than ``np.isin``."""
    start, stop = np.searchsorted(targets, [cells[0], cells[-1] + 1])
    indices = np.searchsorted(cells, targets[start:stop])
    mask = np.zeros(len(cells), dtype=bool)
    mask[indices[cells[indices] == targets[start:stop]]] = True
    return mask


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - _start_offsets(lengths), lengths
    )


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in ascending order and each value's index into them."""
    encoded = values.dictionary_encode()
    dictionary = encoded.chunks[-1].dictionary
    indices = np.concatenate([chunk.indices for chunk in encoded.chunks])
    order = pc.sort_indices(dictionary)
    return dictionary.take(order), np.argsort(order)[indices]


def _lookup_indices(values: pa.ChunkedArray, ids: pa.Array) -> np.ndarray:
    """Return each value's index in ``ids``, or -1 if not found."""
    return pc.index_in(values, ids).fill_null(-1).to_numpy().astype(np.int64)


def _to_float_array(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def _downcast_counts(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest unsigned type if all values fit uint32, else return them as is."""
    if np.all(~np.signbit(values) & (values < 2**32) & (values == np.floor(values))):
        return values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return values


def _extract_attributes(
    table: pa.Table, group_ids: np.ndarray
) -> dict[str, np.ndarray]:
    """Return one value per group for each column. Values must be constant within a group."""
    indices = _representative_indices(group_ids)
    return {name: _to_float_array(table[name])[indices] for name in table.column_names}


def _representative_indices(group_ids: np.ndarray) -> np.ndarray:
    indices = np.zeros(group_ids.max() + 1, dtype=np.int64)
    indices[group_ids] = np.arange(len(group_ids))
    return indices
