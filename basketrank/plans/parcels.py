"""Pack many small rows into a few compressed Arrow batches to reduce shuffle size.

Spark shuffles row by row, using at least eight bytes per field. Rows going to the same task are
much smaller in columnar form. A *payload* (column ``parcel``) is one such batch for one *block*.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK, PARCEL = "block", "parcel"
PAYLOAD_SCHEMA = f"{BLOCK} int, {PARCEL} binary"

# Each task buffers about this many bytes of rows before grouping them into payloads.
_BUFFER_BYTES = 16 << 20


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack rows into ``block, parcel`` payloads by their ``block`` column, without a shuffle."""
    return df.mapInArrow(_pack_batches, PAYLOAD_SCHEMA)


def serialize_payload(block: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize and compress ``batch`` into a single ``block, parcel`` row."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    payload = pa.array([sink.getvalue().to_pybytes()])
    return pa.record_batch({BLOCK: pa.array([block], pa.int32()), PARCEL: payload})


def deserialize_payloads(
    payloads: pa.RecordBatch | pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Lazily deserialize payloads into record batches."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for payload in payloads[PARCEL]:
        yield from pa.ipc.open_stream(payload.as_py(), options=options)


def buffer_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer batches into lists, flushing on reaching ``target_bytes`` and at the end of input."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct integer with the indices at which it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct_values, starts = np.unique(values[order], return_index=True)
    return zip(distinct_values.tolist(), np.split(order, starts[1:]))


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for buffered in buffer_batches(batches, _BUFFER_BYTES):
        for batch in pa.Table.from_batches(buffered).combine_chunks().to_batches():
            data = batch.drop_columns(BLOCK)
            for block, indices in group_indices_by_value(batch[BLOCK].to_numpy()):
                yield serialize_payload(block, data.take(indices))
