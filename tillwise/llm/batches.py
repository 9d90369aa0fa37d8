"""Helpers for converting text and numeric arrays to and from Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROWS_PER_CHUNK = 256
_POWERS_OF_128 = 128 ** np.arange(1, 9)


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row.

    Only one small chunk of rows is materialised as Python objects at a time, whatever the batch
    size. Lists arrive as NumPy arrays. String and list arguments may be null, but numbers may not.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            values = (
                column[chunk].to_numpy(zero_copy_only=False) for column in columns
            )
            results.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, spark_type)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield balanced slices of ``sizes``, each totalling at most ``target_size`` plus its last item."""
    if not len(sizes):
        return
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1])
    chunk_ids = (ends - sizes) // (total // (total // target_size + 1) + 1)
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    yield from (slice(start, end) for start, end in pairwise(boundaries))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each has about ``target_bytes`` in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        yield from (batch[chunk] for chunk in chunk_by_size(sizes, target_bytes))


def run_indices_and_offsets(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - (np.cumsum(lengths) - lengths)[run_idx]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``to_binary_array``, returning values and offsets. The array must have no nulls."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets_buffer, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``to_binary_array``, but encode mostly small, non-negative integers as varints.

    Each byte holds seven bits, least significant first. The high bit marks a byte that continues
    the previous value (unlike LEB128, where it means that another byte follows).
    """
    multibyte_idx = np.flatnonzero(values > 127)
    run_idx, byte_idx = run_indices_and_offsets(
        np.searchsorted(_POWERS_OF_128, values[multibyte_idx], side="right")
    )
    value_idx = multibyte_idx[run_idx]
    continuation_bytes = (values[value_idx] >> 7 * (byte_idx + 1)).astype(
        np.uint8
    ) | 128
    data = np.insert(values.astype(np.uint8) & 127, value_idx + 1, continuation_bytes)
    return to_binary_array(data, offsets + np.searchsorted(value_idx, offsets))


def decode_varints(array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``encode_varints`` into a flat array of integers."""
    data, _ = from_binary_array(array, "u1")
    values = data[data < 128].astype(np.int64)
    continuation_idx = np.flatnonzero(data > 127)
    value_idx = continuation_idx - np.arange(1, len(continuation_idx) + 1)
    byte_idx = np.arange(1, len(continuation_idx) + 1) - np.searchsorted(
        value_idx, value_idx
    )
    np.add.at(
        values,
        value_idx,
        (data[continuation_idx] & 127).astype(np.int64) << 7 * byte_idx,
    )
    return values
