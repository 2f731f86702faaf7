"""NumPy helpers and Arrow column encodings for exchanging arrays between tasks.

Spark copies a list column to Python element by element, but a binary column in bulk. Arrays that only
tasks read are therefore serialized as raw 64-bit values; lists are used for data that Spark itself reads.
"""

import pickle
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

_BYTES_PER_VALUE = 8


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_by_key(keys: np.ndarray, values: np.ndarray, min_length: int = 0) -> np.ndarray:
    """Sum values, or rows of values, by zero-based key. The result has at least `min_length` entries."""
    if values.ndim == 2:
        return np.array([sum_by_key(keys, column, min_length) for column in values.T]).T
    return np.bincount(keys, values, min_length).astype(np.float64, copy=False)


def safe_divide(
    numerator: np.ndarray | float, denominator: np.ndarray, otherwise: float = 0.0
) -> np.ndarray:
    """Return `numerator / denominator` where the denominator is positive, and `otherwise` elsewhere."""
    return np.divide(
        numerator,
        denominator,
        out=np.full(denominator.shape, otherwise),
        where=denominator > 0,
    )


def dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key in ascending order."""
    return np.unique(keys, return_inverse=True)[1]


def to_list_array(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.ListArray:
    """Split an array along its first axis into lists of 64-bit values, with `sizes` rows each (one by default)."""
    row_offsets = (
        np.arange(len(values) + 1) if sizes is None else sizes_to_offsets(sizes)
    )
    offsets = row_offsets * int(np.prod(values.shape[1:]))
    values_64bit = values.astype(
        np.float64 if values.dtype.kind == "f" else np.int64, copy=False
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values_64bit.ravel())


def to_single_list_at(values: np.ndarray, place: int, count: int) -> pa.ListArray:
    """Return `count` lists, where the one at index `place % count` holds all the values and the rest are empty."""
    return to_list_array(values, (np.arange(count) == place % count) * len(values))


def to_table(schema: pa.Schema, columns: Mapping[str, object]) -> pa.Table:
    """Build a table with the given schema, encoding lists from `to_list_array` as raw bytes for binary fields."""
    encoded = dict(columns)
    for field in schema:
        column = columns[field.name]
        if field.type == pa.binary() and isinstance(column, pa.ListArray):
            offsets = pa.array(
                column.offsets.to_numpy().astype(np.int64) * _BYTES_PER_VALUE,
                pa.int32(),
            )
            buffers = [None, offsets.buffers()[1], column.values.buffers()[1]]
            encoded[field.name] = pa.Array.from_buffers(
                pa.binary(), len(column), buffers
            )
    return pa.table(encoded, schema=schema)


def read_floats(table: pa.Table, name: str, width: int | None = None) -> np.ndarray:
    """Flatten a list or binary column into a float64 array, reshaped to `width` columns if given."""
    values = _flatten(table[name], np.float64)
    return values if width is None else values.reshape(-1, width)


def read_ints(table: pa.Table, name: str) -> np.ndarray:
    """Flatten a list or binary column into an integer array."""
    return _flatten(table[name], np.int64)


def to_payload(record: object) -> list[bytes]:
    """Serialize a record of arrays into a single-row `payload` column."""
    return [pickle.dumps(record, pickle.HIGHEST_PROTOCOL)]


def from_payloads(table: pa.Table) -> Iterator:
    """Lazily deserialize the records in a table's `payload` column."""
    return (pickle.loads(payload.as_buffer()) for payload in table["payload"])


def _flatten(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    arrays = []
    for chunk in filter(len, column.chunks):
        if pa.types.is_list(chunk.type):
            arrays.append(chunk.flatten().to_numpy())
        else:
            chunk = chunk.cast(pa.large_binary())
            _, offsets, data = chunk.buffers()
            start, end = np.frombuffer(offsets, np.int64)[
                [chunk.offset, chunk.offset + len(chunk)]
            ]
            arrays.append(np.frombuffer(data[start:end], dtype))
    return (
        arrays[0] if len(arrays) == 1 else np.concatenate([np.empty(0, dtype), *arrays])
    )
