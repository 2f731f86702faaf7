"""Shared word definition and helpers for running vectorised functions on text columns in bounded-size chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lariat.workspace import ship_package

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_SIZE = 2**20


def text_or_empty(text: str | Column) -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: str | Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def map_chunks(
    column: Column,
    kernel: Callable[..., pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_SIZE,
    beside: Sequence[Column] = (),
) -> Column:
    """Apply `kernel`, which must return one value per row, to a string or array column as an Arrow UDF.

    Each call receives about `chunk_size` bytes or elements regardless of Spark's batch size; values are never split.
    The corresponding rows of the `beside` columns are passed as additional arguments.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf(return_type)
    def single_column_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, _iter_chunks(batch, chunk_size))

    @F.arrow_udf(return_type)
    def multi_column_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch, *extra_arrays in batches:
            offset = 0
            for chunk in _iter_chunks(batch, chunk_size):
                yield kernel(
                    chunk, *(array.slice(offset, len(chunk)) for array in extra_arrays)
                )
                offset += len(chunk)

    return multi_column_udf(column, *beside) if beside else single_column_udf(column)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split `data` into the slices between consecutive offsets, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes. On bytes, `split`, `strip` and `lower` are ASCII-only, matching `WORD`."""
    return texts.cast(pa.large_binary()).to_pylist()


def starts_character(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)


def _iter_chunks(values: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    chunk_starts = np.flatnonzero(np.diff(end_offsets // chunk_size, prepend=-1))
    for start, end in pairwise([*chunk_starts.tolist(), len(values)]):
        yield values[start:end]
