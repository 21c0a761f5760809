"""Utilities for ragged arrays, stored as a flat NumPy array of values and an array of offsets."""

import ctypes
import gc
import sys
from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wordwash.session import session_settings

# Process texts in slices of roughly this size to bound the memory of a task's temporary arrays.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def release_memory() -> None:
    """Release freed memory to the OS, which neither Arrow nor glibc does automatically."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_with_memory_release(batches: Iterator) -> Iterator:
    """Yield a task's Arrow batches, then release memory if their total size exceeds ``SLICE_BYTES``.

    Python workers are reused across tasks, so an idle worker would otherwise retain its peak memory.
    """
    total_bytes = 0
    for batch in batches:
        total_bytes += batch.nbytes
        yield batch
    if total_bytes > SLICE_BYTES:
        release_memory()


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to ``SLICE_BYTES`` within a ``with`` block.

    Spark's default batches hold up to 64 MB of text, and every task buffers several copies
    off-heap. Batch size affects neither the query plan nor the results.
    """
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def iter_text_slices(texts: pa.Array) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive slices without splitting any text, replacing nulls with empty strings."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*slice_starts.tolist(), len(texts)]):
        text_slice = texts[start:end]
        yield (text_slice.fill_null("") if text_slice.null_count else text_slice).cast(
            pa.large_string()
        )


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes, and their offsets. Texts must be non-null."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split an array's bytes at the given offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
