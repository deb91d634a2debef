"""Helpers for processing Arrow batches of text inside Spark tasks."""

import ctypes
from collections.abc import Iterable, Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Per-row overhead added to the text size, so that long runs of empty strings are also split into batches.
_ROW_BYTES = 64


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless already set. The JVM and Python each buffer several batches off-heap."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. An idle worker would otherwise retain it during later stages."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError):
        ctypes.CDLL(None).malloc_trim(0)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables, each ending at the row where the cumulative size of ``column`` reaches ``max_bytes``."""
    buffered_slices, remaining_bytes = [], max_bytes
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        byte_offsets = lengths_to_offsets(sizes + _ROW_BYTES)
        start = 0
        while start < batch.num_rows:
            end = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                batch.num_rows,
            )
            buffered_slices.append(batch.slice(start, end - start))
            remaining_bytes -= byte_offsets[end] - byte_offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered_slices)
                buffered_slices, remaining_bytes = [], max_bytes
    if buffered_slices:
        yield pa.Table.from_batches(buffered_slices)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert texts to a NumPy array of UTF-8 ``bytes`` objects."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def split_words(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words in order, with each word's row index."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).combine_chunks())
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    return (
        words.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def pack_blocks(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive offsets into one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack_blocks(
    blocks: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and block offsets. This is the inverse of :func:`pack_blocks`."""
    blocks = blocks.cast(pa.binary())
    blocks = blocks.combine_chunks() if isinstance(blocks, pa.ChunkedArray) else blocks
    if len(blocks) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = blocks.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(blocks) + 1, 4 * blocks.offset
    ).astype(np.int64)
    values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
