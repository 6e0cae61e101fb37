"""Text columns of Arrow batches as flat byte arrays, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20


def text_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, UTF-8 bytes, row offsets) per block.

    Row i of a block is bytes[offsets[i]:offsets[i + 1]]. Null texts are empty.
    """
    texts = batch.column(batch.schema.get_field_index(column)).fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        stop = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        stop = min(max(stop, first + 1), len(texts))
        yield first, stop, data[offsets[first]:offsets[stop]], offsets[first:stop + 1] - offsets[first]
        first = stop


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """A list column whose row i is values[offsets[i]:offsets[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """A binary column whose row i is data[offsets[i]:offsets[i + 1]]."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])
