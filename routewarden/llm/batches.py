"""Convert Arrow data to and from flat NumPy arrays, and slice batches to bound task memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

SLICE_BYTES = 6 << 20


def slice_by_size(rows: Rows, sizes: np.ndarray, target_size: int) -> Iterator[Rows]:
    """Yield balanced slices whose ``sizes`` sum to about ``target_size``, never splitting a row."""
    if len(rows):
        end_offsets = np.cumsum(sizes, dtype=np.int64)
        slice_ids = (
            (end_offsets - sizes)
            * (end_offsets[-1] // target_size + 1)
            // (end_offsets[-1] + 1)
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(rows)]
        ):
            yield rows.slice(start, stop - start)


def slice_text_batches(
    batches: Iterable[Rows], target_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Slice string arrays, or record batches with a ``text`` column, by text size in bytes."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        yield from slice_by_size(
            batch, pc.binary_length(texts).to_numpy(), target_bytes
        )
        # Python workers are reused across tasks and would otherwise retain unused Arrow memory.
        pa.default_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to amortize high per-batch overhead."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(b.nbytes for b in pending) >= min_bytes:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
