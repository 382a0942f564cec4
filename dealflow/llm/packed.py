"""Compressed binary encoding for large arrays of counts and ids, which avoids per-element overhead in Spark."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard

from dealflow.llm.batches import find_run_boundaries


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers, byte-shuffling them first because bytes of equal significance are similar."""
    downcast = values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    )
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).ravel(), 1
    )


def unpack_integers(blob: pa.BinaryScalar) -> np.ndarray:
    """Decompress integers encoded by :func:`pack_integers`."""
    packed = blob.as_py()
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(byte_planes, axis=1).view(f"<u{packed[0]}").ravel().astype(np.int64)


def sum_by_key(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate ``(keys, values)`` chunks into sorted distinct keys and sums, using memory proportional to the result."""

    def merge_chunks(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, values = map(np.concatenate, zip(*buffer, strict=True))
        order = np.argsort(keys, kind="stable")
        starts = find_run_boundaries(keys[order])[:-1]
        return keys[order[starts]], np.add.reduceat(values[order], starts)

    buffer, n_pending = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0
    for keys, values in chunks:
        buffer.append((keys, values))
        n_pending += len(keys)
        if n_pending > len(buffer[0][0]):
            buffer, n_pending = [merge_chunks(buffer)], 0
    return merge_chunks(buffer) if n_pending else buffer[0]
