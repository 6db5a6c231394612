"""Whole numbers in as few bytes as they need."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def shrunk(numbers: np.ndarray) -> bytes:
    """Numbers from 0 up, compressed: first the lowest byte of all, then the next one, up to the highest in use."""
    wide = np.ascontiguousarray(numbers, dtype="<u8")
    width = (int(wide.max(initial=0)).bit_length() + 7) // 8
    columns = np.ascontiguousarray(wide.view(np.uint8).reshape(-1, 8)[:, :width].T)
    return bytes([width]) + len(wide).to_bytes(7, "little") + pa.compress(columns.tobytes(), codec="zstd", asbytes=True)


def restored(data: bytes) -> np.ndarray:
    """The numbers that ``shrunk`` was given."""
    width, size = data[0], int.from_bytes(data[1:8], "little")
    wide = np.zeros((size, 8), dtype=np.uint8)
    if width and size:
        columns = pa.decompress(pa.py_buffer(data)[8:], decompressed_size=width * size, codec="zstd")
        wide[:, :width] = np.frombuffer(columns, dtype=np.uint8).reshape(width, size).T
    return wide.view("<u8").ravel()
