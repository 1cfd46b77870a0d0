"""Compressed byte strings of integer arrays, for rows that carry whole arrays."""

from __future__ import annotations

import numpy as np
import zstandard


def squeeze(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def expand(data: bytes, kind: type) -> np.ndarray:
    """The integers that `squeeze` compressed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(width, -1).T).reshape(-1).view(kind)


def squeeze_sorted(values: np.ndarray) -> bytes:
    """Compress ascending integers as their differences."""
    return squeeze(np.diff(values, prepend=values.dtype.type(0)))


def expand_sorted(data: bytes, kind: type) -> np.ndarray:
    """The integers that `squeeze_sorted` compressed."""
    return np.cumsum(expand(data, kind), dtype=kind)
