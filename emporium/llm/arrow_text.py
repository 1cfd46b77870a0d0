"""Numpy views of Arrow text columns: bounded slices, whitespace words and their hashes.

Texts stay in Arrow's buffers; all work on them is done on whole slices of many documents, so
the cost per document is small and the memory per task is bounded by the slice size (or by the
longest single text, which is never cut).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

# Words are separated by the space and the control characters 9 to 13.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses, for positions below size."""
    global _powers
    if len(_powers[0]) < size:
        size = 1 << (size - 1).bit_length()
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        tables = []
        for base in (_BASE, inverse):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = (tables[0], tables[1])
    return _powers


def column_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """A column of a batch, or the field of that name of its first column if that holds whole rows:
    a text that is part of a row need not be sent a second time beside it."""
    return batch.column(column) if column in batch.schema.names else batch.column(0).field(column)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of whole rows with at most about `limit` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(column_of(batch, column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()  # the worker process lives on after the task


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of many documents in text order; `first[i]:first[i + 1]` are those of document i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    document: np.ndarray
    first: np.ndarray


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case the letters A to Z; all other bytes stay."""
    return _FOLD[data]


def segment_hashes(data: np.ndarray, starts: np.ndarray, ignored: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next one, without the ignored bytes, which
    may only follow the others."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(len(data))
    codes = _BYTE_CODE[data]
    codes *= power[: len(data)]
    codes[ignored] = 0
    return mix(np.add.reduceat(codes, starts) * inverse[starts])


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of each document with a 64-bit hash of each word's bytes."""
    documents = len(offsets) - 1
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), none, np.zeros(documents + 1, np.int64))
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    hashes = segment_hashes(data, starts, ~inside)
    return Words(starts, ends, hashes, np.repeat(np.arange(documents), np.diff(first)), first)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """An order-dependent hash of two columns of hashes."""
    return mix(left * _BASE + right)


def word_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a document, and the index of each run's first word."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = words.hashes[:count]
    for k in range(1, size):
        hashes = combine(hashes, words.hashes[k : k + count])
    index = np.flatnonzero(words.document[:count] == words.document[size - 1 :])
    return hashes[index], index


def output_schema(results: str, docs: DataFrame, carried: list[str]) -> StructType:
    """The schema of a task's results, after columns of its input that it hands through."""
    fields = [docs.schema[name] for name in carried]
    return StructType([*fields, *StructType.fromDDL(results).fields])
