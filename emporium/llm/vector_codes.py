"""Vector compression by product quantization in exact whole-number arithmetic.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest entry in a
small codebook of that part. Distances come from matrix products in float64, whose operands are
split into limbs so small that every sum stays below 2**53: results are exact, do not depend on the
order of additions, and are therefore the same on any machine and for any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import stored

_EXACT_BITS = 53
#: Squared distances of whole vectors must stay below 2**63.
_DISTANCE_BITS = 63
_ROWS = 8192


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 arrays (the last two axes count), exactly.

    The left operand is cut into limbs of so few bits that BLAS adds their products without rounding;
    the limbs' products are put together in int64, where the full result has to fit.
    """
    terms = max(int(left.shape[-1]), 1)
    width = _EXACT_BITS - int(np.abs(right).max(initial=0)).bit_length() - (terms - 1).bit_length()
    if width < 1:
        raise ValueError("the right operand is too large to multiply exactly")
    factor = right.astype(np.float64)
    total = np.zeros(np.broadcast_shapes(left.shape[:-2], right.shape[:-2]) + (left.shape[-2], right.shape[-1]), np.int64)
    sign, rest, shift = np.sign(left), np.abs(left), 0
    while True:
        limb = sign * (rest & ((1 << width) - 1))
        total += (limb.astype(np.float64) @ factor).astype(np.int64) << shift
        rest, shift = rest >> width, shift + width
        if not rest.any():
            return total


def nearest_entries(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For parts (part, row, component) the first nearest entry of the part's codebook (part, entry,
    component), and the squared distance to it."""
    cross = exact_product(parts, books.transpose(0, 2, 1))
    distance = (books**2).sum(2)[:, None, :] - 2 * cross
    code = distance.argmin(2)
    nearest = np.take_along_axis(distance, code[:, :, None], 2)[:, :, 0]
    return code, nearest + (parts**2).sum(2)


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of vectors with their components as an array (part, row, component)."""
    for whole in batches:
        for first in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(first, _ROWS)
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield batch, values.reshape(batch.num_rows, parts, -1).transpose(1, 0, 2)


def compress_vectors(
    vectors: DataFrame, scale: int = 4096, parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """Compress every vector of `vectors` (vec_id, embedding, label; other columns are ignored).

    A component x counts as floor(scale * x). Each codebook starts as the parts of the vectors with
    the smallest ids; each round moves every entry to the rounded-down mean of the parts nearest to
    it, and entries that nothing is nearest to stay. Ties go to the first entry.

    Returns the rows vec_id, label, codes (an entry number per part) and error (the squared distance
    to the decoded vector), and the codebooks as an array (part, entry, component).

    Left out are vectors that are null, hold a null or non-finite component, have no component, have
    a length that `parts` does not divide, or differ in length from the kept vector of the smallest
    id. With fewer vectors than entries the codebooks are smaller; repeated rows count each time.
    An empty table gives no rows and empty codebooks. Components must be small enough for squared
    distances to fit in 64 bits (for 64 components: below 2**27 after scaling); else the job fails.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.size("embedding")
    whole = vectors.where(usable & (length > 0) & (length % parts == 0)).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("vector")
    )
    whole = stored(whole, "whole-number-vectors")
    first = whole.orderBy("vec_id", "vector").select("vector").limit(1).collect()
    if not first:
        nothing = whole.selectExpr("vec_id", "label", "cast(array() AS array<int>) AS codes", "0L AS error")
        return nothing, np.zeros((parts, 0, 0), np.int64)
    size = len(first[0]["vector"])
    limit = 2 ** ((_DISTANCE_BITS - (size - 1).bit_length()) // 2 - 1)
    fits = F.forall("vector", lambda x: F.abs(x) < limit)
    whole = whole.where(F.size("vector") == size).withColumn(
        "vector", F.when(fits, F.col("vector")).otherwise(F.raise_error(F.lit(f"vector components must stay below {limit}")))
    )
    start = whole.orderBy("vec_id", "vector").select("vector").limit(entries).collect()
    books = np.array([row["vector"] for row in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(whole, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, components in _blocks(batches, parts):
            code, distance = nearest_entries(components, books)
            flat = pa.array(code.T.reshape(-1).astype(np.int32))
            codes = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, parts, dtype=np.int32)), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), codes, pa.array(distance.sum(0))],
                ["vec_id", "label", "codes", "error"],
            )

    kinds = {name: whole.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, codes array<int>, error long"
    return whole.select("vec_id", "label", "vector").mapInArrow(encode, schema), books


def _moved(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the rounded-down mean of the parts nearest to it.

    Tasks add up their own rows first; what reaches the driver has one row per used entry.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for _, components in _blocks(batches, parts):
            code, _ = nearest_entries(components, books)
            for part in range(parts):
                np.add.at(sums[part, :, :width], code[part], components[part])
                sums[part, :, width] += np.bincount(code[part], minlength=entries)
        part, entry = np.nonzero(sums[:, :, width])
        totals = sums[part, entry]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), *[pa.array(totals[:, k]) for k in range(width + 1)]],
            ["part", "entry", *[f"s{k}" for k in range(width + 1)]],
        )

    columns = [f"s{k}" for k in range(width + 1)]
    partial = whole.select("vector").mapInArrow(add_up, ", ".join(f"{name} long" for name in ["part", "entry", *columns]))
    totals = partial.groupBy("part", "entry").agg(*[F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in columns])
    moved = books.copy()
    for part, entry, *sums, count in totals.collect():
        moved[part, entry] = [int(total) // int(count) for total in sums]
    return moved
