"""Token-id files: blocks of ids split into byte planes, each plane compressed on its own.

The high bytes of neighbouring ids are alike and the low ones are not, so planes compress better
than ids. A dataset is a folder of Parquet files in ascending document order. A row holds whole
documents: their ids and lengths, the compressed planes of their blocks of `BLOCK_IDS` token ids,
and the size of every plane, by which a reader finds any block without the ones before it. A
second small table says how many ids lie before each file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.arrow_text import text_slices
from emporium.llm.encoding import text_encoder

BLOCK_IDS = 1 << 16
#: Bytes of text encoded together: the more there are, the fewer words are looked up anew.
TEXT_BYTES = 1 << 22


def pack_planes(values: np.ndarray, level: int = 1) -> list[bytes]:
    """The byte planes of unsigned integers, lowest byte first, each compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    compress = zstandard.ZstdCompressor(level=level).compress
    return [compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def unpack_planes(planes: list[bytes], kind: type) -> np.ndarray:
    """The integers whose planes `pack_planes` made."""
    decompress = zstandard.ZstdDecompressor().decompress
    data = [np.frombuffer(decompress(plane), np.uint8) for plane in planes]
    return np.stack(data, axis=1).reshape(-1).view(kind)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode `docs` (doc_id, text; other columns are ignored) and write their ids below `path`.

    Rows are ordered by doc_id, null first; rows that share a doc_id stand side by side in any
    order. Each document ends with `end_id`; a null text counts as empty. The folder must be new.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = text_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32).tobytes()
        for batch in text_slices(batches, limit=TEXT_BYTES):
            documents = [ids + end for ids in encoder.encode(batch.column(1))]
            ids = np.frombuffer(b"".join(documents), np.uint32)
            planes = [p for k in range(0, len(ids), BLOCK_IDS) for p in pack_planes(ids[k : k + BLOCK_IDS])]
            row = [part, before, len(ids), batch.column(0).to_pylist(), [len(x) // 4 for x in documents],
                   [len(p) for p in planes], b"".join(planes)]
            before += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    from pyspark.sql.pandas.types import to_arrow_type

    id_type = docs.schema["doc_id"].dataType
    names = ["part", "ids_before", "n_ids", "doc_ids", "doc_lengths", "plane_sizes", "planes"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(to_arrow_type(id_type)), pa.list_(pa.int64()),
             pa.list_(pa.int32()), pa.binary()]
    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
    ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first()).mapInArrow(
        encode,
        f"part int, ids_before long, n_ids long, doc_ids array<{id_type.simpleString()}>, "
        "doc_lengths array<long>, plane_sizes array<int>, planes binary",
    ).write.option("compression", "none").parquet(f"{path}/blocks")
    # One row per file: their number is bounded by that of the partitions.
    parts = docs.sparkSession.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("part_start")).coalesce(
        1
    ).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a dataset: doc_id; start, the ids of all documents before it; ids, as
    little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(f"{path}/blocks")
    id_type = blocks.schema["doc_ids"].dataType.elementType

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["plane_sizes"]).tolist()
                planes = [row["planes"][a:b] for a, b in zip([0, *ends], ends)]
                data = b"".join(
                    unpack_planes(planes[k : k + 4], np.uint32).tobytes() for k in range(0, len(planes), 4)
                )
                lengths = np.array(row["doc_lengths"], np.int64)
                stops = np.cumsum(lengths)
                starts = stops - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], arrow_id),
                        pa.array(starts + row["ids_before"] + row["part_start"]),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    from pyspark.sql.pandas.types import to_arrow_type

    arrow_id = to_arrow_type(id_type)
    parts = spark.read.parquet(f"{path}/parts")
    return blocks.join(F.broadcast(parts), "part").mapInArrow(
        decode, f"doc_id {id_type.simpleString()}, start long, ids binary"
    )
