"""Exact Jaccard self-join of documents by word shingles, with count-vector R-trees.

Four steps find all links without comparing all pairs:

1. Documents become sets of shingle hashes; equal sets are one node from here on.
2. All shingles are counted in a table of fixed size. It gives them one order, rare ones first. Two
   similar sets have one of their first shingles in this order in common, so only nodes that share
   such a shingle can be linked. Passages that many documents share come last and bring none together.
3. A set's shingle counts per group of hashes are a point of an R-tree. Among the nodes that share a
   rare shingle, the summed minima of a point and a box bound the overlap with every set in the box,
   which prunes boxes and points.
4. The sets of the nodes that are left are sent and compared exactly, but for nodes that are
   connected already.

Large groups are dealt out as pairs of blocks, so that no task holds a group as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.arrow_text import combine, fold_case, mix, split_words, text_bytes, text_slices, word_windows
from emporium.llm.components import connected_components
from emporium.llm.packed import expand, expand_sorted, squeeze, squeeze_sorted
from emporium.llm.storage import stored

#: Clusters with more shingles than this are compared in pairs of blocks.
BLOCK_SHINGLES = 2_000_000
BLOCK_POINTS = 10_000
#: Up to this many members, about 10 MB, the table of cluster members is sent to every executor.
BROADCAST_MEMBERS = 200_000
LEAF_SETS = 24
AXES = 128
#: The table of shingle counts has two to this power counters, of one byte each when it is sent to
#: tasks. Shingles that share a counter are only taken for more frequent than they are.
COUNTER_BITS = 24
_PIECES = 64


def shingle_sets(texts: pa.Array, words_each: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text with fewer words is one shingle."""
    data, offsets = text_bytes(texts)
    words = split_words(fold_case(data), offsets)
    hashes, first = word_windows(words, words_each)
    borders = np.searchsorted(first, words.first).tolist()
    sets = []
    for k, (start, end) in enumerate(zip(borders, borders[1:])):
        if end > start:
            sets.append(np.unique(hashes[start:end]))
        else:
            whole = np.uint64(0)
            for word in words.hashes[words.first[k] : words.first[k + 1]]:
                whole = combine(np.array([whole]), np.array([word]))[0]
            sets.append(np.array([whole][: int(words.first[k + 1] > words.first[k])], np.uint64))
    return sets


def _set_hash(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def count_shingles(docs: DataFrame, words_each: int) -> np.ndarray:
    """How frequent the shingles of each counter are over all texts, in eighths of a doubling."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in text_slices(batches):
            for shingles in shingle_sets(batch.column(0), words_each):
                np.add.at(counts, _counter(shingles), 1)
        if counts.any():
            yield pieces(enumerate(counts.reshape(_PIECES, -1)))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[piece] = sums.get(piece, 0) + expand(data.as_py(), np.uint32).astype(np.int64)
        if sums:
            yield pieces((piece, np.rint(8 * np.log2(counts + 1)).astype(np.uint8)) for piece, counts in sums.items())

    def pieces(found: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        numbers, counts = zip(*found)
        data = pa.array([squeeze(part) for part in counts], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), data], ["piece", "data"])

    schema = "piece int, data binary"
    found = docs.select("text").mapInArrow(tally, schema).repartition("piece").mapInArrow(total, schema)
    levels = np.zeros((_PIECES, (1 << COUNTER_BITS) // _PIECES), np.uint8)
    for piece, data in found.collect():  # as large as the table of counters, whatever the input
        levels[piece] = expand(bytes(data), np.uint8)
    return levels.reshape(-1)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def rare_shingles(shingles: np.ndarray, levels: np.ndarray, least: float) -> np.ndarray:
    """The first shingles of a set, rare ones first: as many as a similar set cannot lack all of.

    A set with a similarity of `least` or more has at least that share of these shingles. The order
    is the same for all sets: by count, then by hash.
    """
    wanted = len(shingles) - math.ceil(least * len(shingles) - 1e-9) + 1
    ranked = levels[_counter(shingles)].astype(np.uint64) << np.uint64(56) | shingles >> np.uint64(8)
    return np.partition(ranked, wanted - 1)[:wanted]


class _Forest:
    """Union-find over local indexes, with every index's component at hand."""

    def __init__(self, size: int):
        self.component = np.arange(size)

    def join(self, a: int, b: int) -> None:
        self.component[self.component == self.component[b]] = self.component[a]


def _leaves(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Cut points at the median of their widest axis until a leaf holds them."""
    if len(rows) <= LEAF_SETS:
        yield rows
        return
    found = points[rows]
    axis = int(np.argmax(found.max(axis=0) - found.min(axis=0)))
    order = rows[np.argsort(found[:, axis], kind="stable")]
    yield from _leaves(points, order[: len(order) // 2])
    yield from _leaves(points, order[len(order) // 2 :])


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall into each group of hashes."""
    return np.bincount(_counter(shingles) % AXES, minlength=AXES).astype(np.uint32)


def cluster_links(
    points: np.ndarray, least: float, sets: list[np.ndarray] | None = None, sides: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links that connect all sets with a Jaccard similarity of `least` or more.

    `points` are the sets' count vectors. With the sets themselves, sorted arrays of hashes, every
    link is exact; without them, pairs are linked that the counts alone do not rule out. With
    `sides`, pairs within one side are left out: they are found elsewhere.
    """
    sizes = points.sum(axis=1)
    leaves = list(_leaves(points, np.arange(len(points))))
    tops = np.stack([points[leaf].max(axis=0) for leaf in leaves])
    shortest = np.array([sizes[leaf].min() for leaf in leaves])
    if sets is not None:
        _, local = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum([len(s) for s in sets])
        local = np.split(local, ends[:-1])
        marked = np.zeros(ends[-1], bool)
    ratio = least / (1 + least)
    forest, links = _Forest(len(points)), []
    for k in range(len(points)):
        if len(links) == len(points) - 1:  # all are connected
            break
        near = np.minimum(tops, points[k]).sum(axis=1) >= ratio * (sizes[k] + shortest) - 1e-9
        if not near.any():
            continue
        rows = np.concatenate([leaf for leaf, wanted in zip(leaves, near) if wanted])
        rows = rows[(rows > k) & (forest.component[rows] != forest.component[k])]
        if sides is not None:
            rows = rows[sides[rows] != sides[k]]
        bound = np.minimum(points[rows], points[k]).sum(axis=1)
        rows = rows[bound >= ratio * (sizes[rows] + sizes[k]) - 1e-9]
        if not len(rows):
            continue
        if sets is not None:
            marked[local[k]] = True
        for row in rows.tolist():
            if forest.component[row] == forest.component[k]:
                continue
            if sets is not None:
                shared = int(marked[local[row]].sum())
                if shared < least * (len(local[row]) + len(local[k]) - shared) - 1e-9:
                    continue
            forest.join(k, row)
            links.append((k, row))
        if sets is not None:
            marked[local[k]] = False
    return links


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal each cluster's members out to all pairs of its `blocks` blocks, so that any two members
    meet in a task; the rows of a pair of blocks come one after the other."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = ["cluster", "first", "second"]
    return (
        dealt.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
        .select(*task, "node", "block", "data").repartition(*task).sortWithinPartitions(*task, "node")
    )


def similar_groups(docs: DataFrame, words_each: int = 5, least: float = 0.8) -> DataFrame:
    """The group of similar documents that each row of `docs` (doc_id, text) belongs to.

    Two documents are linked when their shingle sets (A to Z in lower case) have a Jaccard
    similarity of `least` or more. Returns doc_id, n_shingles and component_id, the smallest doc_id
    that links reach. A null, empty or blank text has no shingle and is linked with nothing, so its
    component is itself; rows with equal texts are always linked. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column(1), words_each)
            nodes = [_set_hash(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(nodes, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([squeeze(count_vector(s)) for s in sets], pa.binary()),
                ],
                ["doc_id", "node", "n_shingles", "point"],
            )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches):
            nodes, keys = [], []
            for shingles in shingle_sets(batch.column(0), words_each):
                if len(shingles) and (node := _set_hash(shingles)) not in seen:
                    seen.add(node)
                    keys.append(rare_shingles(shingles, levels.value, least))
                    nodes.append(np.full(len(keys[-1]), node))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], ["key", "node"]
                )

    def compare(exact: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _runs(batches):
                sets = [expand_sorted(data, np.uint64) for data in rows["data"]] if exact else None
                found = map(count_vector, sets) if exact else (expand(data, np.uint32) for data in rows["data"])
                sides = np.array(rows["block"]) if rows["first"][0] != rows["second"][0] else None
                links = cluster_links(np.stack(list(found)).astype(np.int32), least, sets, sides)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows["node"][link[side]] for link in links], pa.int64()) for side in (0, 1)],
                    ["high", "low"],
                )

        return links_of

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), words_each)
            keep = pa.array([len(s) > 0 and _set_hash(s) == n for s, n in zip(sets, batch.column("node").to_pylist())])
            data = pa.array([squeeze_sorted(s) for s in sets], pa.binary())
            columns = [batch.column(name) for name in ("cluster", "node", "blocks")]
            yield pa.RecordBatch.from_arrays([*columns, data], ["cluster", "node", "blocks", "data"]).filter(keep)

    described = stored(
        docs.mapInArrow(describe, f"doc_id {id_type}, node long, n_shingles long, point binary"), "shingle-sets"
    )
    texts_of = described.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")
    )
    points = described.select("node", "n_shingles", F.col("point").alias("data")).dropDuplicates(["node"])
    levels = docs.sparkSession.sparkContext.broadcast(count_shingles(docs, words_each))
    signed = docs.select("text").mapInArrow(sign, "key long, node long")
    # Shingles found in the same nodes stand for one cluster: these figures tell nodes apart.
    same_key = Window.partitionBy("key")
    figures = {"rows": F.count("*"), "low": F.min("node"), "high": F.max("node"), "mixed": F.bit_xor("node")}
    shared = (
        signed.select("node", *[figure.over(same_key).alias(name) for name, figure in figures.items()])
        .where("low < high")
        .select("node", F.xxhash64(*figures).alias("cluster"), F.ceil(F.col("rows") / BLOCK_POINTS).cast("int").alias("blocks"))
        .dropDuplicates(["cluster", "node"])
    )
    rough = _in_blocks(shared.join(points, "node")).mapInArrow(compare(exact=False), "high long, low long")
    clusters = connected_components(rough, "high", "low").withColumnRenamed("component", "cluster").join(texts_of, "node")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = stored(clusters.join(sizes, "cluster").select("doc_id", "cluster", "node", "blocks"), "cluster-members")
    if members.count() <= BROADCAST_MEMBERS:  # then no text needs to move
        members = F.broadcast(members)
    sets = docs.join(members, "doc_id").select("text", "cluster", "node", "blocks").mapInArrow(
        load, "cluster long, node long, blocks int, data binary"
    )
    links = _in_blocks(sets).mapInArrow(compare(exact=True), "high long, low long")
    groups = connected_components(links, "high", "low")
    labels = groups.join(texts_of, "node")
    lowest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = texts_of.join(labels.select("node", "component").join(lowest, "component"), "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return described.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The rows of each pair of blocks, which come one after the other, by node."""
    run: dict[str, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            key = (row["cluster"], row["first"], row["second"])
            if run and key != (run["cluster"][0], run["first"][0], run["second"][0]):
                yield run
                run = {}
            if run and row["node"] == run["node"][-1]:  # rows that share an id and a text
                continue
            for name, value in row.items():
                run.setdefault(name, []).append(value)
    if run:
        yield run
