"""Exact search for the highest inner products by pairs of cover trees.

Every node of a cover tree has a centre and a covering radius, within which all its points lie.
For a node of queries and a node of data these bound all inner products between the two; the pair
is left out if the bound is below the worst score that the queries still hold among their best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import stored

BLOCK = 4_096
LEAF = 48


@dataclass
class Node:
    """Points within `radius` of the point `centre`; only leaves list their rows."""

    centre: np.ndarray
    norm: float
    radius: float
    rows: np.ndarray
    children: list[Node]


def build_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """A cover tree over `points[rows]`; children cover half of their parent's radius each."""
    centre = points[rows[0]]
    gaps = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
    radius = float(gaps.max())
    node = Node(centre, float(np.sqrt((centre**2).sum())), radius, rows, [])
    if len(rows) <= LEAF or radius == 0:
        return node
    lone, rest, near = [], rows, gaps <= radius / 2
    while len(rest):
        if near.sum() > 1:
            node.children.append(build_tree(points, rest[near]))
        else:
            lone.append(rest[near])
        rest = rest[~near]
        if len(rest):
            near = ((points[rest] - points[rest[0]]) ** 2).sum(axis=1) <= (radius / 2) ** 2
    # Points that no other is near to would each be a node; they share leaves instead.
    for k in range(0, len(lone), LEAF):
        found = np.concatenate(lone[k : k + LEAF])
        spread = np.sqrt(((points[found] - points[found[0]]) ** 2).sum(axis=1)).max()
        first = points[found[0]]
        node.children.append(Node(first, float(np.sqrt((first**2).sum())), float(spread), found, []))
    return node


class _Search:
    """The best scores so far of every query, while pairs of nodes are visited."""

    def __init__(self, queries: np.ndarray, data: np.ndarray, query_rows: np.ndarray, data_rows: np.ndarray,
                 data_ids: np.ndarray, best: int):
        self.queries, self.data, self.best = queries, data, best
        self.query_rows, self.data_rows, self.data_ids = query_rows, data_rows, data_ids
        self.scores = np.full((len(queries), best), -np.inf)
        self.found = np.full((len(queries), best), -1)

    def visit(self, query: Node, nodes: list[Node]) -> None:
        """Search a node of queries against nodes of data, most promising first."""
        if not nodes:
            return
        centres = np.stack([node.centre for node in nodes])
        norms, radii = np.array([(node.norm, node.radius) for node in nodes]).T
        bounds = centres @ query.centre + query.norm * radii + norms * query.radius + query.radius * radii
        bounds += 1e-9 * (1 + np.abs(bounds)) + 1e-6
        order = np.argsort(-bounds, kind="stable")
        if query.children:
            worst = self.scores[query.rows, -1].min()
            kept = [nodes[k] for k in order if bounds[k] >= worst]
            for child in query.children:
                self.visit(child, kept)
            return
        for k in order:
            if bounds[k] < self.scores[query.rows, -1].min():
                break
            if nodes[k].children:
                self.visit(query, nodes[k].children)
            else:
                self._compare(query.rows, nodes[k].rows)

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = self.queries[queries] @ self.data[rows].T
        scores[self.query_rows[queries][:, None] == self.data_rows[rows]] = -np.inf
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        found = np.concatenate([self.found[queries], np.broadcast_to(rows, (len(queries), len(rows)))], axis=1)
        order = np.lexsort((np.where(found >= 0, self.data_ids[found], 0), -scores), axis=1)[:, : self.best]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.found[queries] = np.take_along_axis(found, order, axis=1)


def top_inner_products(vectors: DataFrame, is_query: str, best: int = 10, block: int = BLOCK) -> DataFrame:
    """The `best` rows with the highest inner product for each query row, ties to the smaller id.

    `vectors` has vec_id, vector (array of long) and the boolean column that `is_query` names. A
    query is compared with every row but itself, also with others of the same id. Rows with a null
    id or vector take no part, and vectors meet only those of their own length. Products must stay
    below 2**53. Returns query_id, rank (from 1), vec_id and score; fewer than `best` rows where
    there are no more. Other columns are ignored.
    """
    rows = stored(
        vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(
            F.monotonically_increasing_id().alias("row"), "vec_id", "vector", F.size("vector").alias("width"),
            F.coalesce(is_query, F.lit(False)).alias("query"),
        ),
        "vectors",
    )
    count, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    blocks, query_blocks = -(-count // block) or 1, -(-asked // block) or 1
    data = rows.select(
        "row", "vec_id", "vector", "width", F.lit(False).alias("query"),
        F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("data_block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
    )
    queries = rows.where("query").select(
        "row", "vec_id", "vector", "width", "query",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("data_block"),
        F.pmod(F.xxhash64("row"), F.lit(query_blocks)).cast("int").alias("query_block"),
    )

    def search(table: pa.Table) -> pa.Table:
        chosen = table.column("query").to_numpy()
        ids, places = table.column("vec_id").to_numpy(), table.column("row").to_numpy()
        width = table.column("width")[0].as_py()
        flat = table.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64)
        points = flat.reshape(len(ids), width)
        out = {"query_row": [], "query_id": [], "vec_id": [], "score": []}
        if chosen.any() and not chosen.all():
            data, asking = points[~chosen], points[chosen]
            found = _Search(asking, data, places[chosen], places[~chosen], ids[~chosen], best)
            found.visit(build_tree(asking, np.arange(len(asking))), [build_tree(data, np.arange(len(data)))])
            query, rank = np.nonzero(np.isfinite(found.scores))
            out = {
                "query_row": places[chosen][query], "query_id": ids[chosen][query],
                "vec_id": ids[~chosen][found.found[query, rank]],
                "score": found.scores[query, rank].astype(np.int64),
            }
        return pa.table({name: pa.array(column, pa.int64()) for name, column in out.items()})

    found = data.unionByName(queries).groupBy("width", "data_block", "query_block").applyInArrow(
        search, "query_row long, query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")
