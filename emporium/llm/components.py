"""Connected components of a link table, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the least node among them and itself: its larger neighbours,
    or itself and its smaller ones."""
    pairs = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if larger else links
    least = pairs.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    joined = pairs.join(least, "high")
    moved = joined.where("low > high") if larger else joined.where("low != least")
    made = moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
    return (made if larger else made.unionByName(least.select("high", F.col("least").alias("low")))).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether each node is either a centre or linked to one centre only, as at the end."""
    sides = [F.struct(F.col(side).alias("node"), F.lit(up).alias("up")) for side, up in (("high", 1), ("low", 0))]
    ends = links.select(F.explode(F.array(*sides)).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("least"))
    return nodes.where("up > 1 OR (up = 1 AND least = 0)").isEmpty()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Every linked node with the least node that links reach from it: node, component.

    Rounds join each node's neighbours to their least one until every component is a star; their
    number grows with the logarithm of the longest path. No component is ever gathered in one task.
    """
    links = stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct(),
        "links",
    )
    while not _all_stars(links):
        links = stored(_stars(_stars(links, larger=True), larger=False), "links")
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
