"""Even shards that keep linked documents together, by balanced label propagation.

Documents that share a link value (for instance equal texts) are neighbours and want to be in one
shard. Every document begins with a shard of its own choice, by hash, as its label. In each round, the
documents of a group ask for the shard that most of their neighbours are labelled with and that has
room for them all, and every shard takes in groups, the larger first, until its quota is full. The
others ask again, until no shard has room for any group that is left. These are fewer than the shards;
they are split over as few shards as hold them. Then documents without links fill the shards to counts
that differ by one at most.

Groups above an eighth of a shard are few. They are placed before all others, as they would find no
room later. Group sizes are summed up where they are; no task holds all groups or the rows of a large one.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import stored
from emporium.session import checkpointed

_BUCKETS = 512
#: Groups above this part of a shard are placed one by one.
_LARGE = 8


def _numbered(rows: DataFrame, group: str, row: str, number: str) -> DataFrame:
    """Number each group's rows from 0 without gaps. Hash buckets are numbered on their own, so no
    task holds a whole group."""
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(row), F.lit(_BUCKETS)))
    counts = bucketed.groupBy(group, "_bucket").count()
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(row)) - 1
    # The offsets are bounded: one row per group (a shard) and bucket.
    return bucketed.join(F.broadcast(offsets), [group, "_bucket"]).select(
        *rows.columns, (F.col("_offset") + within).alias(number)
    )


def _packed(groups: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Places for groups of (link, rows), the largest first: (link, first row, end, shard).

    `room` has the free places of each shard and is brought up to date. A group that fits nowhere
    fills the emptiest shards.
    """
    pieces = []
    for link, rows in sorted(groups, key=lambda group: (-group[1], group[0])):
        first = 0
        while first < rows:
            fitting = [shard for shard, places in enumerate(room) if places >= rows - first]
            shard = min(fitting, key=room.__getitem__) if fitting else max(range(len(room)), key=room.__getitem__)
            end = min(rows, first + room[shard])
            pieces.append((link, first, end, shard))
            room[shard] -= end - first
            first = end
    return pieces


def _gap(room: list[int], first: Column, end: Column) -> Column:
    """Free places are numbered shard by shard: the shard that has all of first to end - 1, and the
    number of its first free place; null if no shard has them all."""
    gaps, start = [], 0
    for shard, places in enumerate(room):
        gaps.append(F.struct(
            F.lit(shard).alias("shard"), F.lit(start).cast("long").alias("start"), F.lit(start + places).cast("long").alias("end")
        ))
        start += places
    return F.get(F.filter(F.array(*gaps), lambda gap: (gap["start"] <= first) & (end <= gap["end"])), F.lit(0))


def _asked(room: list[int]) -> Column:
    """The shard that a group asks for: of those with room for all its rows, the one that most of them
    are labelled with, or else any, by hash; null if no shard has room."""
    places = F.array(*[F.lit(free).cast("long") for free in room])
    liked = F.filter("votes", lambda vote: F.get(places, vote["shard"]) >= F.col("rows"))
    others = F.filter(F.sequence(F.lit(0), F.lit(len(room) - 1)), lambda shard: F.get(places, shard) >= F.col("rows"))
    any_other = F.get(others, F.when(F.size(others) > 0, F.pmod("_link", F.size(others))).cast("int"))
    return F.coalesce(F.get(liked, F.lit(0))["shard"], any_other)


def _propagated(linked: DataFrame, groups: DataFrame, room: list[int]) -> tuple[list[DataFrame], DataFrame]:
    """Move the rows of each of `groups` (_link, rows) to one shard, in rounds.

    Returns what each round settled (_link, shard) and the groups that fit nowhere. `room` has the
    free places of each shard and is brought up to date.
    """
    label = F.pmod(F.xxhash64("_row"), F.lit(len(room))).cast("int")
    # Counted before the join, so that the rows of a large group are not moved to one task.
    labels = linked.groupBy("_link", label.alias("shard")).agg(F.count("*").alias("votes")).join(groups, "_link")
    vote = F.struct("votes", F.xxhash64("_link", "shard").alias("tie"), "shard")
    # A group has one vote for each shard at most, however many rows it has.
    waiting = checkpointed(labels.groupBy("_link", "rows").agg(F.sort_array(F.collect_list(vote), asc=False).alias("votes")))
    settled = []
    while True:
        asking = waiting.withColumn("shard", _asked(room)).where("shard IS NOT NULL")
        # Larger groups come first. Those of about one size are summed up in hash buckets of their own.
        turn = ["shard", "_scale", "_bucket"]
        asking = asking.withColumn("_scale", -F.floor(F.log2("rows"))).withColumn("_bucket", F.pmod(F.xxhash64("_link"), F.lit(_BUCKETS)))
        sums = asking.groupBy(*turn).agg(F.sum("rows").alias("_sum"))
        before = Window.partitionBy("shard").orderBy("_scale", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sums.select(*turn, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
        within = Window.partitionBy(*turn).orderBy(F.desc("rows"), "_link").rowsBetween(Window.unboundedPreceding, 0)
        quota = F.get(F.array(*[F.lit(free).cast("long") for free in room]), F.col("shard"))
        # The offsets are bounded: one row per shard, power of two and bucket.
        taken = checkpointed(
            asking.join(F.broadcast(offsets), turn).withColumn("_end", F.col("_offset") + F.sum("rows").over(within))
            .where(F.col("_end") <= quota).select("_link", "shard", "rows")
        )
        moved = taken.groupBy("shard").agg(F.sum("rows").alias("rows")).collect()
        if not moved:
            return settled, waiting.select("_link", "rows")
        for row in moved:
            room[row["shard"]] -= row["rows"]
        settled.append(taken.select("_link", "shard"))
        waiting = checkpointed(waiting.join(taken.select("_link"), "_link", "left_anti"))


def _placed(linked: DataFrame, share: int, targets: list[int]) -> DataFrame:
    """The shard of every row of `linked` (_row, _link) that shares its link with another."""
    spark = linked.sparkSession
    groups = checkpointed(linked.groupBy("_link").agg(F.count("*").alias("rows")).where("rows > 1"))
    room = list(targets)
    large = F.col("rows") * _LARGE > share
    pieces = _packed([tuple(row) for row in groups.where(large).collect()], room)
    settled, left = _propagated(linked, groups.where(~large), room)
    # Each group that is left is larger than any free place, and all of them have room together.
    pieces += _packed([tuple(row) for row in left.collect()], room)

    kind = "_link long, _first long, _end long, shard int"
    parts = Counter(piece[0] for piece in pieces)
    whole = F.broadcast(spark.createDataFrame([p for p in pieces if parts[p[0]] == 1], kind))
    split = F.broadcast(spark.createDataFrame([p for p in pieces if parts[p[0]] > 1], kind))
    # Every split fills a shard, so the numbered groups are no more than twice the shards.
    numbered = _numbered(linked.join(split.select("_link").distinct(), "_link", "left_semi"), "_link", "_row", "_number")
    in_parts = numbered.join(split, "_link").where("_first <= _number AND _number < _end")
    found = linked.join(whole, "_link").select("_row", "shard").unionByName(in_parts.select("_row", "shard"))
    if settled:
        one_by_one = F.broadcast(spark.createDataFrame([(link,) for link in parts], "_link long"))
        others = linked.join(one_by_one, "_link", "left_anti")
        found = found.unionByName(others.join(reduce(DataFrame.unionByName, settled), "_link").select("_row", "shard"))
    return found


def balanced_shards(docs: DataFrame, link: str, shards: int) -> DataFrame:
    """All columns of `docs` with shard (from 0) and slot (the row's place there, without gaps).

    Row counts of shards differ by one at most. Rows with the same non-null `link` value share a
    shard where the equal share allows it: fewer small groups than shards are split. `docs` should be
    narrow: it is written once and then shuffled. An empty table gives an empty one; repeated rows are placed one by one. Columns named
    shard or slot are replaced.
    """
    rows = stored(docs.drop("shard", "slot", "_row").withColumn("_row", F.monotonically_increasing_id()), "shard-rows")
    names = [name for name in rows.columns if name != "_row"]
    total = rows.count()
    share = total // shards
    targets = [share + (s < total % shards) for s in range(shards)]
    linked = rows.where(F.col(link).isNotNull()).select("_row", F.xxhash64(link).alias("_link"))
    placed = checkpointed(_numbered(_placed(linked, share, targets), "shard", "_row", "slot"))
    sizes = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    settled = placed.select("_row", F.col("shard").cast("int"), F.col("slot").cast("long"))
    rest = rows.select("_row").join(settled.select("_row"), "_row", "left_anti").withColumn("_all", F.lit(0))
    # Rows that are left take the free places in order, behind those that are settled.
    gap = _gap([targets[s] - sizes.get(s, 0) for s in range(shards)], F.col("_number"), F.col("_number") + 1)
    taken = F.element_at(F.array(*[F.lit(sizes.get(s, 0)).cast("long") for s in range(shards)]), gap["shard"] + 1)
    filled = _numbered(rest, "_all", "_row", "_number").select(
        "_row", gap["shard"].alias("shard"), (F.col("_number") - gap["start"] + taken).alias("slot")
    )
    return rows.join(settled.unionByName(filled), "_row").select(*names, "shard", "slot")
