"""Balanced shards: even counts, gapless slots, and linked rows together where they fit."""

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations_with_replacement

import pytest

from emporium.llm.sharding import balanced_shards


def place(spark, links, shards):
    docs = spark.createDataFrame([(k, link, 7) for k, link in enumerate(links)], "doc_id long, link string, shard int")
    return balanced_shards(docs, "link", shards).collect()


@pytest.mark.parametrize("links", [
    [None] * 50,
    ["a"] * 40 + [f"g{k // 3}" for k in range(60)] + [None] * 21,
    [f"pair{k // 2}" for k in range(100)],
    ["one"] * 30,
    [],
    ["x", None, "x"],
])
def test_counts_differ_by_one_at_most(spark, links):
    rows = place(spark, links, 4)
    assert sorted(r["doc_id"] for r in rows) == list(range(len(links)))
    counts = Counter(r["shard"] for r in rows)
    sizes = [counts.get(s, 0) for s in range(4)]
    assert max(sizes) - min(sizes) <= 1
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_small_groups_stay_together(spark):
    rows = place(spark, [f"g{k // 5}" for k in range(100)] + [None] * 300, 4)
    shards = defaultdict(set)
    for r in rows:
        if r["link"]:
            shards[r["link"]].add(r["shard"])
    assert sum(len(s) == 1 for s in shards.values()) >= 18


def shards_of(rows):
    found = defaultdict(set)
    for r in rows:
        if r["link"]:
            found[r["link"]].add(r["shard"])
    return found


def test_large_group_takes_as_few_shards_as_hold_it(spark):
    rows = place(spark, ["hot"] * 320 + [None] * 640, 16)
    assert len(shards_of(rows)["hot"]) == 6


@pytest.mark.parametrize("single", [1600, 0])
def test_small_groups_are_split_at_shard_ends_only(spark, single):
    rows = place(spark, [f"g{k // 4}" for k in range(1600)] + [None] * single, 16)
    split = sum(len(shards) > 1 for shards in shards_of(rows).values())
    assert split == 0
    rows = place(spark, [f"g{k // 3}" for k in range(1599)] + [None] * single, 16)
    split = sum(len(shards) > 1 for shards in shards_of(rows).values())
    assert split <= (0 if single else 16)


def fewest_cut_links(groups, places):
    """The least number of row pairs of one group in different shards, over all ways to fill the places."""

    @cache
    def best(k, room):
        if k == len(groups):
            return 0
        found = []
        for chosen in combinations_with_replacement(range(len(room)), groups[k]):
            taken = Counter(chosen)
            left = tuple(free - taken[s] for s, free in enumerate(room))
            if min(left) >= 0:
                together = sum(n * (n - 1) // 2 for n in taken.values())
                found.append(groups[k] * (groups[k] - 1) // 2 - together + best(k + 1, left))
        return min(found)

    return best(0, tuple(places))


@pytest.mark.parametrize("groups, single", [
    ([5, 4, 3, 3, 2, 2], 2), ([4, 4, 4, 3, 3, 3], 0), ([8, 2, 2, 2], 1), ([2] * 9, 0), ([3] * 5, 6), ([12, 3], 3),
])
def test_no_more_links_are_cut_than_must_be(spark, groups, single):
    links = [f"g{k}" for k, size in enumerate(groups) for _ in range(size)] + [None] * single
    places = [len(links) // 3 + (s < len(links) % 3) for s in range(3)]
    pieces = Counter((r["link"], r["shard"]) for r in place(spark, links, 3) if r["link"])
    together = sum(n * (n - 1) // 2 for n in pieces.values())
    assert sum(n * (n - 1) // 2 for n in groups) - together == fewest_cut_links(groups, places)


def test_small_groups_propagate_until_none_fits(spark):
    sizes = [2 + k % 7 for k in range(400)]
    links = [f"g{k}" for k, size in enumerate(sizes) for _ in range(size)]
    split = sum(len(shards) > 1 for shards in shards_of(place(spark, links, 8)).values())
    assert split < 8
