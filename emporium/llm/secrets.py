"""Secrets in texts, told apart from copied examples by who owns them.

Every span that looks like a credential becomes a hash of its value. Over the whole corpus, hashes
are counted by distinct owners and repositories: a value that many owners hold is an example
copied from documentation, while one that few owners hold is probably live. The work is done
by Spark's own functions; texts are read once and never shuffled, only the hashes are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import stored


class Kind(NamedTuple):
    """A kind of secret: its pattern, the pattern's group with the value, and the value's least length."""

    name: str
    pattern: str
    group: int
    shortest: int


# A match that is too short is dropped after matching, so it still hides what it covers.
KINDS = (
    Kind(
        "assign",
        "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    Kind("access", "AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", "[0-9a-f]{24,}+", 0, 24),
)
# Long runs that no keyword announces; they count only if they look random and are no copied example.
BARE = Kind("bare", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", 0, 20)
_NAMES = [kind.name for kind in (*KINDS, BARE)]
_MATCH = "array<struct<rank:int,number:int,gap:int,size:int,value:bigint>>"

#: From this many distinct owners on, a value is a copied example.
EXAMPLE_OWNERS = 3
#: From this many distinct repositories on, a bare run is marked as common text, whoever owns it.
COMMON_REPOSITORIES = 100
# Spans that are replaced together in a text.
_TOGETHER = 128

_UUID = "(?i)(?<![0-9a-z])[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}(?![0-9a-z])"
# A word or a number between two separators, as in paths, dates and hyphenated names.
_PLAIN_PART = "(?<![A-Za-z0-9])(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?![A-Za-z0-9])[+/_-]*"
# Where letters and digits meet or the case changes, but not where a capitalised word begins.
_BREAK = (
    "(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z](?![a-z]{2}))|(?<=[A-Z]{2})(?=[a-z])"
)


def _matches(text: Column, kind: Kind) -> Column:
    """All matches of one kind in order: the characters between it and the one before, its length, and
    a hash of its value, which is null if the match does not count."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)

    def measured(found: Column, number: Column) -> Column:
        match = found["match"]
        value = F.regexp_extract(match, kind.pattern, kind.group) if kind.group else match
        counts = F.length(value) >= kind.shortest
        if kind is BARE:
            counts = counts & _looks_random(match)
        return F.struct(
            F.lit(_NAMES.index(kind.name)).alias("rank"), number.alias("number"), found["gap"].alias("gap"),
            F.length(match).alias("size"), F.when(counts, F.xxhash64(value)).alias("value"),
        )

    # What follows the last match is a gap without a match.
    pairs = F.filter(F.arrays_zip(matches.alias("match"), gaps.alias("gap")), lambda found: found["match"].isNotNull())
    return F.when(text.rlike(kind.pattern), F.transform(pairs, measured)).otherwise(F.array()).cast(_MATCH)


def _looks_random(run: Column) -> Column:
    """Whether a run, apart from UUIDs, words and numbers in it, has many different characters and
    changes between letters, digits and cases as often as random ones do."""
    rest = F.regexp_replace(F.regexp_replace(run, _UUID, ""), _PLAIN_PART, "")
    return F.exists(
        F.array(rest),
        lambda r: r.rlike("[A-Za-z0-9]{10}") & r.rlike("[0-9]") & r.rlike("[A-Za-z]") & (F.length(r) >= 16)
        & (F.size(F.array_distinct(F.split(r, ""))) >= 10) & (5 * F.regexp_count(r, F.lit(_BREAK)) >= F.length(r)),
    )


def _placed(matches: DataFrame) -> DataFrame:
    """The matches (_row, owner, repository, match) that count, with start and end in their text.

    Positions are running sums over a text's matches, so the time grows with their number only. A
    bare run that touches a span of another kind is left out.
    """
    rows = matches.select("_row", "owner", "repository", "match.*").repartition("_row")
    in_order = Window.partitionBy("_row", "rank").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    ends = rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_order).cast("int"))
    spans = ends.where("value IS NOT NULL").withColumn("start", F.col("end") - F.col("size"))
    fixed = F.col("rank") < len(KINDS)
    text = Window.partitionBy("_row")
    before = text.orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, 0)
    behind = text.orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, 0)
    near = spans.withColumn("_before", F.max(F.when(fixed, F.col("end"))).over(before)).withColumn(
        "_behind", F.min(F.when(fixed, F.col("start"))).over(behind)
    )
    alone = F.coalesce(F.col("_before") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("_behind") >= F.col("end"), F.lit(True))
    return near.where(fixed | alone).select("_row", "owner", "repository", "rank", "start", "end", "value")


def find_secrets(
    docs: DataFrame, owner: str, repository: str, text: str = "text", example_owners: int = EXAMPLE_OWNERS,
    keep: list[str] | None = None, common_repositories: int = COMMON_REPOSITORIES,
) -> DataFrame:
    """The columns `keep` (default: all) of `docs` and `secrets`: each text's spans by start, then by kind.

    A span has kind, start and end (code points, end exclusive), owners and repositories (how many
    distinct ones hold its value in the corpus), copied (at least `example_owners` owners do) and
    common (a bare run in at least `common_repositories` repositories, such as an id in a footer).
    Spans of KINDS are always there; bare ones only if they look random, fewer than `example_owners`
    owners hold the value, and no other span touches them. A null or empty text has none; a null
    owner or repository is not counted. Repeated rows each keep their spans, and a text may have any
    number of them. A column of `docs` named `secrets` is replaced.
    """
    body = F.col(text)
    names = [name for name in (docs.columns if keep is None else keep) if name != "secrets"]
    marked = stored(
        docs.select(
            *names,
            F.monotonically_increasing_id().alias("_row"),
            F.col(owner).alias("_owner"),
            F.col(repository).alias("_repository"),
            F.when(body.isNull(), F.array().cast(_MATCH))
            .otherwise(F.concat(*[_matches(body, kind) for kind in (*KINDS, BARE)])).alias("_matches"),
        ),
        "secret-matches",
    )
    counts = F.exists("_matches", lambda match: match["value"].isNotNull())
    matches = marked.where(counts).select(
        "_row", F.col("_owner").alias("owner"), F.col("_repository").alias("repository"), F.explode("_matches").alias("match")
    )
    spans = stored(_placed(matches), "secret-spans")
    holders = spans.groupBy("value").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )
    bare = F.col("rank") == len(KINDS)
    copied = F.col("owners") >= example_owners
    described = F.struct(
        "start", "rank", F.element_at(F.array(*map(F.lit, _NAMES)), F.col("rank") + 1).alias("kind"), "end", "owners",
        "repositories", copied.alias("copied"), (bare & (F.col("repositories") >= common_repositories)).alias("common"),
    )
    fields = ("kind", "start", "end", "owners", "repositories", "copied", "common")
    listed = spans.join(holders, "value").where(~(bare & copied)).groupBy("_row").agg(
        F.transform(F.array_sort(F.collect_list(described)), lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias("secrets")
    )
    none = F.array().cast(listed.schema["secrets"].dataType)
    found = marked.where(counts).join(listed, "_row", "left").select(*names, F.coalesce("secrets", none).alias("secrets"))
    return found.unionByName(marked.where(~counts).select(*names, none.alias("secrets")))


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by `mark` that is neither a copied example nor common text.

    Spans are replaced in groups, each within its own passage, so that a long text is not copied
    again for every span.
    """
    live = F.filter(secrets, lambda span: ~span["copied"] & ~span["common"])

    def replaced(state: Column, span: Column) -> Column:
        between = F.substring(state["passage"], state["at"] - state["base"] + 1, span["start"] - state["at"])
        return F.struct(
            F.when(span["start"] >= state["at"], F.concat(state["done"], between, F.lit(mark)))
            .otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], span["end"]).alias("at"),
            state["base"].alias("base"),
            state["passage"].alias("passage"),
        )

    def rewritten(doc: Column) -> Column:
        def group_replaced(state: Column, first: Column) -> Column:
            group = F.slice(doc["live"], first, F.lit(_TOGETHER))
            length = F.array_max(F.transform(group, lambda span: span["end"])) - state["at"]
            passage = F.substring(doc["text"], state["at"] + 1, F.greatest(length, F.lit(0)))
            start = F.struct(
                F.lit("").alias("done"), state["at"].alias("at"), state["at"].alias("base"), passage.alias("passage")
            )
            return F.aggregate(group, start, replaced, lambda end: F.struct(
                F.concat(state["done"], end["done"]).alias("done"), end["at"].alias("at")
            ))

        firsts = F.sequence(F.lit(1), F.greatest(F.size(doc["live"]), F.lit(1)), F.lit(_TOGETHER))
        return F.aggregate(
            firsts, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")), group_replaced,
            lambda end: F.concat(end["done"], F.substring(doc["text"], end["at"] + 1, F.length(doc["text"]))),
        )

    # In a list of one, text and spans are worked out once and not for every group.
    whole = F.array(F.struct(text.alias("text"), live.alias("live")))
    return F.when(F.size(live) == 0, text).otherwise(F.transform(whole, rewritten)[0])
