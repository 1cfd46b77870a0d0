"""Scores of texts under a word-pair model with deleted interpolation.

The probability of a word after another mixes three estimates: the pair's share of the first
word's followers, the word's share of all words, and an equal share for every known word. How much
each counts depends on how often the first word was seen; these weights are learned by
expectation-maximisation on all training documents, whose own counts are taken out of the estimates.

All counts are exact and stay distributed. Documents are gathered into chunks; each chunk sends
every distinct word and pair once to the task that counts its hash range and gets the totals back
in the same order, so no count table is ever in one place and frequent words cost no more than
others. A pair's hash has 48 bits, a word's 64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow_text import combine, fold_case, split_words, text_bytes, text_slices
from emporium.llm.packed import expand, expand_sorted, squeeze, squeeze_sorted
from emporium.llm.storage import stored

CHUNK_WORDS = 1_000_000
RANGE_CHUNKS = 4  # a hash range gets about as many words and pairs as this many chunks have
_END = np.uint64(0x5851F42D4C957F2D)
_BUCKETS = 24
_STEPS = 2  # bins per factor of two in the table that the weights are learned from
_BINS = 90


def _part(keys: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """The hash range of each key; ascending keys have ascending parts."""
    return (keys >> np.uint64(bits - 32)) * np.uint64(parts) >> np.uint64(32)


def _pairs(words: np.ndarray, stream: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token, the end mark for a text's first, and the 48-bit hash of the two."""
    before = np.empty_like(stream)
    before[1:] = stream[:-1]
    before[np.cumsum(lengths) - lengths] = np.searchsorted(words, _END)
    return before, combine(words[before], words[stream]) >> np.uint64(16)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Gather documents into chunks of many words. Those that the weights are learned from are kept apart."""
    waiting: dict[bool, list] = {False: [], True: []}
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        words = split_words(fold_case(data), offsets)
        count = np.diff(words.first)
        tokens = np.insert(words.hashes, words.first[1:], _END)
        borders = np.concatenate([[0], np.cumsum(count + 1)]).tolist()
        documents = zip(
            batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(),
            batch.column("weigh").to_pylist(), borders, borders[1:],
        )
        for doc_id, held_out, weigh, start, end in documents:
            waiting[weigh].append((doc_id, held_out, tokens[start:end]))
        for weigh, found in waiting.items():
            if sum(len(row[2]) for row in found) >= CHUNK_WORDS:
                yield _chunk(found, weigh)
                waiting[weigh] = []
    for weigh, found in waiting.items():
        if found:
            yield _chunk(found, weigh)


def hash_ranges(chunks: int, cores: int) -> int:
    """How many hash ranges the counts of so many chunks are cut into: the more text, the more ranges,
    so that a task that sums one always needs about the same memory, whatever the session's settings."""
    return max(2 * cores, -(-chunks // RANGE_CHUNKS))


def _chunk(found: list[tuple], weigh: bool) -> dict:
    doc_ids, held_out, tokens = zip(*found)
    words, stream = np.unique(np.concatenate(tokens), return_inverse=True)
    return {
        "weigh": weigh, "doc_ids": list(doc_ids), "held_out": list(held_out), "lengths": [len(t) for t in tokens],
        "words": squeeze_sorted(words), "stream": squeeze(stream.astype(np.uint32)),
    }


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's words, its tokens as indexes of them, text lengths and the tokens held out."""
    lengths = np.array(row["lengths"], np.int64)
    held = np.repeat(np.array(row["held_out"], bool), lengths)
    return expand_sorted(row["words"], np.uint64), expand(row["stream"], np.uint32).astype(np.int64), lengths, held


def _keys(row: dict, parts: int) -> Iterator[dict]:
    """A chunk's distinct words and pairs with their training counts, cut by hash range."""
    words, stream, lengths, held = _opened(row)
    counts = np.bincount(stream[~held], minlength=len(words))
    pairs, where = np.unique(_pairs(words, stream, lengths)[1], return_inverse=True)
    pair_counts = np.bincount(where[~held], minlength=len(pairs))
    edges = np.arange(parts + 1)
    cuts = np.searchsorted(_part(words, 64, parts), edges)
    pair_cuts = np.searchsorted(_part(pairs, 48, parts), edges)
    for part in range(parts):
        a, b, c, d = *cuts[part : part + 2], *pair_cuts[part : part + 2]
        if b > a or d > c:
            yield {
                "part": part, "chunk": row["chunk"],
                "words": squeeze_sorted(words[a:b]), "counts": squeeze(counts[a:b].astype(np.uint32)),
                "pairs": squeeze_sorted(pairs[c:d]), "pair_counts": squeeze(pair_counts[c:d].astype(np.uint32)),
            }


def _totals(rows: list[dict]) -> Iterator[dict]:
    """Sum one hash range's counts over all chunks and give each chunk the totals of its keys."""
    sums, first = {}, True
    for keys, counts in (("words", "counts"), ("pairs", "pair_counts")):
        found = [expand_sorted(row[keys], np.uint64) for row in rows]
        distinct, where = np.unique(np.concatenate(found), return_inverse=True)
        weights = np.concatenate([expand(row[counts], np.uint32) for row in rows])
        total = np.bincount(where, weights, minlength=len(distinct)).astype(np.uint64)
        sums[counts] = np.split(total[where], np.cumsum([len(f) for f in found])[:-1])
        if keys == "words":
            tokens, known = int(total.sum()), int((total > 0).sum())
    for k, row in enumerate(rows):
        yield {
            "chunk": row["chunk"], "part": row["part"], "counts": squeeze(sums["counts"][k]),
            "pair_counts": squeeze(sums["pair_counts"][k]), "tokens": tokens * first, "known": known * first,
        }
        first = False


class _Counted:
    """A chunk with the corpus counts of its tokens, their contexts and pairs."""

    def __init__(self, row: dict):
        words, stream, self.lengths, self.held = _opened(row)
        totals = sorted(row["totals"], key=lambda t: t["part"])
        counts = np.concatenate([expand(t["counts"], np.uint64) for t in totals]).astype(np.float64)
        pair_counts = np.concatenate([expand(t["pair_counts"], np.uint64) for t in totals]).astype(np.float64)
        self.stream = stream
        self.before, hashes = _pairs(words, stream, self.lengths)
        _, self.pair = np.unique(hashes, return_inverse=True)
        self.word, self.context, self.both = counts[stream], counts[self.before], pair_counts[self.pair]

    def without_own(self) -> None:
        """Take each document's own counts out of its tokens' estimates."""
        document = np.repeat(np.arange(len(self.lengths)), self.lengths) << 32
        for name, index in (("word", self.stream), ("context", self.before), ("both", self.pair)):
            _, where, own = np.unique(document | index, return_inverse=True, return_counts=True)
            setattr(self, name, np.maximum(getattr(self, name) - own[where], 0))

    def estimates(self, tokens: int, known: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """The bucket of each context, the pair and word estimates, and the equal share."""
        bucket = np.minimum(np.log2(self.context + 1).astype(np.int64), _BUCKETS - 1)
        return bucket, self.both / np.maximum(self.context, 1), self.word / max(tokens, 1), 1 / (known + 1)


def _bins(estimate: np.ndarray) -> np.ndarray:
    """Bins of estimates on a logarithmic scale; bin 0 holds zero."""
    scaled = -np.log2(np.where(estimate > 0, estimate, 1)) * _STEPS
    return np.where(estimate > 0, np.minimum(scaled.astype(np.int64), _BINS - 2) + 1, 0)


def learn_weights(bins: np.ndarray, counts: np.ndarray, known: int, rounds: int = 200) -> np.ndarray:
    """Weights of the three estimates for each context bucket, by expectation-maximisation.

    `bins` has the bucket and the bins of the pair and word estimates of held-out tokens, `counts`
    how many tokens each row stands for. Buckets without tokens lean on the word estimate.
    """
    weights = np.tile([0.3, 0.5, 0.2], (_BUCKETS, 1))
    if not len(counts):
        return weights
    bucket, pair, word = bins.T
    value = lambda b: np.where(b > 0, 2.0 ** (-(b - 0.5) / _STEPS), 0)
    estimates = np.stack([value(pair), value(word), np.full(len(pair), 1 / (known + 1))], axis=1)
    for _ in range(rounds):
        share = weights[bucket] * estimates
        share *= (counts / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, share[:, k], minlength=_BUCKETS) for k in range(3)], axis=1)
        # A little of the starting weights keeps every estimate in the mix.
        sums += [0.003, 0.005, 0.002]
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _batch(rows: list[dict], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in kinds.items()], list(kinds))


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of `docs` (doc_id, text, held_out) that are not held out; score them all.

    Words are split at white space, A to Z in lower case; each text ends with an end mark, which
    counts as a token. Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under add-one word shares) and score (the same
    under the mixed model). A null text counts as empty and a null held_out as false; repeated rows
    are counted and scored each. Without training rows every known-word count is 0. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    from pyspark.sql.pandas.types import to_arrow_type

    id_type = docs.schema["doc_id"].dataType
    arrow_id, id_name = to_arrow_type(id_type), id_type.simpleString()
    held_out = F.coalesce("held_out", F.lit(False))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {
            "chunk": pa.int64(), "weigh": pa.bool_(), "doc_ids": pa.list_(arrow_id), "held_out": pa.list_(pa.bool_()),
            "lengths": pa.list_(pa.int64()), "words": pa.binary(), "stream": pa.binary(),
        }
        for k, chunk in enumerate(_chunks(batches)):
            yield _batch([chunk | {"chunk": TaskContext.get().partitionId() << 32 | k}], kinds)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"part": pa.int32(), "chunk": pa.int64()} | {
            name: pa.binary() for name in ("words", "counts", "pairs", "pair_counts")
        }
        for batch in batches:
            for row in batch.to_pylist():
                yield _batch(list(_keys(row, parts)), kinds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"chunk": pa.int64(), "part": pa.int32(), "counts": pa.binary(), "pair_counts": pa.binary(),
                 "tokens": pa.int64(), "known": pa.int64()}
        run: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if run and run[0]["part"] != row["part"]:
                    yield _batch(list(_totals(run)), kinds)
                    run = []
                run.append(row)
        if run:
            yield _batch(list(_totals(run)), kinds)

    chunks = stored(
        docs.select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("weigh")).mapInArrow(
            gather,
            f"chunk long, weigh boolean, doc_ids array<{id_name}>, held_out array<boolean>, lengths array<long>, "
            "words binary, stream binary",
        ),
        "text-chunks",
    )
    parts = hash_ranges(chunks.count(), spark.sparkContext.defaultParallelism)
    keys = chunks.drop("doc_ids", "weigh").mapInArrow(
        send, "part int, chunk long, words binary, counts binary, pairs binary, pair_counts binary"
    )
    totals = stored(
        keys.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(
            count, "chunk long, part int, counts binary, pair_counts binary, tokens long, known long"
        ),
        "word-counts",
    )
    sums = totals.agg(F.sum("tokens"), F.sum("known")).first()
    tokens, known = sums[0] or 0, sums[1] or 0
    # A chunk has one row for each hash range at most.
    returned = totals.groupBy("chunk").agg(F.collect_list(F.struct("part", "counts", "pair_counts")).alias("totals"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counted = _Counted(row)
                counted.without_own()
                bucket, pair, word, _ = counted.estimates(tokens, known)
                found, counts = np.unique((bucket * _BINS + _bins(pair)) * _BINS + _bins(word), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["bin", "n"])

    weighed = chunks.where("weigh").join(returned, "chunk").mapInArrow(spread, "bin long, n long")
    rows = weighed.groupBy("bin").agg(F.sum("n").alias("n")).orderBy("bin").toArrow()
    bins = rows.column("bin").to_numpy()
    weights = learn_weights(
        np.stack([bins // _BINS**2, bins // _BINS % _BINS, bins % _BINS], axis=1), rows.column("n").to_numpy(), known
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counted = _Counted(row)
                bucket, pair, word, equal = counted.estimates(tokens, known)
                mixed = weights[bucket, 0] * pair + weights[bucket, 1] * word + weights[bucket, 2] * equal
                base = np.log10((counted.word + 1) / (tokens + known + 1))
                starts = np.cumsum(counted.lengths) - counted.lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], arrow_id), pa.array(row["held_out"]), pa.array(counted.lengths),
                        pa.array(np.add.reduceat((counted.word > 0).astype(np.int64), starts)),
                        pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(mixed), starts)),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
                )

    scored = chunks.join(returned, "chunk").mapInArrow(
        score, f"doc_id {id_name}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
