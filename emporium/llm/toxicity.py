"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word's embedding is the sum of vectors for the word and for its beginnings, so that inflected
forms of an insult share most of it. Filters of several widths slide over the words of a text, and
the network sees each filter's highest answer only: one abusive phrase counts the same in a short
text and a long one. Texts are scored in Arrow batches.

All labelled texts train the network. It starts on one group of them; if there are more, tasks go on
from there, each with its own share of the texts, and their networks are averaged.

Each language has its own decision threshold, learned from labelled texts kept apart from training.
Which one applies is told from the words of the text itself.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow_text import output_schema, segment_hashes, split_words, text_bytes, text_slices
from emporium.llm.storage import stored

#: The network starts on about this many labelled rows, before all others join in.
STARTING_ROWS = 6_000

_BITS = 14
_BEGINNINGS = (4, 6, 8)
_KINDS = 1 + len(_BEGINNINGS)
_SIZE = 16
_WIDTHS = (1, 2, 3)
_FILTERS = 8
_SLICE_BYTES = 1 << 18
_APART = 0.8  # draws from here on, a fifth of all rows, only calibrate
_PARTS = 16  # the embeddings are averaged in so many parts
_REPEATS = 3  # times that a task goes over a slice of its texts

# Words are runs of letters, digits and all characters beyond ASCII; the rest separates them.
_WORD_BYTES = np.full(256, 32, np.uint8)
for _low, _high in ((48, 58), (97, 123), (128, 256)):
    _WORD_BYTES[_low:_high] = np.arange(_low, _high)
_WORD_BYTES[65:91] = np.arange(97, 123)


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers (word, kind) of all words in text order, and the borders of the documents."""
    data, offsets = text_bytes(texts)
    data = _WORD_BYTES[data]
    words = split_words(data, offsets)
    codes = np.empty((len(words.hashes), _KINDS), np.uint16)
    shift = np.uint64(64 - _BITS)
    codes[:, 0] = words.hashes >> shift
    if len(words.starts):
        origin = np.zeros(len(data), np.int64)
        origin[words.starts] = words.starts
        depth = np.arange(len(data)) - np.maximum.accumulate(origin)
        for kind, length in enumerate(_BEGINNINGS, 1):
            codes[:, kind] = segment_hashes(data, words.starts, (data == 32) | (depth >= length)) >> shift
    return codes, words.first


@dataclass
class _Network:
    """Embeddings (kind and bucket, value), filters per width (word, value, filter) and the last layer."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weight: np.ndarray
    squares: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 7) -> _Network:
        rng = np.random.default_rng(seed)
        filters = [rng.normal(0, 0.3, (width, _SIZE, _FILTERS)).astype(np.float32) for width in _WIDTHS]
        total = _FILTERS * len(_WIDTHS)
        return cls(
            rng.normal(0, 0.02, (_KINDS << _BITS, _SIZE)).astype(np.float32),
            filters,
            np.zeros(total, np.float32),
            np.append(rng.normal(0, 0.3, total), 0).astype(np.float32),
        )

    def answers(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The filters' answers at every row of word vectors, these vectors, each word's row, and the
        borders (start, end) of the rows where a filter may begin in each text. Behind each text follow
        empty rows, so that no filter reaches into the next text."""
        pad = max(_WIDTHS)
        starts = first + pad * np.arange(len(first))
        rows = np.arange(len(codes)) + np.repeat(pad * np.arange(len(first) - 1), np.diff(first))
        vectors = np.zeros((starts[-1] + pad, _SIZE), np.float32)
        vectors[rows] = sum(self.embedding[codes[:, kind].astype(np.int64) + (kind << _BITS)] for kind in range(_KINDS))
        length = len(vectors) - pad + 1
        found = [sum(vectors[k : k + length] @ layer[k] for k in range(len(layer))) for layer in self.filters]
        return np.concatenate(found, axis=1), vectors, rows, np.stack([starts[:-1], starts[1:] - pad + 1], axis=1)

    def scores(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The raw score of each text."""
        found, _, _, borders = self.answers(codes, first)
        best = np.maximum.reduceat(found, borders.reshape(-1), axis=0)[::2]
        return np.maximum(best + self.bias, 0) @ self.weight[:-1] + self.weight[-1]

    def _step(self, name: str, values: np.ndarray, gradient: np.ndarray, rate: float, rows: np.ndarray | None = None) -> None:
        """One step with each value's own rate, which falls with its earlier gradients."""
        squares = self.squares.setdefault(name, np.full(values.shape, 1e-6, np.float32))
        at = slice(None) if rows is None else rows
        squares[at] += gradient**2
        values[at] -= rate * gradient / np.sqrt(squares[at])

    def learn(self, codes: np.ndarray, first: np.ndarray, labels: np.ndarray, share: np.ndarray, rate: float) -> None:
        """One step on a group of texts; `share` is the weight of each."""
        found, vectors, row_of_word, borders = self.answers(codes, first)
        where = np.stack([found[start:end].argmax(0) + start for start, end in borders])
        hidden = np.maximum(np.take_along_axis(found, where, 0) + self.bias, 0)
        error = (_sigmoid(hidden @ self.weight[:-1] + self.weight[-1]) - labels) * share
        inner = error[:, None] * self.weight[:-1] * (hidden > 0)
        self._step("weight", self.weight, np.append(error @ hidden, error.sum()), rate)
        self._step("bias", self.bias, inner.sum(0), rate)
        word_at = np.full(len(vectors), -1)
        word_at[row_of_word] = np.arange(len(codes))
        touched, moves = [], []
        for group, layer in enumerate(self.filters):
            part = slice(group * _FILTERS, (group + 1) * _FILTERS)
            rows, signal = where[:, part], inner[:, part]
            gradient = np.empty_like(layer)
            for k in range(len(layer)):
                gradient[k] = np.einsum("tfv,tf->vf", vectors[rows + k], signal)
                word = word_at[rows + k]
                used = (word >= 0) & (signal != 0)
                touched.append(word[used])
                moves.append((signal[:, :, None] * layer[k].T[None])[used])
            self._step(f"filters {group}", layer, gradient, rate)
        words, moves = np.concatenate(touched), np.concatenate(moves)
        if len(words):
            buckets = (codes[words].astype(np.int64) + (np.arange(_KINDS) << _BITS)).reshape(-1)
            rows, place = np.unique(buckets, return_inverse=True)
            gradient = np.zeros((len(rows), _SIZE), np.float32)
            np.add.at(gradient, place, np.repeat(moves, _KINDS, axis=0))
            self._step("embedding", self.embedding, gradient, rate, rows)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, the words' log probabilities per language (bucket, language), and the
    calibration: a shared slope and offset and each language's own addition to the offset."""

    network: _Network
    words: np.ndarray
    slope: float
    offset: float
    by_language: np.ndarray

    def probabilities(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        own = np.append(self.by_language, 0.0)[_languages(self.words, codes, first)]
        return _sigmoid(self.slope * self.network.scores(codes, first) + self.offset + own)


def _languages(words: np.ndarray, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The number of each text's likeliest language; -1 for a text without words."""
    texts = len(first) - 1
    if not words.shape[1]:
        return np.full(texts, -1)
    document = np.repeat(np.arange(texts), np.diff(first))
    sums = [np.bincount(document, words[codes[:, 0], k], minlength=texts) for k in range(words.shape[1])]
    return np.where(np.diff(first) > 0, np.argmax(sums, axis=0), -1)


def _chosen(codes: np.ndarray, first: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some of the texts, in the order given, and their new borders."""
    borders = np.concatenate([[0], np.cumsum(first[texts + 1] - first[texts])])
    return np.concatenate([codes[first[k] : first[k + 1]] for k in texts]), borders


def _calibrate(
    raw: np.ndarray, labels: np.ndarray, language: np.ndarray, languages: int, texts: np.ndarray
) -> tuple[float, float, np.ndarray]:
    """Slope, offset and additions per language that make raw scores probabilities, by Newton steps.
    `texts` says how many texts each score stands for.

    Both labels weigh the same. Smoothed targets keep the slope finite where scores part the labels
    without error, and a language's addition stays near 0 until enough texts speak for it.
    """
    toxic, clean = texts[labels].sum(), texts[~labels].sum()
    target = np.where(labels, (toxic + 1) / (toxic + 2), 1 / (clean + 2))
    share = np.where(labels, texts.sum() / (2 * toxic), texts.sum() / (2 * clean)) * texts
    scale = raw.std() + 1e-9
    columns = np.stack([raw / scale, np.ones(len(raw)), *[language == k for k in range(languages)]]).astype(float)
    hold = np.diag([1e-3, 1e-3] + [1.0] * languages)
    fit = np.zeros(2 + languages)
    for _ in range(50):
        p = _sigmoid(fit @ columns)
        slope = (columns * (share * p * (1 - p))) @ columns.T + hold
        fit = fit - np.clip(np.linalg.solve(slope, columns @ (share * (p - target)) + hold @ fit), -2, 2)
    return float(fit[0] / scale), float(fit[1]), fit[2:]


def _word_shares(counts: list[np.ndarray]) -> np.ndarray:
    """The words' log probabilities (bucket, language) from each language's counts."""
    if not counts:
        return np.zeros((1 << _BITS, 0))
    return np.stack([np.log((count + 0.1) / (count + 0.1).sum()) for count in counts], axis=1)


def _train_on_all(network: _Network, texts: DataFrame, toxic_share: float) -> tuple[_Network, dict[str, np.ndarray]]:
    """Go on training with all of `texts` (text, lang, toxic); also count each language's words.

    Every task trains a copy on its own texts. An embedding is averaged over the tasks that changed
    it, so that a word which few of them saw keeps what they learned; all else over all tasks.
    """
    shared = texts.sparkSession.sparkContext.broadcast(network)
    small = [*network.filters, network.bias, network.weight]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, own, rng, counts = shared.value, copy.deepcopy(shared.value), np.random.default_rng(0), {}
        seen = 0
        for batch in text_slices(batches):
            seen += batch.num_rows
            codes, first = _word_codes(batch.column("text"))
            toxic = np.array([label > 0 for label in batch.column("toxic").to_pylist()])
            share = np.where(toxic, 0.5 / toxic_share, 0.5 / (1 - toxic_share))
            order = np.concatenate([rng.permutation(len(toxic)) for _ in range(_REPEATS)])
            for group in np.array_split(order, -(-len(order) // 32)):
                own.learn(*_chosen(codes, first, group), toxic[group], (share[group] / len(group)).astype(np.float32), rate=0.02)
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs) - {None}:
                words = np.concatenate([codes[first[k] : first[k + 1], 0] for k in np.flatnonzero(langs == lang)])
                counts[lang] = counts.get(lang, 0) + np.bincount(words, minlength=1 << _BITS)
        if not seen:
            return
        changed = (own.embedding != start.embedding).any(axis=1, keepdims=True)
        table = np.concatenate([own.embedding * changed, changed], axis=1).astype(np.float32)
        found = {f"embedding {k:02}": part for k, part in enumerate(np.split(table, _PARTS))}
        found["small"] = np.concatenate([*(x.reshape(-1) for x in (*own.filters, own.bias, own.weight)), [1]])
        found |= {f"words {lang}": count for lang, count in counts.items()}
        for name, values in found.items():
            yield pa.RecordBatch.from_pydict({"name": [name], "data": [values.astype(np.float32).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["name"]] = sums.get(row["name"], 0) + np.frombuffer(row["data"], np.float32).astype(np.float64)
        for name, values in sums.items():
            yield pa.RecordBatch.from_pydict({"name": [name], "data": [values.tobytes()]})

    kinds = "name string, data binary"
    table = texts.mapInArrow(train, kinds).repartition("name").mapInArrow(add, kinds).toArrow().to_pylist()
    sums = {row["name"]: np.frombuffer(row["data"], np.float64) for row in table}
    embedding = np.concatenate([sums[f"embedding {k:02}"] for k in range(_PARTS)]).reshape(-1, _SIZE + 1)
    times = embedding[:, -1:]
    average = np.where(times > 0, embedding[:, :-1] / np.maximum(times, 1), network.embedding).astype(np.float32)
    values = (sums["small"][:-1] / sums["small"][-1]).astype(np.float32)
    parts = np.split(values, np.cumsum([x.size for x in small])[:-1])
    *filters, bias, weight = [part.reshape(x.shape) for part, x in zip(parts, small)]
    words = {name.removeprefix("words "): count for name, count in sums.items() if name.startswith("words ")}
    return _Network(average, filters, bias, weight), words


def _raw_scores(docs: DataFrame, network: _Network, words: np.ndarray) -> DataFrame:
    """Each text's raw score, to three decimals, and the number of its likeliest language."""
    shared = docs.sparkSession.sparkContext.broadcast((network, words))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, words = shared.value
        for batch in text_slices(batches, limit=_SLICE_BYTES):
            found = _word_codes(batch.column("text"))
            raw = np.round(network.scores(*found).astype(np.float64), 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(raw), pa.array(_languages(words, *found).astype(np.int32))],
                ["doc_id", "raw", "told"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, output_schema("raw double, told int", docs, ["doc_id"]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = STARTING_ROWS, passes: int = 6) -> ToxicityModel | None:
    """Train on the texts of `docs` (doc_id, text, lang) that `labels` (doc_id, toxic 0 or 1) covers.

    Every labelled text is used: four fifths train, the others calibrate. The network starts with
    `passes` over about `rows` of them, chosen by a hash of their id. `lang` names the language of training texts; where it is null, a text has no part
    in telling languages apart. Without labelled texts of both kinds there is no model.
    """
    labelled = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    labelled = stored(labelled.join(docs.where("text IS NOT NULL"), "doc_id", "left_semi"), "labelled-rows")
    count, n_toxic = labelled.agg(F.count("*"), F.count_if(F.col("toxic") > 0)).first()
    if not 0 < n_toxic < count:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    chosen, more = labelled, rows < _APART * count
    if more:
        # A rare label still gets a tenth of the first rows, if there are so many.
        toxic, clean = (min(_APART, max(rows / count, rows / (10 * n))) for n in (n_toxic, count - n_toxic))
        chosen = labelled.where(draw < F.when(F.col("toxic") > 0, toxic).otherwise(clean)).limit(2 * rows)
    with_text = docs.select("doc_id", "text", "lang").where("text IS NOT NULL")
    texts = with_text.join(F.broadcast(chosen), "doc_id").limit(2 * rows)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            codes, first = _word_codes(batch.column("text"))
            found = [codes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.int32()), batch.column("lang"), pa.array(found, pa.binary())],
                ["toxic", "lang", "codes"],
            )

    table = texts.mapInArrow(words, "toxic int, lang string, codes binary").toArrow().to_pylist()
    table.sort(key=lambda row: (row["codes"], row["toxic"], row["lang"] or ""))
    toxic = np.array([row["toxic"] > 0 for row in table], bool)
    codes = np.frombuffer(b"".join([row["codes"] for row in table]), np.uint16).reshape(-1, _KINDS)
    first = np.cumsum([0, *[len(row["codes"]) // (2 * _KINDS) for row in table]])
    names = sorted({row["lang"] for row in table} - {None})
    language = np.array([names.index(row["lang"]) if row["lang"] is not None else -1 for row in table], np.int64)
    del table
    apart = np.arange(len(toxic)) % 5 == 0
    if not all((toxic & part).any() and (~toxic & part).any() for part in (apart, ~apart)):
        return None

    network, rng = _Network.fresh(), np.random.default_rng(0)
    training = np.flatnonzero(~apart)
    share = np.where(toxic, 0.5 / toxic[training].mean(), 0.5 / (~toxic[training]).mean())
    for _ in range(passes):
        for group in np.array_split(rng.permutation(training), -(-len(training) // 32)):
            weight = (share[group] / len(group)).astype(np.float32)
            network.learn(*_chosen(codes, first, group), toxic[group], weight, rate=0.02)

    if more:
        network, counts = _train_on_all(network, with_text.join(labelled.where(draw < _APART), "doc_id"), n_toxic / count)
        names = sorted(counts)
        tongue = _word_shares([counts[name] for name in names])
        scored = _raw_scores(with_text.where(draw >= _APART), network, tongue).join(labelled, "doc_id")
        held = scored.groupBy("raw", "told", (F.col("toxic") > 0).alias("toxic")).count().orderBy("raw", "told", "toxic").toArrow()
        raw, told, label, number = (held.column(k).to_numpy() for k in range(4))
        label = label.astype(bool)
        if label.any() and not label.all():
            return ToxicityModel(network, tongue, *_calibrate(raw, label, told, len(names), number))
        return None
    network.squares.clear()
    word_language = np.repeat(language, np.diff(first))
    tongue = _word_shares([np.bincount(codes[word_language == k, 0], minlength=1 << _BITS) for k in range(len(names))])
    held = _chosen(codes, first, np.flatnonzero(apart))
    told, number = _languages(tongue, *held), np.ones(apart.sum(), int)
    return ToxicityModel(network, tongue, *_calibrate(network.scores(*held), toxic[apart], told, len(names), number))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The probability that each whole text of `docs` (doc_id, text; other columns are ignored) is toxic.

    Returns one row per input row: doc_id, score and predicted (1 from a score of 0.5 on). A null or
    empty text counts as a text without words and gets the network's answer to nothing. Without a
    model every score is 0. Repeated rows each get the same result; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_slices(batches, limit=_SLICE_BYTES):
            scores = np.zeros(batch.num_rows) if model is None else model.probabilities(*_word_codes(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, output_schema("score double, predicted int", docs, ["doc_id"]))
