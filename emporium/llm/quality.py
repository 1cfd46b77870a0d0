"""Quality rules: fixed counts of each text and a learned verdict.

The verdict is a logistic regression on hashed byte 4-grams, words and word pairs, trained on
labelled documents and calibrated on labelled documents kept apart, so its output is a probability
that can be held against a fixed threshold. Texts are scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow_text import (
    Words, column_of, output_schema, segment_hashes, split_words, text_bytes, text_slices, word_windows,
)
from emporium.llm.storage import stored

#: Training takes at most about this many labelled rows.
TRAINING_ROWS = 1_500
#: Texts with a lower probability of good quality are rejected.
LEAST_QUALITY = 0.3
LEAST_WORDS = 50
_BITS = 16
_SCALE = 64.0
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features and the calibration's slope and offset."""

    weights: np.ndarray
    slope: float
    offset: float


def _feature_runs(data: np.ndarray, offsets: np.ndarray, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature indexes in text order for each of the three kinds, with each document's borders."""
    grams = np.zeros(0, np.int64)
    if len(data) > 3:
        wide = data.astype(np.uint32)
        packed = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
        grams = (packed * np.uint32(2654435761) >> np.uint32(32 - _BITS)).astype(np.int64)
    starts = np.minimum(offsets[:-1], len(grams))
    gram_borders = np.stack([starts, np.maximum(starts, offsets[1:] - 3)])
    shift = np.uint64(64 - _BITS)
    singles = (words.hashes >> shift).astype(np.int64) + (1 << _BITS)
    pairs, first = word_windows(words, 2)
    pair_borders = np.searchsorted(first, words.first)
    return [
        (grams, gram_borders),
        (singles, np.stack([words.first[:-1], words.first[1:]])),
        ((pairs >> shift).astype(np.int64) + (2 << _BITS), np.stack([pair_borders[:-1], pair_borders[1:]])),
    ]


def _raw_scores(weights: np.ndarray, runs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sum over the kinds of each document's mean weight."""
    total = np.zeros(runs[0][1].shape[1])
    for index, (start, end) in runs:
        sums = np.concatenate([[0.0], np.cumsum(weights[index], dtype=np.float64)])
        total += (sums[end] - sums[start]) / np.maximum(end - start, 1)
    return total * _SCALE


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _fit(labels: np.ndarray, rows: np.ndarray, index: np.ndarray, values: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression with both classes weighted equally, by Adam steps over all rows."""
    weights, bias = np.zeros(3 << _BITS), 0.0
    mean, spread = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    share = np.where(labels, 0.5 / max(labels.sum(), 1), 0.5 / max((~labels).sum(), 1))
    for step in range(1, steps + 1):
        raw = np.bincount(rows, values * weights[index], minlength=len(labels)) + bias
        error = (_sigmoid(raw) - labels) * share
        gradient = np.append(np.bincount(index, values * error[rows], minlength=len(weights)) + 1e-6 * weights, error.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        move = 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        weights -= move[:-1]
        bias -= move[-1]
    return weights


def _calibrate(raw: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities, by Newton steps. Smoothed targets
    keep the slope finite where the scores part the classes without error."""
    good, bad = labels.sum(), (~labels).sum()
    target = np.where(labels, (good + 1) / (good + 2), 1 / (bad + 2))
    centre, width = raw.mean(), raw.std() + 1e-9
    x = np.stack([(raw - centre) / width, np.ones(len(raw))])
    fit = np.zeros(2)
    for _ in range(steps):
        p = _sigmoid(fit @ x)
        hessian = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(hessian, x @ (p - target) + 1e-3 * fit), -2, 2)
    return float(fit[0] / width), float(fit[1] - fit[0] * centre / width)


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Train on the texts of `docs` (doc_id, text) that `labels` (doc_id, quality 0 or 1) covers.

    At most about `rows` labelled rows are used, chosen by a hash of their id; every fifth of them
    only calibrates. Without labelled texts of both classes there is no model.
    """
    labelled = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    # Only rows with a text count, so that a small part of the labelled documents is used in full.
    with_text = docs.where("text IS NOT NULL").select("doc_id")
    labelled = stored(labelled.join(with_text, "doc_id", "left_semi"), "labelled-rows")
    count = labelled.count()
    if not count:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    chosen = labelled.where(draw < rows / count).limit(2 * rows)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").limit(2 * rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            runs = _feature_runs(data, offsets, split_words(data, offsets))
            found_index, found_values = [], []
            for k in range(batch.num_rows):
                parts = [np.unique(index[a[k] : b[k]], return_counts=True) for index, (a, b) in runs]
                sizes = [max(int(b[k] - a[k]), 1) for _, (a, b) in runs]
                found_index.append(np.concatenate([p[0] for p in parts]).astype(np.int32).tobytes())
                values = [p[1] * (_SCALE / size) for p, size in zip(parts, sizes)]
                found_values.append(np.concatenate(values).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").cast(pa.int32()), pa.array(found_index, pa.binary()), pa.array(found_values, pa.binary())],
                ["quality", "index", "values"],
            )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _train([row for batch in batches for row in batch.to_pylist()])
        if model is not None:
            found = [[model.weights.tobytes()], [model.slope], [model.offset]]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["weights", "slope", "offset"])

    # One task trains on the bounded sample, so its memory is an executor's and is free again afterwards.
    sample = texts.mapInArrow(features, "quality int, index binary, values binary").repartition(1)
    models = sample.mapInArrow(train, "weights binary, slope double, offset double").collect()
    return QualityModel(np.frombuffer(models[0]["weights"], np.float32), models[0]["slope"], models[0]["offset"]) if models else None


def _train(table: list[dict]) -> QualityModel | None:
    """Fit on rows of quality, index and values; every fifth only calibrates."""
    table.sort(key=lambda row: (row["index"], row["values"], row["quality"]))
    labels_found = np.array([row["quality"] > 0 for row in table], bool)
    held_out = np.arange(len(table)) % 5 == 0
    if not all((labels_found & part).any() and (~labels_found & part).any() for part in (held_out, ~held_out)):
        return None

    def columns(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        found = [row for row, taken in zip(table, part) if taken]
        index = [np.frombuffer(row["index"], np.int32) for row in found]
        values = np.concatenate([np.frombuffer(row["values"], np.float32) for row in found])
        rows_of = np.repeat(np.arange(len(found)), [len(i) for i in index])
        return labels_found[part], rows_of, np.concatenate(index).astype(np.int64), values

    training, (truth, rows_held, index, values) = columns(~held_out), columns(held_out)
    weights = _fit(*training)
    raw = np.bincount(rows_held, values * weights[index], minlength=len(truth))
    slope, offset = _calibrate(raw, truth)
    return QualityModel(weights.astype(np.float32), slope, offset)


def _per_document(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many flags are set between each document's borders."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[borders])


def _repeats(document: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row: whether its hash comes again in its document, and whether it came before."""
    order = np.lexsort((hashes, document))
    same = (document[order][1:] == document[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    again, before = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    again[order[:-1]] = same
    before[order[1:]] = same
    return again, before


def text_counts(data: np.ndarray, offsets: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """The counts that fixed rules use, for each document."""
    documents = len(offsets) - 1
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.starts] = 1
    in_word[words.ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    lines = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    lines = lines[lines < len(data)]
    line_ends = np.append(lines[1:], len(data))
    line_document = np.searchsorted(offsets, lines, side="right") - 1
    with_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, lines)
    line_hashes = segment_hashes(data, lines, data == 10)
    _, seen = _repeats(line_document[with_word], line_hashes[with_word])
    windows, first = word_windows(words, 3)
    again, before = _repeats(words.document[first], windows)
    covered = np.zeros(len(words.hashes) + 3, bool)
    repeated = first[again | before]
    for k in range(3):
        covered[repeated + k] = True
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_document(in_word & (data & 0xC0 != 0x80), offsets),
        "n_symbols": _per_document(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_document[with_word][seen], minlength=documents),
        "n_repeat_words": _per_document(covered[: len(words.hashes)], words.first),
    }


def judge_quality(
    docs: DataFrame, model: QualityModel | None, least_quality: float = LEAST_QUALITY, carried: str = "doc_id"
) -> DataFrame:
    """Counts and verdict for every whole text of `docs` (column text, or field text of the column
    `carried`; other columns are ignored).

    Returns the column `carried`, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer
    than 50 words, or more than half of the words in repeated 3-word runs), quality (the learned
    probability; null without a model) and kept. A null or empty text has no words and fails.
    Without a model the fixed rules alone decide. Repeated rows each get their own result.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_slices(batches):
            data, offsets = text_bytes(column_of(batch))
            words = split_words(data, offsets)
            found = text_counts(data, offsets, words)
            failed = (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
            columns = [batch.column(0), *[pa.array(found[name].astype(np.int64)) for name in counts], pa.array(failed)]
            if model is None:
                columns += [pa.nulls(batch.num_rows, pa.float64()), pa.array(~failed)]
            else:
                raw = _raw_scores(model.weights, _feature_runs(data, offsets, words))
                quality = _sigmoid(model.slope * raw + model.offset)
                columns += [pa.array(quality), pa.array(~failed & (quality >= least_quality))]
            yield pa.RecordBatch.from_arrays(columns, [carried, *counts, "base_failed", "quality", "kept"])

    results = ", ".join(f"{name} long" for name in counts) + ", base_failed boolean, quality double, kept boolean"
    sent = [carried, "text"] if "text" in docs.columns else [carried]
    return docs.select(sent).mapInArrow(judge, output_schema(results, docs, [carried]))
