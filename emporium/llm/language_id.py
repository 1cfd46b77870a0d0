"""Language identification by cross-parsing entropy.

Some labelled text of each language becomes a suffix automaton, which knows every substring of it.
A new text is parsed with each automaton into the fewest phrases that it knows: from each
position the longest match is taken. The language whose phrases cost the fewest bits per letter
wins. Only letters count, in lower case; everything between two words counts as one space.
"""

from __future__ import annotations

import gc
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow_text import column_of, output_schema, text_slices

UNKNOWN = "und"
#: Training takes at most this many letters of each language, in excerpts of this many characters.
TRAINING_LETTERS = 30_000
EXCERPT = 1_000
_BEGINNING = 100
_ALPHABET = 40


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@dataclass(frozen=True)
class LanguageSamples:
    """Labelled text of each language, by language name; small, so every task can have it."""

    texts: tuple[tuple[str, str], ...]


def learn_languages(labelled: DataFrame, letters: int = TRAINING_LETTERS) -> LanguageSamples:
    """Sample text of every language in `labelled` (doc_id, lang, text).

    Rows without a language or text are left out. About `letters / EXCERPT` distinct texts of each
    language are taken, chosen by a hash of id and text, or all texts where there are fewer. Of texts that begin alike one is taken.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    wanted = 4 * letters // EXCERPT
    if not counts:
        return LanguageSamples(())
    spark = labelled.sparkSession
    shares = spark.createDataFrame([(k, wanted / n) for k, n in counts.items()], "lang string, share double")
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_003)) / 1_000_003
    drawn = known.join(F.broadcast(shares), "lang").where(draw < F.col("share"))
    rows = drawn.select("lang", F.substring("text", 1, EXCERPT).alias("text")).limit(2 * wanted * len(counts)).collect()
    texts: dict[str, list[str]] = {}
    # Texts that begin alike are near copies: one is enough. The order has nothing to do with the words.
    distinct = {(lang, text[:_BEGINNING]): text for lang, text in sorted({(r["lang"], r["text"]) for r in rows})}
    for (lang, _), text in sorted(distinct.items(), key=lambda item: (item[0][0], zlib.crc32(item[1].encode()), item[1])):
        texts.setdefault(lang, []).append(text)
    return LanguageSamples(tuple((lang, " ".join(found)[:letters]) for lang, found in texts.items()))


class _Parser:
    """Suffix automata of all languages over one alphabet. A state is the list of its followers."""

    def __init__(self, samples: LanguageSamples):
        letters = _letters()
        points = np.concatenate([np.frombuffer(text.lower().encode("utf-32-le"), np.uint32) for _, text in samples.texts])
        found, counts = np.unique(points[letters[points]], return_counts=True)
        alphabet = found[np.argsort(-counts, kind="stable")][:_ALPHABET]
        #: 0 stands for what is no letter, 1 for a letter outside the alphabet.
        self.codes = letters.astype(np.uint8)
        for code, point in enumerate(alphabet.tolist(), 2):
            upper = chr(point).upper()
            self.codes[[point, ord(upper)] if len(upper) == 1 else [point]] = code
        self.width = len(alphabet) + 2
        self.languages = []
        for name, text in samples.texts:
            encoded = self.encode(text)
            if len(encoded) > 1:
                self.languages.append((name, self._automaton(encoded), math.log2(len(encoded) + 1)))

    def encode(self, text: str) -> bytes:
        """The text's letters as codes, with one 0 for each run of other characters."""
        codes = self.codes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0
        return codes[keep].tobytes()

    def _automaton(self, text: bytes) -> list:
        root: list = [None] * self.width
        nodes, links, lengths = [root], [-1], [0]
        index: list[list[int]] = [[-1] * self.width]
        last = 0
        for c in text:
            new = len(index)
            index.append([-1] * self.width)
            lengths.append(lengths[last] + 1)
            links.append(0)
            state = last
            while state >= 0 and index[state][c] < 0:
                index[state][c] = new
                state = links[state]
            if state >= 0:
                target = index[state][c]
                if lengths[target] == lengths[state] + 1:
                    links[new] = target
                else:
                    twin = len(index)
                    index.append(index[target].copy())
                    lengths.append(lengths[state] + 1)
                    links.append(links[target])
                    links[target] = links[new] = twin
                    while state >= 0 and index[state][c] == target:
                        index[state][c] = twin
                        state = links[state]
            last = new
        nodes += [[None] * self.width for _ in index[1:]]
        for node, followers in zip(nodes, index):
            for c, follower in enumerate(followers):
                if follower >= 0:
                    node[c] = nodes[follower]
        return root

    def costs(self, text: str) -> list[tuple[float, str]]:
        """Bits per letter of the text in each language, cheapest first; nothing if it has no letter."""
        codes = self.encode(text)
        if not codes.strip(b"\0"):
            return []
        return sorted((_phrases(codes, root) * bits / len(codes), name) for name, root, bits in self.languages)


def _phrases(codes: bytes, root: list) -> int:
    """How many longest matches, one after the other, the text takes."""
    first = [node or root for node in root]
    node, count = root, 1
    for c in codes:
        node = node[c]
        if node is None:
            count += 1
            node = first[c]
    return count


_parsers: dict[LanguageSamples, _Parser] = {}


def _parser(samples: LanguageSamples) -> _Parser:
    """The parser for these samples, kept for the worker's next tasks. It takes tens of megabytes, so
    one for other samples goes first; its states refer to each other, which takes a collection."""
    if samples not in _parsers:
        _parsers.clear()
        gc.collect()
        _parsers[samples] = _Parser(samples)
    return _parsers[samples]


def identify_languages(docs: DataFrame, samples: LanguageSamples, carried: str = "doc_id") -> DataFrame:
    """The language of every whole text of `docs` (column text, or field text of the column
    `carried`; other columns are ignored).

    Returns the column `carried`; lang_pred, `und` if the text is null or has no letter or no language was
    learned; score, from 0.5 for a tie to 1 (0 for `und`); bits per letter (null for `und`). Of
    equally cheap languages the first by name wins. Repeated rows each get their own result.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(samples) if samples.texts else None
        for batch in text_slices(batches):
            rows = []
            for text in column_of(batch).to_pylist():
                costs = parser.costs(text) if parser and text else []
                if not costs:
                    rows.append((UNKNOWN, 0.0, None))
                elif len(costs) == 1:
                    rows.append((costs[0][1], 1.0, costs[0][0]))
                else:
                    rows.append((costs[0][1], costs[1][0] / (costs[0][0] + costs[1][0]), costs[0][0]))
            names, scores, bits = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names), pa.array(scores, pa.float64()), pa.array(bits, pa.float64())],
                [carried, "lang_pred", "score", "bits"],
            )

    results = "lang_pred string, score double, bits double"
    sent = [carried, "text"] if "text" in docs.columns else [carried]
    return docs.select(sent).mapInArrow(identify, output_schema(results, docs, [carried]))
