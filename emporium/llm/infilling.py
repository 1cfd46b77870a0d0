"""Fill-in-the-middle rewriting: documents cut in three, with the middle moved to the end.

A model trained on such texts learns to write what lies between a given beginning and end. Cuts
fall between units only: a run of the letters A to Z in either case, or any other single character.
One match of a repeated group over the whole text keeps the end of every repetition, which gives
the number of units and both cuts without a loop over them.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow_text import output_schema, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, about so many are rewritten, and of these about so many begin with the suffix.
REWRITTEN_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

_UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
_OTHER = regex.compile(r"[^A-Za-z]")
# The library can't keep much more than five million repetitions of one match.
_STRETCH = 1_000_000


def unit_ends(text: str, stretch: int = _STRETCH) -> array:
    """Where each unit of the text ends. Texts above `stretch` characters are matched in stretches
    that end after a character other than A to Z, so that no unit is cut."""
    ends, start = array("q"), 0
    while start < len(text):
        stop = len(text)
        if stop - start > stretch:
            other = _OTHER.search(text, start + stretch)
            stop = other.end() if other else stop
        ends.extend(_UNITS.fullmatch(text, start, stop).ends(1))
        start = stop
    return ends


def rewrite(text: str, key: str) -> tuple[int, str, int | None, int | None, str]:
    """A text's units, form, prefix and middle length, and rewritten text. All choices are drawn from
    a hash of the key, so they never depend on where or how often a job runs."""
    ends = unit_ends(text)
    units = len(ends)
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, other, plain, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or plain % 100 >= REWRITTEN_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units, "plain", None, None, text
    first, last = sorted((one % (units + 1), other % (units + 1)))
    first, last = ends[first - 1] if first else 0, ends[last - 1] if last else 0
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return units, "spm", first, last - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units, "psm", first, last - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Rewrite every whole text of `docs` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, n (units), form ('psm', 'spm' or 'plain'), prefix_chars,
    middle_chars (null if plain) and output. `seed` and doc_id decide form and cuts, so repeated rows
    give equal results. A null text counts as empty. Empty texts and texts that hold one of the
    three marks stay as they are. Rows with a null doc_id all share one draw. An empty table gives
    an empty one.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            keys = batch.column("doc_id").to_pylist()
            texts = batch.column("text").to_pylist()
            found = [rewrite(text or "", f"{seed}:{'' if key is None else key}") for text, key in zip(texts, keys)]
            units, forms, prefixes, middles, outputs = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(units, pa.int64()), pa.array(forms, pa.string()),
                 pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()), pa.array(outputs, pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    results = "n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text").mapInArrow(apply, output_schema(results, docs, ["doc_id"]))


def original_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` rewrote, from its output and form alone. Each mark occurs once
    in a rewritten text, as texts that hold a mark are left plain."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
