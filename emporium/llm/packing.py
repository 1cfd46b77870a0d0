"""Hierarchical packing of documents into training sequences of several lengths.

Documents go to tiers of context sizes by their length. Each tier is packed into windows of its
size, longest tier first, and what a window still lacks is filled from shorter tiers: a whole
document where one fits, otherwise the first part of one. Windows are powers of two and always
full, so there is no padding. Sequences are numbered in step groups: all sequences of a group have
the same length and the groups hold the same number of tokens, which keeps training steps even.

Each task packs the documents it reads, so token ids are never shuffled. A task holds one slice of
documents and less than one window of leftovers, whatever the size of the input.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from emporium.llm.arrow_text import text_slices
from emporium.llm.encoding import text_encoder

WINDOWS = (512, 1024, 2048, 4096)
STEP_TOKENS = 1 << 17


class Piece(NamedTuple):
    """A run of one document's ids."""

    doc_id: object
    ids: bytes
    start: int
    length: int


class TierPacker:
    """Packs pieces into full windows; `finish` also packs what is left at the end."""

    def __init__(self, windows: tuple[int, ...] = WINDOWS):
        if any(window & (window - 1) for window in windows) or sorted(set(windows)) != list(windows):
            raise ValueError("windows must be ascending powers of two")
        self.windows = windows
        self.tiers: list[deque[Piece]] = [deque() for _ in windows]

    def route(self, piece: Piece) -> None:
        """Put a piece into the smallest tier whose window holds it."""
        if piece.length:
            tier = next(k for k, window in enumerate(self.windows) if piece.length <= window)
            self.tiers[tier].append(piece)

    def add(self, doc_id: object, ids: bytes) -> Iterator[list[Piece]]:
        """Take a document in; whole longest windows of a long one come out at once."""
        start, size, longest = 0, len(ids) // 4, self.windows[-1]
        while size - start > longest:
            yield [Piece(doc_id, ids, start, longest)]
            start += longest
        self.route(Piece(doc_id, ids, start, size - start))

    def _filler(self, gap: int, tier: int) -> Piece | None:
        """The next piece for a gap: from the largest tier that fits for certain, else the shortest."""
        filled = [k for k in range(tier + 1) if self.tiers[k]]
        if not filled:
            return None
        fitting = [k for k in filled if self.windows[k] <= gap]
        piece = self.tiers[fitting[-1] if fitting else filled[0]].popleft()
        if piece.length > gap:
            self.route(piece._replace(start=piece.start + gap, length=piece.length - gap))
            piece = piece._replace(length=gap)
        return piece

    def pack(self) -> Iterator[list[Piece]]:
        """All full windows that the waiting pieces give, longest tier first."""
        for tier in reversed(range(len(self.windows))):
            while self.tiers[tier]:
                pieces = [self.tiers[tier].popleft()]
                gap = self.windows[tier] - pieces[0].length
                while gap and (piece := self._filler(gap, tier)):
                    pieces.append(piece)
                    gap -= piece.length
                if gap:
                    for piece in pieces:
                        self.route(piece)
                    return
                yield pieces

    def finish(self) -> Iterator[list[Piece]]:
        """The last windows: what is left is less than one longest window, cut at powers of two."""
        yield from self.pack()
        rest = deque(piece for tier in reversed(self.tiers) for piece in tier)
        total = sum(piece.length for piece in rest)
        while total:
            gap = 1 << (total.bit_length() - 1)
            total -= gap
            pieces = []
            while gap:
                piece = rest.popleft()
                if piece.length > gap:
                    rest.appendleft(piece._replace(start=piece.start + gap, length=piece.length - gap))
                    piece = piece._replace(length=gap)
                pieces.append(piece)
                gap -= piece.length
            yield pieces


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, windows: tuple[int, ...] = WINDOWS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Pack all documents (doc_id, text; other columns are ignored) into full sequences.

    Returns one row per piece: doc_id; start, the document's ids before it; length; ids, as
    little-endian unsigned 32-bit integers; doc_tokens, the document's ids in all; sequence_id and
    the piece's offset there; sequence_length, a power of two; step_group. A null text counts as
    empty and gives the end id alone. Repeated rows are packed each on their own. An empty table
    gives no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(tokenizer_path), TierPacker(windows)
        task = TaskContext.get().partitionId() << 36
        end = np.array([end_id], np.uint32).tobytes()
        sequences, packed_tokens = 0, {}

        def rows(packed: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal sequences
            for pieces in packed:
                size = sum(piece.length for piece in pieces)
                done = packed_tokens.get(size, 0)
                packed_tokens[size] = done + size
                group = task | (done // step_tokens) << 6 | size.bit_length()
                offset = 0
                for doc_id, ids, start, length in pieces:
                    yield (doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4,
                           task | sequences, offset, size, group)
                    offset += length
                sequences += 1

        for batch in text_slices(batches):
            found = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                found += rows(packer.add(doc_id, ids + end))
            found += rows(packer.pack())
            yield record_batch(found)
        yield record_batch(list(rows(packer.finish())))

    id_type = docs.schema["doc_id"].dataType
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group"]

    def record_batch(found: list[tuple]) -> pa.RecordBatch:
        kinds = [arrow_id, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 5]
        columns = zip(*found) if found else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    from pyspark.sql.pandas.types import to_arrow_type

    arrow_id = to_arrow_type(id_type)
    return docs.select("doc_id", "text").mapInArrow(
        pack,
        f"doc_id {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long, sequence_length long, step_group long",
    )
