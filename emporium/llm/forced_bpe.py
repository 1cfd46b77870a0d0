"""Byte-pair encoding by forced boundaries.

A pair of neighbouring bytes that occurs inside no vocabulary entry can never end up in one
token, so the text may be cut between them and each fragment encoded on its own. The vocabulary's
split pattern also starts a new part at every space that a non-space follows; ids are remembered
per such piece. A new piece is split by the pattern and cut at every forced boundary, and the
merges of all new fragments run together, one merge step of every fragment at a time.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex

from emporium.llm.encoding import byte_letters, pieces

_NO_RANK = np.iinfo(np.int64).max


class ForcedBoundaryBpe:
    """Encoder and decoder for a byte-level BPE vocabulary file.

    `cache_size` bounds the pieces remembered; beyond it the memory is emptied and filled anew.
    """

    PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str, cache_size: int = 600_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        raw = {token: bytes(letters[c] for c in token) for token in spec["model"]["vocab"]}
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.token_bytes[i] = raw[token]
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_id = np.zeros(256, np.int64)
        #: joined[a, b]: bytes a and b stand side by side in some token; elsewhere a cut is certain.
        self.joined = np.zeros((256, 256), bool)
        for token, i in ids.items():
            data = raw[token]
            if len(data) == 1:
                self.byte_id[data[0]] = i
            for a, b in zip(data, data[1:]):
                self.joined[a, b] = True
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks, self.pair_ids = keys[order], order, made[order]
        self.split = regex.compile(self.PIECES).findall
        self.find_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.cache_size = cache_size
        self.known: dict[str, bytes] = {}

    def _merge(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of fragments of bytes, and the fragment of each id."""
        ids = self.byte_id[data]
        owner = np.zeros(len(data), np.int64)
        owner[starts[1:]] = 1
        owner = np.cumsum(owner)
        done_ids, done_owner, done_place = [], [], []
        place = np.arange(len(ids))
        while len(ids):
            pair = np.full(len(ids), -1, np.int64)
            same = owner[1:] == owner[:-1]
            pair[:-1][same] = (ids[:-1] << 32 | ids[1:])[same]
            found = np.minimum(np.searchsorted(self.pair_keys, pair), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[found] == pair, self.pair_ranks[found], _NO_RANK)
            heads = np.flatnonzero(np.append(True, ~same))
            lengths = np.diff(np.append(heads, len(ids)))
            best = np.minimum.reduceat(rank, heads)
            best_here = np.repeat(best, lengths)
            finished = best_here == _NO_RANK
            take = (rank == best_here) & ~finished
            # Of neighbouring equal pairs, as in a run of one byte, every second one merges.
            run_start = take.copy()
            run_start[1:] &= ~take[:-1]
            index = np.arange(len(ids))
            offset = index - np.maximum.accumulate(np.where(run_start, index, 0))
            take &= offset % 2 == 0
            ids = np.where(take, self.pair_ids[found], ids)
            gone = np.zeros(len(ids), bool)
            gone[1:] = take[:-1]
            done_ids.append(ids[finished])
            done_owner.append(owner[finished])
            done_place.append(place[finished])
            keep = ~gone & ~finished
            ids, owner, place = ids[keep], owner[keep], place[keep]
        order = np.argsort(np.concatenate(done_place), kind="stable")
        return np.concatenate(done_ids)[order], np.concatenate(done_owner)[order]

    def encode_pieces(self, texts: list[str]) -> list[bytes]:
        """Encode texts together: split, cut at forced boundaries, merge, and concatenate."""
        parts, owners, specials = [], [], {}
        for k, text in enumerate(texts):
            for segment in self.find_special.split(text) if self.find_special else [text]:
                if segment in self.special:
                    specials[len(parts)] = self.special[segment]
                    parts.append(b"\0")
                    owners.append(k)
                elif segment:
                    found = self.split(segment)
                    parts += [part.encode() for part in found]
                    owners += [k] * len(found)
        if not parts:
            return [b""] * len(texts)
        sizes = np.array([len(part) for part in parts], np.int64)
        data = np.frombuffer(b"".join(parts), np.uint8)
        begins = np.cumsum(sizes) - sizes
        cut = np.zeros(len(data), bool)
        cut[begins] = True
        cut[1:] |= ~self.joined[data[:-1], data[1:]]
        starts = np.flatnonzero(cut)
        ids, fragment = self._merge(data, starts)
        part_of_id = (np.searchsorted(begins, starts, side="right") - 1)[fragment]
        for k, special in specials.items():
            ids[part_of_id == k] = special
        counts = np.bincount(np.array(owners, np.int64)[part_of_id], minlength=len(texts))
        ends = (np.cumsum(counts) * 4).tolist()
        encoded = ids.astype(np.uint32).tobytes()
        return [encoded[start:end] for start, end in zip([0, *ends], ends)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        split = [pieces(text or "") for text in texts]
        heads = [parts.pop(0) for parts in split]
        known = self.known
        needed = {piece for parts in split for piece in parts}
        new = [piece for piece in needed if piece not in known]
        if len(known) + len(new) > self.cache_size:
            known.clear()
            new = list(needed)
        made = self.encode_pieces(heads + [" " + piece for piece in new])
        known.update(zip(new, made[len(heads) :]))
        return [head + b"".join([known[piece] for piece in parts]) for head, parts in zip(made, split)]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, special tokens included."""
        table = self.token_bytes
        return b"".join([table[i] for i in ids]).decode("utf-8", errors="replace")


@lru_cache(maxsize=1)
def forced_boundary_bpe(path: str) -> ForcedBoundaryBpe:
    """One encoder per file and worker process."""
    return ForcedBoundaryBpe(path)
