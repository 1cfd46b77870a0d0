"""Token ids of whole texts through the tokenizers library, with each distinct word encoded once.

The split patterns of the supported tokenizers start a new part at every space or line break that a
non-space follows, and at punctuation after a letter. No token crosses parts. Texts are therefore
cut there, and the library encodes each new piece once per worker process instead of once per
occurrence; the ids are those of the whole text. Arrow cuts many texts at a time and finds their
distinct pieces, so Python handles these alone.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = re.compile(r" (?=\S)")
_ODD_SPACE = re.compile(r" (?:\s|$)")
#: A space or line break before another space of any kind or at the end, for Arrow.
_ODD_BREAK = r"[ \n](?:[\s\pZ\v\x1c-\x1f\x{85}]|$)"
#: A word of Latin, Greek or Cyrillic letters alone, which every split pattern leaves whole.
_WORD = re.compile("\n?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af\u038e-\u03a1\u03a3-\u03ce\u0400-\u0481\u048a-\u0523]+").fullmatch
#: Characters that stay apart from a word before them and end no special token.
_MARKS = "!\"#$%&()*+,-./:;=?@[\\^_`{}~"


def pieces(text: str) -> list[str]:
    """The text cut at each space that a non-space follows; the cut spaces are left out."""
    return _CUT.split(text) if _ODD_SPACE.search(text) else text.split(" ")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files: printable Latin-1
    characters stand for themselves, the other bytes follow from letter 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    About `cache_size` pieces are remembered at most, in two halves: when the newer one is full it
    becomes the older one, whose pieces are forgotten unless a text needs them again meanwhile.
    """

    def __init__(self, path: str, cache_size: int = 1_400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.cache_size = cache_size
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.keeps_space = bool(len(self._ids([" a  b"])[0]) > len(self._ids(["a b"])[0]))
        self.folds_case = self._ids(["The DOG"])[0].tolist() == self._ids(["the dog"])[0].tolist()
        #: Whether an id begins a word, or ends one if the tokenizer drops spaces.
        vocabulary = self.tokenizer.get_vocab()
        self.border = np.zeros(max(vocabulary.values()) + 1, bool)
        border = [i for token, i in vocabulary.items() if (token[:1] in "ĠĊ" if self.keeps_space else token.endswith("</w>"))]
        self.border[border] = True
        self.word_tokenizer = self.tokenizer
        if self.keeps_space:
            # Plain words need no split pattern. Spelled in the vocabulary's letters, with byte 0 between
            # them, they part at white space, which is much quicker.
            self.word_tokenizer = Tokenizer(self.tokenizer.model)
            self.word_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.letters = " " + "".join(letter for letter, _ in sorted(byte_letters().items(), key=lambda x: x[1]))[1:]
        #: Ids of up to four marks that follow a word.
        self.marks: dict[str, bytes] = {}

    def _ids(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[np.ndarray]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(text.ids, np.uint32) for text in found]

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """Each text cut at spaces, which are left out, and before line breaks. If the tokenizer drops all
        space, line breaks are left out too."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self.keeps_space:
            # `ascii_lower` misreads slices of an array; replacing makes a new array, so it comes first.
            texts = pc.replace_substring(texts, "\n", " ")
            if self.folds_case:
                # The tokenizer lower-cases too; doing it here for plain text makes fewer different pieces.
                texts = pc.if_else(pc.string_is_ascii(texts), pc.ascii_lower(texts), texts)
            return pc.split_pattern(texts, " ")
        odd = pc.match_substring_regex(texts, _ODD_BREAK)
        plain = pc.if_else(odd, "", texts) if odd.true_count else texts
        cut = pc.split_pattern(pc.replace_substring(plain, "\n", " \n"), " ")
        if not odd.true_count:
            return cut
        cut_odd = pa.array([_CUT.split(text) for text in texts.filter(odd).to_pylist()], cut.type)
        place = np.arange(len(texts))
        place[odd.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(cut_odd))
        return pa.concat_arrays([cut, cut_odd]).take(pa.array(place))

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        """Encode new pieces: plain words in one text, whose ids are cut at the words' borders, and the
        others one by one."""
        lead = " " if self.keeps_space else ""
        words = [piece for piece in new if _WORD(piece)]
        learned = {}
        if words:
            if self.keeps_space:
                text = "\0".join(["\n\0" + piece[1:] if piece[0] == "\n" else " " + piece for piece in words])
                text = codecs.charmap_decode(text.encode(), "strict", self.letters)[0]
            else:
                text = " ".join(words)
            ids = self._ids([text], self.word_tokenizer)[0]
            borders = np.flatnonzero(self.border[ids])
            if len(borders) == len(words):
                starts = borders if self.keeps_space else np.append(0, borders[:-1] + 1)
                ends = np.append(starts[1:], len(ids))
                data = ids.tobytes()
                learned = {word: data[a:b] for word, a, b in zip(words, (starts * 4).tolist(), (ends * 4).tolist())}
        rest = [piece for piece in new if piece not in learned]
        spaced = [piece if piece[:1] == "\n" else lead + piece for piece in rest]
        learned.update(zip(rest, [ids.tobytes() for ids in self._ids(spaced)]))
        return learned

    def _recall(self, missing: list[str]) -> dict[str, bytes]:
        """Ids of pieces that are not among those used lately, which they join."""
        known, older, marks = self.known, self.older, self.marks
        found, marked, new = {}, [], set()
        for piece in missing:
            if (ids := older.get(piece)) is not None:
                found[piece] = ids
                continue
            word = piece.rstrip(_MARKS)
            if 0 < len(piece) - len(word) <= 4 and word[-1:].isalpha() and word[-1] < "\u0130":
                # A Latin word with marks behind it has the ids of both.
                marked.append((piece, word, piece[len(word) :]))
            else:
                new.add(piece)
        for _, word, _ in marked:
            if word not in found and word not in new:
                ids = known.get(word) or older.get(word)
                if ids is None:
                    new.add(word)
                else:
                    found[word] = ids
        if new:
            found |= self._learn(list(new))
        if tails := list({tail for _, _, tail in marked}.difference(marks)):
            marks.update(zip(tails, [ids.tobytes() for ids in self._ids(tails)]))
        for piece, word, tail in marked:
            found[piece] = found[word] + marks[tail]
        if len(known) + len(found) > self.cache_size // 2:
            self.older, self.known = known, {}
        self.known |= found
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as bytes; null counts as the empty text.

        Each distinct piece of `texts` is looked up once, so many texts at a time cost less."""
        cut = self._pieces(texts)
        pieces, first = cut.flatten(), cut.offsets.to_numpy()
        repeated, heads = np.ones(len(pieces), bool), []
        if self.keeps_space:
            # No space stands before the first piece of a text.
            repeated[first[:-1]] = False
            heads = [ids.tobytes() for ids in self._ids(pieces.take(pa.array(first[:-1])).to_pylist())]
            pieces = pieces.filter(pa.array(repeated))
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        missing = [piece for piece, ids in zip(distinct, found) if ids is None]
        if missing:
            recalled = self._recall(missing)
            found = [recalled[piece] if ids is None else ids for piece, ids in zip(distinct, found)]
        place = np.empty(len(repeated), np.int64)
        place[repeated] = pieces.indices.to_numpy()
        place[~repeated] = len(found) + np.arange(len(heads))
        _, offsets, data = pa.array(found + heads, pa.large_binary()).take(pa.array(place)).buffers()
        ends = np.frombuffer(offsets, np.int64)[first].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per file and worker process."""
    return TextEncoder(path)
