"""Token ids, packed sequences and token files against the tokenizers library."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from emporium.llm.encoding import TextEncoder
from emporium.llm.packing import TierPacker, pack_documents
from emporium.llm.token_files import read_token_files, write_token_files
from emporium.llm.token_ids import encode_documents

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder with public tokenizers")
    return os.environ["TOKENIZER_DIR"]


def texts():
    rng = random.Random(2)
    odd = [
        None, "", " ", "  a  ", "\n a\t\n b", "x <|endoftext|> y<|endoftext|>", "\x00 \x01 \x1c a", "a" * 3001, "=" * 777 + " " * 33,
        "don't 'S !'s ''s", "é́ é ́x", "ΣΑΣ İI ß", "日本語 한국어 😀👩‍👧", " \xa0   　 x",
    ]
    letters = "ab c\n\t'sSt!?=-_. éß12 世\x00\xa0"
    return odd + ["".join(rng.choice(letters) for _ in range(rng.randrange(90))) for _ in range(300)]


def library_ids(path, found):
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in found], add_special_tokens=False)
    return [e.ids for e in encoded]


def test_ids_and_texts_match_the_library(spark, folder):
    path, found = os.path.join(folder, BYTES), texts()
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(found)], "doc_id long, text string, ids int")
    rows = {r["doc_id"]: r for r in encode_documents(docs, path).collect()}
    tokenizer = Tokenizer.from_file(path)
    for k, ids in enumerate(library_ids(path, found)):
        assert rows[k]["ids"] == ids, found[k]
        assert rows[k]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_words_are_encoded_once_and_as_in_whole_texts(folder, name):
    words = ["the", "Straße", "ÉTÉ", "İl", "год", "λόγος", "don't", "x2", "日本", "<|endoftext|>", "a<|endoftext|>"]
    marks = ["", ",", ".", ".***", "!!", ".....", "'", "|", ">", "…", "\n", " \n", "\n\n"]
    found = [" ".join(w + m for w in words) for m in marks] + ["\n".join(w + m for w in words) for m in marks]
    path = os.path.join(folder, name)
    encoder = TextEncoder(path, cache_size=60)
    calls = []
    learn = encoder._learn
    encoder._learn = lambda new: calls.extend(new) or learn(new)
    for _ in range(2):
        encoded = [np.frombuffer(ids, np.uint32).tolist() for ids in encoder.encode(pa.array([*found, None]))]
        assert encoded == library_ids(path, [*found, None])
    part = pa.array(["Some TEXT before", *found]).slice(5, 9)
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in encoder.encode(part)] == library_ids(path, part.to_pylist())
    plain = pa.array([f"The DOG {k} ran" for k in range(40)]).slice(7, 20)
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in encoder.encode(plain)] == library_ids(path, plain.to_pylist())
    encoder.known, encoder.older = {}, {}
    calls.clear()
    encoder.encode(pa.array(["x some, some.*** some! some"] * 3))
    assert calls.count("some") == 1 and not any(piece.startswith("some") and piece != "some" for piece in calls)


def test_token_files_give_every_document_back(spark, folder, tmp_path):
    path, found = os.path.join(folder, BYTES), texts()
    order = random.Random(1).sample(range(len(found)), len(found))
    docs = spark.createDataFrame([(k, found[k]) for k in order], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "ids"), path)
    rows = {r["doc_id"]: r for r in read_token_files(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for k, ids in enumerate(library_ids(path, found)):
        assert (rows[k]["start"], np.frombuffer(rows[k]["ids"], np.uint32).tolist()) == (start, [*ids, 2])
        start += len(ids) + 1


def test_packed_pieces_cover_every_document_once(spark, folder):
    path, found = os.path.join(folder, WORDS), texts() + [" word" * 9000, "a b c " * 700]
    docs = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path).collect():
        documents[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], np.uint32).tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["sequence_length"]))
    for k, ids in enumerate(library_ids(path, found)):
        assert sum((piece for _, piece in sorted(documents[k])), []) == [*ids, 2]
    for pieces in sequences.values():
        end = 0
        for offset, length, size in sorted(pieces):
            assert offset == end
            end += length
        assert end == size <= 4096 and size & (size - 1) == 0


def test_long_windows_are_filled_from_shorter_tiers():
    packer = TierPacker((4, 8))
    done = [w for k, n in enumerate((6, 2, 3, 20)) for w in packer.add(k, bytes(4 * n))]
    assert [[p.length for p in w] for w in done] == [[8], [8]]
    done = list(packer.pack())
    assert [(p.doc_id, p.length) for p in done[0]] == [(0, 6), (1, 2)]
    rest = list(packer.finish())
    assert sum(p.length for w in done + rest for p in w) == 15


def test_empty_tables(spark, folder, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(none, os.path.join(folder, BYTES)).count() == 0
    assert pack_documents(none, os.path.join(folder, WORDS)).count() == 0
    write_token_files(none, str(tmp_path / "none"), os.path.join(folder, BYTES))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
