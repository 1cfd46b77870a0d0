"""Fill-in-the-middle rewriting against a plain walk over the units, and exact restoring."""

import hashlib
import re

from emporium.llm.infilling import fill_in_middle, original_text, unit_ends


def plainly(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    pre, mid, suf = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suf}<P>{pre}<M>{mid}" if form == "spm" else f"<P>{pre}<S>{suf}<M>{mid}"
    return len(units), form, len(pre), len(mid), output


def test_rewriting_matches_a_plain_walk_and_can_be_undone(spark):
    odd = ["", "a", "é", "\n", "<P>", "a <S> b", "x<M", "<", "P><", "ab" * 9000, "Zoë 😀\r\n\x00 it's <b>", "a1b2 " * 5000]
    texts = {k: odd[k % len(odd)] + (f" w{k}" * (k % 7) if k >= len(odd) else "") for k in range(400)}
    rows = [(k, text, "taken") for k, text in texts.items()] + [(3, "\n", "taken"), (1000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_in_middle(docs)
    rows = found.withColumn("restored", original_text(found["output"], found["form"])).collect()
    assert len(rows) == 402
    for row in rows:
        text = texts.get(row["doc_id"], "")
        assert tuple(row)[1:6] == plainly(row["doc_id"], text)
        assert row["restored"] == text
    assert {row["form"] for row in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_long_texts_are_matched_in_stretches():
    text = "ab, cd\n" * 50 + "x" * 400 + "é1" * 30
    assert list(unit_ends(text, 10)) == list(unit_ends(text)) == [m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)]
