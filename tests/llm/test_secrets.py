"""Secret spans against a plain regular-expression version. All credentials here are made up."""

import re
import time

from pyspark.sql import functions as F

from emporium.llm.secrets import find_secrets, redact

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A
)
KEY = "AKIA" + "Q7" * 9
HEX = "0123456789abcdef" * 2

TEXTS = [
    None,
    "",
    "nothing here",
    f"password = 'hunter22' and {KEY} then {HEX}",
    f"é😀 Token:\"{HEX}\" api_key={KEY}x",
    "token=token:abcdefgh secret=short passwd : a.b/c=d+e",
    f"AKIA{'Z' * 15} AKIA{'Z' * 16} {'a' * 23} {'a' * 24}",
    "api key=notakey apikey==value12 API_KEY   :   ==longer",
    "x" * 50_000 + f" secret={HEX}\n" * 40,
    "bare Zx81kQ0pLm22vN7cB5t9 alone",
    "shared Ab12Cd34Ef56Gh78Ij90Kl once",
    "shared Ab12Cd34Ef56Gh78Ij90Kl twice",
    "shared Ab12Cd34Ef56Gh78Ij90Kl by a third",
]


def base_spans(text):
    """What the three fixed kinds find, as (start, rank, end)."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_spans_match_plain_search(spark):
    rows = [(k, f"owner{k % 5}", text, "clash") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, secrets string")
    found = {r["doc_id"]: r for r in find_secrets(docs, "source", "doc_id").collect()}
    assert len(found) == len(TEXTS)
    ranks = {"assign": 0, "access": 1, "hex": 2}
    for k, text in enumerate(TEXTS):
        spans = [(s["start"], ranks[s["kind"]], s["end"]) for s in found[k]["secrets"] if s["kind"] != "bare"]
        assert spans == base_spans(text or ""), text
    bare = {k: [s for s in found[k]["secrets"] if s["kind"] == "bare"] for k in found}
    assert len(bare[9]) == 1 and not bare[10] and not bare[11] and not bare[12]


def test_copied_examples_are_told_from_live_values(spark):
    rows = [(k, f"owner{k}", "password=example123") for k in range(4)] + [(9, "owner1", "password=mine98765 !")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = find_secrets(docs, "source", "doc_id").select("doc_id", "secrets", redact(F.col("text"), F.col("secrets")).alias("text"))
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert by_id[0]["secrets"][0]["owners"] == 4 and by_id[0]["secrets"][0]["copied"]
    assert by_id[0]["text"] == "password=example123"
    assert by_id[9]["text"] == "[SECRET] !"


def test_empty_table_and_null_owner(spark):
    kind = "doc_id long, source string, text string"
    assert find_secrets(spark.createDataFrame([], kind), "source", "doc_id").count() == 0
    row = find_secrets(spark.createDataFrame([(None, None, f"x {KEY}")] * 2, kind), "source", "doc_id").collect()
    assert [len(r["secrets"]) for r in row] == [1, 1] and row[0]["secrets"][0]["owners"] == 0


def test_paths_names_and_common_text_are_no_secrets(spark):
    plain = [
        "see example.org/blog/2021/03/how-to-bake-bread today", "id 550e8400-e29b-41d4-a716-446655440000 here",
        "in /usr/local/lib/python3/site-packages/UserProfileCard2/index", "call getElementById2AndSetValue3 now",
        "file IMG_20210314_backup_of_holiday-2", "post/a-title-with-words-3f2a9b8c7d1e",
    ]
    key = "Qz7Lk29dXw4Rt8Vb1Nc6"
    secret = [f"bare {key}AB alone", f"hooks/services/2021/{key}CD", f"sk_live_{key}EF", "q8/Zt5+kW3nB7xLr2_Vd9Hc4Jm6"]
    common = [f"footer {key} of page {k}" for k in range(120)]
    rows = [(k, "hot" if k % 2 else None, text) for k, text in enumerate(plain + secret + common)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = find_secrets(docs, "source", "doc_id").select("doc_id", redact(F.col("text"), F.col("secrets")).alias("new"))
    changed = {r["doc_id"] for r in found.collect() if r["new"] != rows[r["doc_id"]][2]}
    assert changed == set(range(len(plain), len(plain) + len(secret)))


def test_bare_value_of_two_owners_is_still_live(spark):
    rows = [(k, f"owner{k}", f"bare Zx81kQ0pLm22vN7cB5t9 copy {k}") for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    spans = [r["secrets"] for r in find_secrets(docs, "source", "doc_id").collect()]
    assert [[(s["kind"], s["owners"], s["copied"]) for s in found] for found in spans] == [[("bare", 2, False)]] * 2


def test_bare_value_in_many_documents_is_marked_as_common(spark):
    rows = [(k, "owner", f"bare Zx81kQ0pLm22vN7cB5t9 copy {k}") for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = find_secrets(docs, "source", "doc_id").withColumn("new", redact(F.col("text"), F.col("secrets"))).collect()
    assert len(found) == 120
    assert all([s["common"] for s in r["secrets"]] == [True] and r["new"] == r["text"] for r in found)


def test_time_grows_with_the_number_of_matches(spark):
    def text(matches):
        return "".join(f"é token=made{k:06d}up " for k in range(matches))

    def run(matches):
        docs = spark.createDataFrame([(1, "owner", text(matches))], "doc_id long, source string, text string")
        begun = time.monotonic()
        row = find_secrets(docs, "source", "doc_id").withColumn("new", redact(F.col("text"), F.col("secrets"))).first()
        assert row["new"] == "é [SECRET] " * matches
        assert [(s["start"], 0, s["end"]) for s in row["secrets"]] == base_spans(text(matches))
        return time.monotonic() - begun

    run(100)
    assert run(40_000) < 4 * run(20_000) + 2
