"""Fill-in-middle texts against a plain version that cuts with a regular expression."""

import hashlib
import re

from loadgauge.llm import piece_table, queries

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    key = sha256(f"42:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(key[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [None, "", " ", "\t\n ", "one", " one two ", "one  two three four", "日本語 текст ñandú 👩‍🚀 end\n", "a<P>b c", "<", "< <S <", "<S>",
         "> S> P> M> <S", "a b c d e f g h", "x\x0by\x0cz\x00 w", "word " * 30_000]


def test_rearranged_texts_and_way_back(spark):
    rows = [(i if i % 50 else None, TEXTS[i % len(TEXTS)], "old", 7) for i in range(400)] + [(3, TEXTS[3], "old", 7)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, `a.b` int").repartition(3)
    found = piece_table.restore(piece_table.rearrange(docs)).collect()
    assert len(found) == len(rows)
    for r in found:
        n, form, prefix, middle, output = expected(r.doc_id, r.text)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (n, form, prefix, middle, output)
        assert r.restored == (r.text or "") and r["a.b"] == 7
        assert (r.output_sha256, r.restored_sha256) == (sha256(output), sha256(r.text or ""))
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert piece_table.restore(piece_table.rearrange(docs)).count() == 0


def test_registered_job(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in queries.rearrange_documents(spark, str(tmp_path)).collect():
        n, form, prefix, middle, output = expected(r.doc_id, TEXTS[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, sha256(output), sha256(TEXTS[r.doc_id] or ""))
