"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from loadgauge.llm import lexical_search, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, k):
    """Sorted (item, rank, document, score)."""
    counts = [(d, Counter(terms(t))) for d, t in documents if terms(t)]
    n, words = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1))) for t, h in holders.items()}
    wanted = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(terms(t))
    found = []
    for i, own in wanted.items():
        scores = []
        for d, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * n // words
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in own & set(c))
            if score > 0 and d is not None:
                scores.append((-score, d))
        found += [(i, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])]
    return found


def made_up_texts(seed, count, longest):
    """Texts in which some words are very frequent; every seventh repeats an earlier one."""
    rng = np.random.default_rng(seed)
    texts = [" ".join(f"W{int(w)}" for w in rng.zipf(1.3, rng.integers(1, longest)) % 500) for _ in range(count)]
    return [texts[i // 7] if i % 7 == 0 else t for i, t in enumerate(texts)]


ODD = [None, "", " .,;! ", "naïve Ünï 日本語 w1", "x_y-z w2 W2 w2", "w1 " * 20_000]


@pytest.mark.parametrize("k, shard", [(50, 8192), (5, 100), (1000, 64)])
def test_equals_scoring_everything(spark, monkeypatch, k, shard):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    texts = made_up_texts(1, 900, 60) + ODD
    documents = [(i * 7 % 1000, t) for i, t in enumerate(texts)] + [(None, "w1 w2 w3"), (3, texts[3]), (3, texts[3])]
    items = list(enumerate(made_up_texts(2, 25, 30) + ODD)) + [(None, "w5 w6"), (2, "w7"), (2, "w7"), (90, "nosuchword")]
    table = spark.createDataFrame([(*d, "clash") for d in documents], "doc_id long, text string, term string").repartition(3)
    found = lexical_search.rank_documents(spark, table, spark.createDataFrame(items, "item_id long, text string"), k)
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain_search(documents, items, k), key=order)


def test_items_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 40)
    documents, items = list(enumerate(made_up_texts(3, 60, 20))), [(f"é{i}", t) for i, t in enumerate(made_up_texts(4, 12, 12))]
    found = lexical_search.rank_documents(spark, spark.createDataFrame(documents, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id string, text string"), 4)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(documents, items, 4))


def test_bounds_of_stretches():
    rng = np.random.default_rng(2)
    impact = rng.integers(1, 50, 300)
    shard = lexical_search.Shard(np.arange(300), np.zeros(300, np.int64), np.arange(300), impact)
    start = rng.integers(0, 300, 2000)
    end = np.minimum(300, start + rng.integers(0, 300, 2000))
    place, most = shard.largest(start, end)
    assert most.tolist() == [max(impact[a:b], default=0) for a, b in zip(start, end)]
    assert all(a <= p < b for a, b, p in zip(start, end, place) if a < b)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.rank_documents(spark, docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(spark, docs, items.limit(0)).count() == 0


def test_registered_job(spark, tmp_path):
    documents, items = list(enumerate(made_up_texts(5, 300, 40))), list(enumerate(made_up_texts(6, 5, 20)))
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = queries.search_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted(plain_search(documents, items, 50))
