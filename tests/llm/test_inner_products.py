"""The largest inner products against multiplying all pairs in whole numbers."""

import math

import numpy as np
import pytest

from loadgauge.llm import inner_products, queries


def plain_search(rows, wanted, k, scale=1024):
    """[(query, rank, id, score)] of every pair; short vectors end in zeros."""
    whole = [(i, [math.floor(x * scale) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for q, a in whole:
        if wanted(q):
            scores = sorted((-max(-2 ** 63, min(2 ** 63 - 1, sum(x * y for x, y in zip(a, b)))), i) for i, b in whole if i != q)
            found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return found


def made_up_vectors():
    """Clusters of nearly equal directions with lengths over four powers of ten, ties and odd rows."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (10 ** rng.uniform(-2, 2) * (centres[i % 12] + rng.normal(size=8) * 0.03)).tolist()) for i in range(900)]
    rows += [(i, [1.0] * 8) for i in range(900, 960)] + [(i, [-1.0] * 8) for i in range(960, 1000)]
    return rows + [(1000, None), (1001, [float("nan")] * 8), (1002, [1.0, None]), (1003, [float("inf")]), (1010, []), (1020, [0.0] * 8),
                   (1030, [1.0, 2.0]), (1040, [5.0] * 10), (1050, [-0.0001] * 8), (None, [1.0] * 8)]


SCHEMA = "vec_id long, embedding array<double>, rank string"


@pytest.mark.parametrize("extra, k", [([], 10), ([], 2000), ([(2000, [3e38] * 8), (2010, [-3e38] * 8), (2020, [2e15] * 8)], 10)])
def test_equals_all_pairs(spark, monkeypatch, extra, k):
    monkeypatch.setattr(inner_products, "BUCKET_ROWS", 64)
    rows = made_up_vectors()[::1 if k == 10 and not extra else 7] + extra
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    found = inner_products.largest_products(spark, table, table.where("vec_id % 10 = 0"), k=k, least_rows=100).collect()
    assert sorted(map(tuple, found)) == sorted(plain_search(rows, lambda q: q % 10 == 0, k))


def test_both_ways_of_sifting_keep_all_that_reach_the_floor():
    rng = np.random.default_rng(1)
    near = rng.normal(size=6) + rng.normal(size=(500, 6)) * 0.3
    units = near / np.linalg.norm(near, axis=1)[:, None]
    for cosine in (0.8, 0.95, 0.999):
        kept = inner_products.sift(units[0], units, cosine)
        assert set(np.flatnonzero(units @ units[0] >= cosine)) <= set(kept.tolist())
    assert len(kept) < 250


def test_repeated_and_missing_rows(spark):
    table = spark.createDataFrame([(0, [1.0], ""), (0, [1.0], ""), (0, [2.0], ""), (1, [1.0], ""), (1, [1.0], "")], SCHEMA)
    found = inner_products.largest_products(spark, table, table.where("vec_id = 0"), k=5).collect()
    assert [(r.vec_id, r["rank"]) for r in found] == [(1, 1), (1, 2)]
    assert inner_products.largest_products(spark, table.limit(0), table).count() == 0
    assert inner_products.largest_products(spark, table, table.limit(0)).count() == 0


def test_registered_job(spark, tmp_path):
    rows = [(i, v) for i, v in made_up_vectors() if i is not None]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    single = [(i, v if v is None else [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    found = queries.search_embeddings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted(plain_search(single, lambda q: q % 100 == 0, 10))
