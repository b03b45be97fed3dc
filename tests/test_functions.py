"""Shared expressions against their Python definitions."""

import random

import numpy as np

from loadgauge.functions import fixed_decimals, half_even, py_float_text, strip_fences, thousands
from pyspark.sql import functions as F


def test_number_texts_match_python(spark):
    rnd = random.Random(3)
    values = [0.0, 3.0, 1.29, 0.1, 100.0, 12345678.9, 1e7, 2.5e15, 0.27, 99.99, 5.0, 1234567.0]
    values += [round(rnd.uniform(0, 10 ** rnd.randint(0, 12)), rnd.randint(0, 2)) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", py_float_text(F.col("v")).alias("t"), fixed_decimals(F.col("v"), 2).alias("f"),
                     thousands(F.col("v")).alias("k")).collect()
    for r in rows:
        assert r.t == repr(r.v)
        assert r.f == f"{r.v:.2f}"
        assert r.k == f"{int(r.v):,}"


def test_half_even_matches_numpy(spark):
    rnd = random.Random(5)
    values = [172.25, 0.15, 2.675, 1.005, 0.125, -0.125, 12.345] + [rnd.randint(0, 10 ** 6) / 10 ** rnd.randint(0, 4)
                                                                    for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", half_even(F.col("v"), 1).alias("a"), half_even(F.col("v"), 2).alias("b")).collect():
        assert r.a == float(np.round(r.v, 1)) and r.b == float(np.round(r.v, 2))


def test_strip_fences(spark):
    # Texts made up for the test.
    texts = ["```json\n{\"a\": 1}\n```", "no fence ```", "```\n  x  \n```  ", "plain"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(strip_fences(F.col("t")).alias("s")).collect()]
    assert got == ['{"a": 1}', "no fence ```", "x", "plain"]


def test_broadcast_only_within_bound(spark):
    from loadgauge.operators.joins import bounded_broadcast, size_bound
    small = spark.createDataFrame([(1, "abc"), (2, "abcdef")], "file_id long, suite string")
    assert size_bound(small) == 2 * (8 + 6 + 16)
    hinted = bounded_broadcast(small)
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in bounded_broadcast(small, max_bytes=10)._jdf.queryExecution().logical().toString().lower()


def test_scale_settings():
    from loadgauge.session import scale_settings
    s = scale_settings(100 * 1024 ** 4)
    assert s["spark.sql.shuffle.partitions"] == "50000"
    assert s["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)
    assert scale_settings(10)["spark.sql.shuffle.partitions"] == "200"


def test_job_folder_refuses_foreign_folders(spark, scratch):
    import os

    import pytest

    from loadgauge.session import OUTPUT_MARKER, job_folder
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert job_folder(spark, "x", "t", empty) == empty and os.path.exists(os.path.join(empty, OUTPUT_MARKER))
    foreign = os.path.join(scratch, "foreign")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "notes.txt"), "w") as f:
        f.write("kept\n")
    with pytest.raises(RuntimeError):
        job_folder(spark, "x", "t", foreign)
    assert os.path.exists(os.path.join(foreign, "notes.txt"))
    assert job_folder(spark, "x", "t", empty) == empty
