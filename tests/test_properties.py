"""Invariants of the measure tables on the stored tables."""

from pyspark.sql import functions as F

from loadgauge.operators import ingest, metrics
from loadgauge.plans import metrics as jobs
from tests.conftest import assert_same_rows, rows_of_spark, sf_dir


def test_percentiles_are_ordered(spark):
    d = sf_dir("sf0.1")
    for df in (jobs.run_summary(spark, d), jobs.endpoint_stats(spark, d)):
        bad = df.filter(~((F.col("min_ms") <= F.col("p50_ms")) & (F.col("p50_ms") <= F.col("p90_ms"))
                          & (F.col("p90_ms") <= F.col("p95_ms")) & (F.col("p95_ms") <= F.col("p99_ms"))
                          & (F.col("p99_ms") <= F.col("max_ms"))))
        assert bad.count() == 0


def test_parts_add_up(spark):
    d = sf_dir("sf0.1")
    summary = {r.file_id: r for r in jobs.run_summary(spark, d).collect()}
    buckets = jobs.timeline(spark, d).groupBy("file_id").agg(F.sum("requests").alias("n")).collect()
    assert {r.file_id: r.n for r in buckets} == {k: v.total_requests for k, v in summary.items()}
    codes = jobs.errors_by_code(spark, d).groupBy("file_id").agg(F.sum("count").alias("n")).collect()
    assert {r.file_id: r.n for r in codes} == {k: v.error_count for k, v in summary.items() if v.error_count}
    hist = jobs.latency_histogram(spark, d).groupBy("file_id").agg(
        F.sum("requests").alias("n"), F.sum("failures").alias("f")).collect()
    assert {r.file_id: (r.n, r.f) for r in hist} == {k: (v.total_requests, v.error_count) for k, v in summary.items()}


def test_partitioning_and_other_runs_do_not_matter(spark):
    d = sf_dir("sf0.01")
    runs = spark.read.parquet(f"{d}/runs.parquet")
    samples = spark.read.parquet(f"{d}/samples.parquet")
    base = metrics.run_summary(ingest.clean_samples(samples, runs))
    shuffled = samples.repartition(7, F.rand(seed=3))
    assert_same_rows(rows_of_spark(metrics.run_summary(ingest.clean_samples(shuffled, runs)), base.columns),
                     rows_of_spark(base, base.columns), "repartitioned")
    some = [r.file_id for r in runs.orderBy("file_id").limit(3).collect()]
    alone = metrics.run_summary(ingest.clean_samples(samples.filter(F.col("file_id").isin(some)), runs))
    assert_same_rows(rows_of_spark(alone, base.columns),
                     rows_of_spark(base.filter(F.col("file_id").isin(some)), base.columns), "other runs")


def test_spread_profile_equals_single_window(spark, scratch):
    import os

    from loadgauge.operators import profile as prof
    d = sf_dir("sf0.1")
    runs = spark.read.parquet(f"{d}/runs.parquet")
    clean = ingest.clean_samples(spark.read.parquet(f"{d}/samples.parquet"), runs)
    path = os.path.join(scratch, "hist")
    prof.histogram(clean, ["file_id", "label"]).write.parquet(path)
    hist = spark.read.parquet(path)
    for keys in (["file_id"], ["file_id", "label"]):
        h = prof.merge_histograms(hist, keys)
        one = prof.profile(h, keys)
        spread = prof.profile(h, keys, spread=True)
        cols = one.columns
        a = rows_of_spark(one, cols)
        b = rows_of_spark(spread, cols)
        assert_same_rows(b, a, f"spread {keys}")


def test_error_tables_from_counted_failures(spark):
    """Error tables are the same from single failures and from counted ones, also for null labels and messages."""
    failed = spark.createDataFrame([(1, "a", "500", "down"), (1, "a", "500", "down"), (1, "a", "500", None), (1, "a", "500", "\u2014"), (1, None, "500", "down"), (1, "b", "unknown", ""),
                                    (2, "a", "404", None), (2, "A", "404", None)], "file_id long, label string, response_code string, response_message string")
    counted = metrics.failure_kinds(failed)
    assert counted.count() == 7
    for table in (metrics.error_code_endpoints, metrics.errors_by_label):
        for rows in (failed, failed.limit(0)):
            assert sorted(map(tuple, table(metrics.failure_kinds(rows)).collect())) == sorted(map(tuple, table(rows).collect()))
