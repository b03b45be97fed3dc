"""Request-log edge cases on rows built by the tests."""

import datetime as dt
import glob
import os
import random
from fractions import Fraction

import pytest

from loadgauge.operators import ingest, insights, metrics
from loadgauge.plans import ingest as ingest_jobs
from loadgauge.sources.tables import SAMPLE_COLUMNS
from tests.conftest import sf_dir

FULL = "timeStamp,elapsed,label,responseCode,responseMessage,threadName,dataType,success,bytes,grpThreads,allThreads,Latency"
RUN_SCHEMA = ("file_id long, suite string, run_label string, file_path string, header_line string, "
              "uploaded_at timestamp, job_id string")
SAMPLE_SCHEMA = "file_id long, " + ", ".join(f"{c} string" for c in SAMPLE_COLUMNS)


def run(fid, header=FULL, label=None, suite="s", at=0):
    return (fid, suite, label or f"Run {fid}", f"u/{fid}.jtl", header,
            dt.datetime(2026, 3, 2) + dt.timedelta(minutes=at), None)


def sample(fid, ts, elapsed, label="GET /a", code="200", success="true", message="OK", bytes_="100",
           threads="1"):
    return (fid, ts, elapsed, label, code, message, "T 1-1", "text", success, bytes_, threads, threads, "1")


def frames(spark, runs, samples):
    return (spark.createDataFrame(runs, RUN_SCHEMA), spark.createDataFrame(samples, SAMPLE_SCHEMA))


def test_validate_headers(spark):
    runs = spark.createDataFrame([
        run(1, " TIMESTAMP ,Elapsed,label,responsecode,success"),
        run(2, "timeStamp,elapsed,label,responseCode,bytes,allThreads"),
        run(3, "responseCode,Latency,allThreads,success,responseMessage,timeStamp,elapsed,label,bytes"),
    ], RUN_SCHEMA)
    got = {r.file_id: (r.valid, r.missing, r.optional) for r in ingest.validate_headers(runs).collect()}
    assert got == {1: (True, [], []), 2: (False, ["success"], ["bytes", "allthreads"]),
                   3: (True, [], ["responsemessage", "bytes", "allthreads"])}


def test_cleaning_rules(spark):
    # Rows made up for the test, with deliberately unreadable timestamps,
    # latencies and success flags.
    rows = [sample(1, "1700000000000", "100"), sample(1, " 1700000000001 ", " 250"),
            sample(1, "", "100"), sample(1, "2026-03-05 10:11:12", "100"), sample(1, "1700000000002", ""),
            sample(1, "1700000000003", "abc"), sample(1, "1700000000004", "NaN"),
            sample(1, "1700000000005", "-1", success="TRUE"), sample(1, "1700000000006", "12.5", success="yes"),
            sample(1, "1700000000007", "5", success=" true"), sample(1, "1700000000008", "5", success=""),
            sample(1, "1700000000009", "7", code="", bytes_="12.5", threads=None),
            sample(1, "1700000000010", "8", code="200", success="false", message="a, b\nc"),
            sample(2, "1700000000000", "1", success=None)]
    runs, samples = frames(spark, [run(1), run(2, "timeStamp,elapsed,label,responseCode")], rows)
    clean = ingest.clean_samples(samples, runs).orderBy("ts").collect()
    assert [(r.elapsed, r.success) for r in clean] == [(100.0, True), (250.0, True), (-1.0, True), (7.0, True),
                                                       (8.0, False)]
    assert clean[3].response_code == "unknown" and clean[3].bytes is None and clean[3].all_threads is None
    assert clean[4].response_message == "a, b\nc"
    rejected = ingest.rejected_samples(samples, runs).collect()
    reasons = sorted((r.time_stamp, r.reason) for r in rejected)
    assert reasons == sorted([("", "bad_timestamp"), ("2026-03-05 10:11:12", "bad_timestamp"),
                              ("1700000000002", "bad_elapsed"), ("1700000000003", "bad_elapsed"),
                              ("1700000000004", "bad_elapsed"), ("1700000000006", "bad_success"),
                              ("1700000000007", "bad_success"), ("1700000000008", "bad_success")])
    failed = ingest.failed_samples(ingest.clean_samples(samples, runs)).collect()
    assert [r.response_code for r in failed] == ["200"]


def test_summary_edge_cases(spark):
    rows = [sample(1, "1700000000000", "500", threads=None, bytes_=None)]
    rows += [sample(2, str(1700000000000 + i), v) for i, v in enumerate(["172", "172", "172", "173"])]
    rows += [sample(3, str(1700000000000 + ms), "10") for ms in (0, 9999, 10000, 35000)]
    rows += [sample(4, str(1700000000000 + i * 10), "20", success="false" if i < 5 else "true")
             for i in range(100)]
    runs, samples = frames(spark, [run(i) for i in (1, 2, 3, 4)], rows)
    clean = ingest.clean_samples(samples, runs)
    summary = {r.file_id: r for r in metrics.run_summary(clean).collect()}
    one = summary[1]
    assert (one.duration_seconds, one.throughput_rps, one.std_ms, one.max_users, one.avg_bandwidth_kbps) == (
        0.0, 0.0, None, 0, 0.0)
    assert summary[2].avg_ms == 172.2
    buckets = sorted(r.bucket_start for r in metrics.timeline(clean).filter("file_id = 3").collect())
    assert [b.second + 60 * b.minute for b in buckets] == [13 * 60 + 20, 13 * 60 + 30, 13 * 60 + 50]
    grades = insights.run_risk_levels(metrics.run_summary(clean)).filter("file_id = 4").first()
    verdict = insights.run_verdicts(metrics.run_summary(clean)).filter("file_id = 4").first()
    assert (grades.error_rate_pct, grades.risk_level, verdict.verdict) == (5.0, "High", "warning")
    req = metrics.request_stats(metrics.run_summary(clean), metrics.endpoint_stats(clean))
    assert req.filter("file_id = 1 AND position = 1").first().hits_per_sec == 1.0


def exact_pct(values, p_bp):
    xs = sorted(Fraction(str(v)) for v in values)
    h = Fraction((len(xs) - 1) * p_bp, 10000)
    lo = int(h)
    hi = min(lo + 1, len(xs) - 1)
    v = xs[lo] + (h - lo) * (xs[hi] - xs[lo])
    return int(v)


def test_percentiles_are_exact(spark):
    rnd = random.Random(7)
    rows, expected = [], {}
    for fid in range(1, 41):
        n = rnd.randint(1, 60)
        vals = [rnd.choice([rnd.randint(0, 3000), rnd.randint(-3, 3), round(rnd.uniform(0, 50), 1)])
                for _ in range(n)]
        rows += [sample(fid, str(1700000000000 + i), str(v), label=f"L{fid % 3}") for i, v in enumerate(vals)]
        expected[fid] = tuple(exact_pct(vals, bp) for bp in (5000, 9000, 9500, 9900))
    runs, samples = frames(spark, [run(i) for i in range(1, 41)], rows)
    got = {r.file_id: (r.p50_ms, r.p90_ms, r.p95_ms, r.p99_ms)
           for r in metrics.run_summary(ingest.clean_samples(samples, runs)).collect()}
    assert got == expected


def test_endpoint_ties_and_labels(spark):
    rows = [sample(1, "1700000000000", "100", label="b"), sample(1, "1700000000001", "100", label="a"),
            sample(1, "1700000000002", "100", label="a "), sample(1, "1700000000003", "50", label=None)]
    runs, samples = frames(spark, [run(1)], rows)
    clean = ingest.clean_samples(samples, runs)
    assert sorted(r.label for r in metrics.endpoint_stats(clean).collect()) == ["a", "a ", "b"]
    w = insights.worst_endpoints(metrics.endpoint_stats(clean)).first()
    assert (w.slowest_label, w.worst_error_label) == ("a", "a")
    assert metrics.run_summary(clean).first().total_requests == 4


def test_load_status_and_rerun(spark, scratch):
    rows = [sample(1, "1700000000000", "100"), sample(1, "x", "100"), sample(2, "1700000000000", "100"),
            sample(3, "1700000000000", "100"), sample(4, "bad", "1")]
    runs = [run(1, label="Same", at=0), run(2, label="Same", at=5), run(3, "timeStamp,elapsed,label,success"),
            run(4), run(5)]
    r, s = frames(spark, runs, rows)
    tables = os.path.join(scratch, "tables")
    r.write.parquet(os.path.join(tables, "runs.parquet"))
    s.write.parquet(os.path.join(tables, "samples.parquet"))
    out = os.path.join(scratch, "out")
    first = {x.file_id: (x.status, x.kept_rows, x.rejected_rows)
             for x in ingest_jobs.ingest_request_logs(spark, tables, out).collect()}
    assert first == {1: ("ok", 1, 1), 2: ("duplicate_label", 1, 0), 3: ("missing_columns", 0, 0),
                     4: ("empty", 0, 1), 5: ("empty", 0, 0)}
    again = {x.file_id: (x.status, x.kept_rows, x.rejected_rows)
             for x in ingest_jobs.ingest_request_logs(spark, tables, out).collect()}
    assert again == first
    written = ingest_jobs.ingested_rows(spark, out, "clean")
    assert written.count() == 1 and written.first().file_id == 1
    assert written.columns == list(ingest.CLEAN_COLUMNS)
    rejected = ingest_jobs.ingested_rows(spark, out, "rejected").collect()
    assert sorted((r.file_id, r.reason, r.time_stamp) for r in rejected) == [
        (1, "bad_timestamp", "x"), (4, "bad_timestamp", "bad")]
    assert [r.file_id for r in ingest_jobs.ingested_rows(spark, out, "held").collect()] == [2]


def test_a_new_load_leaves_nothing_of_the_last_one(spark, scratch, monkeypatch):
    def tables(name, rows):
        folder = os.path.join(scratch, name)
        for table, df in zip(("runs", "samples"), frames(spark, [run(1), run(2)], rows)):
            df.write.parquet(os.path.join(folder, f"{table}.parquet"))
        return folder

    def counts(status):
        return {r.file_id: (r.status, r.kept_rows, r.rejected_rows) for r in status.collect()}

    # The first upload of run 1 has unreadable rows; the corrected one has none, and run 2 is gone.
    first = tables("first", [sample(1, "x", "1"), sample(1, "1700000000000", "1"), sample(2, "1700000000000", "1")])
    second = tables("second", [sample(1, "1700000000000", "7")])
    out = os.path.join(scratch, "out")
    assert counts(ingest_jobs.ingest_request_logs(spark, first, out)) == {1: ("ok", 1, 1), 2: ("ok", 1, 0)}
    # A load that fails half-way changes nothing.
    with monkeypatch.context() as broken:
        broken.setattr(ingest, "load_status", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest_jobs.ingest_request_logs(spark, second, out)
    assert ingest_jobs.ingested_rows(spark, out, "rejected").count() == 1
    assert counts(ingest_jobs.ingest_request_logs(spark, second, out)) == {1: ("ok", 1, 0), 2: ("empty", 0, 0)}
    assert ingest_jobs.ingested_rows(spark, out, "rejected").count() == 0
    assert [(r.file_id, r.elapsed) for r in ingest_jobs.ingested_rows(spark, out, "clean").collect()] == [(1, 7.0)]
    assert [r.file_id for r in ingest_jobs.analyse_runs(spark, second, os.path.join(scratch, "analysis")).collect()] == [1]


def test_approx_percentiles_within_rank_error(spark):
    rnd = random.Random(11)
    rows = []
    values = {}
    for fid in range(1, 6):
        vals = [rnd.randint(0, 5000) for _ in range(rnd.randint(1, 3000))]
        values[fid] = vals
        rows += [sample(fid, str(1700000000000 + i), str(v)) for i, v in enumerate(vals)]
    runs, samples = frames(spark, [run(i) for i in range(1, 6)], rows)
    for r in metrics.approx_latency_percentiles(ingest.clean_samples(samples, runs)).collect():
        vals = values[r.file_id]
        n = len(vals)
        assert r.n == n
        for p, v in zip((0.5, 0.9, 0.95, 0.99), (r.p50_ms, r.p90_ms, r.p95_ms, r.p99_ms)):
            assert v in vals
            assert sum(x < v for x in vals) <= p * n + 0.01 * n
            assert sum(x <= v for x in vals) >= p * n - 0.01 * n


def test_ingested_rows_take_one_file_per_run_and_kind(spark, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    d = sf_dir("sf0.001")
    spark.read.parquet(f"{d}/samples.parquet").repartition(12).write.parquet(os.path.join(tables, "samples.parquet"))
    spark.read.parquet(f"{d}/runs.parquet").write.parquet(os.path.join(tables, "runs.parquet"))
    ingest_jobs.ingest_request_logs(spark, tables, out)
    files = glob.glob(os.path.join(out, "version-*", "rows", "kind=*", "file_id=*", "*.parquet"))
    assert files and len(files) == len({os.path.dirname(f) for f in files})


def test_small_partitions_are_written_by_many_tasks(spark, tmp_path):
    from pyspark.sql import Window, functions as F
    from loadgauge.plans.versions import NewVersion
    runs = spark.range(40).select(F.col("id").alias("file_id"), F.count("*").over(Window.partitionBy("id")).alias("n"))
    tasks = F.udf(lambda _: __import__("pyspark").TaskContext.get().partitionId(), "int")
    from loadgauge.plans.versions import spread_partitions
    assert spread_partitions(runs, "file_id").select(tasks("n").alias("task")).distinct().count() > 1
    assert NewVersion(spark, str(tmp_path)).write("t", runs, "file_id", small=True).count() == 40


def test_repeated_rows_are_told_apart_by_every_value(spark):
    from loadgauge.operators.ingest import duplicate_samples
    from loadgauge.sources.tables import SAMPLE_COLUMNS
    rows = [(1, a, b, *[None] * 10) for a, b in (("1", "2"), ("1", "2"), ("12", ""), ("12", None), (None, "12"), ("1:1", "2"))]
    counts = duplicate_samples(spark.createDataFrame(rows, "file_id long, " + ", ".join(f"{c} string" for c in SAMPLE_COLUMNS)))
    assert [tuple(r) for r in counts.collect()] == [(1, 6, 5, 1)]
    # Long rows are not moved: only the digest is.
    assert "hashpartitioning(file_id#" in (plan := counts._jdf.queryExecution().executedPlan().toString()) and ", label#" not in plan.split("Exchange")[-2]
