"""Per-run load-test measures over clean request rows.

Every function takes the clean sample rows of any number of runs (keyed by
``file_id``) and returns one flat table; nothing is computed per file in a
loop.  Rounding follows ``half_even`` and percentiles are exact (see
``loadgauge.operators.profile``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgauge.functions.numeric import half_even, trunc_long
from loadgauge.operators import profile as prof

BUCKET_MS = 10_000
# Number of endpoint rows the report's request table lists after the total.
REQUEST_TABLE_ROWS = 24
REPORT_TIME_FORMAT = "MMM, d yyyy h:mm:ss a"

RUN_SUMMARY_COLUMNS = (
    "file_id", "total_requests", "duration_seconds", "throughput_rps", "error_count",
    "error_rate_pct", "avg_ms", "min_ms", "max_ms", "p50_ms", "p90_ms", "p95_ms",
    "p99_ms", "std_ms", "max_users", "avg_bandwidth_kbps", "test_start", "test_end",
)
ENDPOINT_COLUMNS = (
    "file_id", "label", "total_requests", "error_count", "error_rate_pct", "avg_ms",
    "min_ms", "max_ms", "p50_ms", "p90_ms", "p95_ms", "p99_ms",
)


def bucket_start(ts_col="ts", width_ms: int = BUCKET_MS):
    """Start of the epoch-aligned bucket of ``width_ms`` holding ``ts``."""
    ms = F.unix_millis(F.col(ts_col) if isinstance(ts_col, str) else ts_col)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(width_ms)))


def latency_histogram(clean: DataFrame) -> DataFrame:
    """Mergeable latency histogram per run and endpoint (null label included)."""
    return (prof.histogram(clean, ["file_id", "label"])
            .select("file_id", "label", "elapsed", "requests", "failures"))


def error_rate(errors, n):
    return half_even(F.lit(100.0) * errors.cast("double") / n.cast("double"), 2)


def run_summary(clean: DataFrame) -> DataFrame:
    """Whole-run measures: volume, duration, throughput, errors, latency, users, bandwidth."""
    return summary_from_profile(prof.profile(prof.histogram(clean, ["file_id"]), ["file_id"]))


def measure_tables(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(run_summary, endpoint_stats)`` from one shared per-label histogram.

    Both tables derive from the same histogram exchange, so a plan that uses
    both (a join or union of them) scans and shuffles the request rows once.
    """
    hist = prof.histogram(clean, ["file_id", "label"])
    summary = summary_from_profile(prof.profile(prof.merge_histograms(hist, ["file_id"]), ["file_id"]))
    endpoints = endpoints_from_profile(prof.profile(hist.filter(F.col("label").isNotNull()), ["file_id", "label"]))
    return summary, endpoints


def summary_from_profile(p: DataFrame) -> DataFrame:
    """Run summary columns from a per-run profile."""
    dur = (F.col("ts_max_ms") - F.col("ts_min_ms")) / F.lit(1000.0)
    bandwidth = F.when((dur > 0) & (F.col("bytes_n") > 0),
                       half_even(F.col("bytes_sum") / dur / F.lit(1024.0), 2)).otherwise(0.0)
    return p.select(
        "file_id",
        F.col("n").alias("total_requests"),
        half_even(dur, 1).alias("duration_seconds"),
        F.when(dur > 0, half_even(F.col("n") / dur, 2)).otherwise(0.0).alias("throughput_rps"),
        F.col("failures").alias("error_count"),
        error_rate(F.col("failures"), F.col("n")).alias("error_rate_pct"),
        half_even(F.col("mean_ms"), 1).alias("avg_ms"),
        trunc_long(F.col("min_ms")).alias("min_ms"),
        trunc_long(F.col("max_ms")).alias("max_ms"),
        "p50_ms", "p90_ms", "p95_ms", "p99_ms",
        half_even(F.col("std_ms"), 1).alias("std_ms"),
        F.coalesce(F.col("threads_max"), F.lit(0)).cast("long").alias("max_users"),
        bandwidth.alias("avg_bandwidth_kbps"),
        F.date_format(F.timestamp_millis("ts_min_ms"), REPORT_TIME_FORMAT).alias("test_start"),
        F.date_format(F.timestamp_millis("ts_max_ms"), REPORT_TIME_FORMAT).alias("test_end"),
    )


def endpoint_stats(clean: DataFrame) -> DataFrame:
    """Per run and exact label: counts, error rate, mean, extremes and percentiles."""
    labelled = clean.filter(F.col("label").isNotNull())
    return endpoints_from_profile(prof.profile(prof.histogram(labelled, ["file_id", "label"]), ["file_id", "label"]))


def endpoints_from_profile(p: DataFrame) -> DataFrame:
    """Endpoint table columns from a per-(run, label) profile."""
    return p.select(
        "file_id", "label",
        F.col("n").alias("total_requests"),
        F.col("failures").alias("error_count"),
        error_rate(F.col("failures"), F.col("n")).alias("error_rate_pct"),
        half_even(F.col("mean_ms"), 1).alias("avg_ms"),
        trunc_long(F.col("min_ms")).alias("min_ms"),
        trunc_long(F.col("max_ms")).alias("max_ms"),
        "p50_ms", "p90_ms", "p95_ms", "p99_ms",
    )


def timeline(clean: DataFrame, width_ms: int = BUCKET_MS) -> DataFrame:
    """Per run and epoch-aligned bucket: throughput, mean, p95, error rate, users.

    Empty buckets are absent; a partial bucket still divides by its width.
    """
    keyed = clean.withColumn("bucket_start", bucket_start("ts", width_ms))
    p = prof.profile(prof.histogram(keyed, ["file_id", "bucket_start"]),
                     ["file_id", "bucket_start"], {"p95_ms": 9500})
    return p.select(
        "file_id", "bucket_start",
        F.col("n").alias("requests"),
        half_even(F.col("n") / F.lit(width_ms / 1000.0), 2).alias("throughput"),
        half_even(F.col("mean_ms"), 1).alias("avg_ms"),
        "p95_ms",
        error_rate(F.col("failures"), F.col("n")).alias("error_rate"),
        F.coalesce(F.col("threads_max"), F.lit(0)).cast("long").alias("active_users"),
    )


def latency_percentiles(clean: DataFrame) -> DataFrame:
    """Exact p50/p90/p95/p99 per run, per run and endpoint, per run and bucket."""
    cols = ["n", "p50_ms", "p90_ms", "p95_ms", "p99_ms"]
    hist_label = prof.histogram(clean, ["file_id", "label"])
    run = prof.profile(prof.merge_histograms(hist_label, ["file_id"]), ["file_id"]).select(
        "file_id", F.lit("run").alias("scope"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("timestamp").alias("bucket_start"), *cols)
    endpoint = prof.profile(hist_label.filter(F.col("label").isNotNull()), ["file_id", "label"]).select(
        "file_id", F.lit("endpoint").alias("scope"), "label",
        F.lit(None).cast("timestamp").alias("bucket_start"), *cols)
    keyed = clean.withColumn("bucket_start", bucket_start())
    bucket = prof.profile(prof.histogram(keyed, ["file_id", "bucket_start"]),
                          ["file_id", "bucket_start"]).select(
        "file_id", F.lit("bucket").alias("scope"), F.lit(None).cast("string").alias("label"),
        "bucket_start", *cols)
    return run.unionByName(endpoint).unionByName(bucket)


def approx_latency_percentiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based p50/p90/p95/p99 per run and endpoint, rank error about 1/accuracy.

    Fixed memory per group regardless of its size; ``n`` is exact.
    """
    labelled = clean.filter(F.col("label").isNotNull())
    q = F.percentile_approx("elapsed", [0.5, 0.9, 0.95, 0.99], accuracy)
    return (labelled.groupBy("file_id", "label")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("file_id", "label", "n",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p95_ms", "p99_ms"])]))


def failure_kinds(failed: DataFrame) -> DataFrame:
    """Failures of each run with the same label, response code and message, counted in ``requests``.

    ``error_code_endpoints`` and ``errors_by_label`` take these rows as well
    as single failures, so a job that needs both reads its requests once.
    """
    return (failed.groupBy("file_id", "label", "response_code", "response_message")
            .agg(F.count(F.lit(1)).alias("requests")))


def _failure_count(failed: DataFrame):
    """Number of failures in a group of single failures or of ``failure_kinds``."""
    return (F.sum("requests") if "requests" in failed.columns else F.count(F.lit(1))).alias("count")


def errors_by_code(failed: DataFrame) -> DataFrame:
    """Failures per run and response code with each code's share of the run's failures."""
    counts = failed.groupBy("file_id", "response_code").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("file_id"))
    return counts.select("file_id", "response_code", "count",
                         half_even(F.lit(100.0) * F.col("count") / total, 1).alias("pct_of_errors"))


def error_code_endpoints(failed: DataFrame) -> DataFrame:
    """Failures per run, response code and label, ranked most frequent first."""
    counts = (failed.filter(F.col("label").isNotNull())
              .groupBy("file_id", "response_code", "label").agg(_failure_count(failed)))
    order = Window.partitionBy("file_id", "response_code").orderBy(F.desc("count"), F.asc("label"))
    return counts.withColumn("rank", F.row_number().over(order))


def errors_by_label(failed: DataFrame) -> DataFrame:
    """Distinct failure kinds (code and message) per run and label, most frequent first.

    A null message is described as an em dash.
    """
    counts = (failed.filter(F.col("label").isNotNull())
              .withColumn("description", F.coalesce(F.col("response_message"), F.lit("—")))
              .groupBy("file_id", "label", "response_code", "description")
              .agg(_failure_count(failed)))
    order = Window.partitionBy("file_id", "label").orderBy(
        F.desc("count"), F.asc("response_code"), F.asc("description"))
    return counts.withColumn("rank", F.row_number().over(order))


def request_stats(summary: DataFrame, endpoints: DataFrame, limit: int = REQUEST_TABLE_ROWS) -> DataFrame:
    """Report table per run: an ALL row, then the first ``limit`` labels in label order.

    Endpoint hits per second divide by the run's rounded duration (1 when 0).
    """
    total = summary.select(
        "file_id", F.lit(0).alias("position"), F.lit(True).alias("is_total"), F.lit("ALL").alias("label"),
        F.col("total_requests").alias("samples"), "avg_ms", "p90_ms", "p95_ms",
        F.col("error_count").alias("errors"), F.col("throughput_rps").alias("hits_per_sec"))
    order = Window.partitionBy("file_id").orderBy("label")
    first = endpoints.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= limit)
    rows = hits_per_second(first, summary).select(
        "file_id", "position", F.lit(False).alias("is_total"), "label",
        F.col("total_requests").alias("samples"), "avg_ms", "p90_ms", "p95_ms",
        F.col("error_count").alias("errors"), "hits_per_sec")
    return total.unionByName(rows)


def hits_per_second(endpoints: DataFrame, summary: DataFrame) -> DataFrame:
    """Endpoint requests over the run's rounded duration (1 when 0), 2 decimals."""
    dur = summary.select("file_id", F.when(F.col("duration_seconds") == 0, 1.0)
                         .otherwise(F.col("duration_seconds")).alias("_dur"))
    return endpoints.join(dur, "file_id").withColumn(
        "hits_per_sec", half_even(F.col("total_requests") / F.col("_dur"), 2)).drop("_dur")
