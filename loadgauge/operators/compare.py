"""Cross-run comparison within test suites.

The reference point of a comparison is the suite: every loadable run of a
suite is compared with the others, in upload order.  Inputs are the small
per-run tables, so the joins here never touch request rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgauge.functions.numeric import half_even
from loadgauge.operators import profile as prof
from loadgauge.operators.insights import clock
from loadgauge.operators.joins import bounded_broadcast

# The ten summary measures compared across runs, in display order, and
# whether a higher value is better.
COMPARED_METRICS = (
    ("total_requests", True), ("duration_seconds", True), ("throughput_rps", True),
    ("error_rate_pct", False), ("avg_ms", False), ("p50_ms", False), ("p90_ms", False),
    ("p95_ms", False), ("p99_ms", False), ("max_ms", False),
)
PERCENTILE_SERIES = (("avg", "avg_ms"), ("p50", "p50_ms"), ("p90", "p90_ms"), ("p95", "p95_ms"),
                     ("p99", "p99_ms"))


def upload_order(partition: str | Column) -> Window:
    return Window.partitionBy(partition).orderBy("uploaded_at", "file_id")


def compared_runs(runs: DataFrame, status: DataFrame) -> DataFrame:
    """Runs with status ok in suites holding at least two of them, with ``run_order``."""
    ok = (runs.select("file_id", "suite", "run_label", "uploaded_at")
          .join(status.filter(F.col("status") == "ok").select("file_id"), "file_id"))
    return (ok.withColumn("_runs", F.count(F.lit(1)).over(Window.partitionBy("suite")))
            .filter(F.col("_runs") >= 2)
            .withColumn("run_order", F.row_number().over(upload_order("suite")))
            .select("suite", "file_id", "run_order", "run_label", "uploaded_at"))


def compare_summary(compared: DataFrame, summary: DataFrame) -> DataFrame:
    """Metric-by-run matrix in long form: one row per compared run and measure."""
    long = summary.unpivot("file_id", [F.col(m).cast("double").alias(m) for m, _ in COMPARED_METRICS],
                           "metric", "value")
    return (compared.join(long, "file_id")
            .select("suite", "metric", "file_id", "run_order", "run_label", "value"))


def compare_best_worst(matrix: DataFrame) -> DataFrame:
    """Best and worst run per suite and measure; nulls skipped, ties to the earliest run."""
    higher = F.col("metric").isin([m for m, hi in COMPARED_METRICS if hi])
    good = F.when(higher, -F.col("value")).otherwise(F.col("value"))
    bad = F.when(higher, F.col("value")).otherwise(-F.col("value"))
    present = matrix.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return (present.groupBy("suite", "metric")
            .agg(F.min(F.struct(good.alias("k"), F.col("run_order").alias("o"), F.col("file_id").alias("f"))).alias("_b"),
                 F.min(F.struct(bad.alias("k"), F.col("run_order").alias("o"), F.col("file_id").alias("f"))).alias("_w"))
            .select("suite", "metric", F.col("_b.f").alias("best_file_id"), F.col("_w.f").alias("worst_file_id")))


def compare_suite_runs(matrix: DataFrame, best_worst: DataFrame) -> DataFrame:
    """The matrix with best and worst flags per suite and measure."""
    return (matrix.join(best_worst, ["suite", "metric"], "left")
            .select("suite", "file_id", "run_order", "metric", "value",
                    F.coalesce(F.col("file_id") == F.col("best_file_id"), F.lit(False)).alias("is_best"),
                    F.coalesce(F.col("file_id") == F.col("worst_file_id"), F.lit(False)).alias("is_worst")))


def compare_percentiles(compared: DataFrame, summary: DataFrame) -> DataFrame:
    long = summary.unpivot("file_id", [F.col(c).cast("double").alias(s) for s, c in PERCENTILE_SERIES], "stat", "ms")
    return compared.join(long, "file_id").select("suite", "file_id", "run_order", "stat", "ms")


def compare_throughput_errors(compared: DataFrame, summary: DataFrame) -> DataFrame:
    return (compared.join(summary, "file_id")
            .select("suite", "file_id", "run_order", "throughput_rps", "error_rate_pct"))


def all_endpoints(compared: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Labels hit by any compared run of a suite, with how many runs hit each."""
    return (endpoints.select("file_id", "label").join(compared.select("file_id", "suite"), "file_id")
            .groupBy("suite", "label").agg(F.count(F.lit(1)).alias("runs")))


def shared_endpoints(compared: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Labels present in every compared run of the suite (n-way intersection)."""
    per_suite = compared.groupBy("suite").agg(F.count(F.lit(1)).alias("_n"))
    return (all_endpoints(compared, endpoints).join(per_suite, "suite")
            .filter(F.col("runs") == F.col("_n")).select("suite", "label"))


def compare_endpoint_p95(compared: DataFrame, endpoints: DataFrame) -> DataFrame:
    shared = shared_endpoints(compared, endpoints)
    return (endpoints.select("file_id", "label", "p95_ms")
            .join(compared.select("file_id", "suite", "run_order"), "file_id")
            .join(shared, ["suite", "label"], "left_semi")
            .select("suite", "label", "file_id", "run_order", "p95_ms"))


def compare_timelines(compared: DataFrame, timeline: DataFrame) -> DataFrame:
    """Mean latency per bucket of every compared run on an ``HH:mm`` axis.

    Only suites where every compared run has timeline rows take part.
    """
    order = Window.partitionBy("file_id").orderBy("bucket_start")
    rows = (timeline.select("file_id", "bucket_start", "avg_ms")
            .join(compared.select("file_id", "suite", "run_order"), "file_id"))
    with_tl = rows.select("suite", "file_id").distinct().groupBy("suite").agg(F.count(F.lit(1)).alias("_with"))
    per_suite = compared.groupBy("suite").agg(F.count(F.lit(1)).alias("_n"))
    complete = with_tl.join(per_suite, "suite").filter(F.col("_with") == F.col("_n")).select("suite")
    return (rows.join(complete, "suite", "left_semi")
            .select("suite", "file_id", "run_order", "bucket_start",
                    (F.row_number().over(order) - 1).alias("position"),
                    clock(F.col("bucket_start")).alias("clock"), "avg_ms"))


def comparison_json(compared: DataFrame, summary: DataFrame) -> DataFrame:
    """One JSON object per suite: run label to that run's summary fields."""
    fields = [c for c in summary.columns if c != "file_id"]
    entries = F.collect_list(F.struct(F.col("run_label").alias("key"),
                                      F.struct(*[F.col(c) for c in fields]).alias("value")))
    return (compared.join(summary, "file_id").groupBy("suite")
            .agg(F.to_json(F.map_from_entries(entries)).alias("document")))


def suite_trend(runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Each run's p95 and error rate against the previous run of its suite."""
    order = upload_order("suite")
    r = (runs.select("file_id", "suite", "uploaded_at").join(summary.select("file_id", "p95_ms", "error_rate_pct"),
                                                            "file_id"))
    t = (r.withColumn("run_order", F.row_number().over(order))
         .withColumn("prev_file_id", F.lag("file_id").over(order))
         .withColumn("prev_p95_ms", F.lag("p95_ms").over(order))
         .withColumn("prev_error_rate_pct", F.lag("error_rate_pct").over(order)))
    change = F.when(F.col("prev_p95_ms").isNotNull() & (F.col("prev_p95_ms") != 0),
                    half_even(F.lit(100.0) * (F.col("p95_ms") - F.col("prev_p95_ms")) / F.col("prev_p95_ms"), 2))
    return t.select("suite", "file_id", "run_order", "p95_ms", "error_rate_pct", "prev_file_id",
                    "prev_p95_ms", "prev_error_rate_pct", change.alias("p95_change_pct"))


def endpoint_trend(runs: DataFrame, summary: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Each endpoint's p95 and error rate in every run that hit it, in upload order."""
    order = (runs.select("file_id", "suite", "uploaded_at").join(summary.select("file_id"), "file_id")
             .withColumn("run_order", F.row_number().over(upload_order("suite"))))
    return (endpoints.join(order, "file_id")
            .select("suite", "label", "file_id", "run_order", "p95_ms", "error_rate_pct", "total_requests"))


def suite_histogram(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """Per-run latency histogram of labelled rows, tagged with the run's suite."""
    labelled = clean.filter(F.col("label").isNotNull())
    suites = bounded_broadcast(runs.select("file_id", "suite"))
    return prof.histogram(labelled, ["file_id", "label"]).join(suites, "file_id")


def suite_endpoint_percentiles_from(hist: DataFrame, spread: bool = False) -> DataFrame:
    """Suite and label percentiles from a ``suite_histogram`` table.

    The table is read twice (profile and run counts); pass a written one,
    and ``spread`` to split each group's running count by latency slice.
    """
    merged = prof.merge_histograms(hist, ["suite", "label"])
    p = prof.profile(merged, ["suite", "label"], {"p50_ms": 5000, "p95_ms": 9500, "p99_ms": 9900}, spread=spread)
    run_counts = (hist.select("suite", "label", "file_id").distinct()
                  .groupBy("suite", "label").agg(F.count(F.lit(1)).alias("runs")))
    return (p.join(run_counts, ["suite", "label"])
            .select("suite", "label", "runs", F.col("n").alias("requests"),
                    half_even(F.lit(100.0) * F.col("failures") / F.col("n"), 2).alias("error_rate_pct"),
                    "p50_ms", "p95_ms", "p99_ms"))


def suite_endpoint_percentiles(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """Exact percentiles per suite and label over all rows of all the suite's runs.

    Per-run histograms are added up per suite and profiled again; per-run
    percentiles are never combined.
    """
    return suite_endpoint_percentiles_from(suite_histogram(clean, runs))


def scheduled_job_history(runs: DataFrame, status: DataFrame, summary: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Runs of each scheduled job in upload order with status, verdict and p95."""
    scheduled = runs.filter(F.col("job_id").isNotNull()).select("job_id", "file_id", "uploaded_at")
    return (scheduled.withColumn("run_order", F.row_number().over(upload_order("job_id")))
            .join(status.select("file_id", "status"), "file_id", "left")
            .join(verdicts.select("file_id", "verdict"), "file_id", "left")
            .join(summary.select("file_id", "p95_ms"), "file_id", "left")
            .select("job_id", "file_id", "run_order", F.col("uploaded_at").cast("timestamp").alias("uploaded_at"),
                    "status", "verdict", "p95_ms"))


# Smallest p95 growth, in percent, that counts as an endpoint regression.
REGRESSION_PCT = 20.0


def endpoint_regressions(trend: DataFrame, threshold_pct: float = REGRESSION_PCT) -> DataFrame:
    """Endpoints whose p95 grew by at least ``threshold_pct`` since the previous
    run of the suite that hit the same label (upload order)."""
    order = Window.partitionBy("suite", "label").orderBy("run_order")
    t = (trend.withColumn("prev_file_id", F.lag("file_id").over(order))
         .withColumn("prev_p95_ms", F.lag("p95_ms").over(order)))
    change = half_even(F.lit(100.0) * (F.col("p95_ms") - F.col("prev_p95_ms")) / F.col("prev_p95_ms"), 2)
    return (t.filter(F.col("prev_p95_ms") > 0).withColumn("p95_change_pct", change)
            .filter(F.col("p95_change_pct") >= threshold_pct)
            .select("suite", "label", "file_id", "prev_file_id", "p95_ms", "prev_p95_ms", "p95_change_pct"))
