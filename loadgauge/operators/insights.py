"""Report insights derived from the measure tables: grades, bands, rankings, text.

All inputs are the small per-run tables (one row per run, endpoint or
bucket), so these are cheap; rankings are windows partitioned by run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgauge.functions.numeric import half_even
from loadgauge.functions.text import fixed_decimals, py_float_text, thousands

# Error-rate bands: red from 5 %, amber from 1 %, both inclusive.
BAND_RED_PCT = 5.0
BAND_AMBER_PCT = 1.0
# Risk grades use inclusive bounds; verdicts the same limits as strict bounds.
HIGH_ERROR_PCT, HIGH_P99_MS = 5.0, 3000
MEDIUM_ERROR_PCT, MEDIUM_P99_MS = 1.0, 1500
TOP_ERROR_ENDPOINTS = 10
TOP_LATENCY_ENDPOINTS = 8


def band(rate: Column) -> Column:
    """Colour band of an error rate."""
    return (F.when(rate >= BAND_RED_PCT, "red").when(rate >= BAND_AMBER_PCT, "amber")
            .otherwise("green"))


def risk_level(rate: Column, p99: Column) -> Column:
    return (F.when((rate >= HIGH_ERROR_PCT) | (p99 >= HIGH_P99_MS), "High")
            .when((rate >= MEDIUM_ERROR_PCT) | (p99 >= MEDIUM_P99_MS), "Medium")
            .otherwise("Low"))


def verdict(rate: Column, p99: Column) -> Column:
    return (F.when((rate > HIGH_ERROR_PCT) | (p99 > HIGH_P99_MS), "fail")
            .when((rate > MEDIUM_ERROR_PCT) | (p99 > MEDIUM_P99_MS), "warning")
            .otherwise("pass"))


def run_kpis(summary: DataFrame) -> DataFrame:
    """Headline KPI values: minutes, p90 seconds, bandwidth and peak users as text."""
    return summary.select(
        "file_id",
        half_even(F.col("duration_seconds") / 60.0, 1).alias("duration_min"),
        half_even(F.col("p90_ms") / 1000.0, 2).alias("p90_s"),
        F.when(F.col("avg_bandwidth_kbps") == 0, "N/A")
         .otherwise(F.concat(fixed_decimals(F.col("avg_bandwidth_kbps"), 2), F.lit(" KiB/s"))).alias("bandwidth"),
        F.when(F.col("max_users") == 0, "N/A").otherwise(F.col("max_users").cast("string")).alias("max_users"),
        "test_start", "test_end")


def error_bands(summary: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Band of every run's and every endpoint's rounded error rate."""
    runs = summary.select("file_id", F.lit(True).alias("is_total"),
                          F.lit(None).cast("string").alias("label"), "error_rate_pct")
    eps = endpoints.select("file_id", F.lit(False).alias("is_total"), "label", "error_rate_pct")
    return runs.unionByName(eps).withColumn("band", band(F.col("error_rate_pct")))


def run_risk_levels(summary: DataFrame) -> DataFrame:
    return summary.select("file_id", "error_rate_pct", "p99_ms",
                          risk_level(F.col("error_rate_pct"), F.col("p99_ms")).alias("risk_level"))


def run_verdicts(summary: DataFrame) -> DataFrame:
    return summary.select("file_id", "error_rate_pct", "p99_ms",
                          verdict(F.col("error_rate_pct"), F.col("p99_ms")).alias("verdict"))


def endpoint_latency_profile(endpoints: DataFrame) -> DataFrame:
    """p50, p95 and p99 of each endpoint as separate rows."""
    return endpoints.unpivot(["file_id", "label"], [F.col("p50_ms").alias("p50"), F.col("p95_ms").alias("p95"),
                                                   F.col("p99_ms").alias("p99")], "stat", "ms")


def timeline_peak_ratio(timeline: DataFrame) -> DataFrame:
    """Throughput, mean latency and users of each bucket as a fraction of the run's peak."""
    run = Window.partitionBy("file_id")

    def ratio(c):
        peak = F.max(c).over(run)
        return (F.col(c) / F.when(peak > 0, peak).otherwise(1)).cast("double")

    return timeline.select("file_id", "bucket_start",
                           ratio("throughput").alias("throughput_ratio"),
                           ratio("avg_ms").alias("avg_ms_ratio"),
                           ratio("active_users").alias("active_users_ratio"))


def clock(ts: Column) -> Column:
    """24-hour ``HH:mm`` label of a timestamp in the session zone (UTC)."""
    return F.date_format(ts, "HH:mm")


def timeline_series(timeline: DataFrame) -> DataFrame:
    """Chart series per run: 0-based position and clock label of each bucket."""
    order = Window.partitionBy("file_id").orderBy("bucket_start")
    return timeline.select("file_id", "bucket_start",
                           (F.row_number().over(order) - 1).alias("position"),
                           clock(F.col("bucket_start")).alias("clock"),
                           "throughput", "avg_ms", "p95_ms")


def top_error_endpoints(endpoints: DataFrame, k: int = TOP_ERROR_ENDPOINTS) -> DataFrame:
    """The ``k`` endpoints per run with the highest error rate (ties by label)."""
    order = Window.partitionBy("file_id").orderBy(F.desc("error_rate_pct"), F.asc("label"))
    return (endpoints.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("file_id", "rank", "label", "error_rate_pct", band(F.col("error_rate_pct")).alias("band")))


def top_latency_endpoints(endpoints: DataFrame, k: int = TOP_LATENCY_ENDPOINTS) -> DataFrame:
    """The ``k`` slowest endpoints per run by p95 (ties by label)."""
    order = Window.partitionBy("file_id").orderBy(F.desc("p95_ms"), F.asc("label"))
    return (endpoints.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("file_id", "rank", "label", "avg_ms", "p95_ms", "p99_ms"))


def worst_endpoints(endpoints: DataFrame) -> DataFrame:
    """Per run the endpoint with the highest p95 and the one with the highest error rate.

    Ties go to the smallest label: the aggregate keeps the minimum of
    ``(-metric, label)``, a partial aggregate that needs no sort.
    """
    slow = F.min(F.struct((-F.col("p95_ms")).alias("k"), F.col("label").alias("label"), F.col("p95_ms").alias("v")))
    err = F.min(F.struct((-F.col("error_rate_pct")).alias("k"), F.col("label").alias("label"),
                         F.col("error_rate_pct").alias("v")))
    return (endpoints.groupBy("file_id").agg(slow.alias("_s"), err.alias("_e"))
            .select("file_id", F.col("_s.label").alias("slowest_label"), F.col("_s.v").alias("slowest_p95_ms"),
                    F.col("_e.label").alias("worst_error_label"), F.col("_e.v").alias("worst_error_rate_pct")))


def _throughput_text(summary_throughput: Column, duration: Column) -> Column:
    return F.when(duration == 0, F.lit("0")).otherwise(py_float_text(summary_throughput))


def key_observations(summary: DataFrame, worst: DataFrame) -> DataFrame:
    """Up to four observation sentences per run, one row each."""
    s = summary.join(worst, "file_id", "left")
    rate = fixed_decimals(F.col("error_rate_pct"), 2)
    s0 = F.concat(thousands(F.col("total_requests")), F.lit(" requests completed at "),
                  _throughput_text(F.col("throughput_rps"), F.col("duration_seconds")),
                  F.lit(" req/s with "), rate, F.lit("% errors."))
    s1 = F.concat(F.lit("Latency distribution: avg "), py_float_text(F.col("avg_ms")), F.lit(" ms, p95 "),
                  F.col("p95_ms").cast("string"), F.lit(" ms, p99 "), F.col("p99_ms").cast("string"), F.lit(" ms."))
    s2 = F.concat(F.lit("Slowest endpoint by p95 is "), F.col("slowest_label"), F.lit(" at "),
                  F.col("slowest_p95_ms").cast("string"), F.lit(" ms."))
    s3 = F.concat(F.lit("Highest error rate is "), F.col("worst_error_label"), F.lit(" at "),
                  fixed_decimals(F.col("worst_error_rate_pct"), 2), F.lit("%."))
    has_worst = F.col("slowest_label").isNotNull()
    sentences = F.when(has_worst, F.array(s0, s1, s2, s3)).otherwise(F.array(s0, s1))
    return s.select("file_id", F.posexplode(sentences).alias("pos", "sentence"))


def _ordered_lines(order_col: str, line: Column, name: str):
    """Aggregate ``line`` per group into a newline-joined text ordered by ``order_col``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"),
                                                                         line.alias("t")))),
                                    lambda x: x["t"]), "\n").alias(name)


def run_digest(summary: DataFrame, endpoints: DataFrame, errors: DataFrame) -> DataFrame:
    """One plain-text digest per run: summary, endpoints by label, error codes by code.

    The per-run endpoint and error lines are bounded by the run's distinct
    labels and codes, never by its request rows.
    """
    head = F.concat_ws(
        "\n",
        F.lit("=== OVERALL SUMMARY ==="),
        F.concat(F.lit("Total requests: "), F.col("total_requests").cast("string")),
        F.concat(F.lit("Duration: "), py_float_text(F.col("duration_seconds")), F.lit("s")),
        F.concat(F.lit("Throughput: "), _throughput_text(F.col("throughput_rps"), F.col("duration_seconds")),
                 F.lit(" req/s")),
        F.concat(F.lit("Error rate: "), py_float_text(F.col("error_rate_pct")), F.lit("%")),
        F.concat(F.lit("Avg: "), py_float_text(F.col("avg_ms")), F.lit("ms | p50: "), F.col("p50_ms").cast("string"),
                 F.lit("ms | p90: "), F.col("p90_ms").cast("string"), F.lit("ms | p95: "),
                 F.col("p95_ms").cast("string"), F.lit("ms | p99: "), F.col("p99_ms").cast("string"), F.lit("ms")),
        F.lit(""),
        F.lit("=== PER ENDPOINT ==="))
    ep_line = F.concat(F.col("label"), F.lit(": avg="), py_float_text(F.col("avg_ms")), F.lit("ms p95="),
                       F.col("p95_ms").cast("string"), F.lit("ms p99="), F.col("p99_ms").cast("string"),
                       F.lit("ms errors="), py_float_text(F.col("error_rate_pct")), F.lit("% total="),
                       F.col("total_requests").cast("string"))
    ep_text = endpoints.groupBy("file_id").agg(_ordered_lines("label", ep_line, "_eps"))
    err_line = F.concat(F.lit("HTTP "), F.col("response_code"), F.lit(": "), F.col("count").cast("string"),
                        F.lit(" occurrences ("), py_float_text(F.col("pct_of_errors")), F.lit("% of errors)"))
    err_text = errors.groupBy("file_id").agg(_ordered_lines("response_code", err_line, "_errs"))
    d = summary.select("file_id", head.alias("_head")).join(ep_text, "file_id", "left").join(err_text, "file_id", "left")
    body = F.when(F.col("_eps").isNotNull() & (F.col("_eps") != ""), F.concat(F.lit("\n"), F.col("_eps"))) \
        .otherwise(F.lit(""))
    errs = F.when(F.col("_errs").isNotNull(), F.concat(F.lit("\n\n=== ERROR BREAKDOWN ===\n"), F.col("_errs"))) \
        .otherwise(F.lit(""))
    return d.select("file_id", F.concat(F.col("_head"), body, errs).alias("digest"))
