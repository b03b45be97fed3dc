"""Exact latency statistics from a mergeable latency histogram.

Percentiles are computed without collecting a group's values anywhere:

1. rows are counted per ``(keys, elapsed)`` with map-side combining, so the
   shuffle carries at most one row per distinct latency per task;
2. one window per group, sorted by latency, gives the running count (the
   window buffer spills to disk, so even a group holding a third of all rows
   only needs its distinct latencies to stream through one sorted task);
3. the value at 0-based rank ``k`` is the smallest latency whose running
   count exceeds ``k``; the percentile interpolates the two neighbours of the
   rank ``p * (n - 1)`` with exact decimal arithmetic.

The same histogram rows also carry counts, failures, sums, extremes and the
time range, so one pass yields every whole-group measure.  Histograms of
different groups can be added up (say, every run of a suite) and then
profiled again; percentiles themselves are never combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgauge.functions.numeric import exact_pct_value

# Percentiles reported for load tests, in basis points of the rank range.
DEFAULT_PERCENTILES = {"p50_ms": 5000, "p90_ms": 9000, "p95_ms": 9500, "p99_ms": 9900}
_BP = 10_000
# Latency slices per doubling of magnitude: the unit that spreads one group's
# running count over several tasks in ``profile(..., spread=True)``.
SLICES_PER_DOUBLING = 8


def histogram(clean: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Rows per ``(keys, elapsed)`` with the partial measures of those rows.

    Columns: ``keys``, ``elapsed``, ``requests``, ``failures``, ``ts_min_ms``,
    ``ts_max_ms``, ``bytes_sum``, ``bytes_n``, ``threads_max``.
    """
    return clean.groupBy(*keys, "elapsed").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("success")).alias("failures"),
        F.min(F.unix_millis("ts")).alias("ts_min_ms"),
        F.max(F.unix_millis("ts")).alias("ts_max_ms"),
        F.sum("bytes").alias("bytes_sum"),
        F.count("bytes").alias("bytes_n"),
        F.max("all_threads").alias("threads_max"),
    )


def merge_histograms(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add histogram rows up to coarser ``keys`` (for example run to suite)."""
    return hist.groupBy(*keys, "elapsed").agg(
        F.sum("requests").alias("requests"),
        F.sum("failures").alias("failures"),
        F.min("ts_min_ms").alias("ts_min_ms"),
        F.max("ts_max_ms").alias("ts_max_ms"),
        F.sum("bytes_sum").alias("bytes_sum"),
        F.sum("bytes_n").alias("bytes_n"),
        F.max("threads_max").alias("threads_max"),
    )


def profile(hist: DataFrame, keys: Sequence[str],
            percentiles: dict[str, int] | None = None, spread: bool = False) -> DataFrame:
    """Whole-group measures of histogram rows, one row per ``keys``.

    Columns: ``keys``, ``n``, ``failures``, ``sum_ms``, ``mean_ms``, ``min_ms``
    and ``max_ms`` (doubles), ``std_ms`` (sample deviation, null for one row),
    ``ts_min_ms``, ``ts_max_ms``, ``bytes_sum``, ``bytes_n``, ``threads_max``
    and one truncated long per entry of ``percentiles`` (name to basis points).

    By default one sorted window per group holds the group's distinct
    latencies.  With ``spread`` the running count is taken per group and
    latency slice and offset by the group's earlier slices, so no task holds
    more than one slice of a group; that reads ``hist`` twice, so pass a
    written histogram table.
    """
    pcts = DEFAULT_PERCENTILES if percentiles is None else percentiles
    if spread:
        return _profile_spread(hist, keys, pcts)
    group = Window.partitionBy(*keys)
    running = group.orderBy("elapsed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (hist
              .select("*", F.sum("requests").over(running).alias("_cum"),
                      F.sum("requests").over(group).alias("_n"),
                      F.sum(F.col("requests") * F.col("elapsed")).over(group).alias("_sum"))
              .withColumn("_mean", F.col("_sum") / F.col("_n")))
    aggs = [
        F.first("_n").alias("n"),
        F.sum("failures").alias("failures"),
        F.sum(F.col("requests") * F.col("elapsed")).alias("sum_ms"),
        F.first("_mean").alias("mean_ms"),
        F.min("elapsed").alias("min_ms"),
        F.max("elapsed").alias("max_ms"),
        F.sum(F.col("requests") * F.pow(F.col("elapsed") - F.col("_mean"), 2)).alias("_m2"),
        F.min("ts_min_ms").alias("ts_min_ms"),
        F.max("ts_max_ms").alias("ts_max_ms"),
        F.sum("bytes_sum").alias("bytes_sum"),
        F.sum("bytes_n").alias("bytes_n"),
        F.max("threads_max").alias("threads_max"),
    ]
    for name, bp in pcts.items():
        lo = F.expr(f"(_n - 1) * {bp} div {_BP}")
        frac = F.expr(f"((_n - 1) * {bp}) % {_BP}")
        hi = lo + F.when(frac > 0, 1).otherwise(0)
        aggs.append(F.min(F.when(F.col("_cum") > lo, F.col("elapsed"))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("_cum") > hi, F.col("elapsed"))).alias(f"_{name}_hi"))
        aggs.append(F.first(frac).alias(f"_{name}_frac"))
    out = ranked.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [
        "n", "failures", "sum_ms", "mean_ms", "min_ms", "max_ms",
        F.when(F.col("n") > 1, F.sqrt(F.col("_m2") / (F.col("n") - 1))).alias("std_ms"),
        "ts_min_ms", "ts_max_ms", "bytes_sum", "bytes_n", "threads_max",
    ]
    for name in pcts:
        cols.append(exact_pct_value(F.col(f"_{name}_lo"), F.col(f"_{name}_hi"),
                                    F.col(f"_{name}_frac"), _BP).alias(name))
    return out.select(*cols)


def latency_slice(col: Column) -> Column:
    """Slice number of a latency, increasing with it: eight slices per doubling of
    its magnitude, negative for negative latencies."""
    magnitude = F.floor(F.log2(F.abs(col) + F.lit(1.0)) * F.lit(SLICES_PER_DOUBLING))
    return F.when(col < 0, -magnitude).otherwise(magnitude).cast("int")


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on ``cols`` where null equals null (a null label is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    return left.join(renamed, cond).drop(*[f"_r_{c}" for c in cols])


def _profile_spread(hist: DataFrame, keys: Sequence[str], pcts: dict[str, int]) -> DataFrame:
    """``profile`` with the running count split by latency slice (see ``profile``).

    Per-slice moments come from the same sorted windows as the running
    counts; the group's moments combine them (Chan's parallel formula), which
    keeps the deviation numerically stable.
    """
    weighted = F.col("requests") * F.col("elapsed")
    in_slice = Window.partitionBy(*keys, "_s")
    rows = hist.withColumn("_s", latency_slice(F.col("elapsed"))).select(
        "*", F.sum("requests").over(in_slice.orderBy("elapsed").rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)).alias("_local"),
        F.sum("requests").over(in_slice).alias("_ns"), F.sum(weighted).over(in_slice).alias("_sums"))
    group = Window.partitionBy(*keys)
    slices = (rows.groupBy(*keys, "_s")
              .agg(F.first("_ns").alias("_ns"), F.first("_sums").alias("_sums"),
                   F.sum(F.col("requests") * F.pow(F.col("elapsed") - F.col("_sums") / F.col("_ns"), 2))
                   .alias("_m2s"),
                   F.sum("failures").alias("failures"), F.min("elapsed").alias("min_ms"),
                   F.max("elapsed").alias("max_ms"), F.min("ts_min_ms").alias("ts_min_ms"),
                   F.max("ts_max_ms").alias("ts_max_ms"), F.sum("bytes_sum").alias("bytes_sum"),
                   F.sum("bytes_n").alias("bytes_n"), F.max("threads_max").alias("threads_max"))
              .select("*", F.coalesce(F.sum("_ns").over(group.orderBy("_s").rowsBetween(
                  Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                      F.sum("_ns").over(group).alias("_n")))
    moments = (slices.groupBy(*keys)
               .agg(F.first("_n").alias("n"), F.sum("_sums").alias("sum_ms"), F.sum("failures").alias("failures"),
                    F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms"),
                    F.min("ts_min_ms").alias("ts_min_ms"), F.max("ts_max_ms").alias("ts_max_ms"),
                    F.sum("bytes_sum").alias("bytes_sum"), F.sum("bytes_n").alias("bytes_n"),
                    F.max("threads_max").alias("threads_max"),
                    F.collect_list(F.struct("_ns", "_sums", "_m2s")).alias("_parts")))
    mean = F.col("sum_ms") / F.col("n")
    m2 = F.aggregate("_parts", F.lit(0.0), lambda acc, p: acc + p["_m2s"] + p["_ns"] * F.pow(
        p["_sums"] / p["_ns"] - mean, 2))
    ranked = _join_on(rows.select(*keys, "_s", "elapsed", "_local"), slices.select(*keys, "_s", "_before", "_n"),
                      [*keys, "_s"]).withColumn("_cum", F.col("_local") + F.col("_before"))
    aggs = []
    for name, bp in pcts.items():
        lo = F.expr(f"(_n - 1) * {bp} div {_BP}")
        frac = F.expr(f"((_n - 1) * {bp}) % {_BP}")
        hi = lo + F.when(frac > 0, 1).otherwise(0)
        aggs.append(F.min(F.when(F.col("_cum") > lo, F.col("elapsed"))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("_cum") > hi, F.col("elapsed"))).alias(f"_{name}_hi"))
        aggs.append(F.max(frac).alias(f"_{name}_frac"))
    out = _join_on(ranked.groupBy(*keys).agg(*aggs), moments, list(keys))
    cols = [F.col(k) for k in keys] + [
        "n", "failures", "sum_ms", mean.alias("mean_ms"), "min_ms", "max_ms",
        F.when(F.col("n") > 1, F.sqrt(m2 / (F.col("n") - 1))).alias("std_ms"),
        "ts_min_ms", "ts_max_ms", "bytes_sum", "bytes_n", "threads_max",
    ]
    for name in pcts:
        cols.append(exact_pct_value(F.col(f"_{name}_lo"), F.col(f"_{name}_hi"),
                                    F.col(f"_{name}_frac"), _BP).alias(name))
    return out.select(*cols)
