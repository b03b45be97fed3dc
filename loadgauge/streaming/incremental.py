"""Incremental maintenance of the summary and endpoint tables for recurring runs.

Each pass picks up the runs uploaded since the last pass (by ``uploaded_at``)
that the ledger of processed runs does not hold yet, writes their latency
histogram from their own rows only (one scan), profiles the summary and
endpoint tables from it, overwrites just those runs' partitions and then
records them in the ledger.  A pass with nothing new changes nothing, a run
processed twice keeps one set of rows, and a restart resumes from the
ledger.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loadgauge.operators import ingest, metrics
from loadgauge.operators import profile as prof
from loadgauge.operators.joins import bounded_broadcast
from loadgauge.plans.ingest import write_by_run
from loadgauge.session import job_folder
from loadgauge.sources.tables import read_table

SUMMARY_COLUMNS = ("file_id", "total_requests", "error_count", "error_rate_pct", "avg_ms", "p95_ms", "p99_ms",
                   "throughput_rps")


def _replace_runs(df: DataFrame, path: str) -> DataFrame:
    """Write the partitions of the runs in ``df`` and read the table back, also if there are none yet."""
    write_by_run(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _measures(hist: DataFrame) -> dict[str, DataFrame]:
    """The maintained tables, from the latency histogram of their runs."""
    return {"run_summary": metrics.summary_from_profile(
                prof.profile(prof.merge_histograms(hist, ["file_id"]), ["file_id"], spread=True)),
            "endpoint_stats": metrics.endpoints_from_profile(
                prof.profile(hist.filter(F.col("label").isNotNull()), ["file_id", "label"], spread=True))}


def _histogram(spark: SparkSession, tables_dir: str, chosen: DataFrame) -> DataFrame:
    samples = read_table(spark, tables_dir, "samples").join(chosen, "file_id", "left_semi")
    return prof.histogram(ingest.clean_samples(samples, read_table(spark, tables_dir, "runs")), ["file_id", "label"])


def _ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The processed-runs ledger, or None before the first pass."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def process_pass(spark: SparkSession, tables_dir: str, out: str, uploaded_until: dt.datetime | None) -> int:
    """Process the runs uploaded up to ``uploaded_until`` (all when None) not yet in the ledger.

    Returns the number of runs processed in this pass.
    """
    out = job_folder(spark, "incremental", tables_dir, out)
    runs = read_table(spark, tables_dir, "runs")
    ledger_path = os.path.join(out, "processed")
    uploaded = F.col("uploaded_at").cast("timestamp")
    candidates = runs if uploaded_until is None else runs.filter(uploaded <= F.lit(uploaded_until))
    new = candidates.select("file_id")
    ledger = _ledger(spark, ledger_path)
    if ledger is not None:
        new = new.join(ledger.select("file_id"), "file_id", "left_anti")
    new_ids = new.distinct()
    count = new_ids.count()
    if count == 0:
        return 0
    chosen = bounded_broadcast(new_ids)
    hist = _replace_runs(_histogram(spark, tables_dir, chosen), os.path.join(out, "latency_histogram"))
    for name, table in _measures(hist.join(chosen, "file_id", "left_semi")).items():
        _replace_runs(table, os.path.join(out, name))
    (new_ids.withColumn("processed_at", F.current_timestamp())
     .write.mode("append").parquet(ledger_path))
    return count


def incremental_runs(spark: SparkSession, tables_dir: str, passes: int = 3, out: str | None = None) -> DataFrame:
    """Run ``passes`` passes over upload time, then return the maintained summary table."""
    out = job_folder(spark, "incremental", tables_dir, out)
    runs = read_table(spark, tables_dir, "runs")
    stamps = runs.select(F.unix_micros(F.col("uploaded_at").cast("timestamp")).alias("us"))
    probs = [i / passes for i in range(1, passes)]
    bounds = stamps.approxQuantile("us", probs, 0.001) if probs else []
    for b in bounds:
        process_pass(spark, tables_dir, out, dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(b)))
    process_pass(spark, tables_dir, out, None)
    ids = runs.select("file_id")
    schema = _measures(_histogram(spark, tables_dir, ids))["run_summary"].schema
    summary = spark.read.schema(schema).parquet(os.path.join(out, "run_summary"))
    return summary.join(bounded_broadcast(ids), "file_id", "left_semi").select(*SUMMARY_COLUMNS)
