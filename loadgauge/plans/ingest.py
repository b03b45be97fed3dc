"""Jobs that load uploaded result files into analysable runs and analyse them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgauge.operators import ingest, metrics
from loadgauge.operators import profile as prof
from loadgauge.operators.joins import bounded_broadcast
from loadgauge.plans import common
from loadgauge.plans.versions import NewVersion, read_current, spread_partitions
from loadgauge.session import job_folder
from loadgauge.sources.tables import read_table


def validate_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required and optional request-log columns found in each file's header."""
    return ingest.validate_headers(common.runs(spark, tables_dir))


def clean_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows of every run with a valid header."""
    return common.clean(spark, tables_dir)


def rejected_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cannot be typed, with the first reason."""
    return ingest.rejected_samples(read_table(spark, tables_dir, "samples"), common.runs(spark, tables_dir))


def failed_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose success flag is false."""
    return common.failed(spark, tables_dir)


def duplicate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated raw rows per run."""
    return ingest.duplicate_samples(read_table(spark, tables_dir, "samples"))


def write_by_run(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by run, replacing only the runs it holds; each run fills one file."""
    (spread_partitions(df, "file_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_id").parquet(path))


# Kinds of ingested rows, each a sub-table of the ingestion output: typed
# rows of runs that load, typed rows of runs held back by a repeated label,
# and quarantined raw rows with their reason.
ROW_KINDS = ("clean", "held", "rejected")


def ingest_request_logs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load every uploaded run: clean rows, quarantine bad ones, record each status.

    One pass over the request rows writes ``rows`` partitioned by kind and
    run, below ``out`` (default: this job's folder under the checkpoint
    directory): kind ``clean`` holds the clean rows of runs that load (status
    ok), ``held`` the clean rows of runs held back by a repeated label, and
    ``rejected`` the quarantined raw rows with their reason.  The per-run
    counts are then read from the written partitions (file metadata only)
    into ``run_status``.  Each load is a new version of both tables: loading
    again, also after a crash or corrected uploads, equals a first load.
    """
    load = NewVersion(spark, job_folder(spark, "ingest", tables_dir, out))
    runs = common.runs(spark, tables_dir)
    classified = ingest.classify_samples(read_table(spark, tables_dir, "samples"), runs)
    loadable = bounded_broadcast(ingest.loadable_run_ids(runs).withColumn("_loads", F.lit(True)))
    kind = (F.when(F.col("reason").isNotNull(), "rejected")
            .when(F.col("_loads").isNotNull(), "clean").otherwise("held"))
    bad = F.col("reason").isNotNull()
    rows = load.write("rows", classified.join(loadable, "file_id", "left").withColumn("kind", kind).drop("_loads")
                      .withColumns({c: F.when(bad, F.col(c)) for c in ("raw_time_stamp", "raw_elapsed", "raw_success")}), "kind", "file_id")
    counts = rows.groupBy("file_id").agg(
        F.count_if(F.col("kind") != "rejected").alias("kept_rows"),
        F.count_if(F.col("kind") == "rejected").alias("rejected_rows"))
    status = load.write("run_status", ingest.load_status(runs, counts))
    load.publish()
    return status.select("file_id", "run_label", "status", "kept_rows", "rejected_rows")


def ingested_rows(spark: SparkSession, ingest_out: str, kind: str) -> DataFrame:
    """One kind of row of the last load by ``ingest_request_logs``, with that kind's columns."""
    if kind not in ROW_KINDS:
        raise ValueError(f"kind must be one of {ROW_KINDS}, not {kind!r}")
    rows = read_current(spark, ingest_out, "rows").where(F.col("kind") == kind)
    if kind == "rejected":
        return rows.select("file_id", "reason", F.col("raw_time_stamp").alias("time_stamp"),
                           F.col("raw_elapsed").alias("elapsed"), F.col("raw_success").alias("success"), "label")
    return rows.select(*ingest.CLEAN_COLUMNS)


def analyse_runs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Analyse every loaded run end to end and write its tables, keyed by run.

    Runs ``ingest_request_logs``, then writes ``latency_histogram``,
    ``run_summary``, ``endpoint_stats``, ``errors_by_code``,
    ``errors_by_label`` and ``timeline`` partitioned by run, as one new
    version, and returns the summary rows of the runs whose status is ok.  The
    run and endpoint tables are profiled from the written histogram (one row
    per run, label and distinct latency) instead of scanning the request rows
    again, with each run's running count spread over latency slices, so a run
    holding a third of all requests never lands in one task.  Failures
    are also counted into ``failure_kinds``, from which further error tables
    can be made.
    """
    out = job_folder(spark, "analysis", tables_dir, out)
    ingest_request_logs(spark, tables_dir, os.path.join(out, "ingest"))
    clean = ingested_rows(spark, os.path.join(out, "ingest"), "clean")
    analysis = NewVersion(spark, out)
    hist = analysis.write("latency_histogram", prof.histogram(clean, ["file_id", "label"]), "file_id", small=True)
    failed = ingest.failed_samples(clean)
    kinds = analysis.write("failure_kinds", metrics.failure_kinds(failed))
    tables = {
        "run_summary": metrics.summary_from_profile(
            prof.profile(prof.merge_histograms(hist, ["file_id"]), ["file_id"], spread=True)),
        "endpoint_stats": metrics.endpoints_from_profile(
            prof.profile(hist.filter(F.col("label").isNotNull()), ["file_id", "label"], spread=True)),
        # From single failures: exports list a run's codes in the row order of this table, which stays as it is.
        "errors_by_code": metrics.errors_by_code(failed),
        "errors_by_label": metrics.errors_by_label(kinds),
        "timeline": metrics.timeline(clean),
    }
    common.run_together({name: (lambda df=df, name=name: analysis.write(name, df, "file_id", small=True)) for name, df in tables.items()})
    analysis.publish()
    return read_current(spark, out, "run_summary").select(*metrics.RUN_SUMMARY_COLUMNS)
