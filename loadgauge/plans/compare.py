"""Jobs comparing the runs of each test suite."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loadgauge.operators import compare, insights
from loadgauge.plans import common
from loadgauge.session import job_folder, materialize


def _compared(spark, tables_dir, summary):
    return compare.compared_runs(common.runs(spark, tables_dir), common.status(spark, tables_dir, summary))


def compare_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = common.summary(spark, tables_dir)
    return compare.compare_summary(_compared(spark, tables_dir, summary), summary)


def compare_best_worst(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.compare_best_worst(compare_summary(spark, tables_dir))


def compare_suite_runs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Matrix with best and worst flags; also writes one comparison JSON per suite.

    The run summary (one row per run) is written once and feeds both the
    written documents (``documents/suite=<suite>/``) and the returned matrix.
    """
    out = job_folder(spark, "comparisons", tables_dir, out)
    summary = materialize(spark, common.summary(spark, tables_dir), os.path.join(out, "_run_summary"))
    compared = _compared(spark, tables_dir, summary)
    matrix = compare.compare_summary(compared, summary)
    write_comparisons(spark, compare.comparison_json(compared, summary), os.path.join(out, "documents"))
    return compare.compare_suite_runs(matrix, compare.compare_best_worst(matrix))


def write_comparisons(spark: SparkSession, documents: DataFrame, out: str) -> None:
    """One JSON text file per suite under ``out/suite=<suite>/``."""
    (documents.select("suite", "document").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("suite").text(out))


def comparison_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = common.summary(spark, tables_dir)
    return compare.comparison_json(_compared(spark, tables_dir, summary), summary)


def compare_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = common.summary(spark, tables_dir)
    return compare.compare_percentiles(_compared(spark, tables_dir, summary), summary)


def compare_throughput_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = common.summary(spark, tables_dir)
    return compare.compare_throughput_errors(_compared(spark, tables_dir, summary), summary)


def all_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary, endpoints = common.measures(spark, tables_dir)
    return compare.all_endpoints(_compared(spark, tables_dir, summary), endpoints)


def shared_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary, endpoints = common.measures(spark, tables_dir)
    return compare.shared_endpoints(_compared(spark, tables_dir, summary), endpoints)


def compare_endpoint_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary, endpoints = common.measures(spark, tables_dir)
    return compare.compare_endpoint_p95(_compared(spark, tables_dir, summary), endpoints)


def compare_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = common.summary(spark, tables_dir)
    return compare.compare_timelines(_compared(spark, tables_dir, summary), common.timeline(spark, tables_dir))


def suite_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.suite_trend(common.runs(spark, tables_dir), common.summary(spark, tables_dir))


def endpoint_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary, endpoints = common.measures(spark, tables_dir)
    return compare.endpoint_trend(common.runs(spark, tables_dir), summary, endpoints)


def suite_endpoint_percentiles(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Percentiles per suite and label over all runs of the suite.

    The per-run histogram is written once (one scan of the request rows) and
    profiled with each suite label's running count spread over latency
    slices: a suite's most used label is the largest group there is.
    """
    out = job_folder(spark, "suite_percentiles", tables_dir, out)
    hist = materialize(spark, compare.suite_histogram(common.clean(spark, tables_dir), common.runs(spark, tables_dir)),
                       os.path.join(out, "suite_histogram"))
    return compare.suite_endpoint_percentiles_from(hist, spread=True)


def scheduled_job_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = common.summary(spark, tables_dir)
    return compare.scheduled_job_history(common.runs(spark, tables_dir), common.status(spark, tables_dir, summary),
                                         summary, insights.run_verdicts(summary))


def endpoint_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints whose p95 grew by 20 % or more against the suite's previous run hitting them."""
    return compare.endpoint_regressions(endpoint_trend(spark, tables_dir))
