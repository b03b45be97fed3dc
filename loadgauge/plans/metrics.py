"""Jobs computing the per-run measure tables from the stored request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadgauge.operators import metrics
from loadgauge.plans import common


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-run measures of every run."""
    return common.summary(spark, tables_dir)


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact percentiles per run, per endpoint and per 10-second bucket."""
    return metrics.latency_percentiles(common.clean(spark, tables_dir))


def endpoint_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and endpoint label measures."""
    return common.endpoints(spark, tables_dir)


def errors_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.errors_by_code(common.failed(spark, tables_dir))


def error_code_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.error_code_endpoints(common.failed(spark, tables_dir))


def errors_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.errors_by_label(common.failed(spark, tables_dir))


def timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-second timeline of every run."""
    return common.timeline(spark, tables_dir)


def request_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's request table per run."""
    return metrics.request_stats(*common.measures(spark, tables_dir))


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_latency_percentiles(common.clean(spark, tables_dir))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.latency_histogram(common.clean(spark, tables_dir))
