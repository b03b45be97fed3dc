"""Building blocks shared by the jobs: the clean request rows and run tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession

from loadgauge.operators import ingest, metrics
from loadgauge.sources.tables import read_table


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "runs")


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean request rows of every run with a valid header."""
    return ingest.clean_samples(read_table(spark, tables_dir, "samples"), runs(spark, tables_dir))


def failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.failed_samples(clean(spark, tables_dir))


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.run_summary(clean(spark, tables_dir))


def endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.endpoint_stats(clean(spark, tables_dir))


def timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.timeline(clean(spark, tables_dir))


def measures(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(run_summary, endpoint_stats)`` sharing one scan and histogram."""
    return metrics.measure_tables(clean(spark, tables_dir))


def status(spark: SparkSession, tables_dir: str, summary: DataFrame) -> DataFrame:
    """Load status of every run, derived from the summary (no extra scan)."""
    return ingest.run_status(runs(spark, tables_dir), summary)


def run_together(actions: dict[str, Callable[[], None]], max_parallel: int = 4) -> None:
    """Run independent Spark actions (such as table writes) as concurrent jobs.

    Each write alone leaves most executor slots idle at its start and end;
    submitting independent writes together keeps the cluster busy.  The
    first failure is raised after all actions have finished.
    """
    errors = []
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = {pool.submit(action): name for name, action in actions.items()}
        for future in as_completed(futures):
            exc = future.exception()
            if exc is not None:
                errors.append((futures[future], exc))
    if errors:
        name, exc = errors[0]
        raise RuntimeError(f"writing {name} failed") from exc
