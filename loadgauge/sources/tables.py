"""Stored tables, one Parquet dataset per name under a folder.

``runs``: one row per uploaded result file; ``samples``: the raw request-log
text, one row per request; ``analysis_responses``: raw model replies per run;
``api_docs``: stored API definitions; ``test_plans``: generated JMeter plans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loadgauge.session import use_utc

# Raw request-log columns, in the order a complete JTL header lists them,
# with the snake-case names the samples table uses.
SAMPLE_COLUMNS = (
    "time_stamp", "elapsed", "label", "response_code", "response_message",
    "thread_name", "data_type", "success", "bytes", "grp_threads",
    "all_threads", "latency",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored under ``tables_dir`` (in a UTC session)."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
