"""Physical plans: pruned scans, broadcast run filters, no Python in the measure path."""

import pytest

from loadgauge.plans import common, compare
from tests.conftest import sf_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_measure_tables_share_one_scan(spark):
    summary, endpoints = common.measures(spark, sf_dir("sf0.01"))
    both = summary.select("file_id").join(endpoints.select("file_id").distinct(), "file_id")
    both.collect()
    final = both._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final


def test_suite_percentiles_read_the_written_histogram(spark):
    df = compare.suite_endpoint_percentiles(spark, sf_dir("sf0.01"))
    text = plan_text(df)
    assert "EvalPython" not in text
    assert "samples.parquet" not in text and "time_stamp" not in text
    assert "requests" in text
