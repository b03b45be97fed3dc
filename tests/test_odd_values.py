"""Single values that cannot be read or are very large never stop a job."""

from pyspark.sql import functions as F

from loadgauge.functions.numeric import exact_pct_value
from loadgauge.operators import ingest


def test_request_starts_out_of_range_are_rejected(spark):
    header = "timeStamp,elapsed,label,responseCode,success"
    runs = spark.createDataFrame([(1, header)], "file_id long, header_line string")
    columns = ("file_id long, time_stamp string, elapsed string, label string, response_code string, response_message string, "
               "success string, bytes string, all_threads string")
    rows = [(1, t, "5", "a", "200", None, "true", None, None) for t in ("1772409600000", "1772409600000000000")]
    samples = spark.createDataFrame(rows, columns)
    assert [r.ts.year for r in ingest.clean_samples(samples, runs).collect()] == [2026]
    assert [r.reason for r in ingest.rejected_samples(samples, runs).collect()] == ["bad_timestamp"]


def test_percentiles_of_very_long_requests(spark):
    row = spark.range(1).select(exact_pct_value(F.lit(1e15), F.lit(1e15 + 10), F.lit(50), 100).alias("large"),
                                exact_pct_value(F.lit(800.0), F.lit(900.0), F.lit(40), 100).alias("whole")).first()
    assert (row.large, row.whole) == (10 ** 15 + 5, 840)
