"""Load levels, planned loads and run labels against SQL, and on rows made up for the test."""

import datetime as dt

import pytest

from loadgauge.operators import capacity, metrics
from loadgauge.plans import capacity as jobs
from tests.conftest import assert_same_rows, duck, rows_of_pandas, rows_of_spark, sf_dir

CASES = [(jobs.capacity_curve, jobs.CAPACITY_CURVE_SQL), (jobs.load_attainment, jobs.LOAD_ATTAINMENT_SQL),
         (jobs.default_run_labels, jobs.DEFAULT_RUN_LABELS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    got = job(spark, sf_dir(folder))
    assert_same_rows(rows_of_spark(got, got.columns), rows_of_pandas(duck(sql, sf_dir(folder)), got.columns), job.__name__)


def test_labels(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    runs = spark.createDataFrame([(2, "a", "x/résumé of a long name.jtl", day(1)), (1, "a", "x/résumé of a long name.csv", day(1)), (3, "a", "plain", day(2)),
                                  (4, "b", "folder/", day(9))], "file_id long, suite string, file_path string, uploaded_at timestamp")
    assert sorted(map(tuple, capacity.default_run_labels(runs).collect())) == [
        (1, "a", 1, "Run 1: résumé of a long n"), (2, "a", 2, "Run 2: résumé of a long n"), (3, "a", 3, "Run 3: plain"), (4, "b", 1, "Run 1: ")]


def test_planned_loads(spark):
    start = dt.datetime(2026, 3, 1, 12)
    plans = [(1, 10, 1), (2, 0, None), (3, None, None), (4, 10, 0), (5, 20, 1), (6, 5, 5)]
    runs = spark.createDataFrame([(i, "s", u, d) for i, u, d in plans], "file_id long, suite string, virtual_users int, duration_min int")
    rows = [(i, start + dt.timedelta(milliseconds=ms), 100.0, "GET /", True, None, users)
            for i in range(1, 6) for ms, users in ((0, None if i == 4 else 1), (1500, None if i == 4 else 10), (30000, None if i == 4 else 12))]
    clean = spark.createDataFrame(rows, "file_id long, ts timestamp, elapsed double, label string, success boolean, bytes long, all_threads long")
    found = capacity.load_attainment(runs, metrics.run_summary(clean), clean).collect()
    assert sorted(map(tuple, found)) == [(1, 10, 12, 120.0, 60, 30.0, 50.0, 1.5), (2, 0, 12, None, None, 30.0, None, None),
                                         (4, 10, None, None, 0, 30.0, None, None), (5, 20, 12, 60.0, 60, 30.0, 50.0, None)]
    curve = capacity.capacity_curve(capacity.bucket_histogram(clean), runs).orderBy("active_users").collect()
    assert [(r.active_users, r.runs, r.buckets, r.requests, r.throughput_rps) for r in curve] == [(10, 4, 4, 8, 0.2), (12, 4, 4, 4, 0.1)]
