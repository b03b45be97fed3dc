"""Shifts, episodes, user behaviour and checked analyses: against SQL, and on rows made up for the test."""

import datetime as dt
import json
import re

import pytest

from loadgauge.operators import diagnosis, findings, workload
from loadgauge.plans import diagnosis as jobs
from loadgauge.sources.tables import SAMPLE_COLUMNS
from tests.conftest import assert_same_rows, duck, rows_of_pandas, rows_of_spark, sf_dir

CASES = [(jobs.latency_shifts, jobs.LATENCY_SHIFTS_SQL), (jobs.failure_episodes, jobs.FAILURE_EPISODES_SQL), (jobs.workload_model, jobs.WORKLOAD_MODEL_SQL)]
START = dt.datetime(2026, 3, 1, 12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    got = job(spark, sf_dir(folder))
    rows = rows_of_spark(got, got.columns)
    assert rows
    assert_same_rows(rows, rows_of_pandas(duck(sql, sf_dir(folder)), got.columns), job.__name__)


def test_shifts_skip_runs_without_the_label(spark):
    runs = spark.createDataFrame([(i, "b" if i == 9 else "a", START + dt.timedelta(days=d)) for i, d in ((5, 0), (1, 1), (2, 1), (3, 2), (9, 3))],
                                 "file_id long, suite string, uploaded_at timestamp")
    latencies = {(5, "x"): range(1, 21), (1, "y"): [7, 7], (2, "x"): range(1000, 1020), (3, "x"): range(1, 21), (3, "y"): [7], (9, "x"): [1], (1, None): [1], (2, None): [1]}
    hist = spark.createDataFrame([(f, label, float(v), 1 if label == "x" else len(vs), 0) for (f, label), vs in latencies.items() for v in set(vs)],
                                 "file_id long, label string, elapsed double, requests long, failures long")
    got = {(r.file_id, r.label): r for r in diagnosis.latency_shifts(hist, runs).collect()}
    assert {k: (r.prev_file_id, r.n, r.m, r.slower_share, r.change) for k, r in got.items()} == {
        (2, "x"): (5, 20, 20, 1.0, "slower"), (3, "x"): (2, 20, 20, 0.0, "faster"), (3, "y"): (1, 1, 2, 0.5, "none")}
    assert got[3, "y"].z is None
    assert got[2, "x"].z == pytest.approx(200 / (400 / 12 * 41) ** 0.5)
    assert diagnosis.latency_shifts(hist.limit(0), runs).count() == 0


def test_episodes(spark):
    def rows(bucket, good, *bad):
        ts = START + dt.timedelta(seconds=10 * bucket)
        return [(1, ts, "a", "200", True)] * good + [(1, ts, label, code, False) for label, code in bad]

    clean = spark.createDataFrame(
        rows(0, 1, (None, "500")) + rows(1, 19, ("b", "404")) + rows(2, 20, ("b", "404")) + rows(7, 0, ("b", "500"), ("a", "404")) + rows(9, 0, (None, "503"), (None, "503"))
        + rows(10, 5) + rows(11, 0, (None, "unknown")), "file_id long, ts timestamp, label string, response_code string, success boolean")
    at = lambda bucket: START + dt.timedelta(seconds=10 * bucket)
    found = diagnosis.failure_episodes(diagnosis.bucket_outcomes(clean)).orderBy("episode_start").collect()
    assert list(map(tuple, found)) == [(1, at(0), at(2), 22, 2, "404", "b"), (1, at(7), at(10), 4, 4, "503", "a"), (1, at(11), at(12), 1, 1, "unknown", None)]


def test_steps_cross_stretches(spark):
    """A user's steps are the same, however their requests are cut into stretches."""
    hour = workload.STRETCH_MS
    sent = [("u", 0, "a"), ("u", 10, "b"), ("u", hour - 1, "c"), ("u", hour, "a"), ("u", 3 * hour, "b"), ("u", 3 * hour + 500, "b"), ("v", 5, "a"), ("v", 5, "A")]
    requests = spark.createDataFrame([(1, user, at // hour, at, 100.0, label) for user, at, label in sent],
                                     "file_id long, user string, stretch long, at_ms long, elapsed double, label string")
    assert sorted(map(tuple, workload.user_steps(requests).collect()), key=str) == sorted([
        (1, None, "a", None), (1, "a", "b", 0.0), (1, "b", "c", hour - 111.0), (1, "c", "a", 0.0), (1, "a", "b", 2 * hour - 100.0), (1, "b", "b", 400.0),
        (1, None, "A", None), (1, "A", "a", 0.0)], key=str)


def test_analyses_against_measures(spark):
    # Model replies made up for the test.
    def reply(verdict, *endpoints):
        return json.dumps({"verdict": verdict, "findings": [{"type": "warning", "endpoint": e} for e in endpoints]})

    raw = [(1, reply("fail", "b", "GET x", "a", "b", "", None)), (1, reply("fail", "b", "GET x", "a", "b", "", None)), (2, reply("pass")), (3, "no JSON"),
           (4, reply("pass", "a")), (5, reply(None, "A"))]
    summary = spark.createDataFrame([(1, 9.0, 10), (2, 2.0, 10), (3, 0.0, 10), (5, 0.0, 10)], "file_id long, error_rate_pct double, p99_ms long")
    endpoints = spark.createDataFrame([(1, "a", 0.0), (1, "b", 50.0), (1, "d", 5.0), (1, "c", 7.0), (1, "e", 4.99), (5, "a", 5.0)],
                                      "file_id long, label string, error_rate_pct double")
    replies = findings.read_replies(spark.createDataFrame(raw, "file_id long, raw string"))
    assert sorted(map(tuple, findings.check_analyses(replies, summary, endpoints).collect())) == [
        (1, "fail", "fail", True, ["GET x"], ["c", "d"]), (2, "pass", "warning", False, [], []), (5, None, "pass", False, ["A"], ["a"])]


def test_latency_shifts_use_more_tasks_for_more_rows(spark, monkeypatch):
    from loadgauge.operators import diagnosis
    monkeypatch.setattr(diagnosis, "TASK_ROWS", 5)
    hist = spark.range(200).selectExpr("id % 2 as file_id", "'GET /a' as label", "double(id) as elapsed", "1L as requests")
    runs = spark.sql("SELECT id AS file_id, 's' AS suite, timestamp_seconds(id) AS uploaded_at FROM range(2)")
    shifts = diagnosis.latency_shifts(hist, runs)
    assert ", 80), REPARTITION_BY_NUM" in shifts._jdf.queryExecution().executedPlan().toString()
    assert [(r.file_id, r.prev_file_id, r.n, r.m, r.slower_share) for r in shifts.collect()] == [(1, 0, 100, 100, 0.505)]


RAW_SAMPLES = "file_id long, " + ", ".join(f"{c} string" for c in SAMPLE_COLUMNS)


def raw_request(**values):
    """A stored row, made up for the test."""
    usual = {"time_stamp": "1772366400000", "elapsed": "100", "label": "a", "response_code": "200", "response_message": "OK", "thread_name": "u",
             "data_type": "text", "success": "true", "bytes": "10", "grp_threads": "1", "all_threads": "1", "latency": "90"}
    return (1, *(usual | values).values())


def one_run(spark):
    return spark.createDataFrame([(1, "timeStamp,elapsed,label,responseCode,success")], "file_id long, header_line string")


def test_rows_count_once_only_if_their_texts_are_equal(spark):
    """Rows that differ in nothing but the spelling of a number, or in a null, are different requests."""
    others = [{"time_stamp": "+1772366400000"}, {"elapsed": "100.0"}, {"elapsed": " 100"}, {"elapsed": "1e2"}, {"bytes": "010"}, {"bytes": None}, {"bytes": "x"}, {"bytes": ""},
              {"grp_threads": "01"}, {"grp_threads": None}, {"grp_threads": "y"}, {"all_threads": "+1"}, {"all_threads": None}, {"latency": "90 "}, {"latency": None},
              {"latency": "99999999999999999999"}, {"response_code": None}, {"response_code": ""}, {"response_code": "unknown"}, {"response_message": None}, {"data_type": None},
              {"success": "TRUE"}, {"elapsed": "1e300"}, {"elapsed": "-0"}, {"elapsed": "0"}]
    rows = [raw_request(**values) for values in [{}, *others]]
    dropped = [raw_request(thread_name=None), raw_request(label=None), raw_request(time_stamp=None), raw_request(elapsed="NaN")]
    assert workload.user_requests(spark.createDataFrame(rows + rows + dropped, RAW_SAMPLES), one_run(spark)).count() == len(rows)


def test_numbers_are_moved_without_their_texts(spark):
    requests = workload.user_requests(spark.createDataFrame([raw_request()], RAW_SAMPLES), one_run(spark))
    plan = requests._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved, = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    columns = {c.split("#")[0] for c in moved.split(", ")}
    assert {"at_ms", "elapsed", "latency"} <= columns
    assert not {"raw_time_stamp", "raw_elapsed", "other"} & columns
