"""Insight, ranking and text jobs against Python over the SQL-computed measure tables."""

import numpy as np
import pytest

from loadgauge.plans import compare, metrics
from loadgauge.plans import reference_sql as ref
from tests.conftest import assert_same_rows, duck, rows_of_spark, sf_dir

FOLDERS = ["sf0.01", "odd"]


def r_even(x, d):
    return float(np.rint(x * 10 ** d) / 10 ** d)


def tables(folder):
    s = duck(ref.RUN_SUMMARY_SQL, sf_dir(folder)).to_dict("records")
    e = duck(ref.ENDPOINT_STATS_SQL, sf_dir(folder)).to_dict("records")
    t = duck(ref.TIMELINE_SQL, sf_dir(folder)).to_dict("records")
    c = duck(ref.ERRORS_BY_CODE_SQL, sf_dir(folder)).to_dict("records")
    return s, e, t, c


def band(x):
    return "red" if x >= 5 else "amber" if x >= 1 else "green"


def got(df):
    return rows_of_spark(df, df.columns)


def _tput(r):
    return "0" if r["duration_seconds"] == 0 else repr(float(r["throughput_rps"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_request_stats(spark, folder):
    s, e, _, _ = tables(folder)
    by_run = {}
    for r in e:
        by_run.setdefault(r["file_id"], []).append(r)
    want = []
    for r in s:
        fid = r["file_id"]
        want.append((fid, 0, True, "ALL", r["total_requests"], r["avg_ms"], r["p90_ms"], r["p95_ms"],
                     r["error_count"], r["throughput_rps"]))
        dur = r["duration_seconds"] or 1.0
        rows = sorted(by_run.get(fid, []), key=lambda x: x["label"].encode("utf-8"))[:24]
        for i, ep in enumerate(rows, 1):
            want.append((fid, i, False, ep["label"], ep["total_requests"], ep["avg_ms"], ep["p90_ms"], ep["p95_ms"],
                         ep["error_count"], r_even(ep["total_requests"] / dur, 2)))
    assert_same_rows(got(metrics.request_stats(spark, sf_dir(folder))), want, "request_stats")


@pytest.mark.parametrize("folder", FOLDERS)
def test_suite_trend(spark, folder):
    s, _, _, _ = tables(folder)
    runs = duck("SELECT file_id, suite, uploaded_at FROM runs", sf_dir(folder)).to_dict("records")
    summ = {r["file_id"]: r for r in s}
    by_suite = {}
    for r in runs:
        if r["file_id"] in summ:
            by_suite.setdefault(r["suite"], []).append(r)
    want = []
    for suite, rs in by_suite.items():
        prev = None
        for i, r in enumerate(sorted(rs, key=lambda x: (x["uploaded_at"], x["file_id"])), 1):
            cur = summ[r["file_id"]]
            change = None
            if prev is not None and prev["p95_ms"] != 0:
                change = r_even(100.0 * (cur["p95_ms"] - prev["p95_ms"]) / prev["p95_ms"], 2)
            want.append((suite, r["file_id"], i, cur["p95_ms"], cur["error_rate_pct"],
                         prev["file_id"] if prev else None, prev["p95_ms"] if prev else None,
                         prev["error_rate_pct"] if prev else None, change))
            prev = cur
    assert_same_rows(got(compare.suite_trend(spark, sf_dir(folder))), want, "suite_trend")
