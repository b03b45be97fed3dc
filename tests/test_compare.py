"""Suite comparison jobs against Python over the SQL-computed summary and load status."""

import json

import numpy as np
import pytest

from loadgauge.operators import compare as cmp_ops
from loadgauge.plans import compare, ingest
from loadgauge.plans import reference_sql as ref
from tests.conftest import assert_same_rows, duck, rows_of_spark, sf_dir

FOLDERS = ["sf0.01", "sf0.1", "odd"]
METRICS = [m for m, _ in cmp_ops.COMPARED_METRICS]
HIGHER = {m for m, hi in cmp_ops.COMPARED_METRICS if hi}


def got(df):
    return rows_of_spark(df, df.columns)


def compared(spark, folder):
    status = {r.file_id: r.status for r in ingest.ingest_request_logs(spark, sf_dir(folder)).collect()}
    runs = duck("SELECT file_id, suite, run_label, uploaded_at FROM runs", sf_dir(folder)).to_dict("records")
    by_suite = {}
    for r in runs:
        if status.get(r["file_id"]) == "ok":
            by_suite.setdefault(r["suite"], []).append(r)
    out = {}
    for suite, rs in by_suite.items():
        if len(rs) >= 2:
            for i, r in enumerate(sorted(rs, key=lambda x: (x["uploaded_at"], x["file_id"])), 1):
                out[r["file_id"]] = (suite, i, r["run_label"])
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_matrix_and_extremes(spark, folder):
    comp = compared(spark, folder)
    summ = {r["file_id"]: r for r in duck(ref.RUN_SUMMARY_SQL, sf_dir(folder)).to_dict("records")}
    matrix = [(s, m, fid, o, lab, float(summ[fid][m])) for fid, (s, o, lab) in comp.items() for m in METRICS]
    assert_same_rows(got(compare.compare_summary(spark, sf_dir(folder))), matrix, "matrix")
    best = []
    flags = {}
    for suite in {s for s, _, _ in comp.values()}:
        members = sorted([(o, fid) for fid, (s, o, _) in comp.items() if s == suite])
        for m in METRICS:
            vals = [(summ[fid][m], o, fid) for o, fid in members]
            sign = -1 if m in HIGHER else 1
            b = min(vals, key=lambda v: (sign * v[0], v[1]))[2]
            w = min(vals, key=lambda v: (-sign * v[0], v[1]))[2]
            best.append((suite, m, b, w))
            for o, fid in members:
                flags[(fid, m)] = (fid == b, fid == w)
    assert_same_rows(got(compare.compare_best_worst(spark, sf_dir(folder))), best, "best_worst")
    suite_rows = [(s, fid, o, m, float(summ[fid][m])) + flags[(fid, m)]
                  for fid, (s, o, _) in comp.items() for m in METRICS]
    assert_same_rows(got(compare.compare_suite_runs(spark, sf_dir(folder))), suite_rows, "suite_runs")
    docs = {r.suite: json.loads(r.document) for r in compare.comparison_json(spark, sf_dir(folder)).collect()}
    for fid, (s, _, lab) in comp.items():
        exp = {k: v for k, v in summ[fid].items() if k != "file_id"}
        assert docs[s][lab] == pytest.approx(exp, nan_ok=True) or {
            k: (None if v != v else v) for k, v in exp.items()} == docs[s][lab]


@pytest.mark.parametrize("folder", FOLDERS)
def test_endpoint_sets(spark, folder):
    comp = compared(spark, folder)
    eps = duck(ref.ENDPOINT_STATS_SQL, sf_dir(folder)).to_dict("records")
    per_suite = {}
    for fid, (s, _, _) in comp.items():
        per_suite.setdefault(s, set()).add(fid)
    hits = {}
    for e in eps:
        if e["file_id"] in comp:
            hits.setdefault((comp[e["file_id"]][0], e["label"]), set()).add(e["file_id"])
    assert_same_rows(got(compare.all_endpoints(spark, sf_dir(folder))),
                     [(s, lab, len(f)) for (s, lab), f in hits.items()], "all")
    shared = {(s, lab) for (s, lab), f in hits.items() if f == per_suite[s]}
    assert_same_rows(got(compare.shared_endpoints(spark, sf_dir(folder))), list(shared), "shared")
    p95 = [(comp[e["file_id"]][0], e["label"], e["file_id"], comp[e["file_id"]][1], e["p95_ms"])
           for e in eps if e["file_id"] in comp and (comp[e["file_id"]][0], e["label"]) in shared]
    assert_same_rows(got(compare.compare_endpoint_p95(spark, sf_dir(folder))), p95, "p95")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compare_series_and_trends(spark, folder):
    d = sf_dir(folder)
    comp = compared(spark, folder)
    summ = {r["file_id"]: r for r in duck(ref.RUN_SUMMARY_SQL, d).to_dict("records")}
    pct = [(s, fid, o, stat, float(summ[fid][col])) for fid, (s, o, _) in comp.items()
           for stat, col in cmp_ops.PERCENTILE_SERIES]
    assert_same_rows(got(compare.compare_percentiles(spark, d)), pct, "percentiles")
    te = [(s, fid, o, summ[fid]["throughput_rps"], summ[fid]["error_rate_pct"]) for fid, (s, o, _) in comp.items()]
    assert_same_rows(got(compare.compare_throughput_errors(spark, d)), te, "throughput_errors")
    tl = duck(ref.TIMELINE_SQL, d).to_dict("records")
    rows = []
    for fid, (s, o, _) in comp.items():
        mine = sorted([t for t in tl if t["file_id"] == fid], key=lambda t: t["bucket_start"])
        rows += [(s, fid, o, t["bucket_start"].to_pydatetime(), i, t["bucket_start"].strftime("%H:%M"), t["avg_ms"])
                 for i, t in enumerate(mine)]
    assert_same_rows(got(compare.compare_timelines(spark, d)), rows, "timelines")

    runs = duck("SELECT file_id, suite, uploaded_at, job_id FROM runs", d).to_dict("records")
    order = {}
    by_suite = {}
    for r in runs:
        if r["file_id"] in summ:
            by_suite.setdefault(r["suite"], []).append(r)
    for suite, rs in by_suite.items():
        for i, r in enumerate(sorted(rs, key=lambda x: (x["uploaded_at"], x["file_id"])), 1):
            order[r["file_id"]] = (suite, i)
    eps = duck(ref.ENDPOINT_STATS_SQL, d).to_dict("records")
    trend = [(order[e["file_id"]][0], e["label"], e["file_id"], order[e["file_id"]][1], e["p95_ms"],
              e["error_rate_pct"], e["total_requests"]) for e in eps]
    assert_same_rows(got(compare.endpoint_trend(spark, d)), trend, "endpoint_trend")

    status = {r.file_id: r.status for r in ingest.ingest_request_logs(spark, d).collect()}
    jobs_ = {}
    for r in runs:
        if r["job_id"] is not None:
            jobs_.setdefault(r["job_id"], []).append(r)
    hist = []
    for job, rs in jobs_.items():
        for i, r in enumerate(sorted(rs, key=lambda x: (x["uploaded_at"], x["file_id"])), 1):
            s = summ.get(r["file_id"])
            verdict = None
            if s is not None:
                verdict = ("fail" if s["error_rate_pct"] > 5 or s["p99_ms"] > 3000 else
                           "warning" if s["error_rate_pct"] > 1 or s["p99_ms"] > 1500 else "pass")
            hist.append((job, r["file_id"], i, r["uploaded_at"].to_pydatetime(), status[r["file_id"]], verdict,
                         s["p95_ms"] if s else None))
    assert_same_rows(got(compare.scheduled_job_history(spark, d)), hist, "job_history")


def test_endpoint_regressions(spark):
    d = sf_dir("sf0.1")
    trend = compare.endpoint_trend(spark, d).collect()
    by_key = {}
    for t in trend:
        by_key.setdefault((t.suite, t.label), []).append(t)
    want = []
    for (suite, label), rows in by_key.items():
        rows.sort(key=lambda t: t.run_order)
        for prev, cur in zip(rows, rows[1:]):
            if prev.p95_ms > 0:
                change = float(np.rint(100.0 * (cur.p95_ms - prev.p95_ms) / prev.p95_ms * 100) / 100)
                if change >= 20.0:
                    want.append((suite, label, cur.file_id, prev.file_id, cur.p95_ms, prev.p95_ms, change))
    assert_same_rows(got(compare.endpoint_regressions(spark, d)), want, "regressions")
    assert want
