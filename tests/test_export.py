"""Export jobs: bundles read back equal the tables; points escape their tags."""

import datetime as dt
import json
import os

from loadgauge.operators import findings as fnd
from loadgauge.plans import export, findings, metrics
from loadgauge.plans import reference_sql as ref
from loadgauge.plans.versions import read_current
from loadgauge.streaming import incremental
from tests.conftest import duck, sf_dir


def test_run_bundles_hold_the_tables(spark, scratch):
    d = sf_dir("sf0.01")
    bundles = {r.file_id: json.loads(r.bundle) for r in export.export_run_bundles(spark, d, out=scratch).collect()}
    summary = {r["file_id"]: r for r in duck(ref.RUN_SUMMARY_SQL, d).to_dict("records")}
    status = {r.file_id: r.status for r in
              read_current(spark, os.path.join(scratch, "analysis", "ingest"), "run_status").collect()}
    assert set(bundles) == {f for f, s in status.items() if s == "ok"}
    eps = duck(ref.ENDPOINT_STATS_SQL, d).to_dict("records")
    tl = duck(ref.TIMELINE_SQL, d).to_dict("records")
    replies = {r.file_id for r in spark.read.parquet(f"{d}/analysis_responses.parquet").collect()}
    for fid, b in bundles.items():
        exp = {k: v for k, v in summary[fid].items() if k != "file_id"}
        assert {k: (None if isinstance(v, float) and v != v else v) for k, v in exp.items()} == b["summary"]
        mine = {e["label"]: e for e in eps if e["file_id"] == fid}
        assert set(b["endpoints"]) == set(mine)
        for lab, e in mine.items():
            assert b["endpoints"][lab]["p95_ms"] == e["p95_ms"]
        times = [t["time"] for t in b["timeline"]]
        assert times == sorted(times) and len(times) == sum(1 for t in tl if t["file_id"] == fid)
        assert (b["analysis"] is None) == (fid not in replies)
        if b["errors"]:
            assert sum(v["count"] for v in b["errors"].values()) == summary[fid]["error_count"]
        for lab, kinds in b["errors_by_label"].items():
            counts = [k["count"] for k in kinds]
            assert counts == sorted(counts, reverse=True)
    written = spark.read.text(os.path.join(scratch, "bundles"))
    assert written.select("file_id").distinct().count() == len(bundles)


def test_metric_points_escape_tags(spark):
    # Rows made up for the test: a run label and endpoint with commas, spaces and '='.
    ep = spark.createDataFrame([(1, "GET /a=b, c", 10, 1, 10.0, 1.5, 1, 2, 3, 4, 5, 6)],
                               "file_id long, label string, total_requests long, error_count long, "
                               "error_rate_pct double, avg_ms double, min_ms long, max_ms long, p50_ms long, "
                               "p90_ms long, p95_ms long, p99_ms long")
    summ = spark.createDataFrame([(1, 0.0)], "file_id long, duration_seconds double")
    runs = spark.createDataFrame([(1, "Run 1: x=y")], "file_id long, run_label string")
    t = dt.datetime(2026, 3, 30, 12, 0, 0)
    p = export.metric_points(ep, summ, runs, t).first()
    assert p.throughput == 10.0 and p.samples == 10 and p.error_rate == 10.0
    assert p.line.startswith("endpoint_performance,run=Run\\ 1:\\ x\\=y,endpoint=GET\\ /a\\=b\\,\\ c avg_ms=1.5,")
    assert p.line.endswith(",samples=10i 1774872000000000000")


def test_alert_feed_lists_first_five_findings(spark, scratch):
    d = sf_dir("sf0.01")
    alerts = {r.file_id: r for r in findings.alert_feed(spark, d, title="Nightly", out=scratch).collect()}
    found = fnd.parse_findings(findings.replies(spark, d)).collect()
    per_run = {}
    for f in found:
        per_run.setdefault(f.file_id, []).append(f)
    summary = {r.file_id: r for r in metrics.run_summary(spark, d).collect()}
    assert set(alerts) == set(summary)
    for fid, a in alerts.items():
        items = sorted(per_run.get(fid, []), key=lambda f: f.pos)[:5]
        assert len(a.chat_lines) == len(items)
        for line, f in zip(a.chat_lines, items):
            assert line.endswith("\n" + (f.description or "")[:200])
            assert f"*[{(f.type or '').upper()}]* " in line
        assert a.message.startswith(f"Load test complete. Requests: {summary[fid].total_requests:,} |")
    cards = spark.read.text(os.path.join(scratch, "card")).collect()
    chats = spark.read.text(os.path.join(scratch, "chat")).collect()
    assert len(cards) == len(alerts) == len(chats)
    card = json.loads(cards[0].value)
    assert json.loads(chats[0].value)["blocks"][0]["text"]["text"] == "Nightly"
    assert card["summary"] == "Nightly" and card["sections"][0]["activityTitle"] == "Nightly"


def test_runs_without_failures_or_without_any_clean_row(spark, scratch):
    # Three runs made up for the test: the first two uploads cannot be read, no request of the third fails.
    runs = spark.createDataFrame([(i, "s", f"run {i}", f"{i}.jtl", header, dt.datetime(2026, 3, i)) for i, header in (
        (1, "elapsed"), (2, "label"), (3, "timeStamp,elapsed,label,responseCode,success"))],
        "file_id long, suite string, run_label string, file_path string, header_line string, uploaded_at timestamp")
    names = ["elapsed", "label", "response_code", "response_message", "thread_name", "data_type", "success", "bytes", "grp_threads", "all_threads", "latency"]
    samples = spark.createDataFrame([(i, "1700000000000", "5", "GET /", "200", None, None, None, "true", None, None, None, None) for i in (1, 2, 3)],
                                    "file_id long, time_stamp string, " + ", ".join(f"{n} string" for n in names))
    runs.write.parquet(os.path.join(scratch, "t", "runs.parquet"))
    samples.write.parquet(os.path.join(scratch, "t", "samples.parquet"))
    spark.createDataFrame([], "file_id long, raw string, received_at timestamp").write.parquet(os.path.join(scratch, "t", "analysis_responses.parquet"))
    tables = os.path.join(scratch, "t")
    bundles = export.export_run_bundles(spark, tables, os.path.join(scratch, "out")).collect()
    assert [(r.file_id, json.loads(r.bundle)["errors"]) for r in bundles] == [(3, {})]
    assert incremental.process_pass(spark, tables, os.path.join(scratch, "inc"), dt.datetime(2026, 3, 2, 12)) == 2
    assert [r.file_id for r in incremental.incremental_runs(spark, tables, 2, os.path.join(scratch, "inc")).collect()] == [3]
