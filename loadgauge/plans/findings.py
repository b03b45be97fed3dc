"""Jobs over the model replies stored per run, and the run-level dashboards."""

from __future__ import annotations

import os


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgauge.operators import findings as fnd
from loadgauge.operators import insights
from loadgauge.plans import common
from loadgauge.session import job_folder, materialize
from loadgauge.sources.tables import read_table

DEFAULT_ALERT_TITLE = "Load Test Complete"


def replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fnd.read_replies(read_table(spark, tables_dir, "analysis_responses"))


def _findings(spark, tables_dir):
    return fnd.parse_findings(replies(spark, tables_dir))


def parse_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fnd.parse_analyses(replies(spark, tables_dir))


def parse_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _findings(spark, tables_dir)


def findings_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fnd.findings_ranked(_findings(spark, tables_dir))


def findings_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = replies(spark, tables_dir)
    return fnd.findings_by_type(r, fnd.parse_findings(r))


def root_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fnd.root_causes(_findings(spark, tables_dir))


def dominant_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fnd.dominant_severity(common.runs(spark, tables_dir), _findings(spark, tables_dir))


def alert_feed(spark: SparkSession, tables_dir: str, title: str = DEFAULT_ALERT_TITLE,
               out: str | None = None) -> DataFrame:
    """One alert per run; also writes its chat and card payloads (``chat/`` and
    ``card/``, one JSON text per run folder)."""
    found = _findings(spark, tables_dir)
    out = job_folder(spark, "alerts", tables_dir, out)
    alerts = materialize(spark, fnd.alert_feed(common.summary(spark, tables_dir), found,
                                               fnd.dominant_severity(common.runs(spark, tables_dir), found)),
                         os.path.join(out, "alerts"))
    payloads = fnd.alert_payloads(alerts, title)
    for kind in ("chat", "card"):
        (payloads.select("file_id", F.col(f"{kind}_payload").alias("value")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("file_id").text(os.path.join(out, kind)))
    return alerts


def check_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable analysis against the measures: its verdict, made-up endpoints and failing ones it missed."""
    return fnd.check_analyses(replies(spark, tables_dir), *common.measures(spark, tables_dir))


def run_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard row per run: volume, errors, tail latency, grades, severity."""
    runs = common.runs(spark, tables_dir)
    summary = common.summary(spark, tables_dir)
    dom = fnd.dominant_severity(runs, _findings(spark, tables_dir))
    return (summary.join(runs.select("file_id", "suite", "run_label"), "file_id")
            .join(dom, "file_id", "left")
            .select("file_id", "suite", "run_label", "total_requests", "error_rate_pct", "p95_ms", "p99_ms",
                    insights.risk_level(F.col("error_rate_pct"), F.col("p99_ms")).alias("risk_level"),
                    insights.verdict(F.col("error_rate_pct"), F.col("p99_ms")).alias("verdict"),
                    insights.band(F.col("error_rate_pct")).alias("band"),
                    F.coalesce(F.col("dominant_severity"), F.lit("low")).alias("dominant_severity")))


def report_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: risk, worst endpoints, finding counts by type and the leading root cause."""
    summary, endpoints = common.measures(spark, tables_dir)
    worst = insights.worst_endpoints(endpoints)
    r = replies(spark, tables_dir)
    found = fnd.parse_findings(r)
    by_type = (fnd.findings_by_type(r, found).groupBy("file_id").pivot("type", list(fnd.FINDING_TYPES))
               .agg(F.first("count")))
    causes = fnd.root_causes(found)
    top = (causes.withColumn("_o", F.row_number().over(
        Window.partitionBy("file_id").orderBy(F.desc("count"), F.asc("cause"))))
        .filter(F.col("_o") == 1).select("file_id", F.col("cause").alias("top_cause")))
    n = {t: F.coalesce(F.col(t), F.lit(0)).cast("long").alias(f"n_{t}s") for t in fnd.FINDING_TYPES}
    return (summary.join(worst, "file_id", "left").join(by_type, "file_id", "left").join(top, "file_id", "left")
            .select("file_id", insights.risk_level(F.col("error_rate_pct"), F.col("p99_ms")).alias("risk_level"),
                    "slowest_label", "worst_error_label",
                    n["bottleneck"], n["recommendation"], n["strength"], n["warning"], "top_cause"))


