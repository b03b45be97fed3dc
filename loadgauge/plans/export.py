"""Exports: per-run JSON bundles and time-series points in line protocol."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgauge.operators import findings as fnd
from loadgauge.operators import ingest, metrics
from loadgauge.plans.ingest import analyse_runs
from loadgauge.plans.versions import read_current, spread_partitions
from loadgauge.session import job_folder, materialize
from loadgauge.sources.tables import read_table

POINT_MEASUREMENT = "endpoint_performance"
POINT_FIELDS = ("avg_ms", "p50_ms", "p90_ms", "p95_ms", "p99_ms", "error_rate", "throughput")


def _fields(df: DataFrame, drop: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in drop])


def run_bundles(summary: DataFrame, endpoints: DataFrame, errors: DataFrame, code_endpoints: DataFrame,
                by_label: DataFrame, timeline: DataFrame, analyses: DataFrame | None,
                found: DataFrame | None) -> DataFrame:
    """One JSON document per run: summary, endpoints, errors, errors by label,
    timeline and the parsed analysis (null without a reply).

    Each part is nested per run from its own small table; the sizes follow
    the run's distinct labels, codes and buckets, never its request rows.
    """
    ep = endpoints.groupBy("file_id").agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("label"), _fields(endpoints, ("file_id", "label"))))).alias("endpoints"))
    code_eps = (code_endpoints.groupBy("file_id", "response_code")
                .agg(F.array_sort(F.collect_list(F.struct("rank", "label", "count"))).alias("_l"))
                .select("file_id", "response_code",
                        F.map_from_entries(F.transform("_l", lambda x: F.struct(x["label"], x["count"])))
                        .alias("endpoints")))
    err = (errors.join(code_eps, ["file_id", "response_code"], "left")
           .groupBy("file_id").agg(F.map_from_entries(F.collect_list(F.struct(
               F.col("response_code"), F.struct("count", "pct_of_errors", F.coalesce(
                   F.col("endpoints"), F.create_map().cast("map<string,bigint>")).alias("endpoints"))))).alias("errors")))
    bl = (by_label.groupBy("file_id", "label")
          .agg(F.array_sort(F.collect_list(F.struct("rank", F.col("response_code").alias("code"), "description",
                                                    "count"))).alias("_l"))
          .groupBy("file_id").agg(F.map_from_entries(F.collect_list(F.struct(
              F.col("label"), F.transform("_l", lambda x: F.struct(x["code"].alias("code"),
                                                                    x["description"].alias("description"),
                                                                    x["count"].alias("count"))))))
              .alias("errors_by_label")))
    tl = (timeline.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct(
        F.date_format("bucket_start", "yyyy-MM-dd'T'HH:mm:ss").alias("time"), "throughput", "avg_ms", "p95_ms",
        "error_rate", "active_users"))).alias("timeline")))
    out = (summary.select("file_id", _fields(summary, ("file_id",)).alias("summary"))
           .join(ep, "file_id", "left").join(err, "file_id", "left").join(bl, "file_id", "left")
           .join(tl, "file_id", "left"))
    empty_map = F.create_map()
    parts = [F.col("summary"),
             F.coalesce(F.col("endpoints"), empty_map.cast(ep.schema["endpoints"].dataType)).alias("endpoints"),
             F.coalesce(F.col("errors"), empty_map.cast(err.schema["errors"].dataType)).alias("errors"),
             F.coalesce(F.col("errors_by_label"), empty_map.cast(bl.schema["errors_by_label"].dataType))
             .alias("errors_by_label"),
             F.coalesce(F.col("timeline"), F.array().cast(tl.schema["timeline"].dataType)).alias("timeline")]
    if analyses is not None and found is not None:
        fl = (found.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct(
            "pos", *[F.col(c) for c in fnd.FINDING_FIELDS]))).alias("_f"))
              .select("file_id", F.transform("_f", lambda x: F.struct(*[x[c].alias(c) for c in fnd.FINDING_FIELDS]))
                      .alias("findings")))
        no_findings = F.array().cast(fl.schema["findings"].dataType)
        an = (analyses.join(fl, "file_id", "left")
              .select("file_id", F.struct("verdict", "headline",
                                          F.coalesce(F.col("findings"), no_findings).alias("findings"),
                                          "next_steps").alias("analysis")))
        out = out.join(an, "file_id", "left")
        parts.append(F.col("analysis"))
    else:
        parts.append(F.lit(None).cast("string").alias("analysis"))
    return out.select("file_id", F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}).alias("bundle"))


def export_run_bundles(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Analyse every loadable run and export one JSON bundle per run.

    Bundles are written as ``<out>/bundles/file_id=<run>/part-*.txt``.
    """
    out = job_folder(spark, "export", tables_dir, out)
    analysis_out = os.path.join(out, "analysis")
    analyse_runs(spark, tables_dir, analysis_out)

    def table(name):
        return read_current(spark, analysis_out, name)

    replies = fnd.read_replies(read_table(spark, tables_dir, "analysis_responses"))
    bundles = run_bundles(table("run_summary").select(*metrics.RUN_SUMMARY_COLUMNS),
                          table("endpoint_stats").select(*metrics.ENDPOINT_COLUMNS),
                          table("errors_by_code").select("file_id", "response_code", "count", "pct_of_errors"),
                          metrics.error_code_endpoints(table("failure_kinds")),
                          table("errors_by_label").select("file_id", "label", "response_code", "description",
                                                          "count", "rank"),
                          table("timeline").select("file_id", "bucket_start", "requests", "throughput", "avg_ms",
                                                   "p95_ms", "error_rate", "active_users"),
                          fnd.parse_analyses(replies), fnd.parse_findings(replies))
    (spread_partitions(bundles, "file_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("file_id").text(os.path.join(out, "bundles")))
    return spark.read.schema("value string, file_id long").text(os.path.join(out, "bundles")).select(
        "file_id", F.col("value").alias("bundle"))


def _escape_tag(c: Column) -> Column:
    return F.regexp_replace(c, r"([,= ])", r"\\$1")


def metric_points(endpoints: DataFrame, summary: DataFrame, runs: DataFrame, export_time: dt.datetime) -> DataFrame:
    """One ``endpoint_performance`` point per run and endpoint, with its line-protocol text.

    An ``export_time`` without a zone is in UTC.
    """
    utc = export_time if export_time.tzinfo else export_time.replace(tzinfo=dt.timezone.utc)
    since = utc - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    ts = F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)))
    pts = (metrics.hits_per_second(endpoints, summary).join(runs.select("file_id", "run_label"), "file_id")
           .select("file_id", F.lit(POINT_MEASUREMENT).alias("measurement"), F.col("run_label").alias("run"),
                   F.col("label").alias("endpoint"),
                   *[F.col(c).cast("double").alias(c) for c in ("avg_ms", "p50_ms", "p90_ms", "p95_ms", "p99_ms")],
                   F.col("error_rate_pct").alias("error_rate"),
                   F.col("hits_per_sec").alias("throughput"),
                   F.col("total_requests").alias("samples"), ts.alias("time")))
    fields = F.concat_ws(",", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in POINT_FIELDS],
                         F.concat(F.lit("samples="), F.col("samples").cast("string"), F.lit("i")))
    nanos = (F.unix_micros(F.col("time")) * F.lit(1000)).cast("string")
    line = F.concat(F.col("measurement"), F.lit(",run="), _escape_tag(F.col("run")), F.lit(",endpoint="),
                    _escape_tag(F.col("endpoint")), F.lit(" "), fields, F.lit(" "), nanos)
    return pts.withColumn("line", line)


def export_metric_points(spark: SparkSession, tables_dir: str, export_time: dt.datetime | None = None,
                         out: str | None = None) -> DataFrame:
    """Points for every run and endpoint; also written as line-protocol text files."""
    export_time = export_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    runs = read_table(spark, tables_dir, "runs")
    clean = ingest.clean_samples(read_table(spark, tables_dir, "samples"), runs)
    summary, endpoints = metrics.measure_tables(clean)
    out = job_folder(spark, "points", tables_dir, out)
    pts = materialize(spark, metric_points(endpoints, summary, runs, export_time), os.path.join(out, "table"))
    pts.select("line").write.mode("overwrite").text(os.path.join(out, "points"))
    return pts
