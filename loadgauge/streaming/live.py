"""Live views over request rows as they arrive.

Rows are cleaned exactly as in batch, then aggregated with event-time
watermarks.  Rows can arrive before their run is registered, so streams take in
all but those of runs known to be invalid, and results are limited to the runs
that are valid when read.  Every sink is a ``foreachBatch`` writer that overwrites
the partition of its batch id, so a batch replayed after a restart replaces its own output instead of
duplicating it, and the checkpoint records which batches are done.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgauge.functions.numeric import half_even, snapped_trunc, trunc_long
from loadgauge.operators import ingest
from loadgauge.operators.metrics import BUCKET_MS
from loadgauge.session import job_folder
from loadgauge.sources.tables import read_table, table_path
from loadgauge.streaming.updates import UpdateLog

DEFAULT_LATENESS = "10 minutes"
RED_BAND_PCT = 5.0


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def sample_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The samples table read as a stream of arriving raw rows.

    A table stored as a folder is watched as is (new files are new rows); a
    table stored as one file is watched through its folder, filtered to it.
    """
    path = table_path(tables_dir, "samples")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _batch_writer(path: str, partition_cols: tuple[str, ...] = ()):
    """foreachBatch sink writing each batch under ``batch_id=<id>``, idempotently.

    With ``partition_cols`` (the run) the table is partitioned by those
    first and by batch below them; a replayed batch overwrites exactly the
    partitions it wrote before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols, "batch_id").parquet(path))
    return write


def _run(query_builder, checkpoint: str, sink) -> None:
    q = (query_builder.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table below ``path``; empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def of_open_runs(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """Clean rows of valid runs and of those that are not registered yet.

    Rows of a run whose header is known to be invalid take no part in a
    stream: their time stamps must not move its watermark.
    """
    invalid = ingest.validate_headers(runs).filter("not valid").select("file_id")
    return clean.join(ingest.bounded_broadcast(invalid), "file_id", "left_anti")


def clean_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """Arriving clean rows of runs that are valid or may still turn out to be."""
    clean = ingest.clean_samples(sample_stream(spark, tables_dir, max_files_per_trigger), None)
    return of_open_runs(clean, read_table(spark, tables_dir, "runs"))


def windowed_timeline(clean: DataFrame, lateness: str) -> DataFrame:
    """Ten-second timeline aggregation with an event-time watermark (streaming-safe)."""
    return (clean.withWatermark("ts", lateness)
            .groupBy("file_id", F.window("ts", f"{BUCKET_MS // 1000} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(~F.col("success")).alias("_failures"),
                 F.avg("elapsed").alias("_mean"),
                 F.percentile("elapsed", 0.95).alias("_p95"),
                 F.max("all_threads").alias("_users"))
            .select("file_id", F.col("w.start").alias("bucket_start"), "requests",
                    half_even(F.col("requests") / F.lit(BUCKET_MS / 1000.0), 2).alias("throughput"),
                    half_even(F.col("_mean"), 1).alias("avg_ms"),
                    snapped_trunc(F.col("_p95")).alias("p95_ms"),
                    half_even(F.lit(100.0) * F.col("_failures") / F.col("requests"), 2).alias("error_rate"),
                    F.coalesce(F.col("_users"), F.lit(0)).cast("long").alias("active_users")))


def stream_timeline(spark: SparkSession, tables_dir: str, lateness: str = DEFAULT_LATENESS,
                    out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live 10-second timeline per run; returns the final state after the stream is drained.

    Rows later than ``lateness`` behind the newest event time may be dropped
    (their buckets may be missing or partial); every other bucket equals the
    batch timeline.
    """
    out = job_folder(spark, "stream_timeline", tables_dir, out)
    runs = read_table(spark, tables_dir, "runs")
    timeline = windowed_timeline(clean_stream(spark, tables_dir, max_files_per_trigger), lateness)
    log = UpdateLog(out, timeline, ["file_id", "bucket_start"], lateness)
    (timeline.writeStream.outputMode("update").foreachBatch(log.add)
     .option("checkpointLocation", os.path.join(out, "_checkpoint")).trigger(availableNow=True)
     .start().awaitTermination())
    return ingest.of_valid_runs(log.read(spark), runs).select(
        "file_id", "bucket_start", "requests", "throughput", "avg_ms", "p95_ms", "error_rate", "active_users")


def stream_error_alerts(spark: SparkSession, tables_dir: str, lateness: str = DEFAULT_LATENESS,
                        out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for buckets whose error rate reaches the red band.

    Each batch appends only buckets not alerted before (the alert log is
    read back and anti-joined), so an alert is raised once, also across
    restarts.  The returned rows are the final values of alerted buckets.
    """
    out = job_folder(spark, "stream_alerts", tables_dir, out)
    alerts_path = os.path.join(out, "alerts")
    runs = read_table(spark, tables_dir, "runs")
    timeline = windowed_timeline(clean_stream(spark, tables_dir, max_files_per_trigger), lateness)
    log = UpdateLog(out, timeline, ["file_id", "bucket_start"], lateness)

    columns, key = ["file_id", "bucket_start", "requests", "error_rate"], ["file_id", "bucket_start"]
    alert_schema = "file_id long, bucket_start timestamp, requests long, error_rate double, batch_id int"

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.add(batch, batch_id)
        fresh = ingest.of_valid_runs(batch.filter(F.col("error_rate") >= RED_BAND_PCT).select(columns), runs)
        seen = _written(spark, alerts_path, alert_schema).filter(F.col("batch_id") != batch_id)
        _batch_writer(alerts_path)(fresh.join(seen.select(key), key, "left_anti"), batch_id)

    (timeline.writeStream.outputMode("update").foreachBatch(sink)
     .option("checkpointLocation", os.path.join(out, "_checkpoint")).trigger(availableNow=True)
     .start().awaitTermination())
    final = ingest.of_valid_runs(log.read(spark), runs).filter(F.col("error_rate") >= RED_BAND_PCT).select(columns)
    # Buckets that turned red before their run was registered are alerted now.
    missed = final.join(_written(spark, alerts_path, alert_schema).select(key), key, "left_anti").withColumn("batch_id", F.lit(-1))
    missed.write.mode("append").partitionBy("batch_id").parquet(alerts_path)
    return final


def stream_run_totals(spark: SparkSession, tables_dir: str, out: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals per run (requests, failures, mean and max latency); nothing is dropped."""
    out = job_folder(spark, "stream_totals", tables_dir, out)
    runs = read_table(spark, tables_dir, "runs")
    totals = (clean_stream(spark, tables_dir, max_files_per_trigger).groupBy("file_id")
              .agg(F.count(F.lit(1)).alias("total_requests"), F.count_if(~F.col("success")).alias("error_count"),
                   F.avg("elapsed").alias("_mean"), F.max("elapsed").alias("_max"))
              .select("file_id", "total_requests", "error_count", half_even(F.col("_mean"), 1).alias("avg_ms"),
                      trunc_long(F.col("_max")).alias("max_ms")))
    log = UpdateLog(out, totals, ["file_id"])
    (totals.writeStream.outputMode("update").foreachBatch(log.add)
     .option("checkpointLocation", os.path.join(out, "_checkpoint")).trigger(availableNow=True)
     .start().awaitTermination())
    return ingest.of_valid_runs(log.read(spark), runs)


def stream_ingest_samples(spark: SparkSession, tables_dir: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean arriving rows into a sample table partitioned by run, quarantining the rest.

    Each batch's rows land in ``batch_id`` partitions that a replay
    overwrites, so a restart neither loses nor doubles rows.  Rows without a
    valid run wait in ``pending``; once the run is registered they move to the
    partitions they would have had.
    """
    out = job_folder(spark, "stream_ingest", tables_dir, out)
    runs = read_table(spark, tables_dir, "runs")
    classified = ingest.classify_samples(sample_stream(spark, tables_dir, max_files_per_trigger), None)
    clean_path, rejected_path, pending_path = (os.path.join(out, name) for name in ("samples", "rejected", "pending"))
    valid = ingest.valid_run_ids(runs)

    def split(rows: DataFrame, *keep: str) -> tuple[DataFrame, DataFrame]:
        return (rows.filter(F.col("reason").isNull()).select(*ingest.CLEAN_COLUMNS, *keep),
                rows.filter(F.col("reason").isNotNull()).select(
                    "file_id", "reason", F.col("raw_time_stamp").alias("time_stamp"),
                    F.col("raw_elapsed").alias("elapsed"), F.col("raw_success").alias("success"), "label", *keep))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clean, rejected = split(ingest.of_valid_runs(batch, runs))
            _batch_writer(clean_path, ("file_id",))(clean, batch_id)
            _batch_writer(rejected_path, ("file_id",))(rejected, batch_id)
            _batch_writer(pending_path, ("file_id",))(batch.join(valid, "file_id", "left_anti"), batch_id)
        finally:
            batch.unpersist()

    _run(classified, os.path.join(out, "_checkpoint"), sink)
    with_batch = lambda rows: rows.withColumn("batch_id", F.lit(0)).schema
    clean_schema = with_batch(split(classified)[0])
    moved = _written(spark, clean_path, clean_schema).select("file_id", "batch_id").distinct()
    released = ingest.of_valid_runs(_written(spark, pending_path, with_batch(classified)), runs).join(
        moved, ["file_id", "batch_id"], "left_anti")
    # Samples last: their partitions tell what has been moved.
    clean, rejected = split(released, "batch_id")
    for rows, path in ((rejected, rejected_path), (clean, clean_path)):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_id", "batch_id").parquet(path))
    return _written(spark, clean_path, clean_schema).select(*ingest.CLEAN_COLUMNS)


def late_sample_audit(spark: SparkSession, tables_dir: str, lateness_ms: int = 10 * 60 * 1000) -> DataFrame:
    """Clean rows that arrive more than ``lateness_ms`` behind the newest event seen before them.

    Arrival order is the table's order, and the watermark is shared by all
    runs, as in the live timeline.  The newest event before a row is the
    newest of all earlier input partitions or of the earlier rows of its own.
    Rows carry their position, so the result does not depend on how they were
    joined and moved; a window holds one input partition, and only one row per
    input partition is ordered as a whole.  Result: per run and 10-second
    bucket holding late rows, how many there were and how far behind the
    watermark the worst one was.
    """
    runs = read_table(spark, tables_dir, "runs")
    raw = read_table(spark, tables_dir, "samples").withColumn("_seq", F.monotonically_increasing_id())
    rows = (of_open_runs(ingest.classify_samples(raw, None, keep=("_seq",)).filter(F.col("reason").isNull()), runs)
            .select("file_id", F.unix_millis("ts").alias("ms"), "_seq", F.shiftright("_seq", 33).alias("pid")))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("pid").agg(F.max("ms").alias("ms"))
              .select("pid", F.max("ms").over(earlier.orderBy("pid")).alias("start")))
    newest = F.greatest("start", F.max("ms").over(earlier.partitionBy("pid").orderBy("_seq")))
    late = (rows.join(starts, "pid").withColumn("behind_ms", newest - F.col("ms"))
            .filter(F.col("behind_ms") > lateness_ms))
    return (late.withColumn("bucket_start", F.timestamp_millis(F.col("ms") - F.pmod("ms", F.lit(BUCKET_MS))))
            .groupBy("file_id", "bucket_start")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max("behind_ms").alias("max_behind_ms")))
