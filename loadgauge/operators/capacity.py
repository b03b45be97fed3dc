"""How systems behave under load, whether runs reached theirs, and what to call them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgauge.functions.numeric import half_even
from loadgauge.operators import profile as prof
from loadgauge.operators.joins import bounded_broadcast
from loadgauge.operators.metrics import BUCKET_MS, bucket_start

DEFAULT_LABEL_NAME_CHARS = 18


def bucket_histogram(clean: DataFrame) -> DataFrame:
    """Latency histogram of each run and ten-second bucket."""
    return prof.histogram(clean.withColumn("bucket_start", bucket_start("ts")), ["file_id", "bucket_start"])


def capacity_curve(hist: DataFrame, runs: DataFrame, spread: bool = False) -> DataFrame:
    """Throughput, latency and errors per suite and number of concurrent users.

    ``hist`` is a ``bucket_histogram``; all buckets of a suite with the same
    number of users count as one, so percentiles are exact.  Buckets that do
    not tell their users are left out.  With ``spread``, pass a written table.
    """
    buckets = (hist.groupBy("file_id", "bucket_start").agg(F.max("threads_max").alias("active_users")).where("active_users > 0")
               .join(bounded_broadcast(runs.select("file_id", "suite")), "file_id"))
    level = ["suite", "active_users"]
    times = buckets.groupBy(*level, "file_id").agg(F.count(F.lit(1)).alias("buckets")).groupBy(*level).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("buckets").alias("buckets"))
    merged = prof.merge_histograms(hist.join(buckets, ["file_id", "bucket_start"]), level)
    seconds = F.lit(BUCKET_MS / 1000.0) * F.col("buckets")
    return prof.profile(merged, level, {"p95_ms": 9500}, spread=spread).join(times, level).select(
        *level, "runs", "buckets", F.col("n").alias("requests"), half_even(F.col("n") / seconds, 2).alias("throughput_rps"),
        half_even(F.col("mean_ms"), 1).alias("avg_ms"), "p95_ms",
        half_even(F.lit(100.0) * F.col("failures") / F.col("n"), 2).alias("error_rate_pct"))


def load_attainment(runs: DataFrame, summary: DataFrame, clean: DataFrame) -> DataFrame:
    """Peak users and duration of each planned run against its plan, and how long it took to reach full load.

    A share is null without a positive plan, or where users were not recorded.
    """
    planned = runs.where("virtual_users is not null or duration_min is not null").select(
        "file_id", F.col("virtual_users").alias("planned_users"), (F.lit(60) * F.col("duration_min").cast("long")).alias("planned_seconds"))
    wanted = planned.where("planned_users > 0").select("file_id", "planned_users")
    full = (clean.join(bounded_broadcast(wanted), "file_id").groupBy("file_id").agg(
        F.min(F.unix_millis("ts")).alias("first"),
        F.min(F.when(F.col("all_threads") >= F.col("planned_users"), F.unix_millis("ts"))).alias("reached")))

    def share(value: str, plan: str):
        return F.when(F.col(plan) > 0, half_even(F.lit(100.0) * F.col(value) / F.col(plan), 1))

    return (summary.select("file_id", F.nullif("max_users", F.lit(0)).alias("peak_users"), "duration_seconds")
            .join(planned, "file_id").join(full, "file_id", "left").select(
                "file_id", "planned_users", "peak_users", share("peak_users", "planned_users").alias("users_pct"),
                "planned_seconds", "duration_seconds", share("duration_seconds", "planned_seconds").alias("duration_pct"),
                ((F.col("reached") - F.col("first")) / 1000.0).alias("full_load_after_s")))


def default_run_labels(runs: DataFrame) -> DataFrame:
    """A label for each uploaded file that needs none of its own: its place in the suite and the start of its name."""
    position = F.row_number().over(Window.partitionBy("suite").orderBy("uploaded_at", "file_id"))
    name = F.substring(F.substring_index("file_path", "/", -1), 1, DEFAULT_LABEL_NAME_CHARS)
    return runs.select("file_id", "suite", position.alias("position"), name.alias("name")).select(
        "file_id", "suite", "position", F.concat(F.lit("Run "), "position", F.lit(": "), "name").alias("default_label"))
