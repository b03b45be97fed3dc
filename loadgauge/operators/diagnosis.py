"""What changed between runs and when a run kept failing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgauge.operators.insights import BAND_RED_PCT
from loadgauge.operators.joins import bounded_broadcast
from loadgauge.operators.metrics import BUCKET_MS, bucket_start, error_rate
from loadgauge.operators.profile import latency_slice

# Two-sided 1 % limit of the standard normal distribution.
SHIFT_Z = 2.576
# Histogram rows that one task compares.
TASK_ROWS = 400_000


def _big(count: Column) -> Column:
    """Counts whose products are exact far beyond 64 bits."""
    return count.cast("decimal(20,0)")


def previous_runs(endpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """For each run and label, the runs of the suite that hit the label just before and just after (null if none)."""
    order = Window.partitionBy("suite", "label").orderBy("uploaded_at", "file_id")
    return (endpoints.join(bounded_broadcast(runs.select("file_id", "suite", "uploaded_at")), "file_id")
            .select("file_id", "label", F.lag("file_id").over(order).alias("before"), F.lead("file_id").over(order).alias("after")))


def latency_shifts(hist: DataFrame, runs: DataFrame) -> DataFrame:
    """Whether each endpoint got slower or faster than in the suite's previous run that hit it, or only by chance.

    ``hist`` is a written ``latency_histogram``; it is read twice.  The
    rank-sum test compares all latencies of both runs: ``slower_share`` is the
    share of pairs in which this run's request took longer, equal ones
    counting half, and ``z`` its deviation from one half in standard errors
    (null, and no change, if all latencies are equal).

    A histogram row takes part in two comparisons: with the run before and
    with the run after.  Pairs are counted from running totals inside slices
    of latencies, which the totals of the lower slices complete, so no task
    needs all latencies of an endpoint.  The number of tasks follows the
    number of histogram rows, so that each holds about as much at every size.
    """
    tasks = max(int(hist.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-2 * hist.count() // TASK_ROWS))
    hist = hist.where(F.col("label").isNotNull()).select("file_id", "label", "elapsed", "requests")
    near = previous_runs(hist.select("file_id", "label").distinct(), runs)
    none = F.lit(0).cast("long")
    sides = F.array(F.struct(F.col("file_id").alias("run"), F.col("before").alias("prev"), F.col("requests").alias("new"), none.alias("old")),
                    F.struct(F.col("after").alias("run"), F.col("file_id").alias("prev"), none.alias("new"), F.col("requests").alias("old")))
    rows = (hist.join(bounded_broadcast(near), ["file_id", "label"]).select("label", "elapsed", F.inline(sides))
            .where("run is not null and prev is not null").withColumn("slice", latency_slice(F.col("elapsed"))))
    pair, part = ["run", "prev", "label"], ["run", "prev", "label", "slice"]
    values = rows.repartition(tasks, *part).groupBy(*part, "elapsed").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    lower = Window.partitionBy(*part).orderBy("elapsed").rowsBetween(Window.unboundedPreceding, -1)
    ties = _big(F.col("new") + F.col("old"))
    # Twice the number of pairs, so that halves stay whole.
    slices = (values.withColumn("below", F.coalesce(F.sum("old").over(lower), none)).groupBy(*part).agg(
        F.sum("new").alias("new"), F.sum("old").alias("old"),
        F.sum(_big(F.col("new")) * _big(F.col("below") * 2 + F.col("old"))).alias("pairs"),
        F.sum(ties * ties * ties - ties).alias("ties")))
    lower = Window.partitionBy(*pair).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (slices.repartition(tasks, *pair).withColumn("below", F.coalesce(F.sum("old").over(lower), none)).groupBy(*pair).agg(
        F.sum("new").alias("n"), F.sum("old").alias("m"),
        F.sum(F.col("pairs") + _big(F.col("new")) * _big(F.col("below") * 2)).alias("pairs"), F.sum("ties").alias("ties")))
    both, product = _big(F.col("n") + F.col("m")), _big(F.col("n")) * _big(F.col("m"))
    spread = (both * both * both - both - F.col("ties")).cast("double")
    size = both.cast("double")
    error = F.sqrt(product.cast("double") / 12 * spread / (size * (size - 1)))
    z = F.when(spread > 0, (F.col("pairs") - product).cast("double") / 2 / error)
    return totals.withColumn("z", z).select(
        F.col("run").alias("file_id"), "label", F.col("prev").alias("prev_file_id"), "n", "m",
        (F.col("pairs").cast("double") / 2 / product.cast("double")).alias("slower_share"), "z",
        F.when(F.col("z") > SHIFT_Z, "slower").when(F.col("z") < -SHIFT_Z, "faster").otherwise("none").alias("change"))


def bucket_outcomes(clean: DataFrame) -> DataFrame:
    """Requests and failures per run, ten-second bucket, response code and label."""
    return clean.groupBy("file_id", bucket_start("ts").alias("bucket_start"), "response_code", "label").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("success")).alias("failures"))


def failure_episodes(outcomes: DataFrame) -> DataFrame:
    """Periods in which a run's error rate stayed in the red band, with the code and endpoint behind most failures.

    ``outcomes`` is a written ``bucket_outcomes``; it is read twice.  Buckets
    without requests do not end an episode.  Of equally frequent codes or
    labels the smallest is named; ``top_label`` is null if no failure has one.
    """
    buckets = outcomes.groupBy("file_id", "bucket_start").agg(F.sum("requests").alias("requests"), F.sum("failures").alias("failures"))
    order = Window.partitionBy("file_id").orderBy("bucket_start")
    red = error_rate(F.col("failures"), F.col("requests")) >= BAND_RED_PCT
    # All failing buckets between two others share the number of others before them.
    failing = (buckets.withColumn("red", red).withColumn("episode", F.count_if(~F.col("red")).over(order))
               .where("red").drop("red"))
    episodes = failing.groupBy("file_id", "episode").agg(
        F.min("bucket_start").alias("episode_start"), F.timestamp_millis(F.unix_millis(F.max("bucket_start")) + BUCKET_MS).alias("episode_end"),
        F.sum("requests").alias("requests"), F.sum("failures").alias("failures"))
    causes = F.array(F.struct(F.lit("code").alias("kind"), F.col("response_code").alias("name")),
                     F.struct(F.lit("label").alias("kind"), F.col("label").alias("name")))
    failed = (outcomes.where("failures > 0").select("file_id", "bucket_start", "failures", F.inline(causes)).where("name is not null")
              .join(failing.select("file_id", "bucket_start", "episode"), ["file_id", "bucket_start"])
              .groupBy("file_id", "episode", "kind", "name").agg(F.sum("failures").alias("count")))

    def top(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct((-F.col("count")).alias("order"), "name")))["name"]

    tops = failed.groupBy("file_id", "episode").agg(top("code").alias("top_code"), top("label").alias("top_label"))
    return episodes.join(tops, ["file_id", "episode"]).select(
        "file_id", "episode_start", "episode_end", "requests", "failures", "top_code", "top_label")
