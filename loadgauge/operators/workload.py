"""How users move through a system, learned from request logs."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgauge.operators.ingest import classify_samples
from loadgauge.operators.joins import bounded_broadcast

# Requests of one user are ordered within stretches of this length, so that a
# user who sent most requests of a log is spread over many tasks.
STRETCH_MS = 3_600_000


def user_requests(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Clean requests with a user and a label, each stored row once: ``file_id``, ``user``, ``stretch``, ``at_ms``, ``elapsed``, ``label``.

    They arrive partitioned by user and stretch.
    """
    # Columns that cleaning changes or drops, but which tell rows apart.
    other = F.struct("response_code", "data_type", "bytes", "all_threads", "grp_threads", "latency").alias("other")
    rows = classify_samples(samples.where("thread_name is not null and label is not null").select("*", other), runs, keep=("thread_name", "other"))
    rows = rows.where("reason is null").withColumns({
        "at_ms": F.unix_millis("ts"), "grp_threads": F.col("other.grp_threads").try_cast("bigint"), "latency": F.col("other.latency").try_cast("bigint")})
    # Numbers are moved as numbers, which are smaller than texts. Only a row with one written otherwise, such as "+5" or "1.50", takes its texts along.
    numbers = {"raw_time_stamp": F.col("at_ms"), "raw_elapsed": F.col("elapsed").try_cast("bigint"), "other.bytes": F.col("bytes"),
               "other.all_threads": F.col("all_threads"), "other.grp_threads": F.col("grp_threads"), "other.latency": F.col("latency")}
    plain = reduce(and_, [F.col(text).eqNullSafe(number.cast("string")) for text, number in numbers.items()])
    # Columns that seldom change stand together, where they compress best.
    rows = rows.select(
        "file_id", "label", "other.response_code", "response_message", "other.data_type", "raw_success", F.when(~plain, F.struct(*numbers)).alias("texts"),
        F.floor(F.col("at_ms") / STRETCH_MS).alias("stretch"), F.col("thread_name").alias("user"), "all_threads", "grp_threads", "at_ms", "elapsed", "latency", "bytes")
    return (rows.repartition("file_id", "user", "stretch").dropDuplicates()
            .select("file_id", "user", "stretch", "at_ms", "elapsed", "label"))


def user_steps(requests: DataFrame) -> DataFrame:
    """``file_id``, ``from_label``, ``to_label`` and ``pause_ms`` of every request of ``user_requests``.

    The first request of a user comes from null.  The request before the first
    one of a stretch is the last one of the user's earlier stretches; only
    these outer requests are brought together per user.
    """
    order = ["at_ms", "elapsed", "label"]
    sent = F.struct("label", (F.col("at_ms") + F.col("elapsed")).alias("end_ms"))
    stretch = Window.partitionBy("file_id", "user", "stretch").orderBy(*order)
    rows = requests.select("*", F.lag(sent).over(stretch).alias("before"), F.lead("at_ms").over(stretch).isNull().alias("last"))
    outer = rows.where("before is null or last").withColumn(
        "earlier", F.lag(sent).over(Window.partitionBy("file_id", "user").orderBy("stretch", *order)))
    steps = rows.where("before is not null").select("file_id", "before", "label", "at_ms").union(
        outer.where("before is null").select("file_id", "earlier", "label", "at_ms"))
    return steps.select("file_id", F.col("before.label").alias("from_label"), F.col("label").alias("to_label"),
                        F.greatest(F.col("at_ms") - F.col("before.end_ms"), F.when(F.col("before").isNotNull(), 0.0)).alias("pause_ms"))


def workload_model(steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Which endpoint follows which in each suite, how often and after what mean pause.

    ``share`` is the part of all steps from the same endpoint; users' first
    requests come from null, without a pause.
    """
    counted = (steps.join(bounded_broadcast(runs.select("file_id", "suite")), "file_id").groupBy("suite", "from_label", "to_label")
               .agg(F.count(F.lit(1)).alias("steps"), F.avg("pause_ms").alias("avg_pause_ms")))
    return counted.select("suite", "from_label", "to_label", "steps",
                          (F.col("steps") / F.sum("steps").over(Window.partitionBy("suite", "from_label"))).alias("share"), "avg_pause_ms")
