"""Spark session settings and the shared output location.

Jobs that persist tables write below the folder that the cluster names in
``spark.checkpoint.dir``; that folder is shared by every executor, so a lost
executor never takes written output with it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for epoch conversions and
# clock labels, adaptive execution for runtime re-planning (skew splitting,
# partition coalescing, broadcast conversion) and dynamic partition overwrite
# so that rewriting a run replaces only that run's partition.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "loadgauge", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Spark keeps each application's own checkpoints in a random sub-folder of
    it; job outputs and stream checkpoints live beside those, in the folder
    itself, so a new session finds what an earlier one wrote and a restarted
    stream resumes.  A cluster session without the setting is an error: jobs
    never fall back to a machine-local folder there.  A local-mode session
    (one machine, so a local folder is shared by every task) gets a fresh
    temporary folder.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        jdir = sc._jsc.sc().getCheckpointDir()
    app_dir = sc._jvm.org.apache.hadoop.fs.Path(str(jdir.get()))
    return str(app_dir.getParent().toString())


def use_utc(spark: SparkSession) -> None:
    """Jobs read and label time in UTC (bucket clocks, report time stamps)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Version of the folder layout the jobs write.  Outputs and stream
# checkpoints of another layout live in another folder and are left alone.
OUTPUT_LAYOUT = 4


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder for ``job`` over the tables in ``source``.

    The same job over the same source always lands in the same folder, so a
    rerun overwrites (per run partition) instead of piling up copies.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "loadgauge", f"layout-{OUTPUT_LAYOUT}", tag, job)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and read it back.

    Cuts the lineage of a table that several later actions reuse, computing
    it exactly once (a reliable checkpoint would compute it a second time to
    save it), and keeps it in the shared folder, so losing an executor loses
    nothing.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for a cluster reading ``input_bytes`` of request logs.

    Input splits of ``target_partition_bytes`` keep each scan task's rows
    well inside executor memory.  Most shuffles here carry map-side combined
    rows (histograms, counts), far fewer bytes than the input, so the shuffle
    starts with one partition per eight input splits, between 200 and
    50,000 (the map-output block count grows with splits times partitions);
    adaptive execution coalesces small partitions and splits skewed ones.
    Pass the result as ``build_session(..., extra=scale_settings(n))``.
    """
    splits = max(1, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(min(50_000, max(200, splits // 8))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


# File that marks a folder as written by these jobs.  Jobs replace tables
# only inside folders that carry it, so a folder that holds anything else is
# never emptied.
OUTPUT_MARKER = "_LOADGAUGE_OUTPUT"


def job_folder(spark: SparkSession, job: str, source: str, out: str | None = None) -> str:
    """The folder a job writes its tables into, claimed for the job.

    ``out`` when given, else the job's stable folder under the checkpoint
    folder.  A folder that already holds files but not the marker was not
    made by these jobs; it is refused rather than overwritten.  Tables are written
    into sub-folders, so rewriting a table never removes the marker.
    """
    folder = out or output_dir(spark, job, source)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marker = jvm.org.apache.hadoop.fs.Path(path, OUTPUT_MARKER)
    if fs.exists(path):
        if not fs.exists(marker) and len(fs.listStatus(path)) > 0:
            raise RuntimeError(f"{folder} holds files these jobs did not write; choose another folder")
    else:
        fs.mkdirs(path)
    if not fs.exists(marker):
        fs.create(marker, False).close()
    return folder
