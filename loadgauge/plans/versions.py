"""Tables that a job replaces as a whole: readers see the last complete version, never a mixture.

A job's folder holds two versions.  A new one is written over the older of
them, and a line in the manifest, added when all its tables are complete,
makes it the current one.  A job that fails half-way leaves the current
version as it was, and a rerun starts from an empty version, so nothing of an
earlier load remains in it.  The manifest also keeps the tables' schemas: a
table without rows can be read like any other.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = "version long, tables map<string,string>"


def _manifest(spark: SparkSession, folder: str) -> tuple[int, dict[str, str]]:
    """Number and schemas of the current version; 0 without one."""
    path = os.path.join(folder, "manifest")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path):
        return 0, {}
    last = spark.read.schema(MANIFEST_SCHEMA).parquet(path).orderBy("version", ascending=False).first()
    return (last.version, last.tables) if last else (0, {})


def _read(spark: SparkSession, folder: str, version: int, name: str, schema: T.StructType) -> DataFrame:
    table = spark.read.schema(schema).parquet(os.path.join(folder, f"version-{version % 2}", name))
    return table.select(*schema.names)


def read_current(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the current version below ``folder``; it stays readable until the load after the next one."""
    version, tables = _manifest(spark, folder)
    if name not in tables:
        raise ValueError(f"{folder} holds no complete version of {name}")
    return _read(spark, folder, version, name, T.StructType.fromJson(json.loads(tables[name])))


def spread_partitions(df: DataFrame, *by: str) -> DataFrame:
    """Deal small partitions to all shuffle tasks: opening a file for each takes longer than writing its rows."""
    # By a hash of the columns: Spark leaves out a repartition by columns that an earlier, coalesced shuffle has used.
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(*by))


class NewVersion:
    """The next version of a job's tables; one job at a time may write to a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.version = _manifest(spark, folder)[0] + 1
        self.tables: dict[str, str] = {}

    def write(self, name: str, df: DataFrame, *by: str, small: bool = False) -> DataFrame:
        """Write a table partitioned ``by`` columns, whose rows come together first, and read it back.

        Tasks get equal amounts of rows, or, if each partition is ``small``, about equal numbers of partitions.
        """
        together = spread_partitions(df, *by) if small else df.hint("rebalance", *by) if by else df
        writer = together.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(*by) if by else writer).parquet(os.path.join(self.folder, f"version-{self.version % 2}", name))
        self.tables[name] = df.schema.json()
        return _read(self.spark, self.folder, self.version, name, df.schema)

    def publish(self) -> None:
        """Make this the current version."""
        row = self.spark.createDataFrame([(self.version, self.tables)], MANIFEST_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.folder, "manifest"))
