"""The current rows of a stream's aggregates, from the updates that each batch writes.

Updates are kept by epochs of a fixed number of batches.  The last batch of
an epoch sums it up: rows of closed windows, which no later batch can change,
go to ``closed`` once and for all; all others to ``open``, which starts the
next epoch.  A reader takes ``closed``, the last ``open`` and the updates since
then, so what it reads grows with the result and not with the number of
batches.  A batch that is replayed after a restart writes the same folders again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadgauge.operators.metrics import BUCKET_MS

EPOCH_BATCHES = 20


class UpdateLog:
    """Updates below ``folder`` of the aggregate ``rows``, one current row for each of ``keys``.

    With a ``lateness``, rows hold ten-second windows by ``bucket_start``.  A
    window is closed once another starts more than the lateness after its
    end: the stream's watermark has then passed it.  Without, no row is final.
    """

    def __init__(self, folder: str, rows: DataFrame, keys: list[str], lateness: str | None = None):
        self.folder, self.keys, self.lateness = folder, keys, lateness
        self.schema = T.StructType([*rows.schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("epoch", T.LongType())])

    def _hadoop(self, spark: SparkSession, path: str):
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _exists(self, spark: SparkSession, *path: str) -> bool:
        files, hadoop_path = self._hadoop(spark, os.path.join(self.folder, *path))
        return files.exists(hadoop_path)

    def _read(self, spark: SparkSession, *path: str) -> DataFrame:
        if not self._exists(spark, *path):
            return spark.createDataFrame([], self.schema)
        return (spark.read.schema(self.schema).option("basePath", os.path.join(self.folder, path[0]))
                .parquet(os.path.join(self.folder, *path)).select(*self.schema.names))

    def _latest(self, spark: SparkSession, epoch: int) -> DataFrame:
        """Last row of each key that was still open when ``epoch`` began, or was updated in it."""
        rows = self._read(spark, "open", f"epoch={epoch - 1}").union(self._read(spark, "updates", f"epoch={epoch}"))
        order = Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
        return rows.withColumn("_nth", F.row_number().over(order)).where("_nth = 1").drop("_nth")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Write the updates of a batch; the last one of an epoch also sums it up."""
        spark, epoch = batch.sparkSession, batch_id // EPOCH_BATCHES
        batch.write.mode("overwrite").parquet(os.path.join(self.folder, "updates", f"epoch={epoch}", f"batch_id={batch_id}"))
        if (batch_id + 1) % EPOCH_BATCHES:
            return
        rows, closed = self._latest(spark, epoch).drop("epoch"), F.lit(False)
        if self.lateness:
            # The next batch drops late rows by the watermark of this one, which earlier batches have set.
            newest = rows.where(F.col("batch_id") < batch_id).agg(F.max("bucket_start")).first()[0]
            end = F.col("bucket_start") + F.expr(f"interval {BUCKET_MS} milliseconds") + F.expr(f"interval {self.lateness}")
            closed = F.coalesce(end <= F.lit(newest).cast("timestamp"), F.lit(False))
        for kind, some in (("closed", closed), ("open", ~closed)):
            rows.where(some).write.mode("overwrite").parquet(os.path.join(self.folder, kind, f"epoch={epoch}"))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        if not self._exists(spark, "updates"):
            return spark.createDataFrame([], self.schema).drop("batch_id", "epoch")
        files, updates = self._hadoop(spark, os.path.join(self.folder, "updates"))
        epoch = max(int(s.getPath().getName().split("=")[1]) for s in files.listStatus(updates) if "=" in s.getPath().getName())
        whole = self._exists(spark, "open", f"epoch={epoch}", "_SUCCESS")
        current = self._read(spark, "open", f"epoch={epoch}") if whole else self._latest(spark, epoch)
        closed = self._read(spark, "closed").where(F.col("epoch") <= (epoch if whole else epoch - 1))
        return closed.union(current).drop("batch_id", "epoch")
