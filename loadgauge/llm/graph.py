"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgauge.llm.storage import stored


def components(links: DataFrame, folder: str, name: str = "components") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of ``links`` (a, b).

    In each round a node takes the smallest label among itself and its
    neighbours, and then the label of that label, so that long chains shrink
    by half.  Labels are minima of aggregations, combined before the shuffle;
    a node with very many neighbours is never gathered in one task.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), folder, f"{name}-links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")), folder, f"{name}-0")
    turn = 0
    while True:
        turn += 1
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        of = labels.select(F.col("node").alias("low"), F.col("component").alias("jump"))
        changed = stored(lower.join(of, "low").select("node", "old", F.least("low", "jump").alias("component")),
                         folder, f"{name}-{turn}")
        labels = changed.select("node", "component")
        if changed.where("old <> component").isEmpty():
            return labels
