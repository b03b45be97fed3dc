"""Mixing sources to target weights along a training schedule.

Each source gets a share of the training words.  Its weight changes linearly
over the run; the integral of that schedule says how many of its words are
due by any time.  Inverting the integral turns a document's place in its
source into a training position, and sorting by position gives the order in
which documents are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Each source is cut into 2**SLICE_BITS ranges of hash values for running sums.
SLICE_BITS = 10


def word_count(text: Column) -> Column:
    """Words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights=(5, 2, 1), ramps=(-0.5, 0.0, 0.5), most: int = 3) -> DataFrame:
    """``target`` words and schedule ``ramp`` for each row of (source, source_size).

    Sources in code point order, null last, take ``weights`` and ``ramps`` in
    turn.  Together they get as many words as all sources have.  No target
    exceeds ``most`` times its source; what is above goes to the others by
    weight.  In ascending order of ``limit / weight`` the sources at their
    limit come first, so running sums give the share of the rest.
    """
    pick = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]),
                                       ((F.col("place") - 1) % len(values) + 1).cast("int"))
    ranked = (totals.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
              .withColumn("weight", pick(weights)).withColumn("ramp", pick(ramps))
              .withColumn("limit", F.col("source_size") * most)
              .withColumn("tightness", F.col("limit") / F.col("weight")))
    everything = Window.partitionBy()
    before = Window.orderBy("tightness", "place").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("tightness", "place").rowsBetween(0, Window.unboundedFollowing)
    shared = (ranked
              .withColumn("per_weight", (F.sum("source_size").over(everything)
                                         - F.coalesce(F.sum("limit").over(before), F.lit(0)))
                          / F.sum("weight").over(rest))
              .withColumn("full", F.col("tightness") <= F.col("per_weight"))
              .withColumn("level", F.min_by("per_weight", F.when(~F.col("full"), F.struct("tightness", "place")))
                          .over(everything)))
    return shared.select("source", "source_size", "ramp",
                         F.when(F.col("full"), F.col("limit").cast("double"))
                         .otherwise(F.col("level") * F.col("weight")).alias("target"))


def due_time(share: Column, ramp: Column) -> Column:
    """Time in 0..1 by which ``share`` of a source's words are due.

    The weight runs from ``1 - ramp`` to ``1 + ramp``, so by time t the share
    ``(1 - ramp) t + ramp t^2`` is due; this is its inverse.
    """
    start = 1 - ramp
    return 2 * share / (start + F.sqrt(start * start + 4 * ramp * share))


def mix_sources(docs: DataFrame, weights=(5, 2, 1), ramps=(-0.5, 0.0, 0.5), most: int = 3) -> DataFrame:
    """Every row of ``docs`` with its part in the mix.

    Adds ``size`` (words), ``source_size``, the source's ``target``,
    ``positions`` (one training position in 0..1 for each time the document
    is read, none if it is left out) and ``taken`` (size times readings).
    Columns of ``docs`` with these names are replaced.

    A source's documents follow each other in hash order, again and again
    until its target is reached; a document is read while the middle of it
    lies before the target.  So each source comes within half a document of
    its target, and reruns agree.  Null and empty texts have size 0 and are
    never read.  Repeated rows count each time.  Running sums are taken per
    range of hash values, so a source with most of the rows is spread over
    ``2**SLICE_BITS`` of them.
    """
    added = ("size", "source_size", "target", "positions", "taken")
    kept = [c for c in docs.columns if c.lower() not in added]
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    # Numbered names cannot clash, and columns that nobody reads later are not shuffled.
    own = {f"_{i}": c for i, c in enumerate(kept)}
    sized = docs.select(
        *[F.col(f"`{c}`").alias(name) for name, c in own.items()], F.col("source"), F.col("doc_id"),
        word_count(F.col("text")).alias("size"), hashed.alias("place"),
        F.shiftright(hashed, 63 - SLICE_BITS).alias("slice"))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    totals = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = (slices.withColumn("earlier", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
            .join(source_targets(totals, weights, ramps, most).withColumnRenamed("source", "of_source"),
                  F.col("source").eqNullSafe(F.col("of_source")))
            .select(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"),
                    "earlier", "source_size", "target", "ramp"))
    within = (Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = (sized.withColumn("so_far", F.sum("size").over(within))
              .join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
              .withColumn("middle", F.col("earlier") + F.col("so_far") - F.col("size") / 2)
              .withColumn("readings", F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(
                  F.lit(most), F.floor((F.col("target") - F.col("middle")) / F.col("source_size")) + 1)))
                  .otherwise(0).cast("int")))
    times = F.transform(F.sequence(F.lit(1), F.col("readings")), lambda n: due_time(
        ((n - 1) * F.col("source_size") + F.col("middle")) / F.col("target"), F.col("ramp")))
    return placed.select(*[F.col(name).alias(c) for name, c in own.items()], "size", "source_size", "target",
                         F.when(F.col("readings") > 0, times).otherwise(F.array().cast("array<double>"))
                         .alias("positions"),
                         (F.col("size") * F.col("readings")).alias("taken"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per reading of a document, range-sorted by its ``position``."""
    return (mixed.withColumn("position", F.explode("positions")).drop("positions")
            .orderBy("position", "doc_id"))
