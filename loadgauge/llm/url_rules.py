"""Allow and block rules for URLs, matched by a sorted sweep over key intervals.

A URL's canonical key is its host with the labels reversed, followed by its
path (``www.example.com/en/`` becomes ``com.example.www/en/``).  All keys that
start with a rule's key form one interval of the key order, and the intervals
of two rules are nested or disjoint.  Sorting interval bounds and URL keys
together therefore lets one pass keep a stack of open rules: the running
number of open intervals is the stack's height, and the rule opened last at
that height is its top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# How an interval's end, its start and a URL sort when their keys are equal.
CLOSE, OPEN, VISIT = 0, 1, 2
# Sweeps for each top-level label, and the most URLs in one of them beyond that.
LEAST_SLICES, SLICE_ROWS = 64, 200_000


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """Path between the host and the first ``?`` or ``#``; may be empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               slices: int | None = None) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all subdomains when the URL's path starts with the rule's path; of
    several, the longest (then the one with the longer host) wins.  A rule
    given twice blocks if either does.  A URL that no rule fits, also a null
    one or one without ``://``, has a null ``rule`` and the verdict
    ``default``.  Columns of ``pages`` with the result's names are replaced;
    repeated rows stay repeated.

    Rows are dealt evenly over ``slices`` sweeps per top-level label, each of
    which has that label's rules, so that neither a frequent host nor a
    frequent URL ends up in one task.  By default, their number grows with
    that of the rows.
    """
    slices = slices or max(LEAST_SLICES, pages.count() // SLICE_ROWS)
    rules = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("labels", _labels(F.col("host"))))
    deepest = rules.agg(F.max(F.size("labels"))).first()[0] or 1

    bound = F.concat(F.array_join("labels", "."), F.col("path")).cast("binary")
    bounds = rules.select(
        F.col("labels")[0].alias("site"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
        F.struct("host", "path", "verdict").alias("opened"),
        F.explode(F.array(
            F.struct(bound.alias("key"), F.lit(OPEN).alias("event"), F.lit(1).alias("step")),
            # No UTF-8 text holds the byte FF: this sorts after all keys with the prefix.
            F.struct(F.concat(bound, F.lit(b"\xff")).alias("key"), F.lit(CLOSE).alias("event"),
                     F.lit(-1).alias("step")))).alias("bound"),
    ).select("site", "slice", "bound.*",
             # Where a rule closes, the last one opened at the height below is the top again.
             F.when(F.col("bound.event") == OPEN, F.col("opened")).alias("opened"),
             F.lit(None).cast("long").alias("row_no"))

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in kept], url_host(F.col(url)).alias("host"),
                 url_path(F.col(url)).alias("path")).alias("page"),
        F.monotonically_increasing_id().alias("row_no"))
    labels = _labels(F.col("page.host"))
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest)))
    # One key for the host and each of its parent domains that a rule could name.
    visits = rows.select(
        labels[0].alias("site"), F.pmod("row_no", F.lit(slices)).cast("int").alias("slice"),
        F.explode(F.transform(depths, lambda n: F.concat(
            F.array_join(F.slice(labels, F.lit(1), n), "."), F.col("page.path")).cast("binary"))).alias("key"),
        F.lit(VISIT).alias("event"), F.lit(0).alias("step"), "row_no", "page")

    sweep = Window.partitionBy("site", "slice").orderBy("key", "event")
    slot = Window.partitionBy("site", "slice", "height").orderBy("key", "event")
    swept = (visits.unionByName(bounds, allowMissingColumns=True)
             .withColumn("height", F.sum("step").over(sweep.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("top", F.last("opened", ignorenulls=True)
                         .over(slot.rowsBetween(Window.unboundedPreceding, 0)))
             .where(F.col("event") == VISIT)
             .withColumn("top", F.when(F.col("height") > 0, F.col("top"))))
    longest = F.struct(F.length("top.host") + F.length("top.path"), F.length("top.host"))
    best = swept.groupBy("site", "slice", "row_no").agg(
        F.first("page").alias("page"),
        F.max_by("top", F.when(F.col("top").isNotNull(), longest)).alias("best"))
    return best.select("page.*", F.concat("best.host", "best.path").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
