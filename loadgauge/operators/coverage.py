"""Which documented REST operations the load tests have exercised.

A label of a request log hits an operation if both are equal, or if the
operation's path template fits it.  Templates are found through an index: an
operation is stored under the places of its path parameters and the text of
all other parts.  A label is looked up once for each set of places that
occurs among templates with as many parts, never against every operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgauge.operators import catalog
from loadgauge.operators.joins import bounded_broadcast


def latest_openapi(docs: DataFrame) -> DataFrame:
    """The last stored OpenAPI document of each service that is an object, with its canonical JSON."""
    read = catalog.with_canonical(docs.where(F.col("kind").isin(*catalog.OPENAPI_KINDS))).where("json is not null")
    return read.groupBy("service").agg(F.max(F.struct("fetched_at", "doc_id", "kind", "json")).alias("last")).select(
        "service", "last.doc_id", "last.kind", "last.json", F.lit(None).cast("string").alias("error"))


def _key(parts: Column, places: Column) -> Column:
    """Text of all parts but those at ``places``; the length of each keeps different parts apart."""
    kept = F.filter(parts, lambda _, i: ~F.array_contains(places, i))
    return F.array_join(F.transform(kept, lambda part: F.concat_ws(":", F.length(part), part)), "/")


def match_labels(labels: DataFrame, operations: DataFrame) -> DataFrame:
    """``service``, ``operation`` and ``label`` for each label (label) that hits an operation (service, operation).

    Labels and operations are split at ``/``.  A part of an operation that is
    wholly in braces takes any part but an empty one; all others must be
    equal.  A label equal to an operation of a service hits no other there.
    """
    exact = labels.join(bounded_broadcast(operations), F.col("label") == F.col("operation"))
    parts = F.split("operation", "/", -1)
    places = F.filter(F.transform(parts, lambda part, i: F.when(part.rlike(r"^\{[^{}]*\}$"), i)), lambda i: i.isNotNull())
    templates = (operations.select("service", "operation", parts.alias("parts"), places.alias("places")).where(F.size("places") > 0)
                 .select("service", "operation", F.size("parts").alias("length"), "places", _key(F.col("parts"), F.col("places")).alias("key")))
    shapes = templates.select("length", "places").distinct()
    wanted = (labels.select("label", F.split("label", "/", -1).alias("parts")).withColumn("length", F.size("parts"))
              .join(bounded_broadcast(shapes), "length")
              .where(~F.exists("places", lambda i: F.get(F.col("parts"), i) == ""))
              .select("label", "length", "places", _key(F.col("parts"), F.col("places")).alias("key")))
    fitting = wanted.join(bounded_broadcast(templates), ["length", "places", "key"]).select("service", "operation", "label")
    exact = exact.select("service", "operation", "label")
    return exact.union(fitting.join(exact.select("service", "label"), ["service", "label"], "left_anti").select(*exact.columns))


def api_test_coverage(docs: DataFrame, clean: DataFrame) -> DataFrame:
    """Requests and runs that hit each operation of each service's last OpenAPI document.

    Only a label's text before the first ``?`` counts.  Runs name no service,
    so every label is tried on all.  Operations without a test stay, with 0.
    """
    latest = latest_openapi(docs)
    operations = (catalog.openapi_endpoints(latest).select("doc_id", F.concat_ws(" ", "method", "path").alias("operation")).distinct()
                  .join(latest.select("service", "doc_id"), "doc_id"))
    hits = (clean.where("label is not null").groupBy(F.substring_index("label", "?", 1).alias("label"), "file_id")
            .agg(F.count(F.lit(1)).alias("requests")))
    matched = match_labels(hits.select("label").distinct(), operations.select("service", "operation"))
    tested = (hits.join(matched, "label").groupBy("service", "operation", "file_id").agg(F.sum("requests").alias("requests"))
              .groupBy("service", "operation").agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("runs")))
    return operations.join(tested, ["service", "operation"], "left").select(
        "service", "doc_id", "operation", F.coalesce("requests", F.lit(0)).alias("requests"), F.coalesce("runs", F.lit(0)).alias("runs"))
