"""Model-written run analyses: parsing, ranking, grouping and alert rows.

Replies arrive as raw text per run.  Strict JSON validity cannot be decided
by Spark's lenient JSON reader (it accepts single quotes and trailing text),
so one small Arrow-batched function reads each reply with Python's JSON
parser and hands back canonical JSON; everything after that -- exploding,
ranking, counting, tagging -- is plain DataFrame work.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from loadgauge.functions.text import FENCE, encodable, fixed_decimals, py_float_text, thousands
from loadgauge.operators.insights import band, verdict

# Fixed analysis used when a reply is not valid.
FALLBACK_VERDICT = "warning"
FALLBACK_HEADLINE = "Analysis could not be fully parsed — raw output available."
FALLBACK_NEXT_STEPS = ("Review the raw AI output above", "Re-run the analysis")
FALLBACK_TITLE = "Analysis parsing error"
FALLBACK_DESCRIPTION_CHARS = 500

FINDING_TYPES = ("bottleneck", "recommendation", "strength", "warning")
FINDING_FIELDS = ("type", "title", "description", "endpoint", "severity")
FINDINGS_SCHEMA = "array<struct<type:string,title:string,description:string,endpoint:string,severity:string>>"

# Root causes tagged on bottleneck findings by lower-case substring, in report order.
ROOT_CAUSE_KEYWORDS = (
    ("Database pressure", ("database", "db", "sql", "query")),
    ("Connection pool saturation", ("connection pool", "pool")),
    ("Authentication flow", ("auth", "token", "jwt")),
    ("Chatty backend / N+1 access", ("n+1", "n1", "multiple calls")),
    ("Cache inefficiency", ("cache",)),
)
FALLBACK_CAUSE = "Application or dependency bottleneck"

# Alert severities from most to least severe, with emoji and card colours.
ALERT_SEVERITIES = ("critical", "high", "medium", "low")
SEVERITY_EMOJI = {"critical": "🔴", "high": "🟠", "medium": "🟡", "low": "🟢"}
SEVERITY_COLOR = {"critical": "FF0000", "high": "FF6600", "medium": "FFCC00", "low": "36A64F"}
ALERT_FINDINGS = 5
ALERT_DESCRIPTION_CHARS = 200

# Ship this module's helpers to Python workers with the function itself, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A line that opens or closes a code block, with its line end.
FENCE_LINE = re.compile(f"^{FENCE}.*\n?", re.MULTILINE)

_READ_SCHEMA = T.StructType([T.StructField("valid", T.BooleanType())] + [
    T.StructField(n, T.StringType()) for n in ("verdict", "headline", "next_steps", "findings", "text")])


def _reject_constant(name):
    raise ValueError(f"not strict JSON: {name}")


def _as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False)


def read_reply(raw):
    """Strip fences and read one reply; returns the canonical parts as a tuple."""
    text = raw or ""
    if text.startswith(FENCE):
        text = FENCE_LINE.sub("", text).strip()
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        obj = None
    valid = isinstance(obj, dict)
    if valid and "findings" in obj:
        valid = isinstance(obj["findings"], list) and all(isinstance(f, dict) for f in obj["findings"])
    if valid and "next_steps" in obj:
        valid = isinstance(obj["next_steps"], list) and all(isinstance(s, str) for s in obj["next_steps"])
    if not valid:
        return (False, None, None, None, None, text)
    findings = [{k: _as_text(f.get(k)) for k in FINDING_FIELDS} for f in obj.get("findings", [])]
    return (True, encodable(_as_text(obj.get("verdict"))), encodable(_as_text(obj.get("headline"))),
            encodable(json.dumps(obj.get("next_steps", []), ensure_ascii=False)),
            encodable(json.dumps(findings, ensure_ascii=False)), text)


@pandas_udf(_READ_SCHEMA)
def _read_replies(raw: pd.Series) -> pd.DataFrame:
    rows = [read_reply(None if r is None or (isinstance(r, float) and pd.isna(r)) else r) for r in raw]
    return pd.DataFrame(rows, columns=["valid", "verdict", "headline", "next_steps", "findings", "text"])


def read_replies(responses: DataFrame) -> DataFrame:
    """One read reply per run: copies of a reply are dropped first."""
    one = responses.dropDuplicates(["file_id"]).select("file_id", "raw")
    return one.select("file_id", _read_replies(F.col("raw")).alias("r")).select("file_id", "r.*")


def parse_analyses(replies: DataFrame) -> DataFrame:
    """Verdict, headline and next steps per run, or the fixed fallback analysis."""
    steps = F.from_json(F.col("next_steps"), "array<string>")
    return replies.select(
        "file_id",
        F.when(F.col("valid"), F.col("verdict")).otherwise(F.lit(FALLBACK_VERDICT)).alias("verdict"),
        F.when(F.col("valid"), F.col("headline")).otherwise(F.lit(FALLBACK_HEADLINE)).alias("headline"),
        F.when(F.col("valid"), steps)
         .otherwise(F.array(*[F.lit(s) for s in FALLBACK_NEXT_STEPS])).alias("next_steps"),
        F.col("valid").alias("parsed"))


def parse_findings(replies: DataFrame) -> DataFrame:
    """One row per finding in reply order; an invalid reply gives one warning finding."""
    fallback = F.array(F.struct(
        F.lit("warning").alias("type"), F.lit(FALLBACK_TITLE).alias("title"),
        F.substring(F.col("text"), 1, FALLBACK_DESCRIPTION_CHARS).alias("description"),
        F.lit(None).cast("string").alias("endpoint"), F.lit("low").alias("severity")))
    items = F.when(F.col("valid"), F.from_json(F.col("findings"), FINDINGS_SCHEMA)).otherwise(fallback)
    return (replies.select("file_id", F.posexplode(items).alias("pos", "f"))
            .select("file_id", "pos", *[F.col(f"f.{c}").alias(c) for c in FINDING_FIELDS]))


def check_analyses(replies: DataFrame, summary: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Each readable analysis against the run's measures: its verdict, endpoints it made up and failing ones it missed.

    Endpoints are compared exactly, as the model is given them.  Both lists
    are sorted, and empty if nothing fits; a missing verdict is wrong.
    """
    named = parse_findings(replies.where("valid")).where("endpoint != ''").select("file_id", F.col("endpoint").alias("label")).distinct()
    labels = endpoints.select("file_id", "label", (band(F.col("error_rate_pct")) == "red").alias("red"))
    both = (named.withColumn("named", F.lit(True)).join(labels, ["file_id", "label"], "full")
            .groupBy("file_id").agg(F.sort_array(F.collect_list(F.when(F.col("red").isNull(), F.col("label")))).alias("unknown"),
                                    F.sort_array(F.collect_list(F.when(F.col("red") & F.col("named").isNull(), F.col("label")))).alias("missed")))
    measured = summary.select("file_id", verdict(F.col("error_rate_pct"), F.col("p99_ms")).alias("measured_verdict"))
    empty = F.array().cast("array<string>")
    return (parse_analyses(replies).where("parsed").join(measured, "file_id").join(both, "file_id", "left").select(
        "file_id", F.col("verdict").alias("given_verdict"), "measured_verdict",
        F.col("verdict").eqNullSafe(F.col("measured_verdict")).alias("verdict_ok"),
        F.coalesce("unknown", empty).alias("unknown_endpoints"), F.coalesce("missed", empty).alias("missed_endpoints")))


def report_rank(severity: Column) -> Column:
    """Report order of a severity, ignoring case: high, medium, low, then anything else."""
    s = F.lower(severity)
    return F.when(s == "high", 0).when(s == "medium", 1).when(s == "low", 2).otherwise(3)


def findings_ranked(findings: DataFrame) -> DataFrame:
    """Findings per run in report order with display defaults."""
    order = Window.partitionBy("file_id").orderBy("sev_rank", "pos")

    def empty(c):
        return F.col(c).isNull() | (F.col(c) == "")

    return (findings.withColumn("sev_rank", report_rank(F.col("severity")))
            .withColumn("rank", F.row_number().over(order))
            .select("file_id", "pos", "rank", "sev_rank",
                    F.when(F.col("type").isin(*FINDING_TYPES), F.col("type")).otherwise("recommendation")
                     .alias("display_type"),
                    F.when(empty("severity"), "N/A").otherwise(F.upper("severity")).alias("display_severity"),
                    F.when(empty("endpoint"), "General").otherwise(F.col("endpoint")).alias("display_endpoint"),
                    "title"))


def findings_by_type(replies: DataFrame, findings: DataFrame) -> DataFrame:
    """Count of each run's findings per finding type (exact match), zeros included."""
    counts = (findings.filter(F.col("type").isin(*FINDING_TYPES))
              .groupBy("file_id", "type").agg(F.count(F.lit(1)).alias("count")))
    grid = replies.select("file_id", F.explode(F.array(*[F.lit(t) for t in FINDING_TYPES])).alias("type"))
    return (grid.join(counts, ["file_id", "type"], "left")
            .select("file_id", "type", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def root_causes(findings: DataFrame) -> DataFrame:
    """Bottleneck findings per run and keyword-tagged root cause.

    A run whose bottlenecks match no keyword counts them all under the
    fallback cause.
    """
    def txt(c):
        return F.coalesce(F.col(c), F.lit("None"))

    text = F.lower(F.concat(txt("title"), F.lit(" "), txt("description")))
    tags = F.array_compact(F.array(*[
        F.when(F.exists(F.array(*[F.lit(k) for k in words]), lambda k: F.instr(text, k) > 0), F.lit(cause))
        for cause, words in ROOT_CAUSE_KEYWORDS]))
    b = findings.filter(F.col("type") == "bottleneck").select("file_id", tags.alias("_tags"))
    per_run = b.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"),
                                       F.count_if(F.size("_tags") > 0).alias("_tagged"))
    tagged = (b.select("file_id", F.explode("_tags").alias("cause"))
              .groupBy("file_id", "cause").agg(F.count(F.lit(1)).alias("count")))
    fallback = (per_run.filter(F.col("_tagged") == 0)
                .select("file_id", F.lit(FALLBACK_CAUSE).alias("cause"), F.col("_n").alias("count")))
    return tagged.unionByName(fallback)


def alert_severity(severity: Column) -> Column:
    """Lower-cased severity, null or empty read as medium."""
    return F.lower(F.when(severity.isNull() | (severity == ""), "medium").otherwise(severity))


def dominant_severity(runs: DataFrame, findings: DataFrame) -> DataFrame:
    """Most severe of critical, high, medium, low among a run's findings; low by default."""
    sev = alert_severity(F.col("severity"))
    rank = F.when(sev == "critical", 0).when(sev == "high", 1).when(sev == "medium", 2).when(sev == "low", 3)
    best = findings.groupBy("file_id").agg(F.min(rank).alias("_r"))
    name = F.element_at(F.array(*[F.lit(s) for s in ALERT_SEVERITIES]), F.col("_r") + 1)
    return (runs.select("file_id").join(best, "file_id", "left")
            .select("file_id", F.coalesce(name, F.lit("low")).alias("dominant_severity")))


def _lookup(mapping: dict, key: Column, default: str) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, key), F.lit(default))


def _capitalize(c: Column) -> Column:
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def completion_message(summary: DataFrame) -> Column:
    tput = F.when(F.col("duration_seconds") == 0, F.lit("0")).otherwise(py_float_text(F.col("throughput_rps")))
    return F.concat(F.lit("Load test complete. Requests: "), thousands(F.col("total_requests")),
                    F.lit(" | Throughput: "), tput, F.lit(" req/s | Error rate: "),
                    fixed_decimals(F.col("error_rate_pct"), 2), F.lit("% | P95: "),
                    F.col("p95_ms").cast("string"), F.lit(" ms"))


def alert_feed(summary: DataFrame, findings: DataFrame, dominant: DataFrame) -> DataFrame:
    """One completion alert per run: message, first five findings as chat lines
    and card facts, dominant severity and its colour."""
    first = findings.filter(F.col("pos") < ALERT_FINDINGS)
    emoji = _lookup(SEVERITY_EMOJI, alert_severity(F.col("severity")), "•")
    line = F.concat(emoji, F.lit(" *["), F.upper(F.coalesce(F.col("type"), F.lit(""))), F.lit("]* "),
                    F.coalesce(F.col("title"), F.lit("Finding")), F.lit("\n"),
                    F.substring(F.coalesce(F.col("description"), F.lit("")), 1, ALERT_DESCRIPTION_CHARS))
    fact = F.struct(F.concat(F.lit("["), _capitalize(F.coalesce(F.col("type"), F.lit("finding"))), F.lit("]"))
                    .alias("name"), F.coalesce(F.col("title"), F.lit("Finding")).alias("value"))
    per_run = (first.groupBy("file_id")
               .agg(F.array_sort(F.collect_list(F.struct(F.col("pos").alias("p"), line.alias("l"),
                                                         fact.alias("f")))).alias("_items"))
               .select("file_id", F.transform("_items", lambda x: x["l"]).alias("chat_lines"),
                       F.transform("_items", lambda x: x["f"]).alias("card_facts")))
    return (summary.select("file_id", completion_message(summary).alias("message"))
            .join(per_run, "file_id", "left")
            .join(dominant, "file_id", "left")
            .select("file_id", "message",
                    F.coalesce(F.col("chat_lines"), F.array().cast("array<string>")).alias("chat_lines"),
                    F.coalesce(F.col("card_facts"),
                               F.array().cast("array<struct<name:string,value:string>>")).alias("card_facts"),
                    F.coalesce(F.col("dominant_severity"), F.lit("low")).alias("dominant_severity"),
                    _lookup(SEVERITY_COLOR, F.coalesce(F.col("dominant_severity"), F.lit("low")), "7C3AED")
                    .alias("color")))


def alert_payloads(alerts: DataFrame, title: str) -> DataFrame:
    """Chat (block list) and card (message card) JSON payloads per alert row."""
    header = F.struct(F.lit("header").alias("type"),
                      F.struct(F.lit("plain_text").alias("type"), F.lit(title).alias("text")).alias("text"))

    def section(text):
        return F.struct(F.lit("section").alias("type"),
                        F.struct(F.lit("mrkdwn").alias("type"), text.alias("text")).alias("text"))

    blocks = F.concat(F.array(header, section(F.col("message"))), F.transform("chat_lines", section))
    chat = F.to_json(F.struct(blocks.alias("blocks")))
    card = F.to_json(F.struct(
        F.lit("MessageCard").alias("@type"), F.lit("https://schema.org/extensions").alias("@context"),
        F.col("color").alias("themeColor"), F.lit(title).alias("summary"),
        F.array(F.struct(F.lit(title).alias("activityTitle"), F.col("message").alias("activitySubtitle"),
                         F.col("card_facts").alias("facts"), F.lit(True).alias("markdown"))).alias("sections")))
    return alerts.select("file_id", chat.alias("chat_payload"), card.alias("card_payload"))
