"""Reader for the logs of Gatling simulations, as clean request rows.

Each line is one record of fields parted by tabs, named by its first field.
``REQUEST`` records hold group names, label, start and end in epoch
milliseconds, ``OK`` or ``KO``, and a message; other records are passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgauge.operators.ingest import TIME_RANGE_MS
from loadgauge.session import job_folder
from loadgauge.sources.result_lines import load_lines

OTHER_RECORDS = ("RUN", "USER", "GROUP", "ERROR", "ASSERTION")
REQUEST_FIELDS = 7
# Failed status checks end with this and the response code.
FOUND = ", found "


def classify_lines(lines: DataFrame) -> DataFrame:
    """Request rows of ``lines`` (file_id, path, line), and unreadable lines with a ``reason``.

    A line is unreadable if it starts no known record (``bad_record``), or is a
    request without all its fields (``cut_off``), without readable times
    (``bad_time``) or with another outcome than OK or KO (``bad_flag``).  Blank
    lines are none.  The log tells a response code only in messages of failed
    checks; elsewhere it is ``unknown``.  It records neither bytes nor threads.
    """
    text = F.rtrim(F.col("line"), F.lit("\r"))
    # The kind of a record is read from the line, so that only requests and unreadable lines are split, each once.
    read = (lines.where((F.trim("line") != "") & ~F.substring_index(text, "\t", 1).isin(*OTHER_RECORDS))
            .withColumn("fields", F.split(text, "\t", REQUEST_FIELDS)))
    start, end, outcome, message = (F.get("fields", F.lit(i)) for i in (3, 4, 5, 6))
    start_ms, end_ms = start.try_cast("bigint"), end.try_cast("bigint")
    timed = F.coalesce(start_ms.between(*TIME_RANGE_MS) & end_ms.between(*TIME_RANGE_MS), F.lit(False))
    reason = (F.when(F.col("fields")[0] != "REQUEST", "bad_record").when(F.size("fields") < REQUEST_FIELDS, "cut_off")
              .when(~timed, "bad_time").when(~outcome.isin("OK", "KO"), "bad_flag"))
    code = F.when(F.instr(message, FOUND) > 0, F.substring(message, F.instr(message, FOUND) + len(FOUND), F.length(message)))
    return read.select(
        "file_id", F.when(timed, F.timestamp_millis(start_ms)).alias("ts"), F.when(timed, end_ms - start_ms).cast("double").alias("elapsed"),
        F.nullif(F.get("fields", F.lit(2)), F.lit("")).alias("label"), F.coalesce(F.nullif(code, F.lit("")), F.lit("unknown")).alias("response_code"),
        F.when(F.trim(message) != "", message).alias("response_message"), (outcome == "OK").alias("success"),
        F.lit(None).cast("long").alias("bytes"), F.lit(None).cast("long").alias("all_threads"), "path", "line", reason.alias("reason"))


def load_gatling_results(spark: SparkSession, folder: str, files: DataFrame, out: str | None = None) -> DataFrame:
    """Load simulation logs below ``folder`` and return their clean request rows (see ``load_lines``)."""
    return load_lines(spark, folder, files, classify_lines, job_folder(spark, "gatling_results", folder, out))
