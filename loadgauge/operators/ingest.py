"""Request-log ingestion: header checks, typing, quarantine and load status.

A run is one uploaded result file.  Its header decides whether its rows can
be analysed at all; each raw row is then either typed into a clean sample or
quarantined with the first reason it failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgauge.functions.text import strip_ws
from loadgauge.operators.joins import bounded_broadcast

# Header names (trimmed, lower-cased) a result file must have, and the
# optional ones the metrics use when present, in report order.
REQUIRED_COLUMNS = ("timestamp", "elapsed", "label", "responsecode", "success")
OPTIONAL_COLUMNS = ("responsemessage", "bytes", "allthreads")

CLEAN_COLUMNS = ("file_id", "ts", "elapsed", "label", "response_code",
                 "response_message", "success", "bytes", "all_threads")



def header_names(header_line):
    """Header names split on commas, trimmed of white space and lower-cased."""
    return F.transform(F.split(header_line, ",", -1), lambda n: F.lower(strip_ws(n)))


def validate_headers(runs: DataFrame) -> DataFrame:
    """Per run: whether its header has the five required request-log columns.

    ``missing`` lists the absent required names in ascending order and
    ``optional`` the optional names present, in the order response message,
    bytes, all threads.
    """
    names = header_names(F.col("header_line"))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    optional = F.array(*[F.lit(c) for c in OPTIONAL_COLUMNS])
    return (runs
            .select("file_id", names.alias("_names"))
            .select("file_id",
                    F.array_sort(F.filter(required, lambda r: ~F.array_contains(F.col("_names"), r))).alias("missing"),
                    F.filter(optional, lambda o: F.array_contains(F.col("_names"), o)).alias("optional"))
            .select("file_id", (F.size("missing") == 0).alias("valid"), "missing", "optional"))


def valid_run_ids(runs: DataFrame) -> DataFrame:
    """``file_id`` of the runs whose header passes, ready to broadcast."""
    return validate_headers(runs).filter("valid").select("file_id")


_WHITE_SPACE = " \t\n\r\f\u000b"
_DIGITS_OR_POINT = ["0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "."]


def _as_integer(text):
    """Integer value of the text (white space around it allowed), else null."""
    return text.try_cast("bigint")


def _as_decimal_number(text):
    """Finite decimal number of the text (white space around it allowed), else null.

    The cast accepts Java float spellings such as ``1d`` or ``Infinity``; a
    number must end in a digit or a point and be finite.
    """
    value = text.try_cast("double")
    last = F.substring(F.btrim(text, F.lit(_WHITE_SPACE)), -1, 1)
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(last.isin(*_DIGITS_OR_POINT) & finite, value)


# Epoch milliseconds of the years 1 to 9999; other request starts are unreadable.
TIME_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def of_valid_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows whose ``file_id`` names a valid run."""
    return rows.join(bounded_broadcast(valid_run_ids(runs)), "file_id", "left_semi")


def classify_samples(samples: DataFrame, runs: DataFrame | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows of valid runs with their typed values and a rejection reason.

    ``reason`` is null for rows that clean; otherwise the first failing check
    of ``bad_timestamp``, ``bad_elapsed``, ``bad_success``; ``keep`` names
    extra input columns to carry along.  The run filter is a broadcast semi
    join on a counted run table, so request rows are never shuffled for it.
    Without ``runs``, rows of all runs are kept.  Values are parsed once, in a
    first projection, and the reason is derived from the parsed values.
    """
    flag = F.lower(F.col("success"))
    parsed = (samples if runs is None else of_valid_runs(samples, runs)).select(
        "file_id",
        F.when(_as_integer(F.col("time_stamp")).between(*TIME_RANGE_MS), _as_integer(F.col("time_stamp"))).alias("_ts_ms"),
        _as_decimal_number(F.col("elapsed")).alias("elapsed"),
        "label",
        F.when(F.col("response_code").isNull() | (F.col("response_code") == ""), "unknown")
         .otherwise(F.col("response_code")).alias("response_code"),
        "response_message",
        F.when(flag == "true", True).when(flag == "false", False).alias("success"),
        _as_integer(F.col("bytes")).alias("bytes"),
        _as_integer(F.col("all_threads")).alias("all_threads"),
        F.col("time_stamp").alias("raw_time_stamp"),
        F.col("elapsed").alias("raw_elapsed"),
        F.col("success").alias("raw_success"),
        *keep)
    reason = (F.when(F.col("_ts_ms").isNull(), "bad_timestamp")
              .when(F.col("elapsed").isNull(), "bad_elapsed")
              .when(F.col("success").isNull(), "bad_success"))
    return parsed.select(
        "file_id", reason.alias("reason"), F.timestamp_millis("_ts_ms").alias("ts"), "elapsed", "label",
        "response_code", "response_message", "success", "bytes", "all_threads",
        "raw_time_stamp", "raw_elapsed", "raw_success", *keep)


def clean_samples(samples: DataFrame, runs: DataFrame | None) -> DataFrame:
    """Typed request rows of valid runs; unreadable rows are left out.

    Repeated rows stay repeated.  ``response_code`` is ``unknown`` when blank;
    ``bytes`` and ``all_threads`` are null unless the text is an integer.
    """
    return classify_samples(samples, runs).filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def rejected_samples(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """The raw rows that ``clean_samples`` drops, with the reason, verbatim."""
    return (classify_samples(samples, runs).filter(F.col("reason").isNotNull())
            .select("file_id", "reason",
                    F.col("raw_time_stamp").alias("time_stamp"),
                    F.col("raw_elapsed").alias("elapsed"),
                    F.col("raw_success").alias("success"),
                    "label"))


def failed_samples(clean: DataFrame) -> DataFrame:
    """Clean rows whose success flag is false; the response code plays no part."""
    return clean.filter(~F.col("success")).drop("success")


def duplicate_samples(samples: DataFrame) -> DataFrame:
    """Exact repeated raw rows per run (all thirteen columns equal, nulls equal).

    Rows are first counted per run and SHA-256 of all their values, then per
    run: the digest stands for the row, so that long rows are not moved, and
    spreads a run holding a third of all rows over many tasks.
    """
    cols = ["time_stamp", "elapsed", "label", "response_code", "response_message", "thread_name",
            "data_type", "success", "bytes", "grp_threads", "all_threads", "latency"]
    # With its length before it, each value can only be read in one way; a null has no length.
    values = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in cols]
    per_row = samples.groupBy("file_id", F.unhex(F.sha2(F.concat(*values), 256)).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("file_id")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select("file_id", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))


def duplicate_labels(runs: DataFrame) -> DataFrame:
    """Runs whose exact label was already used by an earlier run of the suite."""
    order = Window.partitionBy("suite", "run_label").orderBy("uploaded_at", "file_id")
    return (runs.select("file_id", "suite", "run_label", "uploaded_at")
            .withColumn("_nth", F.row_number().over(order))
            .select("file_id", (F.col("_nth") > 1).alias("duplicate_label")))


def load_status(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Load status of every run: missing_columns, duplicate_label, empty or ok."""
    headers = validate_headers(runs).select("file_id", "valid")
    return (runs.select("file_id", "run_label")
            .join(headers, "file_id")
            .join(duplicate_labels(runs), "file_id")
            .join(counts, "file_id", "left")
            .select(
                "file_id", "run_label",
                F.when(~F.col("valid"), "missing_columns")
                 .when(F.col("duplicate_label"), "duplicate_label")
                 .when(F.coalesce(F.col("kept_rows"), F.lit(0)) == 0, "empty")
                 .otherwise("ok").alias("status"),
                F.when(F.col("valid"), F.coalesce(F.col("kept_rows"), F.lit(0))).otherwise(0).cast("long").alias("kept_rows"),
                F.when(F.col("valid"), F.coalesce(F.col("rejected_rows"), F.lit(0))).otherwise(0).cast("long").alias("rejected_rows")))


def loadable_run_ids(runs: DataFrame) -> DataFrame:
    """Runs that can become ``ok``: valid header and a first use of the label."""
    return (valid_run_ids(runs).join(duplicate_labels(runs), "file_id")
            .filter(~F.col("duplicate_label")).select("file_id"))


def run_status(runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Load status of every run from its header, label and summary row.

    Equal to ``load_status`` without the row counts: a run with a valid
    header and a first use of its label is ok exactly when it has clean
    rows, that is a summary row.  Needs no second pass over request rows.
    """
    headers = validate_headers(runs).select("file_id", "valid")
    has_rows = summary.select("file_id", F.lit(True).alias("_rows"))
    return (runs.select("file_id", "run_label").join(headers, "file_id")
            .join(duplicate_labels(runs), "file_id").join(has_rows, "file_id", "left")
            .select("file_id", "run_label",
                    F.when(~F.col("valid"), "missing_columns").when(F.col("duplicate_label"), "duplicate_label")
                     .when(F.col("_rows").isNull(), "empty").otherwise("ok").alias("status")))
