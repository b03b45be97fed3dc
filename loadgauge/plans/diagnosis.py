"""Jobs that explain runs: latency shifts, failure episodes and user behaviour, with SQL that states the same results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loadgauge.operators import diagnosis, metrics, workload
from loadgauge.plans import common
from loadgauge.plans.reference_sql import CLEAN_SAMPLES_CTE, TIMELINE_SQL
from loadgauge.session import job_folder, materialize
from loadgauge.sources.tables import read_table


def latency_shifts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Endpoints that got slower or faster than in the suite's previous run, told apart from noise."""
    out = job_folder(spark, "latency_shifts", tables_dir, out)
    hist = materialize(spark, metrics.latency_histogram(common.clean(spark, tables_dir)), os.path.join(out, "histogram"))
    return diagnosis.latency_shifts(hist, common.runs(spark, tables_dir))


def failure_episodes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Periods in which a run kept failing, and what stood behind most of it."""
    out = job_folder(spark, "failure_episodes", tables_dir, out)
    return diagnosis.failure_episodes(materialize(
        spark, diagnosis.bucket_outcomes(common.clean(spark, tables_dir)), os.path.join(out, "outcomes")))


def workload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which endpoint users of each suite call after which, how often and after what pause."""
    runs = common.runs(spark, tables_dir)
    return workload.workload_model(workload.user_steps(workload.user_requests(read_table(spark, tables_dir, "samples"), runs)), runs)


# Rank sums from all pairs of requests, one of each run.
LATENCY_SHIFTS_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
used AS (SELECT DISTINCT suite, uploaded_at, file_id, label FROM clean JOIN runs USING (file_id) WHERE label IS NOT NULL),
compared AS (SELECT file_id, label, lag(file_id) OVER (PARTITION BY suite, label ORDER BY uploaded_at, file_id) AS prev_file_id FROM used),
pairs AS (
  SELECT c.file_id, c.label, prev_file_id, count(*) AS pairs,
    avg(CASE WHEN a.elapsed > b.elapsed THEN 1.0 WHEN a.elapsed = b.elapsed THEN 0.5 ELSE 0 END) AS slower_share
  FROM compared c JOIN clean a ON a.file_id = c.file_id AND a.label = c.label JOIN clean b ON b.file_id = prev_file_id AND b.label = c.label
  GROUP BY ALL),
together AS (
  SELECT c.file_id, c.label, elapsed, count(*) AS t, count(*) FILTER (WHERE x.file_id = c.file_id) AS new
  FROM compared c JOIN clean x ON x.label = c.label AND x.file_id IN (c.file_id, prev_file_id) GROUP BY ALL),
sizes AS (SELECT file_id, label, sum(new)::DOUBLE AS n, sum(t - new)::DOUBLE AS m, sum(t)::DOUBLE AS size, sum(t::DOUBLE ** 3 - t) AS ties FROM together GROUP BY ALL),
tested AS (
  SELECT *, CASE WHEN size ** 3 - size > ties THEN (slower_share - 0.5) * n * m / sqrt(n * m / 12 * (size + 1 - ties / (size * (size - 1)))) END AS z
  FROM pairs JOIN sizes USING (file_id, label))
SELECT file_id, label, prev_file_id, n::BIGINT AS n, m::BIGINT AS m, slower_share, z,
  CASE WHEN z > 2.576 THEN 'slower' WHEN z < -2.576 THEN 'faster' ELSE 'none' END AS change
FROM tested
"""

# Unbroken series of failing timeline rows, by the difference of two row numbers.
FAILURE_EPISODES_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
timeline AS ({TIMELINE_SQL}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY bucket_start) AS pos FROM timeline),
failing AS (SELECT *, pos - row_number() OVER (PARTITION BY file_id ORDER BY bucket_start) AS series FROM numbered WHERE error_rate >= 5),
rows_in AS (
  SELECT f.file_id, series, bucket_start, label, response_code, success
  FROM failing f JOIN clean c ON c.file_id = f.file_id AND epoch_ms(c.ts) - epoch_ms(bucket_start) BETWEEN 0 AND 9999),
codes AS (SELECT file_id, series, response_code, count(*) AS n FROM rows_in WHERE NOT success GROUP BY ALL),
labels AS (SELECT file_id, series, label, count(*) AS n FROM rows_in WHERE NOT success AND label IS NOT NULL GROUP BY ALL),
top_codes AS (SELECT file_id, series, arg_min(response_code, (-n, response_code)) AS top_code FROM codes GROUP BY ALL),
top_labels AS (SELECT file_id, series, arg_min(label, (-n, label)) AS top_label FROM labels GROUP BY ALL)
SELECT file_id, min(bucket_start) AS episode_start, max(bucket_start) + INTERVAL 10 SECOND AS episode_end,
  count(*) AS requests, count(*) FILTER (WHERE NOT success) AS failures, any_value(top_code) AS top_code, any_value(top_label) AS top_label
FROM rows_in LEFT JOIN top_codes USING (file_id, series) LEFT JOIN top_labels USING (file_id, series)
GROUP BY file_id, series
"""

# Each user's requests in order, over the distinct stored rows.
WORKLOAD_MODEL_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
requests AS (
  SELECT DISTINCT t.*, ts_t::BIGINT AS ms, el_t::DOUBLE AS took FROM typed t
  WHERE label IS NOT NULL AND thread_name IS NOT NULL AND lower(success) IN ('true', 'false') AND regexp_full_match(ts_t, '[+-]?[0-9]+')
    AND regexp_full_match(el_t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')),
steps AS (
  SELECT file_id, lag(label) OVER w AS from_label, label AS to_label, greatest(ms - lag(ms + took) OVER w, 0) AS pause, row_number() OVER w AS nth
  FROM requests WINDOW w AS (PARTITION BY file_id, thread_name ORDER BY ms, took, label)),
counted AS (
  SELECT suite, from_label, to_label, count(*) AS steps, avg(pause) FILTER (WHERE nth > 1) AS avg_pause_ms
  FROM steps JOIN runs USING (file_id) GROUP BY suite, from_label, to_label)
SELECT *, steps / sum(steps) OVER (PARTITION BY suite, from_label) AS share FROM counted
"""
