"""Jobs on load levels, planned loads and run labels, with SQL that states the same results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loadgauge.operators import capacity
from loadgauge.plans import common
from loadgauge.plans.reference_sql import CLEAN_SAMPLES_CTE, RUN_SUMMARY_SQL, TIMELINE_SQL
from loadgauge.session import job_folder, materialize


def capacity_curve(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Throughput, latency and error rate per suite and number of concurrent users.

    The histogram of all buckets is written once, so that a load level which
    holds most requests of a suite is profiled by several tasks.
    """
    out = job_folder(spark, "capacity", tables_dir, out)
    hist = materialize(spark, capacity.bucket_histogram(common.clean(spark, tables_dir)), os.path.join(out, "bucket_histogram"))
    return capacity.capacity_curve(hist, common.runs(spark, tables_dir), spread=True)


def load_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run delivered the load it was planned for."""
    return capacity.load_attainment(common.runs(spark, tables_dir), common.summary(spark, tables_dir), common.clean(spark, tables_dir))


def default_run_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels for runs uploaded without one."""
    return capacity.default_run_labels(common.runs(spark, tables_dir))


# Load levels from the timeline and the requests in its buckets.
CAPACITY_CURVE_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
timeline AS ({TIMELINE_SQL}),
levels AS (SELECT suite, active_users, t.file_id, bucket_start FROM timeline t JOIN runs USING (file_id) WHERE active_users > 0),
counted AS (SELECT suite, active_users, count(DISTINCT file_id) AS runs, count(*) AS buckets FROM levels GROUP BY ALL),
measured AS (
  SELECT suite, active_users, count(*) AS requests, avg(elapsed) AS mean,
    CAST(floor(quantile_cont(elapsed, 0.95) + 1e-3) AS BIGINT) AS p95_ms, count(*) FILTER (WHERE NOT success) AS errors
  FROM levels l JOIN clean c ON l.file_id = c.file_id AND epoch_ms(c.ts) - epoch_ms(l.bucket_start) BETWEEN 0 AND 9999
  GROUP BY ALL)
SELECT suite, active_users, runs, buckets, requests, round_even(requests / (10.0 * buckets) * 100, 0) / 100 AS throughput_rps,
  round_even(mean * 10, 0) / 10 AS avg_ms, p95_ms, round_even(100.0 * errors / requests * 100, 0) / 100 AS error_rate_pct
FROM counted JOIN measured USING (suite, active_users)
"""

# Planned against measured load.
LOAD_ATTAINMENT_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
summary AS ({RUN_SUMMARY_SQL}),
loads AS (
  SELECT file_id, virtual_users AS planned_users, nullif(max_users, 0) AS peak_users, 60 * duration_min::BIGINT AS planned_seconds, duration_seconds
  FROM runs JOIN summary USING (file_id) WHERE virtual_users IS NOT NULL OR duration_min IS NOT NULL),
full_load AS (
  SELECT file_id, (epoch_ms(min(ts) FILTER (WHERE all_threads >= virtual_users)) - epoch_ms(min(ts))) / 1000.0 AS seconds
  FROM clean JOIN runs USING (file_id) WHERE virtual_users > 0 GROUP BY file_id)
SELECT file_id, planned_users, peak_users,
  CASE WHEN planned_users > 0 THEN round_even(100.0 * peak_users / planned_users * 10, 0) / 10 END AS users_pct,
  planned_seconds, duration_seconds,
  CASE WHEN planned_seconds > 0 THEN round_even(100.0 * duration_seconds / planned_seconds * 10, 0) / 10 END AS duration_pct,
  seconds AS full_load_after_s
FROM loads LEFT JOIN full_load USING (file_id)
"""

# Labels from upload order and file name.
DEFAULT_RUN_LABELS_SQL = """
SELECT file_id, suite, position, 'Run ' || position || ': ' || left(regexp_extract(file_path, '[^/]*$'), 18) AS default_label
FROM (SELECT *, row_number() OVER (PARTITION BY suite ORDER BY uploaded_at, file_id) AS position FROM runs)
"""
