"""Reference SQL (DuckDB dialect) for the measure tables, used as an
independent check of the Spark jobs.

Each constant reads the stored tables as views named ``runs`` and
``samples`` and computes the same result by plain SQL: percentiles with
``quantile_cont`` and a float guard, rounding with ``round_even``.
"""

# Clean request rows of runs whose header has the five required columns.
CLEAN_SAMPLES_CTE = r"""
valid_runs AS (
  SELECT file_id FROM runs
  WHERE list_has_all(
    list_transform(string_split(header_line, ','), lambda n: lower(regexp_replace(n, '^\s+|\s+$', '', 'g'))),
    ['timestamp', 'elapsed', 'label', 'responsecode', 'success'])
),
typed AS (
  SELECT s.*,
    regexp_replace(time_stamp, '^\s+|\s+$', '', 'g') AS ts_t,
    regexp_replace(elapsed, '^\s+|\s+$', '', 'g') AS el_t
  FROM samples s SEMI JOIN valid_runs v ON s.file_id = v.file_id
),
clean AS (
  SELECT file_id,
    epoch_ms(CAST(ts_t AS BIGINT)) AS ts,
    CAST(el_t AS DOUBLE) AS elapsed,
    label,
    CASE WHEN response_code IS NULL OR response_code = '' THEN 'unknown' ELSE response_code END AS response_code,
    response_message,
    lower(success) = 'true' AS success,
    CASE WHEN regexp_full_match(regexp_replace(bytes, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN CAST(regexp_replace(bytes, '^\s+|\s+$', '', 'g') AS BIGINT) END AS bytes,
    CASE WHEN regexp_full_match(regexp_replace(all_threads, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN CAST(regexp_replace(all_threads, '^\s+|\s+$', '', 'g') AS BIGINT) END AS all_threads
  FROM typed
  WHERE ts_t IS NOT NULL AND regexp_full_match(ts_t, '[+-]?[0-9]+')
    AND el_t IS NOT NULL
    AND regexp_full_match(el_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND lower(success) IN ('true', 'false')
)"""


def _pct(p: float) -> str:
    v = f"quantile_cont(elapsed, {p})"
    return f"CAST(CASE WHEN {v} >= 0 THEN floor({v} + 1e-3) ELSE ceil({v} - 1e-3) END AS BIGINT)"


def _r(expr: str, d: int) -> str:
    return f"round_even(({expr}) * {10 ** d}, 0) / {10 ** d}"


def _trunc(expr: str) -> str:
    return f"CAST(trunc({expr}) AS BIGINT)"


# Whole-run measures per run.
RUN_SUMMARY_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
agg AS (
  SELECT file_id, count(*) AS n,
    (epoch_ms(max(ts)) - epoch_ms(min(ts))) / 1000.0 AS dur,
    count(*) FILTER (WHERE NOT success) AS errors,
    avg(elapsed) AS mean_el, min(elapsed) AS min_el, max(elapsed) AS max_el,
    {_pct(0.5)} AS p50_ms, {_pct(0.9)} AS p90_ms, {_pct(0.95)} AS p95_ms, {_pct(0.99)} AS p99_ms,
    stddev_samp(elapsed) AS std_el, max(all_threads) AS users,
    sum(bytes) AS bytes_sum, min(ts) AS t0, max(ts) AS t1
  FROM clean GROUP BY file_id
)
SELECT file_id, n AS total_requests,
  {_r('dur', 1)} AS duration_seconds,
  CASE WHEN dur = 0 THEN 0.0 ELSE {_r('n / dur', 2)} END AS throughput_rps,
  errors AS error_count,
  {_r('100.0 * errors / n', 2)} AS error_rate_pct,
  {_r('mean_el', 1)} AS avg_ms,
  {_trunc('min_el')} AS min_ms, {_trunc('max_el')} AS max_ms,
  p50_ms, p90_ms, p95_ms, p99_ms,
  {_r('std_el', 1)} AS std_ms,
  coalesce(users, 0) AS max_users,
  CASE WHEN dur = 0 OR bytes_sum IS NULL THEN 0.0 ELSE {_r('bytes_sum / dur / 1024', 2)} END AS avg_bandwidth_kbps,
  strftime(t0, '%b, %-d %Y %-I:%M:%S %p') AS test_start,
  strftime(t1, '%b, %-d %Y %-I:%M:%S %p') AS test_end
FROM agg
"""

# Per run and endpoint label measures.
ENDPOINT_STATS_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}
SELECT file_id, label, count(*) AS total_requests,
  count(*) FILTER (WHERE NOT success) AS error_count,
  {_r('100.0 * count(*) FILTER (WHERE NOT success) / count(*)', 2)} AS error_rate_pct,
  {_r('avg(elapsed)', 1)} AS avg_ms,
  {_trunc('min(elapsed)')} AS min_ms, {_trunc('max(elapsed)')} AS max_ms,
  {_pct(0.5)} AS p50_ms, {_pct(0.9)} AS p90_ms, {_pct(0.95)} AS p95_ms, {_pct(0.99)} AS p99_ms
FROM clean WHERE label IS NOT NULL GROUP BY file_id, label
"""

# Ten-second timeline per run.
TIMELINE_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}
SELECT file_id, epoch_ms(epoch_ms(ts) - (epoch_ms(ts) % 10000 + 10000) % 10000) AS bucket_start,
  count(*) AS requests,
  {_r('count(*) / 10.0', 2)} AS throughput,
  {_r('avg(elapsed)', 1)} AS avg_ms,
  {_pct(0.95)} AS p95_ms,
  {_r('100.0 * count(*) FILTER (WHERE NOT success) / count(*)', 2)} AS error_rate,
  coalesce(max(all_threads), 0) AS active_users
FROM clean GROUP BY ALL
"""

# Failures per run and response code with their share.
ERRORS_BY_CODE_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
f AS (SELECT file_id, response_code, count(*) AS cnt FROM clean WHERE NOT success GROUP BY ALL)
SELECT file_id, response_code, cnt AS count,
  {_r('100.0 * cnt / sum(cnt) OVER (PARTITION BY file_id)', 1)} AS pct_of_errors
FROM f
"""

# Failures per run, code and label, ranked.
ERROR_CODE_ENDPOINTS_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
f AS (SELECT file_id, response_code, label, count(*) AS cnt FROM clean
      WHERE NOT success AND label IS NOT NULL GROUP BY ALL)
SELECT file_id, response_code, label, cnt AS count,
  CAST(row_number() OVER (PARTITION BY file_id, response_code ORDER BY cnt DESC, label) AS INTEGER) AS rank
FROM f
"""

# Failure kinds per run and label, ranked.
ERRORS_BY_LABEL_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
f AS (SELECT file_id, label, response_code, coalesce(response_message, '—') AS description, count(*) AS cnt
      FROM clean WHERE NOT success AND label IS NOT NULL GROUP BY ALL)
SELECT file_id, label, response_code, description, cnt AS count,
  CAST(row_number() OVER (PARTITION BY file_id, label ORDER BY cnt DESC, response_code, description) AS INTEGER) AS rank
FROM f
"""

# Failed clean rows.
FAILED_SAMPLES_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}
SELECT file_id, ts, elapsed, label, response_code, response_message, bytes, all_threads
FROM clean WHERE NOT success
"""

# Raw rows per run against distinct raw rows.
DUPLICATE_SAMPLES_SQL = """
SELECT file_id, sum(c)::BIGINT AS rows, count(*) AS distinct_rows, (sum(c) - count(*))::BIGINT AS repeated_rows
FROM (SELECT *, count(*) AS c FROM samples GROUP BY ALL) GROUP BY file_id
"""

# Mergeable histogram per run, label and latency.
LATENCY_HISTOGRAM_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}
SELECT file_id, label, elapsed, count(*) AS requests, count(*) FILTER (WHERE NOT success) AS failures
FROM clean GROUP BY ALL
"""

# Header check per run.
VALIDATE_HEADERS_SQL = r"""
WITH h AS (
  SELECT file_id,
    list_transform(string_split(header_line, ','), lambda n: lower(regexp_replace(n, '^\s+|\s+$', '', 'g'))) AS names
  FROM runs
),
m AS (
  SELECT file_id, names,
    list_sort(list_filter(['timestamp', 'elapsed', 'label', 'responsecode', 'success'],
                          lambda r: NOT list_contains(names, r))) AS missing
  FROM h
)
SELECT file_id, len(missing) = 0 AS valid, missing,
  list_filter(['responsemessage', 'bytes', 'allthreads'], lambda o: list_contains(names, o)) AS optional
FROM m
"""

# Typed request rows of valid runs.
CLEAN_SAMPLES_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}
SELECT file_id, ts, elapsed, label, response_code, response_message, success, bytes, all_threads FROM clean
"""

# Quarantined raw rows with the first failing check.
REJECTED_SAMPLES_SQL = r"""
WITH valid_runs AS (
  SELECT file_id FROM runs
  WHERE list_has_all(
    list_transform(string_split(header_line, ','), lambda n: lower(regexp_replace(n, '^\s+|\s+$', '', 'g'))),
    ['timestamp', 'elapsed', 'label', 'responsecode', 'success'])
),
t AS (
  SELECT s.*, regexp_replace(time_stamp, '^\s+|\s+$', '', 'g') AS ts_t,
    regexp_replace(elapsed, '^\s+|\s+$', '', 'g') AS el_t
  FROM samples s SEMI JOIN valid_runs v ON s.file_id = v.file_id
),
r AS (
  SELECT file_id, time_stamp, elapsed, success, label,
    CASE WHEN ts_t IS NULL OR NOT regexp_full_match(ts_t, '[+-]?[0-9]+') THEN 'bad_timestamp'
         WHEN el_t IS NULL OR NOT regexp_full_match(el_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN 'bad_elapsed'
         WHEN success IS NULL OR lower(success) NOT IN ('true', 'false') THEN 'bad_success' END AS reason
  FROM t
)
SELECT file_id, reason, time_stamp, elapsed, success, label FROM r WHERE reason IS NOT NULL
"""

# Exact percentiles per run, per run and label, per run and bucket.
LATENCY_PERCENTILES_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}
SELECT file_id, 'run' AS scope, NULL::VARCHAR AS label, NULL::TIMESTAMP AS bucket_start, count(*) AS n,
  {_pct(0.5)} AS p50_ms, {_pct(0.9)} AS p90_ms, {_pct(0.95)} AS p95_ms, {_pct(0.99)} AS p99_ms
FROM clean GROUP BY file_id
UNION ALL
SELECT file_id, 'endpoint', label, NULL::TIMESTAMP, count(*),
  {_pct(0.5)}, {_pct(0.9)}, {_pct(0.95)}, {_pct(0.99)}
FROM clean WHERE label IS NOT NULL GROUP BY file_id, label
UNION ALL
SELECT file_id, 'bucket', NULL::VARCHAR, epoch_ms(epoch_ms(ts) - (epoch_ms(ts) % 10000 + 10000) % 10000), count(*),
  {_pct(0.5)}, {_pct(0.9)}, {_pct(0.95)}, {_pct(0.99)}
FROM clean GROUP BY 1, 4
"""

# Risk grade per run.
RUN_RISK_LEVELS_SQL = f"""
WITH s AS ({RUN_SUMMARY_SQL})
SELECT file_id, error_rate_pct, p99_ms,
  CASE WHEN error_rate_pct >= 5 OR p99_ms >= 3000 THEN 'High'
       WHEN error_rate_pct >= 1 OR p99_ms >= 1500 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM s
"""

# Verdict per run.
RUN_VERDICTS_SQL = f"""
WITH s AS ({RUN_SUMMARY_SQL})
SELECT file_id, error_rate_pct, p99_ms,
  CASE WHEN error_rate_pct > 5 OR p99_ms > 3000 THEN 'fail'
       WHEN error_rate_pct > 1 OR p99_ms > 1500 THEN 'warning' ELSE 'pass' END AS verdict
FROM s
"""

# Error-rate band of every run and endpoint.
ERROR_BANDS_SQL = f"""
WITH s AS ({RUN_SUMMARY_SQL}), e AS ({ENDPOINT_STATS_SQL}),
u AS (
  SELECT file_id, true AS is_total, NULL::VARCHAR AS label, error_rate_pct FROM s
  UNION ALL SELECT file_id, false, label, error_rate_pct FROM e
)
SELECT *, CASE WHEN error_rate_pct >= 5 THEN 'red' WHEN error_rate_pct >= 1 THEN 'amber' ELSE 'green' END AS band
FROM u
"""

# The ten endpoints per run with the highest error rate.
TOP_ERROR_ENDPOINTS_SQL = f"""
WITH e AS ({ENDPOINT_STATS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_id ORDER BY error_rate_pct DESC, label) AS INTEGER) AS rank
      FROM e)
SELECT file_id, rank, label, error_rate_pct,
  CASE WHEN error_rate_pct >= 5 THEN 'red' WHEN error_rate_pct >= 1 THEN 'amber' ELSE 'green' END AS band
FROM r WHERE rank <= 10
"""

# The eight slowest endpoints per run by p95.
TOP_LATENCY_ENDPOINTS_SQL = f"""
WITH e AS ({ENDPOINT_STATS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_id ORDER BY p95_ms DESC, label) AS INTEGER) AS rank
      FROM e)
SELECT file_id, rank, label, avg_ms, p95_ms, p99_ms FROM r WHERE rank <= 8
"""

# Slowest and most failing endpoint per run.
WORST_ENDPOINTS_SQL = f"""
WITH e AS ({ENDPOINT_STATS_SQL})
SELECT file_id,
  arg_min(label, (-p95_ms, label)) AS slowest_label, max(p95_ms) AS slowest_p95_ms,
  arg_min(label, (-error_rate_pct, label)) AS worst_error_label, max(error_rate_pct) AS worst_error_rate_pct
FROM e GROUP BY file_id
"""

# Exact percentiles per suite and label over all runs of the suite.
SUITE_ENDPOINT_PERCENTILES_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}
SELECT r.suite, c.label, count(DISTINCT c.file_id) AS runs, count(*) AS requests,
  {_r('100.0 * count(*) FILTER (WHERE NOT success) / count(*)', 2)} AS error_rate_pct,
  {_pct(0.5)} AS p50_ms, {_pct(0.95)} AS p95_ms, {_pct(0.99)} AS p99_ms
FROM clean c JOIN runs r ON c.file_id = r.file_id
WHERE c.label IS NOT NULL GROUP BY r.suite, c.label
"""

# Report table: the ALL row, then the first 24 labels in label order.
REQUEST_STATS_SQL = f"""
WITH s AS ({RUN_SUMMARY_SQL}), e AS ({ENDPOINT_STATS_SQL}),
r AS (SELECT e.*, CAST(row_number() OVER (PARTITION BY e.file_id ORDER BY e.label) AS INTEGER) AS position,
        CASE WHEN s.duration_seconds = 0 THEN 1.0 ELSE s.duration_seconds END AS dur
      FROM e JOIN s USING (file_id))
SELECT file_id, CAST(0 AS INTEGER) AS position, true AS is_total, 'ALL' AS label, total_requests AS samples,
  avg_ms, p90_ms, p95_ms, error_count AS errors, throughput_rps AS hits_per_sec FROM s
UNION ALL
SELECT file_id, position, false, label, total_requests, avg_ms, p90_ms, p95_ms, error_count,
  {_r('total_requests / dur', 2)} FROM r WHERE position <= 24
"""

# p50, p95 and p99 of each endpoint as rows.
ENDPOINT_LATENCY_PROFILE_SQL = f"""
WITH e AS ({ENDPOINT_STATS_SQL})
SELECT file_id, label, 'p50' AS stat, p50_ms AS ms FROM e
UNION ALL SELECT file_id, label, 'p95', p95_ms FROM e
UNION ALL SELECT file_id, label, 'p99', p99_ms FROM e
"""

# Ordered chart series with clock labels.
TIMELINE_SERIES_SQL = f"""
WITH t AS ({TIMELINE_SQL})
SELECT file_id, bucket_start,
  CAST(row_number() OVER (PARTITION BY file_id ORDER BY bucket_start) - 1 AS INTEGER) AS position,
  strftime(bucket_start, '%H:%M') AS clock, throughput, avg_ms, p95_ms
FROM t
"""

# Bucket measures as fractions of the run's peak.
TIMELINE_PEAK_RATIO_SQL = f"""
WITH t AS ({TIMELINE_SQL})
SELECT file_id, bucket_start,
  throughput / CASE WHEN max(throughput) OVER w > 0 THEN max(throughput) OVER w ELSE 1 END AS throughput_ratio,
  avg_ms / CASE WHEN max(avg_ms) OVER w > 0 THEN max(avg_ms) OVER w ELSE 1 END AS avg_ms_ratio,
  active_users / CASE WHEN max(active_users) OVER w > 0 THEN max(active_users) OVER w ELSE 1 END
    AS active_users_ratio
FROM t WINDOW w AS (PARTITION BY file_id)
"""

# Each run's p95 and error rate against the previous run of its suite.
SUITE_TREND_SQL = f"""
WITH s AS ({RUN_SUMMARY_SQL}),
o AS (SELECT r.suite, s.file_id, s.p95_ms, s.error_rate_pct,
        CAST(row_number() OVER w AS INTEGER) AS run_order,
        lag(s.file_id) OVER w AS prev_file_id, lag(s.p95_ms) OVER w AS prev_p95_ms,
        lag(s.error_rate_pct) OVER w AS prev_error_rate_pct
      FROM s JOIN runs r USING (file_id)
      WINDOW w AS (PARTITION BY r.suite ORDER BY r.uploaded_at, r.file_id))
SELECT suite, file_id, run_order, p95_ms, error_rate_pct, prev_file_id, prev_p95_ms, prev_error_rate_pct,
  CASE WHEN prev_p95_ms IS NULL OR prev_p95_ms = 0 THEN NULL
       ELSE {_r('100.0 * (p95_ms - prev_p95_ms) / prev_p95_ms', 2)} END AS p95_change_pct
FROM o
"""

# Headline KPI texts per run.
RUN_KPIS_SQL = f"""
WITH s AS ({RUN_SUMMARY_SQL})
SELECT file_id, {_r('duration_seconds / 60.0', 1)} AS duration_min, {_r('p90_ms / 1000.0', 2)} AS p90_s,
  CASE WHEN avg_bandwidth_kbps = 0 THEN 'N/A' ELSE printf('%.2f', avg_bandwidth_kbps) || ' KiB/s' END AS bandwidth,
  CASE WHEN max_users = 0 THEN 'N/A' ELSE CAST(max_users AS VARCHAR) END AS max_users,
  test_start, test_end
FROM s
"""

# Runs compared within their suite: loadable (valid header, first use of
# the label, at least one clean row) in suites with two or more of them.
COMPARED_RUNS_CTE = f"""
s AS ({RUN_SUMMARY_SQL}),
firsts AS (
  SELECT file_id, row_number() OVER (PARTITION BY suite, run_label ORDER BY uploaded_at, file_id) = 1 AS first_use
  FROM runs
),
ok AS (
  SELECT r.file_id, r.suite, r.run_label, r.uploaded_at
  FROM runs r JOIN firsts f USING (file_id) JOIN s USING (file_id)
  WHERE f.first_use AND r.file_id IN (SELECT file_id FROM valid_runs)
),
compared AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY suite ORDER BY uploaded_at, file_id) AS INTEGER) AS run_order
  FROM ok WHERE suite IN (SELECT suite FROM ok GROUP BY suite HAVING count(*) >= 2)
)"""

# Metric-by-run matrix of the compared runs.
COMPARE_SUMMARY_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}, {COMPARED_RUNS_CTE},
long AS (
  UNPIVOT (SELECT file_id, CAST(total_requests AS DOUBLE) AS total_requests,
                  CAST(duration_seconds AS DOUBLE) AS duration_seconds, CAST(throughput_rps AS DOUBLE) AS throughput_rps,
                  CAST(error_rate_pct AS DOUBLE) AS error_rate_pct, CAST(avg_ms AS DOUBLE) AS avg_ms,
                  CAST(p50_ms AS DOUBLE) AS p50_ms, CAST(p90_ms AS DOUBLE) AS p90_ms, CAST(p95_ms AS DOUBLE) AS p95_ms,
                  CAST(p99_ms AS DOUBLE) AS p99_ms, CAST(max_ms AS DOUBLE) AS max_ms FROM s)
  ON COLUMNS(* EXCLUDE (file_id)) INTO NAME metric VALUE value
)
SELECT c.suite, l.metric, c.file_id, c.run_order, c.run_label, l.value
FROM compared c JOIN long l USING (file_id)
"""

# Best and worst compared run per suite and metric.
COMPARE_BEST_WORST_SQL = f"""
WITH m AS ({COMPARE_SUMMARY_SQL}),
k AS (SELECT *, CASE WHEN metric IN ('total_requests', 'duration_seconds', 'throughput_rps')
                     THEN -value ELSE value END AS good FROM m WHERE value IS NOT NULL)
SELECT suite, metric, arg_min(file_id, (good, run_order)) AS best_file_id,
  arg_min(file_id, (-good, run_order)) AS worst_file_id
FROM k GROUP BY suite, metric
"""

# Labels hit by the compared runs of each suite, with how many runs hit each.
ALL_ENDPOINTS_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}, {COMPARED_RUNS_CTE},
e AS (SELECT DISTINCT file_id, label FROM clean WHERE label IS NOT NULL)
SELECT c.suite, e.label, count(*) AS runs FROM e JOIN compared c USING (file_id) GROUP BY c.suite, e.label
"""

# Labels present in every compared run of the suite.
SHARED_ENDPOINTS_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}, {COMPARED_RUNS_CTE},
e AS (SELECT DISTINCT file_id, label FROM clean WHERE label IS NOT NULL),
n AS (SELECT suite, count(*) AS runs FROM compared GROUP BY suite)
SELECT c.suite, e.label FROM e JOIN compared c USING (file_id) GROUP BY c.suite, e.label
HAVING count(*) = (SELECT runs FROM n WHERE n.suite = c.suite)
"""
