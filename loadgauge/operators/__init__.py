"""Operators: functions from DataFrames to a DataFrame.

``ingest`` (header checks, typing, quarantine, load status), ``profile``
(mergeable latency histograms and exact percentiles), ``metrics`` (per-run
measure tables), ``insights`` (grades, rankings, report text), ``compare``
(suite comparisons and trends), ``findings`` (model replies, findings,
alerts), ``catalog`` (API operation catalogs), ``audit`` (test-plan checks)
and ``joins`` (size-checked broadcasts).
"""
