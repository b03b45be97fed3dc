"""Readers: stored Parquet tables, CSV result files and API documents."""

from loadgauge.sources.tables import read_table

__all__ = ["read_table"]
