"""Readers with fixed schemas, CSV ingest and curated-table writers."""

from .tables import SCHEMAS, read_csv_table, read_table, write_table

__all__ = ["SCHEMAS", "read_csv_table", "read_table", "write_table"]
