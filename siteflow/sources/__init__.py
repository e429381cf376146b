"""Explicit schemas and readers for the application's tables."""

from siteflow.sources.tables import SCHEMAS, read_stream, read_table, table_path

__all__ = ["SCHEMAS", "read_stream", "read_table", "table_path"]
