"""Readers and writers: parquet tables, delimited text, JDBC, JSON Lines documents,
audio files."""

from tagstar.sources.catalog import catalog_rows, drop_header_rows, load_catalog, read_table, type_numbers

__all__ = ["catalog_rows", "drop_header_rows", "load_catalog", "read_table", "type_numbers"]
