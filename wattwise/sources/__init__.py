"""Readers and writers for the library's tables."""

from wattwise.sources.tables import read_table, table_path, METER_READINGS_SCHEMA
from wattwise.sources.sinks import add_once, content_name, path_exists, write_once, write_table

__all__ = ["read_table", "table_path", "METER_READINGS_SCHEMA", "path_exists", "add_once", "content_name", "write_once", "write_table"]
