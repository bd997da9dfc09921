"""Readers: landed tables (batch and stream), text folders and the table catalog."""

from changeflow.sources.tables import (
    read_table, stream_table, table_path, ENVELOPE_SCHEMA, registry_schema,
)
from changeflow.sources.text import scan_text_lines, stream_text_lines

__all__ = ["read_table", "stream_table", "table_path", "ENVELOPE_SCHEMA", "registry_schema",
           "scan_text_lines", "stream_text_lines"]
