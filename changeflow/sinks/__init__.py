"""Writers for job results: tables, partitions, JSON lines and stored offsets."""

from changeflow.sinks.files import (
    overwrite_partition, read_partitions, store_offsets, stored, write_json_lines, write_table,
)

__all__ = ["overwrite_partition", "read_partitions", "store_offsets", "stored",
           "write_json_lines", "write_table"]
