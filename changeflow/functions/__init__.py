"""Column expressions shared by the jobs. Everything here is a built-in Spark expression."""

from changeflow.functions.text import (
    java_split, is_blank, strict_long, strict_date, lower_mac,
)
from changeflow.functions.time import (
    ms_to_timestamp, ms_to_timestamp_ntz, ntz_to_ms, ms_to_utc_date, ts_to_utc_date,
    window_start_ms, ts_window_start,
)
from changeflow.functions.cdc import (
    is_tombstone, is_snapshot_read, change_label, change_image, file_number,
    image_id, SNAPSHOT, INSERT, UPDATE, DELETE,
)

__all__ = [
    "java_split", "is_blank", "strict_long", "strict_date", "lower_mac",
    "ms_to_timestamp", "ms_to_timestamp_ntz", "ntz_to_ms", "ms_to_utc_date", "ts_to_utc_date",
    "window_start_ms", "ts_window_start",
    "is_tombstone", "is_snapshot_read", "change_label", "change_image", "file_number",
    "image_id", "SNAPSHOT", "INSERT", "UPDATE", "DELETE",
]
