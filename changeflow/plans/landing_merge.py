"""The warehouse flow end to end: land flat JSON change lines, then merge them into a day.

The capture writes each change of the package table as one JSON line (``_op``, ``_pos``,
``_sec`` and the row's non-NULL fields).  The daily job reads those lines back typed by the
snapshot's columns, keeps the latest change per id and merges it into the previous day's
partition.  The lines carry the in-file position but not the log file, so this flow orders
changes by (position, delivery seq).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from changeflow.functions.cdc import SNAPSHOT
from changeflow.functions.time import ms_to_timestamp_ntz
from changeflow.operators.latest import latest_per_key
from changeflow.operators.merge import merge_snapshot
from changeflow.plans.capture import capture_package_changes
from changeflow.plans.snapshot_merge import PARTITION, publish_day, snapshot_rows, snapshot_schema
from changeflow.session import run_dir
from changeflow.sinks.files import write_json_lines
from changeflow.sources.landed import read_landed_changes


def landed_row_schema(target: StructType) -> StructType:
    """Columns of landed lines for ``target`` (times travel as epoch milliseconds)."""
    return StructType([StructField(f.name, LongType() if isinstance(f.dataType, TimestampNTZType) else f.dataType)
                       for f in target.fields if f.name != PARTITION])


def merge_landed(spark: SparkSession, landed_path: str, previous: DataFrame, dt: str) -> DataFrame:
    """Next day's rows from landed change lines and the previous day's rows."""
    schema = snapshot_schema(previous)
    columns = [f.name for f in schema.fields if f.name != PARTITION]
    changes = read_landed_changes(spark, landed_path, landed_row_schema(schema)).where(F.col("_op") != SNAPSHOT)
    latest = latest_per_key(changes, ["id"], ["_pos", "_sec"])
    typed = latest.select("_op", *[ms_to_timestamp_ntz(c).alias(c) if isinstance(schema[c].dataType, TimestampNTZType)
                                   else F.col(c) for c in columns])
    merged = merge_snapshot(previous.select(*columns), typed, columns)
    return merged.withColumn(PARTITION, F.lit(dt))


def land_and_merge(spark: SparkSession, data_dir: str, prev_dt: str = "2024-03-02", dt: str = "2024-03-03",
                   out_root: str | None = None) -> DataFrame:
    """Land the package table's changes as JSON lines, then merge them into partition ``dt``."""
    root = out_root or run_dir(spark, "land_and_merge")
    landed = write_json_lines(capture_package_changes(spark, data_dir), f"{root}/landed/{uuid.uuid4().hex}",
                              mode="errorifexists")
    snapshot = snapshot_rows(spark, data_dir)
    schema = snapshot_schema(snapshot)
    merged = merge_landed(spark, landed, snapshot.where(F.col(PARTITION) == prev_dt), dt).select(*schema.fieldNames())
    return publish_day(spark, merged, f"{root}/package_snapshot", dt, schema)
