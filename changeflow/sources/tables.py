"""Landed tables: one Parquet table per name below a data folder.

Batch reads go through ``spark.read.parquet`` so Catalyst prunes columns and pushes
filters into the scan.  Stream reads treat the same folder as a file source, so new files
landing under a table's path are picked up by later micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The change-log envelope as landed by the capture.
ENVELOPE_SCHEMA = (
    "seq BIGINT, op STRING, before STRING, after STRING, "
    "source STRUCT<db: STRING, table: STRING, snapshot: STRING, file: STRING, pos: BIGINT, "
    "row: INT, ts_ms: BIGINT>, ts_ms BIGINT"
)  # DDL text; pass to ``spark.read.schema`` or ``StructType.fromDDL`` inside a session


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of one landed table: each new Parquet file under its path is new input.

    A table may be a single file or a folder of part files; both are read through the
    parent folder with a glob filter, and the schema is taken from the batch reader so the
    stream and batch forms agree.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    import os
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        parent, fname = os.path.split(local)
        return reader.option("pathGlobFilter", fname).parquet(parent)
    return reader.parquet(path)


def registry_schema(spark: SparkSession, data_dir: str, table_name: str) -> StructType:
    """Column list that the capture registry declares for ``db.table``.

    The registry has one row per captured table (it does not grow with the data), so
    reading one row of it on the driver is bounded.
    """
    from pyspark.sql import functions as F
    rows = (read_table(spark, data_dir, "capture_tables")
            .where(F.col("table_name") == table_name)
            .select("columns_ddl").limit(1).collect())
    if not rows:
        raise ValueError(f"{table_name} is not in the capture registry")
    return StructType.fromDDL(rows[0]["columns_ddl"])
