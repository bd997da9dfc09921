"""Daily snapshot merge of the package table and its variants.

The warehouse keeps one Parquet partition of the package table per day (``dt``).  Each
day the previous partition is merged with the latest change per package id from the
change log, and the result replaces the new day's partition.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from changeflow.functions.time import ms_to_utc_date
from changeflow.operators.latest import latest_per_key
from changeflow.operators.merge import merge_snapshot
from changeflow.plans.changes import LOG_ORDER, POSITION_ORDER, table_changes, typed_image
from changeflow.session import run_dir
from changeflow.sinks.files import committed, overwrite_partition, read_partitions
from changeflow.sources.tables import read_table

PACKAGE_TABLE = "shop.package_info"
PARTITION = "dt"


def snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "package_snapshot")


def snapshot_schema(snapshot: DataFrame) -> StructType:
    """The snapshot's columns with ``dt`` last, as a string."""
    fields = [f for f in snapshot.schema.fields if f.name != PARTITION]
    return StructType(fields + [StructField(PARTITION, StringType())])


def latest_package_changes(changes: DataFrame, order=LOG_ORDER) -> DataFrame:
    """Latest non-snapshot change per package id (``id, _op, image``)."""
    rows = changes.where(F.col("_op") != "SNAPSHOT").select("id", "_op", "image", *order)
    return latest_per_key(rows, ["id"], list(order)).select("id", "_op", "image")


def merge_day(previous: DataFrame, latest: DataFrame, dt: str) -> DataFrame:
    """Next day's rows from the previous day's rows and the latest change per id."""
    schema = snapshot_schema(previous)
    columns = [f.name for f in schema.fields if f.name != PARTITION]
    merged = merge_snapshot(previous.select(*columns), latest.select("id", "_op", "image"), columns,
                            to_rows=lambda rows, keep: typed_image(rows, "image", schema, (PARTITION,), keep))
    return merged.withColumn(PARTITION, F.lit(dt))


def publish_day(spark: SparkSession, rows: DataFrame, table_root: str, dt: str,
                schema: StructType) -> DataFrame:
    """Overwrite partition ``dt`` of the table at ``table_root`` and return its rows."""
    overwrite_partition(rows, table_root, PARTITION, dt)
    return read_partitions(spark, table_root, schema, PARTITION, [dt])


def daily_snapshot_merge(spark: SparkSession, data_dir: str, prev_dt: str = "2024-03-02",
                         dt: str = "2024-03-03", table_root: str | None = None,
                         order=LOG_ORDER) -> DataFrame:
    """Merge snapshot ``prev_dt`` with all package changes and publish partition ``dt``.

    Changes are ordered by log position including the log file number, so a change in a
    later log file wins even when its in-file position is smaller.
    """
    snapshot = snapshot_rows(spark, data_dir)
    schema = snapshot_schema(snapshot)
    previous = snapshot.where(F.col(PARTITION) == prev_dt)
    latest = latest_package_changes(table_changes(spark, data_dir, PACKAGE_TABLE), order)
    merged = merge_day(previous, latest, dt).select(*schema.fieldNames())
    root = table_root or run_dir(spark, "package_snapshot")
    return publish_day(spark, merged, root, dt, schema)


def merge_position_order(spark: SparkSession, data_dir: str, prev_dt: str = "2024-03-02",
                          dt: str = "2024-03-03", table_root: str | None = None) -> DataFrame:
    """The same merge ordering changes by (in-file position, delivery) only.

    Positions restart in every log file, so this order can keep a stale change; it exists to
    reproduce partitions that were built with it.
    """
    return daily_snapshot_merge(spark, data_dir, prev_dt, dt, table_root, order=POSITION_ORDER)


def _days(first: str, last: str) -> list[str]:
    d0, d1 = date.fromisoformat(first), date.fromisoformat(last)
    return [(d0 + timedelta(days=i)).isoformat() for i in range((d1 - d0).days + 1)]


def backfill_daily_snapshots(spark: SparkSession, data_dir: str, start_dt: str = "2024-03-02",
                             first_dt: str = "2024-03-03", last_dt: str = "2024-03-09",
                             table_root: str | None = None) -> DataFrame:
    """Rebuild days ``first_dt``..``last_dt``: each merges the day before with its own changes.

    The change log is read once: changes are reduced to the latest per (id, commit day) and
    that compact table is written below the table folder.  Every day then merges the
    previous day's *published* partition with one day of the compact table, so each day's
    lineage starts from files.  To rerun from day D, pass the same ``table_root`` with
    ``start_dt`` = D - 1 and ``first_dt`` = D: the published D - 1 partition is the start.
    """
    snapshot = snapshot_rows(spark, data_dir)
    schema = snapshot_schema(snapshot)
    root = table_root or run_dir(spark, "package_snapshot_backfill")
    changes = table_changes(spark, data_dir, PACKAGE_TABLE).where(F.col("_op") != "SNAPSHOT")
    per_day = (changes.withColumn("day", ms_to_utc_date("commit_ms").cast("string"))
               .select("day", "id", "_op", "image", *LOG_ORDER))
    compact = latest_per_key(per_day, ["day", "id"], list(LOG_ORDER)).select("day", "id", "_op", "image")
    compact_path = f"{root}/_changes_by_day/{uuid.uuid4().hex}"
    compact.write.mode("errorifexists").partitionBy("day").parquet(compact_path)
    compact_schema = StructType.fromDDL("id BIGINT, _op STRING, image STRING, day STRING")

    start_path = f"{root}/{PARTITION}={start_dt}"
    if committed(spark, start_path):
        previous = read_partitions(spark, root, schema, PARTITION, [start_dt])
    else:
        previous = snapshot.where(F.col(PARTITION) == start_dt).select(*schema.fieldNames())
    days = _days(first_dt, last_dt)
    for day in days:
        todays = (spark.read.schema(compact_schema).option("basePath", compact_path)
                  .parquet(compact_path).where(F.col("day") == day).drop("day"))
        merged = merge_day(previous.drop(PARTITION), todays, day).select(*schema.fieldNames())
        previous = publish_day(spark, merged, root, day, schema)
    return read_partitions(spark, root, schema, PARTITION, days)


def merge_from_compaction(spark: SparkSession, data_dir: str, prev_dt: str = "2024-03-02",
                          dt: str = "2024-03-03", table_root: str | None = None) -> DataFrame:
    """The daily merge fed by the per-day compacted change table instead of the raw log.

    The compacted table keeps only the latest change per (table, id, commit day), which is
    all the merge looks at, so the published partition equals the one merged from the raw
    log while the merge reads far fewer change rows.
    """
    from changeflow.plans.keyed_state import delta_compaction
    root = table_root or run_dir(spark, "package_snapshot_from_compaction")
    compact_path = f"{root}/_compacted_changes/{uuid.uuid4().hex}"
    compacted = (delta_compaction(spark, data_dir, out_path=compact_path)
                 .where((F.col("db") == "shop") & (F.col("tbl") == "package_info"))
                 .select("id", "_op", "image", "_file_seq", "_pos", "_row", F.col("_sec").alias("seq")))
    latest = latest_package_changes(compacted)
    snapshot = snapshot_rows(spark, data_dir)
    schema = snapshot_schema(snapshot)
    merged = merge_day(snapshot.where(F.col(PARTITION) == prev_dt), latest, dt).select(*schema.fieldNames())
    return publish_day(spark, merged, root, dt, schema)
