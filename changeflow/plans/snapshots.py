"""Checks and comparisons of the daily package snapshot, and its catalog registration."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.text import is_blank
from changeflow.functions.time import ntz_to_ms
from changeflow.operators.latest import latest_per_key
from changeflow.plans.changes import table_changes
from changeflow.plans.snapshot_merge import PACKAGE_TABLE, PARTITION, snapshot_rows
from changeflow.session import run_dir
from changeflow.sinks.files import write_table

KEY = "id"


def _value_columns(snapshot: DataFrame) -> list[str]:
    return [c for c in snapshot.columns if c not in (KEY, PARTITION)]


def _differing(left: str, right: str, columns: list[str]):
    """Sorted names of columns whose values differ (NULL equals NULL)."""
    return F.array_compact(F.array(*[
        F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in sorted(columns)
    ]))


def key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot day: rows, NULL ids, distinct ids, repeated ids, extra copies, blank names."""
    snap = snapshot_rows(spark, data_dir)
    basic = snap.groupBy(PARTITION).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col(KEY).isNull(), 1)).alias("n_null_id"),
        F.count(F.when(is_blank("name") & F.col("name").isNotNull(), 1)).alias("blank_names"))
    per_id = (snap.where(F.col(KEY).isNotNull()).groupBy(PARTITION, KEY).agg(F.count(F.lit(1)).alias("_c"))
              .groupBy(PARTITION).agg(F.count(F.lit(1)).alias("n_ids"),
                                      F.count(F.when(F.col("_c") > 1, 1)).alias("dup_ids")))
    distinct_rows = snap.distinct().groupBy(PARTITION).agg(F.count(F.lit(1)).alias("_distinct"))
    out = basic.join(per_id, PARTITION, "left").join(distinct_rows, PARTITION, "left")
    return out.select(PARTITION, "n_rows", "n_null_id", F.coalesce("n_ids", F.lit(0)).alias("n_ids"),
                      F.coalesce("dup_ids", F.lit(0)).alias("dup_ids"),
                      (F.col("n_rows") - F.col("_distinct")).alias("extra_copies"), "blank_names")


def partition_diff(spark: SparkSession, data_dir: str, old_dt: str = "2024-03-01",
                   new_dt: str = "2024-03-02") -> DataFrame:
    """Packages added, removed, changed (with the changed columns) or ambiguous between two days."""
    snap = snapshot_rows(spark, data_dir)
    cols = _value_columns(snap)

    def day(dt):
        rows = snap.where((F.col(PARTITION) == dt) & F.col(KEY).isNotNull()).drop(PARTITION).distinct()
        return rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*cols)).alias("r"))

    o, n = day(old_dt).alias("o"), day(new_dt).alias("n")
    j = o.join(n, F.col(f"o.{KEY}") == F.col(f"n.{KEY}"), "full_outer")
    diff = F.array_compact(F.array(*[
        F.when(~F.col("o.r").getField(c).eqNullSafe(F.col("n.r").getField(c)), F.lit(c)) for c in sorted(cols)]))
    empty = F.array().cast("array<string>")
    change = (F.when(F.col("o.n").isNull(), F.lit("added"))
              .when(F.col("n.n").isNull(), F.lit("removed"))
              .when((F.col("o.n") > 1) | (F.col("n.n") > 1), F.lit("ambiguous"))
              .when(F.size(diff) > 0, F.lit("changed")))
    out = j.select(F.coalesce(F.col(f"o.{KEY}"), F.col(f"n.{KEY}")).alias(KEY), change.alias("change"),
                   F.when(change == "changed", diff).otherwise(empty).alias("columns"))
    return out.where(F.col("change").isNotNull())


def snapshot_vs_log(spark: SparkSession, data_dir: str, dt: str = "2024-03-02") -> DataFrame:
    """Compare the warehouse snapshot of ``dt`` with the capture's own snapshot reads, per id."""
    snap = snapshot_rows(spark, data_dir)
    cols = _value_columns(snap)
    times = {f.name for f in snap.schema.fields if f.dataType.typeName() == "timestamp_ntz"}
    left = snap.where((F.col(PARTITION) == dt) & F.col(KEY).isNotNull()).select(
        KEY, *[ntz_to_ms(c).alias(c) if c in times else F.col(c) for c in cols])
    schema = ", ".join(f"`{c}` {'BIGINT' if c in times else snap.schema[c].dataType.simpleString()}"
                       for c in cols)
    reads = table_changes(spark, data_dir, PACKAGE_TABLE).where(F.col("_op") == "SNAPSHOT")
    one = latest_per_key(reads.select(KEY, "seq", "image"), [KEY], ["seq"])
    right = one.select(KEY, F.from_json("image", schema).alias("_r")).select(KEY, "_r.*")
    # Snapshot rows (possibly several per id) meet the log image in a left outer join, which
    # adaptive execution can split on a repeated id; ids only in the log come from an anti join
    # against the distinct snapshot ids.
    j = left.alias("l").join(right.alias("r"), F.col(f"l.{KEY}") == F.col(f"r.{KEY}"), "left")
    per_copy = j.select(F.col(f"l.{KEY}").alias(KEY), F.lit(True).alias("_in_snap"),
                        F.col(f"r.{KEY}").isNotNull().alias("_in_log"),
                        _differing("l", "r", cols).alias("_diff"))
    only_log = right.join(left.select(KEY).distinct(), KEY, "left_anti").select(
        KEY, F.lit(False).alias("_in_snap"), F.lit(True).alias("_in_log"),
        F.array().cast("array<string>").alias("_diff"))
    per_id = per_copy.unionByName(only_log).groupBy(KEY).agg(
        F.count(F.when(F.col("_in_snap"), 1)).alias("copies"), F.max("_in_snap").alias("_s"),
        F.max("_in_log").alias("_g"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("_diff"))))
        .alias("_cols"))
    status = (F.when(~F.col("_g"), F.lit("missing_in_log")).when(~F.col("_s"), F.lit("missing_in_snapshot"))
              .when(F.size("_cols") > 0, F.lit("differs")))
    empty = F.array().cast("array<string>")
    out = per_id.select(KEY, status.alias("status"), "copies",
                        F.when(status == "differs", F.col("_cols")).otherwise(empty).alias("columns"))
    return out.where(F.col("status").isNotNull())


def register_snapshot_table(spark: SparkSession, data_dir: str, database: str = "ods",
                            table: str = "ods_package_info", location: str | None = None) -> DataFrame:
    """Publish the snapshot as a partitioned catalog table and query it by its bare name.

    The rows are stored as one folder per ``dt``; the table is declared over those files,
    every partition is registered and ``database`` becomes the current database.
    """
    root = location or run_dir(spark, f"{database}.db")
    # A new folder for every registration, so no earlier files are touched.
    path = f"{root}/{table}/{uuid.uuid4().hex}"
    write_table(snapshot_rows(spark, data_dir), path, partition_by=[PARTITION])
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in snapshot_rows(spark, data_dir).schema.fields)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    spark.catalog.setCurrentDatabase(database)
    if spark.catalog.tableExists(f"{database}.{table}"):
        existing = spark.catalog.getTable(f"{database}.{table}")
        if (existing.tableType or "").upper() != "EXTERNAL":
            raise ValueError(f"{database}.{table} exists and is not an external table; not replacing it")
        # Dropping an external table removes only its catalog entry, never its files.
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY ({PARTITION}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.sql(f"SELECT {PARTITION}, count(*) AS n FROM {table} GROUP BY {PARTITION}")
