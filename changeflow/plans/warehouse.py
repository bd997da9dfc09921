"""Daily warehouse snapshots of every captured table, loaded from the change log in one pass for all tables.

Below the warehouse folder, ``<db>.<table>/day=D`` holds a table's rows at the end of day D, typed by the
registry, and ``_state/day=D`` the latest change of every key, deletes included, which the next day starts from.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.functions.cdc import DELETE
from changeflow.functions.json import image_fields
from changeflow.functions.time import ms_to_utc_date
from changeflow.operators import envelopes as env
from changeflow.operators.latest import latest_per_key
from changeflow.plans.changes import LOG_ORDER, envelopes, registry_typed
from changeflow.session import run_dir
from changeflow.sinks.files import overwrite_partition, stored
from changeflow.sources.tables import read_table

KEY = ("db", "tbl", "key")
STATE = ("db STRING, tbl STRING, key ARRAY<STRING>, _op STRING, image STRING, committed DATE, "
         "_file_seq BIGINT, _pos BIGINT, _row INT, seq BIGINT, was_there BOOLEAN")


def keyed_changes(log: DataFrame, tables: DataFrame) -> DataFrame:
    """Changes of ``tables`` (registry rows) with their ``key``, the values of the table's key columns as JSON texts.

    Changes whose image is missing, is no JSON object or lacks a value for a key column are left out.
    """
    registry = F.broadcast(tables.select("db", "tbl", "key_columns"))  # one row per captured table
    changes = env.usable(env.flatten(env.for_tables(log, tables))).join(registry, ["db", "tbl"])
    rows = changes.select("db", "tbl", "_op", "image", ms_to_utc_date("commit_ms").alias("committed"), *LOG_ORDER, "key_columns",
                          F.inline(F.array(F.struct(image_fields("image").alias("_fields")))))
    key = F.transform("key_columns", lambda name: F.nullif(F.to_json(F.try_element_at("_fields", name)), F.lit("null")))
    return rows.withColumn("key", key).where(~F.exists("key", lambda value: value.isNull())).drop("key_columns", "_fields")


def load_day(changes: DataFrame, tables: list[Row], root: str, day: date, first: bool = False) -> None:
    """Publish the snapshots of ``day``: the state of the day before and the changes committed since.

    ``changes`` come from ``keyed_changes``.  With ``first`` there is no earlier state, and all changes up
    to the end of the day count.  Running a day again replaces its partitions and no others.
    """
    spark = changes.sparkSession
    new = changes.where(F.col("committed") <= F.lit(day) if first else F.col("committed") == F.lit(day)) \
        .withColumn("was_there", F.lit(False))
    names = StructType.fromDDL(STATE).names
    rows = new.select(*names)
    if not first:
        before = spark.read.schema(STATE).parquet(f"{root}/_state/day={day - timedelta(days=1)}")
        rows = rows.unionByName(before.withColumn("was_there", F.col("_op") != DELETE))
    payload = [n for n in names if n not in (*KEY, "was_there")]
    state = rows.groupBy(*KEY).agg(F.max_by(F.struct(*payload), F.struct(*LOG_ORDER)).alias("_latest"),
                                   F.bool_or("was_there").alias("was_there")).select(*KEY, "_latest.*", "was_there")
    path = overwrite_partition(state.select(*names), f"{root}/_state", "day", str(day))
    there = spark.read.schema(STATE).parquet(path).where(F.col("_op") != DELETE)
    for table in tables:
        own = there.where((F.col("db") == table["db"]) & (F.col("tbl") == table["tbl"]))
        typed = registry_typed(own, "image", StructType.fromDDL(table["columns_ddl"]))
        overwrite_partition(typed, f"{root}/{table['db']}.{table['tbl']}", "day", str(day))


def nightly_load(spark: SparkSession, data_dir: str, first: str = "2024-03-03", last: str = "2024-03-09",
                 root: str | None = None) -> DataFrame:
    """Load the days ``first`` to ``last`` of all captured tables and account for their rows.

    The log is read once and reduced to the latest change per key and day.  The day before ``first`` is
    seeded from everything committed until then, the capture's snapshot reads among it.  Returned for each table and
    day: rows before, inserted, updated, deleted, and rows after.
    """
    root = (root or run_dir(spark, "warehouse")).rstrip("/")
    registry = read_table(spark, data_dir, "capture_tables").where("captured")
    tables = registry.select("db", "tbl", "columns_ddl").distinct().collect()  # one row per captured table
    start, end = date.fromisoformat(first), date.fromisoformat(last)
    seed = F.greatest("committed", F.lit(start - timedelta(days=1)))
    changes = keyed_changes(envelopes(spark, data_dir), registry).where(F.col("committed") <= F.lit(end)).withColumn("_part", seed)
    compact = stored(latest_per_key(changes, [*KEY, "_part"], list(LOG_ORDER)), run_dir(spark, "warehouse_changes"), ["_part"])
    days = [start + timedelta(days=i) for i in range(-1, (end - start).days + 1)]
    for day in days:
        load_day(compact.where(F.col("_part") == F.lit(day)).drop("_part"), tables, root, day, first=day == days[0])

    state = spark.read.schema(f"{STATE}, day DATE").option("basePath", f"{root}/_state").parquet(
        *(f"{root}/_state/day={day}" for day in days[1:]))
    there, was = F.col("_op") != DELETE, F.col("was_there")
    counts = state.groupBy("db", "tbl", "day").agg(
        F.count_if(was).alias("rows_before"), F.count_if(there & ~was).alias("inserted"),
        F.count_if(there & was & (F.col("committed") == F.col("day"))).alias("updated"),
        F.count_if(was & ~there).alias("deleted"), F.count_if(there).alias("rows_after"))
    every = registry.select("db", "tbl").distinct().withColumn("day", F.explode(F.array(*map(F.lit, days[1:]))))
    return every.join(counts, ["db", "tbl", "day"], "left").fillna(0)
