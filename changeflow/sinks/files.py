"""File sinks.

* ``overwrite_partition`` replaces one ``dt=`` folder of a partitioned Parquet table and
  leaves the other days alone.  Overwriting the folder (not the table) also works when the
  job reads another partition of the same table, and an empty result still empties it.
* ``write_json_lines`` lands one UTF-8 JSON text per line; ``maxRecordsPerFile`` bounds part files.
* ``stored`` writes a result as a table and returns what was written.
* ``store_offsets`` keeps the log positions from which a capture can resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Part-file bound standing in for a 128 MiB roll size (rows of a few hundred bytes).
DEFAULT_MAX_RECORDS_PER_FILE = 500_000


def overwrite_partition(rows: DataFrame, table_root: str, column: str, value: str) -> str:
    """Replace partition ``column=value`` of the table at ``table_root`` with ``rows``."""
    path = f"{table_root.rstrip('/')}/{column}={value}"
    body = rows.drop(column) if column in rows.columns else rows
    body.write.mode("overwrite").parquet(path)
    return path


def read_partitions(spark: SparkSession, table_root: str, schema: StructType, column: str,
                    values: list[str] | None = None) -> DataFrame:
    """Read a partitioned table with a fixed schema (partition values stay strings)."""
    reader = spark.read.schema(schema).option("basePath", table_root.rstrip("/"))
    if values is None:
        return reader.parquet(table_root)
    return reader.parquet(*[f"{table_root.rstrip('/')}/{column}={v}" for v in values])


def write_table(rows: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    writer = rows.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``rows`` to a folder that must not exist yet and return the table read from it."""
    write_table(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_json_lines(rows: DataFrame, path: str, value: str = "value",
                     max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
                     mode: str = "append") -> str:
    """Append each ``value`` text plus a newline to files under one folder."""
    (rows.select(F.col(value).alias("value")).write.mode(mode)
     .option("maxRecordsPerFile", str(max_records_per_file)).text(path))
    return path


def store_offsets(offsets: DataFrame, path: str) -> str:
    """Store resume offsets (one row per table) where ``read_resume_offset`` finds them.

    Each store adds a new ``stored_at=<epoch ms>`` folder; readers take the newest, so
    nothing earlier is removed.
    """
    import time
    offsets.coalesce(1).withColumn("stored_at", F.lit(int(time.time() * 1000))) \
        .write.mode("append").partitionBy("stored_at").parquet(path)
    return path


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
