"""Loading landed text files of device reports, each file once.

Below the table's folder, ``lines`` holds what was loaded and ``files`` the record of loaded files, one folder per
load.  A load writes its lines first and its record last; lines of a load without record are never read, so both
appear together or not at all, and a load that failed is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.text import strict_date
from changeflow.operators.feeds import split_device_lines
from changeflow.sources.text import scan_text_lines

LINES = ("file_name STRING, value STRING, mac STRING, model_name STRING, send_date STRING, "
         "malformed BOOLEAN, report_day STRING, load STRING")
FILES = "file_name STRING, load STRING"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    there = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(fs_path)
    return spark.read.schema(schema).parquet(path) if there else spark.createDataFrame([], schema)


def load_device_files(spark: SparkSession, landing: str, table: str) -> int:
    """Load the files in the folder ``landing`` that ``table`` doesn't have yet; returns their number.

    Files are known by name; an empty one counts as not landed yet.  A line ends with a line feed, and a carriage return before it is not part of the text.
    Reports are stored by the day that ``send_date`` names (none, if it is no date), malformed lines beside them.
    """
    offered = spark.read.format("binaryFile").load(landing).select("path", F.regexp_extract("path", "[^/]+$", 0).alias("file_name"))
    known = _stored(spark, f"{table}/files", FILES)
    new = offered.join(known, "file_name", "left_anti").collect()  # names only, which Spark's reader lists here as well
    if not new:
        return 0
    load = uuid.uuid4().hex
    lines = split_device_lines(scan_text_lines(spark, [r["path"] for r in new], line_end="\n"))
    day = F.when(strict_date("send_date").isNotNull(), F.col("send_date"))
    rows = lines.select("file_name", F.when(~F.col("_parsed"), F.col("value")).alias("value"), "mac", "model_name", "send_date",
                        (~F.col("_parsed")).alias("malformed"), day.alias("report_day"), F.lit(load).alias("load"))
    # One day's lines come together, split where they are many, so that tasks write few files.
    rows.hint("rebalance", "report_day").write.mode("append").partitionBy("malformed", "report_day", "load").parquet(f"{table}/lines")
    names = spark.createDataFrame([(r["file_name"],) for r in new], "file_name STRING")
    names.coalesce(1).write.parquet(f"{table}/files/load={load}")
    return len(new)


def loaded_lines(spark: SparkSession, table: str) -> DataFrame:
    """All lines of finished loads: reports with their fields, and malformed lines with their ``value``."""
    loads = _stored(spark, f"{table}/files", FILES).select("load").distinct()
    return _stored(spark, f"{table}/lines", LINES).join(F.broadcast(loads), "load", "left_semi")  # one short name per load


def loaded_line_counts(spark: SparkSession, table: str) -> DataFrame:
    """Lines per file and ``send_date``; those without ``send_date`` are the file's malformed lines."""
    return loaded_lines(spark, table).groupBy("file_name", "send_date").agg(F.count(F.lit(1)).alias("n"))
