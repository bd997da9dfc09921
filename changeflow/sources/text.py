"""Text sources: bounded files and live landing folders, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, path: str | list[str], line_end: str | None = None) -> DataFrame:
    """Lines of text files (``value``) with the name of their file and an id.

    ``line_id`` is unique and rises with position inside each file (it is not dense).  Lines end with a line
    feed, a carriage return or both; with ``line_end`` only with that text.  With a line feed as ``line_end``,
    a carriage return before it is taken off too.
    """
    reader = spark.read if line_end is None else spark.read.option("lineSep", line_end)
    encoded = F.regexp_replace("_metadata.file_name", r"\+", "%2B")  # as in an address, but for the plus sign
    lines = reader.text(path).select("value", F.url_decode(encoded).alias("file_name"))
    if line_end == "\n":
        lines = lines.withColumn("value", F.regexp_replace("value", r"\r\z", ""))
    return lines.withColumn("line_id", F.monotonically_increasing_id())


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines landing in a folder as a stream, stamped with their arrival time.

    This replaces a socket reader: producers drop files into the folder and each
    micro-batch reads the new ones.  ``arrival_ts`` is the processing time of the batch.
    """
    return (spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger)).text(path)
            .withColumn("arrival_ts", F.current_timestamp()))
