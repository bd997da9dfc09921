"""Reading back what the capture landed: flat JSON change lines and stored offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Metadata fields every flat change line carries next to the row's own columns.
CHANGE_METADATA = [StructField("_op", StringType()), StructField("_pos", LongType()),
                   StructField("_sec", LongType())]


def read_landed_changes(spark: SparkSession, path: str, row_schema: StructType) -> DataFrame:
    """Flat JSON change lines as typed rows: the row's columns plus ``_op``, ``_pos``, ``_sec``.

    Times travel as epoch milliseconds, so declare them BIGINT here and convert afterwards.
    """
    schema = StructType(list(row_schema.fields) + CHANGE_METADATA)
    return spark.read.schema(schema).json(path)


def newest_offsets(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The offsets stored last below ``path``, with the columns of ``like``."""
    schema = StructType([*like.schema.fields, StructField("stored_at", LongType())])
    rows = spark.read.schema(schema).parquet(path)
    return rows.where(F.col("stored_at") == rows.select(F.max("stored_at")).scalar()).select(*like.columns)


def read_resume_offset(spark: SparkSession, path: str, db: str, table: str) -> tuple[str, int] | None:
    """The stored (file, pos) a restarted capture of ``db.table`` starts from, if any.

    The offsets table has one row per captured table, so reading it on the driver is bounded.
    """
    stored = spark.read.parquet(path).where((F.col("db") == db) & (F.col("tbl") == table))
    if "stored_at" in stored.columns:
        stored = stored.orderBy(F.desc("stored_at"))
    rows = stored.select("file", "pos").limit(1).collect()
    return (rows[0]["file"], int(rows[0]["pos"])) if rows else None
