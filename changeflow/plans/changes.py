"""Shared inputs of the change-log jobs: flat changes of one or all tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from changeflow.functions.cdc import file_number
from changeflow.functions.time import ms_to_timestamp_ntz
from changeflow.operators import envelopes as env
from changeflow.sources.tables import read_table

# Log order of changes: file number, position in the file, row in the log event, delivery.
LOG_ORDER = ("_file_seq", "_pos", "_row", "seq")
# Position-only order: in-file position and delivery, blind to log-file rotation.
POSITION_ORDER = ("_pos", "seq")


def envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_envelopes")


def split_table_name(table: str) -> tuple[str, str]:
    db, _, name = table.partition(".")
    return db, name


def table_changes(spark: SparkSession, data_dir: str, table: str, snapshot_aware: bool = True,
                  drop_snapshot: bool = False) -> DataFrame:
    """Usable flat changes of ``db.table`` (tombstones, source-less and image-less rows out)."""
    db, name = split_table_name(table)
    flat = env.flatten(env.for_table(envelopes(spark, data_dir), db, name), snapshot_aware)
    flat = env.usable(flat)
    if drop_snapshot:
        flat = flat.where(~F.col("snapshot"))
    return flat


def image_schema_for(target: StructType, exclude: tuple[str, ...] = ()) -> StructType:
    """The JSON schema that reads a row image into ``target``'s columns.

    Wall-clock columns (TIMESTAMP_NTZ) travel as epoch milliseconds in images.
    """
    return StructType([
        StructField(f.name, LongType() if isinstance(f.dataType, TimestampNTZType) else f.dataType)
        for f in target.fields if f.name not in exclude
    ])


def _parsed(rows: DataFrame, image: str, schema: StructType, keep: tuple[str, ...]) -> DataFrame:
    """The image's fields as columns.  A generator makes them, so each image is parsed once."""
    return rows.select(*keep, F.inline(F.array(F.from_json(image, schema))))


def typed_image(rows: DataFrame, image: str, target: StructType, exclude: tuple[str, ...] = (),
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns of ``target`` read from a JSON image, after the ``keep`` columns: absent or null
    fields give NULL, epoch milliseconds become UTC wall-clock times."""
    parsed = _parsed(rows, image, image_schema_for(target, exclude), keep)
    return parsed.select(*keep, *[
        ms_to_timestamp_ntz(f.name).alias(f.name) if isinstance(f.dataType, TimestampNTZType) else f.name
        for f in target.fields if f.name not in exclude])


def registry_typed(rows: DataFrame, image: str, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns declared by the capture registry, read from a JSON image (times stay ms)."""
    return _parsed(rows, image, schema, keep)


def first_copies(changes: DataFrame, by: tuple[str, ...] = ("tbl", "id")) -> DataFrame:
    """One row per change: copies share log file, position, row and ``by``; the smallest ``seq`` stays."""
    keys = [*by, "_file_seq", "_pos", "_row"]
    others = [c for c in changes.columns if c not in keys]
    one = changes.groupBy(*keys).agg(F.min_by(F.struct(*others), "seq").alias("_first"))
    return one.select(*keys, "_first.*").select(*changes.columns)


def log_place(file_seq: str | Column, pos: str | Column) -> Column:
    """Log file and position as one number that never falls along the log, to cut the log into ranges.

    The position is a fraction of the file's number, so one busy file spreads over several ranges.
    """
    file_seq, pos = (F.col(c) if isinstance(c, str) else c for c in (file_seq, pos))
    fraction = F.coalesce(pos, F.lit(0)) / F.lit(float(1 << 40))
    return file_seq + F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))


def log_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``_place`` of every change in the log, for bounds of its ranges."""
    places = envelopes(spark, data_dir).select(log_place(file_number("source.file"), "source.pos").alias("_place"))
    return places.where(F.col("_place").isNotNull())
