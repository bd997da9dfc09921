"""Change capture: flat change rows, routed records and resumable offsets.

These jobs read the landed change log and produce what a capture pipeline emits:
flat labelled changes (JSON lines per table or per topic), the offset where the initial
snapshot ended, and replays from a log offset.  The same row-level functions drive the
streaming capture in ``changeflow.streaming.capture``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.cdc import SNAPSHOT
from changeflow.operators import envelopes as env
from changeflow.operators.retract import delimited, retractions
from changeflow.plans.changes import envelopes, split_table_name
from changeflow.session import run_dir
from changeflow.sinks.files import store_offsets, stored
from changeflow.sources.landed import newest_offsets
from changeflow.sources.tables import read_table

FLAT_COLUMNS = ("seq", "db", "tbl", "_op", "_file_seq", "_pos", "_row", "commit_ms", "id", "image")


def after_offset(file_seq: str, pos: str, start_file: str, start_pos: int):
    """Log position (file number, pos) at or after the start offset."""
    start_no = int(start_file.rsplit(".", 1)[-1])
    return (F.col(file_seq) > F.lit(start_no)) | (
        (F.col(file_seq) == F.lit(start_no)) & (F.col(pos) >= F.lit(start_pos)))


def flatten_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every envelope of every table as one flat change row (snapshot reads labelled SNAPSHOT)."""
    flat = env.usable(env.flatten(envelopes(spark, data_dir), snapshot_aware=True))
    return env.distinct_deliveries(flat.select(*FLAT_COLUMNS))


def snapshot_end_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log position of the last snapshot read, where capture of later changes resumes."""
    last = envelopes(spark, data_dir).where(F.col("source.snapshot") == "last")
    return last.select(F.col("source.db").alias("db"), F.col("source.table").alias("tbl"),
                       F.col("source.file").alias("file"), F.col("source.pos").alias("pos")).distinct()


def stored_snapshot_end(spark: SparkSession, data_dir: str, offsets_path: str | None = None) -> DataFrame:
    """Store where the initial snapshot ended, for a capture that resumes there, and return it.

    ``sources.landed.read_resume_offset`` reads the newest offset below ``offsets_path`` (a new
    folder by default), to pass as ``start`` to the captures.
    """
    ends = snapshot_end_offset(spark, data_dir)
    path = store_offsets(ends, offsets_path or run_dir(spark, "snapshot_end_offset"))
    return newest_offsets(spark, path, ends)


def resume_from_offset(spark: SparkSession, data_dir: str, file: str = "mysql-bin.000150",
                       pos: int = 0) -> DataFrame:
    """Flat changes from log offset (file, pos) onward, skipping snapshot reads."""
    flat = env.flatten(envelopes(spark, data_dir), snapshot_aware=False)
    kept = env.usable(flat).where(~F.col("snapshot")).where(after_offset("_file_seq", "_pos", file, pos))
    return env.distinct_deliveries(
        kept.select("seq", "db", "tbl", "_op", "_file_seq", "_pos", "_row", "image"))


def package_change_records(rows: DataFrame, table: str = "shop.package_info",
                           start: str | tuple[str, int] = "initial") -> tuple[DataFrame, DataFrame]:
    """Flat JSON records of one table's changes, and the envelopes set aside.

    ``start`` is ``"initial"`` (snapshot reads first, then every change) or a log offset
    ``(file, pos)``: snapshot reads are dropped and changes before the offset skipped.
    Works on batch and streaming inputs alike; repeated deliveries are removed by the caller.
    """
    db, name = split_table_name(table)
    flat = env.flatten(env.for_table(rows, db, name), snapshot_aware=True)
    flat = flat.where(~F.col("_no_source"))
    if start != "initial":
        file, pos = start
        flat = flat.where((F.col("_op") != SNAPSHOT) & after_offset("_file_seq", "_pos", file, pos))
    flat = flat.withColumn("_sec", F.col("seq"))
    flat = flat.withColumn("value", env.export_json(flat))  # NULL unless the image is a JSON object
    records = flat.where("value is not null").select("_sec", "_op", "_file_seq", "_pos", "value")
    quarantined = flat.where("value is null").select("seq", "db", "tbl", "_op")
    return records, quarantined


def capture_package_changes(spark: SparkSession, data_dir: str, table: str = "shop.package_info",
                            start: str | tuple[str, int] = "initial") -> DataFrame:
    """The package table's changes as flat JSON records (batch form of the capture)."""
    rows = env.distinct_deliveries(env.for_table(envelopes(spark, data_dir), *split_table_name(table)))
    records, _ = package_change_records(rows, table, start)
    return records


def captured_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of the tables downstream jobs take (``captured`` true)."""
    return read_table(spark, data_dir, "capture_tables").where(F.col("captured")).select("db", "tbl")


def routed_records(rows: DataFrame, tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes of captured tables labelled by op alone, with ``topic`` = ``db.table``.

    Returns (records, envelopes whose image is missing or no JSON object).  Works on streams too.
    """
    flat = env.flatten(env.for_tables(rows, tables), snapshot_aware=False)
    flat = flat.where(~F.col("_no_source")).withColumn("_sec", F.col("seq")) \
        .withColumn("topic", F.concat_ws(".", F.col("db"), F.col("tbl")))
    flat = flat.withColumn("value", env.export_json(flat))  # NULL unless the image is a JSON object
    records = flat.where("value is not null").select("_sec", "topic", "_op", "_pos", "value")
    return records, flat.where("value is null").select("seq", "topic", "_op")


def capture_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat JSON records of every captured table, each tagged with its ``db.table`` folder."""
    tables = captured_tables(spark, data_dir)
    rows = env.distinct_deliveries(env.for_tables(envelopes(spark, data_dir), tables))
    records, _ = routed_records(rows, tables)
    return records


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records for a message bus: ``topic`` = db.table, no key, UTF-8 JSON value."""
    tables = captured_tables(spark, data_dir)
    rows = env.distinct_deliveries(env.for_tables(envelopes(spark, data_dir), tables))
    records, _ = routed_records(rows, tables)
    return records.select(F.col("_sec").alias("seq"), "topic", F.lit(None).cast("binary").alias("key"),
                          F.encode("value", "UTF-8").alias("value"))


def checked_envelopes(spark: SparkSession, data_dir: str, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Write the change log below ``out_root``, a new folder, checked: (usable, set aside).

    Envelopes stay whole; those set aside also carry the ``reason``.  One pass writes both.
    """
    rows = envelopes(spark, data_dir).withColumn("reason", env.quarantine_reason(snapshot_aware=True))
    checked = stored(rows.withColumn("usable", F.col("reason").isNull()), out_root, ["usable"])
    return checked.where("usable").drop("usable", "reason"), checked.where("not usable").drop("usable")


def quarantine_envelopes(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Envelopes no downstream job can use, with the first check each fails (once per seq).

    They are written whole below ``out_root`` (a new folder by default), beside the usable ones.
    """
    _, bad = checked_envelopes(spark, data_dir, out_root or run_dir(spark, "checked_envelopes"))
    return bad.select("seq", "reason",
                      F.when(F.col("source").isNotNull(),
                             F.concat_ws(".", F.col("source.db"), F.col("source.table")))
                      .alias("table_name")).distinct()


# Identity of a change independent of its delivery: a re-sent copy has a new seq and
# capture time but the same operation, images and log coordinates.
# Images count by digest, so grouping moves no row images.
CHANGE_IDENTITY = ("op", "_before", "_after", "_db", "_tbl", "_file", "_pos", "_row")


def _with_identity(rows: DataFrame, *keep: str) -> DataFrame:
    """Rows with a source: the ``keep`` columns, then those of ``CHANGE_IDENTITY``."""
    return rows.where(F.col("source").isNotNull()).select(
        *keep, *[c for c in ("op",) if c not in keep], F.sha2("before", 256).alias("_before"),
        F.sha2("after", 256).alias("_after"), F.col("source.db").alias("_db"), F.col("source.table").alias("_tbl"),
        F.col("source.file").alias("_file"), F.col("source.pos").alias("_pos"), F.col("source.row").alias("_row"))


def dedupe_envelopes(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The change log without repeated deliveries: exact copies and re-sent copies.

    Re-sent copies share the change identity; the earliest delivery (smallest seq) is kept.
    Envelopes without a source (tombstones among them) are kept once per seq.  The cleaned log
    is written to ``out_path``, a new folder.
    """
    rows = envelopes(spark, data_dir)
    cols = rows.columns
    with_source = _with_identity(rows, *cols)
    earliest = (with_source.groupBy(*CHANGE_IDENTITY)
                .agg(F.min_by(F.struct(*cols), F.col("seq")).alias("_first"))
                .select("_first.*"))
    sourceless = env.distinct_deliveries(rows.where(F.col("source").isNull()))
    return stored(earliest.unionByName(sourceless), out_path or run_dir(spark, "cleaned_change_log"))


def log_changes_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries: seqs delivered more than once and changes re-sent under new seqs."""
    rows = envelopes(spark, data_dir)
    same_seq = (rows.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1)
                .select(F.lit("same_seq").alias("kind"), "seq", "copies",
                        F.lit(None).cast("bigint").alias("spread_ms")))
    once = env.distinct_deliveries(_with_identity(rows, "seq", "ts_ms"))
    resent = (once.groupBy(*CHANGE_IDENTITY)
              .agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("copies"),
                   (F.max("ts_ms") - F.min("ts_ms")).alias("spread_ms"))
              .where(F.col("copies") > 1)
              .select(F.lit("resent").alias("kind"), "seq", "copies", "spread_ms"))
    return same_seq.unionByName(resent)


# Columns of the projected package record in the retract report.
PACKAGE_PROJECTION = "id BIGINT, code STRING, name STRING"


def retract_report(spark: SparkSession, data_dir: str, table: str = "shop.package_info",
                   projection: str = PACKAGE_PROJECTION) -> DataFrame:
    """The table's additions and retractions, projected and written as BEL-separated lines."""
    db, name = split_table_name(table)
    rows = env.distinct_deliveries(env.drop_tombstones(env.for_table(envelopes(spark, data_dir), db, name)))
    out = retractions(rows, projection)
    cols = [c.strip().split(" ")[0] for c in projection.split(",")]
    return out.select("seq", "idx", "op", *cols, delimited(["op", *cols]).alias("line"))
