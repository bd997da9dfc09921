"""Streaming change capture: land flat changes as JSON lines, per table, or as topic records.

Each job is one stream that reads the change log once and writes all its outputs batch by batch
(``streaming.landing``): a restart loses and repeats nothing.  Envelopes without a usable image land whole
in a quarantine folder next to the output.

Each job returns what it landed.  With ``available_now=False`` it returns its running
query instead (to watch, await or stop); it looks for new input at each trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.cdc import change_image, change_label, is_tombstone
from changeflow.functions.json import image_fields
from changeflow.operators import envelopes as env
from changeflow.operators.retract import delimited, retractions
from changeflow.plans.capture import PACKAGE_PROJECTION, captured_tables, package_change_records, routed_records
from changeflow.plans.changes import split_table_name
from changeflow.sinks.files import DEFAULT_MAX_RECORDS_PER_FILE
from changeflow.sources.tables import stream_table
from changeflow.streaming.jobs import _root
from changeflow.streaming.landing import Output, land

#: Fields of a landed JSON line that describe the change.
LINE_METADATA = "_sec BIGINT, _op STRING, _pos BIGINT"


def _changes(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return stream_table(spark, data_dir, "change_envelopes", max_files_per_trigger)


def _landed_lines(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """Landed JSON lines (``value``) with their metadata fields and their folder's ``partition`` column."""
    lines = spark.read.schema(f"value STRING, {partition} STRING").text(path)
    return lines.select("*", F.inline(F.array(F.from_json("value", LINE_METADATA))))


def _broken(rows: DataFrame, snapshot_aware: bool) -> DataFrame:
    """Whole envelopes whose image is missing or no JSON object; tombstones are not meant to have one."""
    image = change_image(change_label(snapshot_aware))
    return rows.where(F.col("source").isNotNull() & ~is_tombstone() & image_fields(image).isNull())


def capture_package_changes(spark: SparkSession, data_dir: str, out_root: str | None = None,
                            table: str = "shop.package_info", start="initial",
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            roll_interval: str = "30 seconds",
                            max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE
                            ) -> DataFrame | list[StreamingQuery]:
    """Append the table's flat JSON change lines to ``<out_root>/records``, by database log file.

    Also records where the initial snapshot ended (``<out_root>/snapshot_end``) so a later
    capture can start from that offset, and sets aside envelopes without a usable image.
    """
    root = _root(spark, out_root, "capture_package_changes")
    own = split_table_name(table)
    ends = F.col("source.snapshot") == "last"
    is_own = (F.col("source.db") == own[0]) & (F.col("source.table") == own[1])
    query = land(_changes(spark, data_dir, max_files_per_trigger).where(is_own | ends), root, {
        "records": Output(lambda new: package_change_records(new, table, start)[0].select("_file_seq", "value"), "text",
                          ["_file_seq"], {"maxRecordsPerFile": str(max_records_per_file)}),
        "quarantine": Output(lambda new: _broken(new.where(is_own), snapshot_aware=True)),
        "snapshot_end": Output(lambda new: new.where(ends).select(
            F.col("source.db").alias("db"), F.col("source.table").alias("tbl"), "source.file", "source.pos").distinct()),
    }, available_now, roll_interval)
    if not available_now:
        return [query]
    return _landed_lines(spark, f"{root}/records", "_file_seq").select(
        "_sec", "_op", F.col("_file_seq").cast("bigint").alias("_file_seq"), "_pos", "value")


def captured_lines_and_end(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """What a package capture has stored: its JSON lines (kind ``line``) and where the snapshot ended (``snapshot_end``)."""
    root = _root(spark, out_root, "capture_package_changes")
    lines = capture_package_changes(spark, data_dir, root)
    ends = spark.read.schema("file STRING, pos BIGINT").parquet(f"{root}/snapshot_end").select("file", "pos").distinct()
    return lines.select(F.lit("line").alias("kind"), F.col("_sec").alias("seq"), "value").unionByName(
        ends.withColumn("kind", F.lit("snapshot_end")), allowMissingColumns=True)


def capture_by_table(spark: SparkSession, data_dir: str, out_root: str | None = None,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     roll_interval: str = "30 seconds",
                     max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE
                     ) -> DataFrame | list[StreamingQuery]:
    """Land every captured table's JSON change lines in ``<out_root>/tables``, in a folder ``topic=<db.table>`` per batch.

    Part files roll every trigger (``roll_interval``) or after ``max_records_per_file`` rows.
    """
    root = _root(spark, out_root, "capture_by_table")
    tables = captured_tables(spark, data_dir)
    query = land(env.for_tables(_changes(spark, data_dir, max_files_per_trigger), tables), root, {
        "tables": Output(lambda new: routed_records(new, tables)[0].select("topic", "value"), "text", ["topic"],
                         {"maxRecordsPerFile": str(max_records_per_file)}),
        "quarantine": Output(lambda new: _broken(new, snapshot_aware=False)),
    }, available_now, roll_interval)
    if not available_now:
        return [query]
    return _landed_lines(spark, f"{root}/tables", "topic").select("_sec", "topic", "_op", "_pos", "value")


def deliver_topics(spark: SparkSession, data_dir: str, out_root: str | None = None,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   kafka_options: dict | None = None, trigger_interval: str = "60 seconds"
                   ) -> DataFrame | list[StreamingQuery]:
    """Publish each captured change once to its ``db.table`` topic, and set broken envelopes aside.

    With ``kafka_options`` (``kafka.bootstrap.servers`` ...) the records go to Kafka and the running
    or finished query is returned; a batch that is run again sends its records again, so consumers drop repeats by
    topic and ``_sec``.  Without them the records land in ``<out_root>/topics``, each exactly once.
    """
    root = _root(spark, out_root, "topic_delivery")
    tables = captured_tables(spark, data_dir)

    def framed(new: DataFrame) -> DataFrame:
        return routed_records(new, tables)[0].select(F.col("_sec").alias("seq"), "topic", F.lit(None).cast("binary").alias("key"),
                                                     F.encode("value", "UTF-8").alias("value"))

    topics = Output(framed, partition_by=["topic"])
    if kafka_options:
        topics = Output(lambda new: framed(new).select("topic", "key", "value"), "kafka", options=kafka_options, to_folder=False)
    query = land(env.for_tables(_changes(spark, data_dir, max_files_per_trigger), tables), root, {
        "topics": topics, "quarantine": Output(lambda new: _broken(new, snapshot_aware=False))}, available_now, trigger_interval)
    if kafka_options or not available_now:
        return [query]
    return spark.read.schema("seq BIGINT, key BINARY, value BINARY, topic STRING").parquet(f"{root}/topics") \
        .select("seq", "topic", "key", "value")


def retract_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Additions and retractions of the package table, as ``labelled_retractions`` stores them."""
    return labelled_retractions(spark, data_dir, out_root).drop("label")


def labelled_retractions(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         table: str = "shop.package_info", label: str = "package_info",
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         trigger_interval: str = "60 seconds") -> DataFrame | list[StreamingQuery]:
    """Additions and retractions of a table as BEL-separated lines in a labelled result table,
    ``<out_root>/result``, which holds every line once."""
    root = _root(spark, out_root, "retract_report")
    rows = env.for_table(_changes(spark, data_dir, max_files_per_trigger), *split_table_name(table))
    cols = [c.strip().split(" ")[0] for c in PACKAGE_PROJECTION.split(",")]

    def labelled(new: DataFrame) -> DataFrame:
        return retractions(env.drop_tombstones(new), PACKAGE_PROJECTION).select(
            F.lit(label).alias("label"), "seq", "idx", "op", *cols, delimited(["op", *cols]).alias("line"))

    query = land(rows, root, {"result": Output(labelled, partition_by=["label"])}, available_now, trigger_interval)
    if not available_now:
        return [query]
    schema = labelled(rows).schema
    return spark.read.schema(schema).parquet(f"{root}/result").where(F.col("label") == label).select(*schema.names)
