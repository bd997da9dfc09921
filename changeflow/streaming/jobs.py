"""Streaming jobs over the landed feeds and the change log.

Each job function takes ``(spark, data_dir, out_root=None, **options)``: it streams the
table(s) below ``data_dir`` (new files are new input), keeps its checkpoint and published
results below ``out_root`` (a fresh folder under the shared folder by default), runs until
the available input is processed, and returns the published result.  Passing an existing
``out_root`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.cdc import DELETE
from changeflow.functions.time import ms_to_timestamp, window_start_ms
from changeflow.operators import envelopes as env
from changeflow.operators.feeds import parse_event_lines, split_device_lines, tokens
from changeflow.operators.latest import latest_per_key
from changeflow.operators.ordered import running_max_before
from changeflow.plans.changes import LOG_ORDER, registry_typed, split_table_name
from changeflow.session import run_dir
from changeflow.sources.tables import registry_schema, stream_table
from changeflow.streaming.landing import Output, land
from changeflow.streaming.runner import VersionedTable, changed_rows_sink, complete_sink, fold_sink, newest_rows, run

HOUR_MS = 3_600_000


def _root(spark: SparkSession, out_root: str | None, job: str) -> str:
    return (out_root or run_dir(spark, job)).rstrip("/")


def word_counts(spark: SparkSession, data_dir: str, out_root: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Case-sensitive word counts kept up to date as word lines land; a batch writes only changed counts."""
    root = _root(spark, out_root, "stream_word_counts")
    lines = stream_table(spark, data_dir, "text_lines", max_files_per_trigger)
    counts = tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    table = VersionedTable(f"{root}/result")
    run(counts.writeStream.outputMode("update").foreachBatch(changed_rows_sink(table)), f"{root}/checkpoint")
    return newest_rows(table, spark, "word STRING, n BIGINT", ["word"])


def device_model_counts(spark: SparkSession, data_dir: str, out_root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Reports per (send_date, model) kept up to date; a batch writes only changed counts.

    The same stream sets malformed lines aside (``device_quarantine``).
    """
    root = _device_lines_counted(spark, data_dir, out_root, max_files_per_trigger)
    return newest_rows(VersionedTable(f"{root}/result"), spark, "send_date STRING, model_name STRING, n BIGINT",
                       ["send_date", "model_name"])


def device_quarantine(spark: SparkSession, data_dir: str, out_root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The malformed lines that the stream of ``device_model_counts`` sets aside, with their number of fields."""
    root = _device_lines_counted(spark, data_dir, out_root, max_files_per_trigger)
    return spark.read.schema("line_id BIGINT, file_name STRING, line_no INT, value STRING, fields INT, reason STRING") \
        .parquet(f"{root}/quarantine").drop("batch")


def _device_lines_counted(spark: SparkSession, data_dir: str, out_root: str | None, max_files_per_trigger: int | None) -> str:
    """Count the reports of new lines into ``<root>/result`` and put malformed lines into ``<root>/quarantine``.

    A batch adds its counts to those of the groups it touches and writes only these.
    """
    root = _root(spark, out_root, "stream_device_model_counts")
    table, keys = VersionedTable(f"{root}/result"), ["send_date", "model_name"]
    schema = "send_date STRING, model_name STRING, n BIGINT"

    def count(batch: DataFrame, version: int) -> None:
        lines = split_device_lines(batch).persist()
        try:
            lines.where("not _parsed").select("line_id", "file_name", "line_no", "value", F.size("_fields").alias("fields"),
                                              F.lit("too_few_fields").alias("reason")) \
                .write.mode("overwrite").parquet(f"{root}/quarantine/batch={version}")
            counts = lines.where("_parsed").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            before = newest_rows(table, batch.sparkSession, schema, keys, before=version).join(counts.select(*keys), keys, "left_semi")
            table.write(before.unionByName(counts).groupBy(*keys).agg(F.sum("n").alias("n")), version)
        finally:
            lines.unpersist()

    lines = stream_table(spark, data_dir, "device_lines", max_files_per_trigger)
    run(lines.writeStream.foreachBatch(count), f"{root}/checkpoint")
    return root


def dedupe_envelopes(spark: SparkSession, data_dir: str, out_root: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each change-log record on once: a seq already seen is dropped, however late it comes again.

    The seen seqs are stored as unbroken runs (``streaming.landing``), which stay few in a long log.
    """
    root = _root(spark, out_root, "stream_dedupe_envelopes")
    rows = stream_table(spark, data_dir, "change_envelopes", max_files_per_trigger)
    land(rows, root, {"result": Output(lambda new: new)})
    return spark.read.schema(rows.schema).parquet(f"{root}/result").select(*rows.columns)


def heartbeat_lag(spark: SparkSession, data_dir: str, out_root: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Capture lag of heartbeat changes per hour of commit time."""
    root = _root(spark, out_root, "stream_heartbeat_lag")
    rows = stream_table(spark, data_dir, "change_envelopes", max_files_per_trigger)
    beats = (rows.where((F.col("source.db") == "ops") & (F.col("source.table") == "heartbeat"))
             .dropDuplicates(["seq"])
             .select(window_start_ms("source.ts_ms", HOUR_MS).alias("_w"),
                     (F.col("ts_ms") - F.col("source.ts_ms")).alias("lag_ms")))
    agg = beats.groupBy("_w").agg(F.count(F.lit(1)).alias("n"), F.max("lag_ms").alias("max_lag_ms"),
                                  F.avg("lag_ms").alias("avg_lag_ms"))
    out = agg.select(ms_to_timestamp("_w").alias("window_start"), "n", "max_lag_ms", "avg_lag_ms")
    table = VersionedTable(f"{root}/result")
    run(out.writeStream.outputMode("complete").foreachBatch(complete_sink(table)), f"{root}/checkpoint")
    return table.read(spark, "window_start TIMESTAMP, n BIGINT, max_lag_ms BIGINT, avg_lag_ms DOUBLE")


def _watermarked_counts(keys: list[str], time_col: str, delay_ms: int, size_ms: int, aggs: dict):
    """Fold for exact per-row watermarks across micro-batches.

    State is the running window counts plus the largest event time seen so far.  In each
    batch (rows arrive in ``seq`` order) a row's watermark is the largest event time of
    all earlier rows, this batch's earlier rows included, minus ``delay_ms``; rows whose
    window already ended under it are dropped.  The rest are counted into their windows.
    """
    def fold(prev: DataFrame | None, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        carried = None
        if prev is not None:
            row = prev.where(F.col("_kind") == "clock").select("_clock").first()
            carried = row["_clock"] if row else None
        marked = running_max_before(batch, "seq", time_col, "_before")
        if carried is not None:
            marked = marked.withColumn("_before", F.greatest(F.col("_before"), F.lit(carried)))
        w = window_start_ms(time_col, size_ms)
        kept = marked.where(F.coalesce(F.col("_before") - F.lit(delay_ms) < w + F.lit(size_ms), F.lit(True)))
        counts = kept.groupBy(*keys, w.alias("_w")).agg(*[expr.alias(name) for name, expr in aggs.items()])
        counts = counts.withColumn("_kind", F.lit("window")).withColumn("_clock", F.lit(None).cast("bigint"))
        if prev is not None:
            counts = (prev.where(F.col("_kind") == "window").unionByName(counts)
                      .groupBy("_kind", *keys, "_w")
                      .agg(*[F.sum(name).cast("bigint").alias(name) for name in aggs], F.max("_clock").alias("_clock")))
        batch_max = batch.agg(F.max(time_col).alias("m")).first()["m"]
        clock = max([v for v in (carried, batch_max) if v is not None], default=None)
        clock_row = spark.createDataFrame([("clock", clock)], "_kind STRING, _clock BIGINT")
        return counts.unionByName(clock_row, allowMissingColumns=True)
    return fold


def change_counts_hourly(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         max_files_per_trigger: int | None = None, delay_ms: int = 600_000) -> DataFrame:
    """Changes and deletes per table and commit hour; rows behind a 10-minute watermark dropped."""
    root = _root(spark, out_root, "stream_change_counts_hourly")
    rows = stream_table(spark, data_dir, "change_envelopes", max_files_per_trigger)
    once = (rows.where(F.col("source").isNotNull()).dropDuplicates(["seq"])
            .select("seq", F.col("source.db").alias("db"), F.col("source.table").alias("tbl"),
                    F.col("source.ts_ms").alias("commit_ms"), (F.col("op") == "d").alias("_del")))
    fold = _watermarked_counts(["db", "tbl"], "commit_ms", delay_ms, HOUR_MS,
                               {"n": F.count(F.lit(1)), "deletes": F.count(F.when(F.col("_del"), 1))})
    table = VersionedTable(f"{root}/result")
    run(once.writeStream.foreachBatch(fold_sink(table, fold)), f"{root}/checkpoint")
    state = table.read(spark)
    return state.where(F.col("_kind") == "window").select(
        "db", "tbl", ms_to_timestamp("_w").alias("window_start"),
        ms_to_timestamp(F.col("_w") + F.lit(HOUR_MS)).alias("window_end"), "n", "deletes")


def event_type_hourly(spark: SparkSession, data_dir: str, out_root: str | None = None,
                      max_files_per_trigger: int | None = None, delay_ms: int = 600_000) -> DataFrame:
    """Events and total duration per type and hour of event time, behind a 10-minute watermark."""
    root = _root(spark, out_root, "stream_event_type_hourly")
    lines = stream_table(spark, data_dir, "event_lines", max_files_per_trigger)
    good, _ = parse_event_lines(lines)
    rows = good.select("seq", "type", "duration", "start_ms")
    fold = _watermarked_counts(["type"], "start_ms", delay_ms, HOUR_MS,
                               {"n": F.count(F.lit(1)), "total_duration": F.sum("duration")})
    table = VersionedTable(f"{root}/result")
    run(rows.writeStream.foreachBatch(fold_sink(table, fold)), f"{root}/checkpoint")
    state = table.read(spark)
    return state.where(F.col("_kind") == "window").select(
        "type", ms_to_timestamp("_w").alias("window_start"),
        ms_to_timestamp(F.col("_w") + F.lit(HOUR_MS)).alias("window_end"), "n",
        F.col("total_duration").cast("bigint").alias("total_duration"))


STATE_COLUMNS = ("id", "_op", "image", *LOG_ORDER)


def package_state_upsert(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         max_files_per_trigger: int | None = None, table: str = "shop.package_info") -> DataFrame:
    """A current-state copy of a table, upserted and deleted from the change log batch by batch.

    The stored state keeps each id's latest change *including deletes* with its log
    position, so a late-arriving older change can never overwrite a newer one, and a
    replayed batch folds to the same state.
    """
    root = _root(spark, out_root, "stream_package_state_upsert")
    schema = registry_schema(spark, data_dir, table)
    db, name = split_table_name(table)
    rows = stream_table(spark, data_dir, "change_envelopes", max_files_per_trigger)
    changes = env.usable(env.flatten(env.for_table(rows, db, name), snapshot_aware=True)) \
        .select(*STATE_COLUMNS)

    def fold(prev: DataFrame | None, batch: DataFrame, batch_id: int) -> DataFrame:
        both = batch if prev is None else prev.unionByName(batch)
        return latest_per_key(both, ["id"], list(LOG_ORDER)).select(*STATE_COLUMNS)

    state_table = VersionedTable(f"{root}/state")
    run(changes.writeStream.foreachBatch(fold_sink(state_table, fold)), f"{root}/checkpoint")
    state = state_table.read(spark)
    return registry_typed(state.where(F.col("_op") != DELETE), "image", schema)


def periodic_watermark_longest(spark: SparkSession, data_dir: str, out_root: str | None = None,
                               max_files_per_trigger: int | None = None, window: str = "5 seconds",
                               delay: str = "3 seconds", available_now: bool = True) -> DataFrame:
    """Longest event per type and 5-second event-time window with Spark's own watermark.

    The watermark advances between micro-batches (once per trigger; run live with a
    one-second processing-time trigger to advance it every second).  Windows are emitted
    in append mode once closed, and later rows for closed windows are dropped.
    """
    root = _root(spark, out_root, "event_window_longest_periodic_watermark")
    lines = stream_table(spark, data_dir, "event_lines", max_files_per_trigger)
    good, _ = parse_event_lines(lines)
    timed = good.withColumn("event_time", F.timestamp_millis("start_ms")).withWatermark("event_time", delay)
    best = F.max_by(F.struct("id", "duration", "start_ms", "seq"),
                    F.struct(F.col("duration"), (-F.col("seq")).alias("_first")))
    agg = timed.groupBy(F.window("event_time", window).alias("w"), "type").agg(best.alias("b"))
    out = agg.select("type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "b.id", "b.duration", "b.start_ms",
                     F.format_string("Event{id='%s', type='%s', duration=%d, start=%d}",
                                     F.col("b.id"), F.col("type"), F.col("b.duration"), F.col("b.start_ms"))
                     .alias("report"))
    writer = out.writeStream.outputMode("append").format("parquet").option("path", f"{root}/result")
    run(writer, f"{root}/checkpoint", available_now=available_now, processing_time="1 second")
    return spark.read.schema(out.schema).parquet(f"{root}/result")


def wall_clock_word_windows(spark: SparkSession, data_dir: str, out_root: str | None = None,
                            max_files_per_trigger: int | None = None, window: str = "10 seconds") -> DataFrame:
    """All tokens per 10-second window of the processing clock, as lines are received."""
    root = _root(spark, out_root, "word_counts_wall_clock_windows")
    lines = stream_table(spark, data_dir, "text_lines", max_files_per_trigger) \
        .withColumn("received_at", F.current_timestamp())
    counts = tokens(lines.select("received_at", "value")).groupBy(F.window("received_at", window).alias("w")) \
        .agg(F.count(F.lit(1)).alias("n"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    table = VersionedTable(f"{root}/result")
    run(out.writeStream.outputMode("complete").foreachBatch(complete_sink(table)), f"{root}/checkpoint")
    return table.read(spark, "window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT")
