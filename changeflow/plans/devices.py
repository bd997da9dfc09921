"""Device report feed: parsing, validation, daily counts and device activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.text import lower_mac, strict_date
from changeflow.operators.feeds import device_line_reason, parse_device_lines
from changeflow.operators.ordered import running_count
from changeflow.session import run_dir
from changeflow.sinks.files import write_table
from changeflow.sources.tables import read_table

# Model texts that name no model: the literal NULL written by some senders, and nothing.
NO_MODEL = ("NULL", "")


def device_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_lines")


def parsed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = parse_device_lines(device_lines(spark, data_dir))
    return good


def parse(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed device rows (``line_id, mac, model_name, send_date``); malformed lines go to
    ``quarantine_path``, a new folder."""
    write_table(malformed_lines(spark, data_dir), quarantine_path or run_dir(spark, "device_lines_quarantine"))
    return parsed_devices(spark, data_dir).select("line_id", "mac", "model_name", "send_date")


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    _, bad = parse_device_lines(device_lines(spark, data_dir))
    return bad


def line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspect lines with the first rule each breaks."""
    lines = device_lines(spark, data_dir).withColumn("reason", device_line_reason())
    return lines.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def daily_model_counts(spark: SparkSession, data_dir: str, day: str = "2024-03-05",
                       out_root: str | None = None) -> DataFrame:
    """Reports per model on ``day`` (label ``model``) and all parsed reports (label ``total``).

    Below ``out_root``, a new folder, it also writes ``quarantine`` (malformed lines) and
    ``running`` (the count of a report's model after each report of the day).

    One aggregate over the parsed lines feeds both results: grouped by (model if on the
    day), it is tiny, and the two outputs read it from the same shuffle.
    """
    root = out_root or run_dir(spark, "device_daily_model_counts")
    write_table(malformed_lines(spark, data_dir), f"{root}/quarantine")
    write_table(running_model_count(spark, data_dir, day), f"{root}/running")
    rows = parsed_devices(spark, data_dir)
    on_day = F.col("send_date") == day
    counts = rows.groupBy(on_day.alias("_on_day"), F.when(on_day, F.col("model_name")).alias("key")) \
        .agg(F.count(F.lit(1)).alias("n"))
    models = counts.where("_on_day").select(F.lit("model").alias("label"), "key", "n")
    total = counts.agg(F.sum("n").alias("n")).select(
        F.lit("total").alias("label"), F.lit(None).cast("string").alias("key"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    return models.unionByName(total)


def running_model_count(spark: SparkSession, data_dir: str, day: str = "2024-03-05") -> DataFrame:
    """After every report of ``day`` (in line order), the running count for its model."""
    rows = parsed_devices(spark, data_dir).where(F.col("send_date") == day).select("line_id", "model_name")
    return running_count(rows, ["model_name"], ["line_id"], "n", bounds_from=device_lines(spark, data_dir))


def distinct_devices_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per (send_date, model): exact reports and estimated distinct devices (HyperLogLog++)."""
    rows = parsed_devices(spark, data_dir)
    return rows.groupBy("send_date", "model_name").agg(
        F.count(F.lit(1)).alias("reports"), F.approx_count_distinct(lower_mac("mac"), rsd).alias("approx_devices"))


def daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per send_date text: reports, distinct devices and distinct model texts."""
    rows = parsed_devices(spark, data_dir)
    return rows.groupBy("send_date").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct(lower_mac("mac")).alias("devices"),
        F.count_distinct("model_name").alias("models"))


def first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: first and last valid report day, reports and named models."""
    rows = parsed_devices(spark, data_dir).withColumn("_day", strict_date("send_date")) \
        .where(F.col("_day").isNotNull())
    named = F.when(~F.col("model_name").isin(*NO_MODEL), F.col("model_name"))
    return rows.groupBy(lower_mac("mac").alias("mac")).agg(
        F.min("_day").alias("first_day"), F.max("_day").alias("last_day"),
        F.count(F.lit(1)).alias("reports"), F.count_distinct(named).alias("models"))


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines repeated word for word."""
    lines = device_lines(spark, data_dir).where(F.col("value") != "")
    return (lines.groupBy("value").agg(F.count(F.lit(1)).alias("copies"),
                                       F.min("line_id").alias("first_line_id"),
                                       F.count_distinct("file_name").alias("files"))
            .where(F.col("copies") > 1))


def model_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices reported under two or more model names, with the names sorted by bytes."""
    rows = parsed_devices(spark, data_dir).where(~F.col("model_name").isin(*NO_MODEL))
    per_device = rows.groupBy(lower_mac("mac").alias("mac")).agg(
        F.array_sort(F.collect_set("model_name")).alias("models"), F.count(F.lit(1)).alias("reports"))
    return per_device.where(F.size("models") >= 2)


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the devices first seen on ``first_day``: how many, and what share of them, reported on each ``day``.

    Each device's report days are kept as bitmaps of 64 days, so no line is joined with another
    and a device that reports all the time costs as much as one that reports daily.
    """
    days = parsed_devices(spark, data_dir).select(lower_mac("mac").alias("device"), F.unix_date(strict_date("send_date")).alias("day")) \
        .where("day is not null")
    spans = days.groupBy("device", F.floor(F.col("day") / 64).alias("span")).agg(
        F.bit_or(F.expr("shiftleft(1L, pmod(day, 64))")).alias("bits"), F.min("day").alias("first"))
    seen = spans.groupBy("device").agg(F.min("first").alias("first"), F.collect_list(F.struct("span", "bits")).alias("spans"))
    reported = (seen.select("first", F.inline("spans"))
                .select("first", F.explode(F.expr("transform(filter(sequence(0, 63), i -> getbit(bits, i) = 1), i -> span * 64 + i)"))
                        .alias("day")))
    counts = reported.groupBy("first", "day").agg(F.count(F.lit(1)).alias("devices"))
    cohort = F.max(F.when(F.col("first") == F.col("day"), F.col("devices"))).over(Window.partitionBy("first"))
    return counts.select(F.date_from_unix_date("first").alias("first_day"), F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                         "devices", (F.col("devices") / cohort).alias("share"))
