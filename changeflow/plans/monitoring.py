"""Monitoring reports over the change log: volume, lag, duplicates, order, drift and churn.

Pattern used throughout: reduce each envelope to the few values a report needs (ids, flags,
changed fields; never whole row images), remove repeated deliveries by ``seq``, then aggregate
with map-side partial aggregation so hot tables and keys shrink before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.cdc import file_number, image_id, is_snapshot_read
from changeflow.functions.json import image_fields, values_differ
from changeflow.functions.time import ms_to_timestamp, ms_to_utc_date, window_start_ms
from changeflow.operators.envelopes import distinct_deliveries
from changeflow.operators.ordered import running_max_before, running_sum
from changeflow.plans.changes import envelopes
from changeflow.session import run_dir
from changeflow.sinks.files import store_offsets
from changeflow.sources.landed import newest_offsets

HOUR_MS = 3_600_000


def _sourced(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes(spark, data_dir).where(F.col("source").isNotNull())


def _db_tbl():
    return [F.col("source.db").alias("db"), F.col("source.table").alias("tbl")]


def change_volume_by_table_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes and image bytes per table, op and commit hour."""
    rows = distinct_deliveries(_sourced(spark, data_dir).select(
        "seq", *_db_tbl(), "op",
        ms_to_timestamp(window_start_ms("source.ts_ms", HOUR_MS)).alias("hour_start"),
        (F.coalesce(F.octet_length("before"), F.lit(0)) + F.coalesce(F.octet_length("after"), F.lit(0)))
        .cast("bigint").alias("_bytes")))
    return rows.groupBy("db", "tbl", "op", "hour_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_bytes").cast("bigint").alias("images_bytes"))


def _delivered_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture delay of every delivered envelope, repeated ones included."""
    return (_sourced(spark, data_dir).where(F.col("ts_ms").isNotNull())
            .select("seq", *_db_tbl(), (F.col("ts_ms") - F.col("source.ts_ms")).alias("lag_ms")))


def _lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_deliveries(_delivered_lags(spark, data_dir))


def nearest_rank(values: DataFrame, keys: list[str], value: str, percents: dict[str, int],
                 bounds_from: DataFrame | None = None) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest value with at least p% of the
    group's values at or below it.

    Values are counted per distinct value (partial aggregation), the counts are accumulated
    in value order with a blocked running sum (a large group is spread over many tasks), and
    each percentile is the smallest value whose running count reaches its target rank.
    ``bounds_from`` may name a cheaper frame with the same value column to place the blocks by.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_sum(counts, keys, [value], "_c", "_cum", bounds_from=bounds_from)
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"), F.min(value).alias(f"min_{value}"),
                                       F.max(value).alias(f"max_{value}"))
    with_n = cum.join(totals, keys)
    aggs = [F.first("_n").alias("n"), F.first(f"min_{value}").alias(f"min_{value}"),
            F.first(f"max_{value}").alias(f"max_{value}")]
    for name, p in percents.items():
        target = F.floor((F.col("_n") * F.lit(p) + F.lit(99)) / F.lit(100))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return with_n.groupBy(*keys).agg(*aggs)


def capture_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture delay per table with exact nearest-rank percentiles."""
    stats = nearest_rank(_lags(spark, data_dir), ["db", "tbl"], "lag_ms",
                         {"p50_lag_ms": 50, "p95_lag_ms": 95}, bounds_from=_delivered_lags(spark, data_dir))
    return stats.select("db", "tbl", "n", "min_lag_ms", "p50_lag_ms", "p95_lag_ms", "max_lag_ms")


def capture_lag_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Capture-lag percentiles per table from a mergeable quantile sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (_lags(spark, data_dir).groupBy("db", "tbl")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("db", "tbl", "n", F.col("_q")[0].alias("p50_lag_ms"),
                    F.col("_q")[1].alias("p95_lag_ms"), F.col("_q")[2].alias("p99_lag_ms")))


def _ordered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-snapshot changes with a source, once per seq, with log coordinates and row ids."""
    return distinct_deliveries(
        _sourced(spark, data_dir).where(~is_snapshot_read())
        .select("seq", *_db_tbl(), "op", image_id("before").alias("before_id"), image_id("after").alias("after_id"),
                F.col("before").isNotNull().alias("has_before"), file_number("source.file").alias("file_seq"), F.col("source.pos").alias("pos"),
                F.col("source.row").alias("row"), F.col("source.ts_ms").alias("commit_ms")))


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes delivered after a change that follows them in the database log."""
    rows = _ordered_changes(spark, data_dir).select(
        "seq", "db", "tbl", "file_seq", "pos", "row", "commit_ms", F.struct("file_seq", "pos", "row").alias("_position"))
    with_ts = running_max_before(rows, "seq", {"_position": "_max_before", "commit_ms": "_ts_before"},
                                 bounds_from=envelopes(spark, data_dir))
    late = with_ts.where(F.col("_max_before") > F.col("_position"))
    return late.select("seq", "db", "tbl", "file_seq", "pos", "row",
                       (F.col("_ts_before") - F.col("commit_ms")).alias("behind_ms"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields carried by each table's images per commit day."""
    parsed = _parsed_images(_sourced(spark, data_dir).select(
        "seq", *_db_tbl(), F.col("source.ts_ms").alias("commit_ms"), "before", "after"),
        ["seq", "db", "tbl", "commit_ms"])

    def null_or_absent(v):
        return v.isNull() | F.is_variant_null(v)
    carried = _per_field(lambda field, old, new: null_or_absent(old) & null_or_absent(new))
    once = distinct_deliveries(parsed.select("seq", "db", "tbl", "commit_ms", carried.alias("_fields")))
    per = once.select("db", "tbl", ms_to_utc_date("commit_ms").alias("day"), "commit_ms",
                      F.explode("_fields").alias("field", "_all_null"))
    return per.groupBy("db", "tbl", "day", "field").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("_all_null"), 1)).alias("n_null"),
        F.min("commit_ms").alias("first_seen_ms"))


def _parsed_images(rows: DataFrame, keep: list) -> DataFrame:
    """Both images parsed once each into ``_b`` / ``_a`` (``map<string, variant>``).

    A generator makes the columns, so later expressions can't repeat the parsing.
    """
    return rows.select(*keep, F.inline(F.array(F.struct(
        image_fields("before").alias("_b"), image_fields("after").alias("_a")))))


def _per_field(value) -> Column:
    """``value(field, old, new)`` for every field of the two parsed images, as a map by field."""
    none = F.from_json(F.lit("{}"), "map<string,variant>")
    return F.map_zip_with(F.coalesce("_b", none), F.coalesce("_a", none), value)


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("id", F.coalesce("after_id", "before_id"))


def hot_keys_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most often changed row ids of each table, with their share of its changes."""
    rows = _keyed(_ordered_changes(spark, data_dir)) \
        .where(F.col("id").isNotNull())
    per_key = rows.groupBy("db", "tbl", "id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.groupBy("db", "tbl").agg(F.sum("n").alias("_total"))
    rank = F.row_number().over(Window.partitionBy("db", "tbl").orderBy(F.desc("n"), F.asc("id")))
    top = per_key.withColumn("rank", rank).where(F.col("rank") <= k)
    return (top.join(totals, ["db", "tbl"])
            .select("db", "tbl", F.col("rank").cast("int").alias("rank"), "id", "n",
                    (F.col("n") / F.col("_total")).alias("share")))


def deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows deleted during the period and whether each was created again after its last delete.

    Deletes and creations of a row meet in one aggregate.  Changes without an id are one group
    per table, whose rows can't be told apart: it counts as not created again.
    """
    deleted = (F.col("op") == "d") & F.col("has_before")
    created = F.col("op").isin("c", "r")
    rows = (_ordered_changes(spark, data_dir).where(deleted | created)
            .select("db", "tbl", F.when(deleted, F.col("before_id")).otherwise(F.col("after_id")).alias("id"),
                    deleted.alias("_deleted"), "commit_ms", F.struct("file_seq", "pos", "row").alias("_at"),
                    F.struct("file_seq", "pos", "row", "seq").alias("_order")))
    per_key = rows.groupBy("db", "tbl", "id").agg(
        F.count_distinct(F.when(F.col("_deleted"), F.col("_at"))).alias("deletions"),
        F.max_by("commit_ms", F.when(F.col("_deleted"), F.col("_order"))).alias("last_delete_ms"),
        F.max(F.when(F.col("_deleted"), F.col("_order"))).alias("_last_delete"),
        F.max(F.when(~F.col("_deleted"), F.col("_order"))).alias("_last_create"))
    recreated = F.col("id").isNotNull() & (F.col("_last_create") > F.col("_last_delete"))
    return per_key.where(F.col("_last_delete").isNotNull()).select(
        "db", "tbl", "id", "deletions", "last_delete_ms", F.coalesce(recreated, F.lit(False)).alias("recreated"))


def _updates(log: DataFrame) -> DataFrame:
    """Updates with both images parsed; repeated deliveries are still in."""
    rows = (log
            .where((F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull())
            .select("seq", *_db_tbl(), F.col("source.ts_ms").alias("commit_ms"), image_id("after").alias("id"),
                    "before", "after"))
    return _parsed_images(rows, ["seq", "db", "tbl", "commit_ms", "id"])


def row_image_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per update, each field whose value differs between the before and after images.

    Fields are compared within the update's row, so only changed ones are shuffled and become rows.
    """
    changes = F.map_filter(_per_field(lambda field, old, new: F.when(
        values_differ(old, new), F.struct(F.to_json(old).alias("old_value"), F.to_json(new).alias("new_value")))),
        lambda field, change: change.isNotNull())
    once = distinct_deliveries(_updates(envelopes(spark, data_dir)).select("seq", "db", "tbl", "id", changes.alias("_changes")))
    return once.select("seq", "db", "tbl", "id", F.explode("_changes").alias("field", "_change")).select(
        "seq", "db", "tbl", "id", "field", "_change.*")


def noop_updates(spark: SparkSession, data_dir: str, ignore: str = "update_time") -> DataFrame:
    """Updates per table and day, and how many change nothing but ``ignore``."""
    differs = _per_field(lambda field, old, new: (field != ignore) & values_differ(old, new))
    noop = F.col("_b").isNotNull() & F.col("_a").isNotNull() & ~F.exists(F.map_values(differs), lambda d: d)
    once = distinct_deliveries(_updates(_sourced(spark, data_dir)).select(
        "seq", "db", "tbl", ms_to_utc_date("commit_ms").alias("day"), noop.alias("_noop")))
    return once.groupBy("db", "tbl", "day").agg(
        F.count(F.lit(1)).alias("updates"), F.count(F.when(F.col("_noop"), 1)).alias("noop_updates"))


def log_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positions, commit times and tables per database log file."""
    rows = distinct_deliveries(_sourced(spark, data_dir).select(
        "seq", F.col("source.file").alias("file"), *_db_tbl(), F.col("source.pos").alias("pos"),
        F.col("source.ts_ms").alias("commit_ms"), is_snapshot_read().alias("_snap")))
    return rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"),
        F.min("commit_ms").alias("first_commit_ms"), F.max("commit_ms").alias("last_commit_ms"),
        F.count_distinct("db", "tbl").alias("tables"),
        F.count(F.when(F.col("_snap"), 1)).alias("snapshot_rows"),
    ).select("file", file_number("file").alias("file_seq"), "n", "first_pos", "last_pos",
             "first_commit_ms", "last_commit_ms", "tables", "snapshot_rows")


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, the furthest log position consumed and the largest seq seen there."""
    rows = distinct_deliveries(_sourced(spark, data_dir).select(
        "seq", *_db_tbl(), F.col("source.file").alias("file"), file_number("source.file").alias("_fs"),
        F.col("source.pos").alias("pos"), F.col("source.row").alias("row")))
    best = F.max(F.struct("_fs", "pos", "row", "seq", "file"))
    return rows.groupBy("db", "tbl").agg(best.alias("_b"), F.count(F.lit(1)).alias("n")).select(
        "db", "tbl", F.col("_b.file").alias("file"), F.col("_b.pos").alias("pos"),
        F.col("_b.row").alias("row"), F.col("_b.seq").alias("last_seq"), "n")


def stored_resume_offsets(spark: SparkSession, data_dir: str, offsets_path: str | None = None) -> DataFrame:
    """Store the furthest consumed position of each table, for a restarted capture, and return them.

    ``sources.landed.read_resume_offset`` reads the newest offset below ``offsets_path`` (a new
    folder by default).
    """
    offsets = resume_offsets(spark, data_dir)
    path = store_offsets(offsets, offsets_path or run_dir(spark, "resume_offsets"))
    return newest_offsets(spark, path, offsets)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status changes seen in updates (re-sent and repeated deliveries once)."""
    rows = (_sourced(spark, data_dir)
            .where((F.col("source.db") == "shop") & (F.col("source.table") == "package_order")
                   & (F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull())
            .select(F.col("source.file").alias("file"), F.col("source.pos").alias("pos"),
                    F.col("source.row").alias("row"),
                    F.from_json("before", "status INT").getField("status").alias("from_status"),
                    F.from_json("after", "status INT").getField("status").alias("to_status"),
                    image_id("after").alias("id"))
            .dropDuplicates(["file", "pos", "row"]))
    return rows.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("orders"))


def change_rate_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Hours whose change count departs from the table's mean by more than ``threshold`` sigma.

    The hour range is the whole log's; every table gets every hour of it (zero when empty),
    generated by exploding the range per table, so the grid grows with time, not with rows.
    """
    rows = _ordered_changes(spark, data_dir).select(
        "seq", "db", "tbl", window_start_ms("commit_ms", HOUR_MS).alias("hour_ms"))
    counts = rows.groupBy("db", "tbl", "hour_ms").agg(F.count(F.lit(1)).alias("n"))
    tables = counts.groupBy("db", "tbl").agg(F.min("hour_ms").alias("_lo"), F.max("hour_ms").alias("_hi"))
    everyone = Window.partitionBy()
    tables = tables.select("db", "tbl", F.min("_lo").over(everyone).alias("_lo"),
                           F.max("_hi").over(everyone).alias("_hi"))
    grid = tables.select("db", "tbl", F.explode(F.sequence("_lo", "_hi", F.lit(HOUR_MS))).alias("hour_ms"))
    filled = grid.join(counts, ["db", "tbl", "hour_ms"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    per_table = Window.partitionBy("db", "tbl")
    stats = (filled.withColumn("mean", F.avg("n").over(per_table))
             .withColumn("stddev", F.stddev_pop("n").over(per_table)))
    out = stats.where((F.col("stddev") > 0) & (F.abs(F.col("n") - F.col("mean")) > threshold * F.col("stddev")))
    return out.select("db", "tbl", ms_to_timestamp("hour_ms").alias("hour_start"),
                      F.col("n").cast("bigint").alias("n"), "mean", "stddev",
                      ((F.col("n") - F.col("mean")) / F.col("stddev")).alias("z"))


def distinct_keys_changed_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per table and commit day: exact distinct changes, estimated distinct row ids (HyperLogLog++)."""
    rows = _keyed(_ordered_changes(spark, data_dir)) \
        .where(F.col("id").isNotNull()).select("seq", "db", "tbl", ms_to_utc_date("commit_ms").alias("day"), "id")
    return rows.groupBy("db", "tbl", "day").agg(
        F.count_distinct("seq").alias("changes"), F.approx_count_distinct("id", rsd).alias("approx_keys"))


# Money written as digits with an optional dot and up to two decimals.
AMOUNT_PATTERN = "\\A[0-9]+(\\.[0-9]{0,2})?\\z"


def package_order_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New orders and their amounts per package and commit day, from the order table's inserts.

    Re-sent and repeated deliveries of one insert (same log coordinates) count once.
    """
    after = F.from_json("after", "package_id BIGINT, pay_amount STRING")
    rows = (_sourced(spark, data_dir)
            .where((F.col("source.db") == "shop") & (F.col("source.table") == "package_order")
                   & (F.col("op") == "c") & F.col("after").isNotNull())
            .select(F.col("source.file").alias("file"), F.col("source.pos").alias("pos"),
                    F.col("source.row").alias("row"), F.col("source.ts_ms").alias("commit_ms"),
                    after.getField("package_id").alias("package_id"),
                    after.getField("pay_amount").alias("pay_amount"))
            .dropDuplicates(["file", "pos", "row"]))
    valid = F.coalesce(F.col("pay_amount").rlike(AMOUNT_PATTERN), F.lit(False))
    amount = F.when(valid, F.col("pay_amount").try_cast("decimal(18,2)"))
    return rows.groupBy(ms_to_utc_date("commit_ms").alias("day"), "package_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(amount).cast("decimal(18,2)").alias("amount"),
        F.count(F.when(~valid, 1)).alias("bad_amounts"))
