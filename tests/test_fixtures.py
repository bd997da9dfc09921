"""Small hand-built inputs with odd rows; every row here is made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from changeflow.functions.text import java_split
from changeflow.operators.latest import latest_per_key
from changeflow.operators.merge import merge_snapshot
from changeflow.plans import capture, devices, snapshot_merge
from changeflow.sinks.files import read_partitions


def _write_tables(spark, folder, **tables):
    os.makedirs(folder, exist_ok=True)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_split_keeps_leading_and_inner_empty_fields(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",), ("\tx y ",), (None,)], "v string")
    got = [r.t for r in df.select(java_split("v", " ").alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["\tx", "y "], None]


def test_merge_rules(spark):
    snap = spark.createDataFrame(
        [(1, "keep", 10), (2, "old", 20), (3, "gone", 30), (4, "blank", 40), (5, "back", 50), (8, "rot", 80),
         (None, "nokey", 0)], "id bigint, name string, cost bigint")
    changes = spark.createDataFrame([
        (1, "ignored", 11, "SNAPSHOT", 1, 900, 1), (2, "a", 21, "UPDATE", 1, 100, 2),
        (2, "b", 22, "UPDATE", 1, 100, 3), (3, "gone", 30, "DELETE", 1, 110, 4),
        (4, None, 41, "UPDATE", 1, 120, 5), (5, "back", 50, "DELETE", 1, 130, 6),
        (5, "again", 51, "INSERT", 1, 140, 7), (6, "new", 60, "UPDATE", 1, 150, 8),
        (7, "ghost", 70, "DELETE", 1, 160, 9), (8, "stale", 81, "UPDATE", 1, 990, 10),
        (8, "fresh", 82, "UPDATE", 2, 4, 11), (9, "noop", 90, None, 2, 10, 12),
    ], "id bigint, name string, cost bigint, _op string, _file_seq bigint, _pos bigint, _sec bigint")
    kept = changes.where(F.col("_op") != "SNAPSHOT")
    cols = ["id", "name", "cost"]

    def merged(order):
        latest = latest_per_key(kept, ["id"], order)
        return sorted(merge_snapshot(snap, latest, cols).collect(), key=repr)

    expected = [(1, "keep", 10), (2, "b", 22), (4, None, 41), (5, "again", 51), (6, "new", 60),
                (8, "fresh", 82), (None, "nokey", 0)]
    assert merged(["_file_seq", "_pos", "_sec"]) == sorted(expected, key=repr)
    stale = [r if r[0] != 8 else (8, "stale", 81) for r in expected]
    assert merged(["_pos", "_sec"]) == sorted(stale, key=repr)


def test_device_counts_and_malformed_lines(spark, scratch):
    lines = ["aa0000000001,cam-a,2024-01-15", "aa0000000001,cam-a,2024-01-15", "AA0000000002,NULL,2024-01-15",
             "zz0000000003,cam-b,2024-01-16", "aa0000000004,cam-b,2024-01-15,extra", "aa0000000005,cam-a",
             "aa0000000005,cam-a,", "", "aa0000000006,cam-a,2024-01-15\r"]
    df = spark.createDataFrame([(i + 1, "f.txt", i + 1, v) for i, v in enumerate(lines)],
                               "line_id bigint, file_name string, line_no int, value string")
    d = _write_tables(spark, os.path.join(scratch, "t"), device_lines=df)
    got = {(r.label, r.key): r.n for r in devices.daily_model_counts(spark, d, day="2024-01-15").collect()}
    assert got == {("model", "cam-a"): 2, ("model", "NULL"): 1, ("model", "cam-b"): 1, ("total", None): 6}
    reasons = {r.line_id: r.reason for r in devices.line_quarantine(spark, d).collect()}
    assert reasons == {3: "bad_model", 4: "bad_mac", 5: "extra_fields", 6: "too_few_fields",
                       7: "too_few_fields", 8: "too_few_fields", 9: "bad_date"}
    run = {r.line_id: r.n for r in devices.running_model_count(spark, d, day="2024-01-15").collect()}
    assert run == {1: 1, 2: 2, 3: 1, 5: 1}


SOURCE = "struct<db:string,table:string,snapshot:string,file:string,pos:bigint,row:int,ts_ms:bigint>"


def _envelopes(spark, rows):
    return spark.createDataFrame(rows, f"seq bigint, op string, before string, after string, source {SOURCE}, ts_ms bigint")


def test_quarantine_reasons(spark, scratch):
    src = ("shop", "items", "false", "mysql-bin.000001", 100, 0, 1)
    env = _envelopes(spark, [
        (1, None, None, None, None, None), (2, "c", None, '{"id":1}', None, 5),
        (3, "c", None, None, src, 5), (4, "d", None, '{"id":1}', src, 5), (5, "c", None, "[1,2]", src, 5),
        (6, "u", None, '{"id":1,"_op":"x"}', src, 5), (7, "c", None, '{"x":1}', src, 5),
        (8, "c", None, '{"id":"7"}', src, 5), (9, "c", None, '{"id":7}', src, 5), (9, "c", None, '{"id":7}', src, 5),
        (10, "t", None, None, src, 5),
    ])
    d = _write_tables(spark, os.path.join(scratch, "t"), change_envelopes=env)
    got = {r.seq: (r.reason, r.table_name) for r in capture.quarantine_envelopes(spark, d).collect()}
    assert got == {1: ("tombstone", None), 2: ("no_source", None), 3: ("no_image", "shop.items"),
                   4: ("no_image", "shop.items"), 5: ("bad_json", "shop.items"),
                   6: ("reserved_field", "shop.items"), 7: ("no_key", "shop.items"), 8: ("no_key", "shop.items"),
                   10: ("no_image", "shop.items")}


def test_partition_publish_keeps_other_days_and_reruns(spark, small_dir, scratch):
    root = os.path.join(scratch, "package_snapshot")
    snap = spark.read.parquet(os.path.join(small_dir, "package_snapshot.parquet"))
    schema = snapshot_merge.snapshot_schema(snap)
    snap.where(F.col("dt") == "2024-03-01").drop("dt").write.parquet(f"{root}/dt=2024-03-01")
    snap.where(F.col("dt") == "2024-03-01").drop("dt").write.parquet(f"{root}/dt=2024-03-03")
    first = sorted(snapshot_merge.daily_snapshot_merge(spark, small_dir, table_root=root).collect(), key=repr)
    again = sorted(snapshot_merge.daily_snapshot_merge(spark, small_dir, table_root=root).collect(), key=repr)
    assert first == again and first and {r.dt for r in first} == {"2024-03-03"}
    kept = read_partitions(spark, root, schema, "dt", ["2024-03-01"]).count()
    assert kept == snap.where(F.col("dt") == "2024-03-01").count()
    # A day with no previous rows and no changes publishes an empty partition.
    empty_dir = _write_tables(spark, os.path.join(scratch, "empty"),
                              package_snapshot=snap.where(F.col("dt") == "2024-03-01"),
                              change_envelopes=spark.read.parquet(os.path.join(small_dir, "change_envelopes.parquet"))
                              .where(F.col("source.table") == "heartbeat"))
    out = snapshot_merge.daily_snapshot_merge(spark, empty_dir, table_root=root)
    assert out.count() == 0
    assert read_partitions(spark, root, schema, "dt", ["2024-03-03"]).count() == 0


def test_quarantine_split_keeps_every_envelope_once(spark, small_dir, scratch):
    passed, bad = capture.checked_envelopes(spark, small_dir, os.path.join(scratch, "q"))
    log = spark.read.parquet(os.path.join(small_dir, "change_envelopes.parquet"))
    both = passed.unionByName(bad.drop("reason"))
    assert both.exceptAll(log).count() == 0 and log.exceptAll(both).count() == 0
    assert bad.count() and bad.where("reason IS NULL").count() == 0


def test_capture_resumes_from_stored_offsets(spark, small_dir, scratch):
    from changeflow.plans import monitoring
    from changeflow.sources.landed import read_resume_offset
    path = os.path.join(scratch, "offsets")
    ends = capture.stored_snapshot_end(spark, small_dir, path)
    first = ends.first()
    start = read_resume_offset(spark, path, first.db, first.tbl)
    assert start == (first.file, first.pos)
    resumed = capture.capture_package_changes(spark, small_dir, table=f"{first.db}.{first.tbl}", start=start)
    assert resumed.where("_op = 'SNAPSHOT'").count() == 0 and resumed.count() > 0
    stored = os.path.join(scratch, "resume")
    assert monitoring.stored_resume_offsets(spark, small_dir, stored).count() == 3
    assert read_resume_offset(spark, stored, "shop", "package_order") is not None


def test_landed_changes_read_back_typed(spark, small_dir, scratch):
    from pyspark.sql.types import StructType
    from changeflow.sinks.files import write_json_lines
    from changeflow.sources.landed import read_landed_changes
    records = capture.capture_package_changes(spark, small_dir)
    path = write_json_lines(records, os.path.join(scratch, "landed"), mode="overwrite")
    typed = read_landed_changes(spark, path, StructType.fromDDL("id BIGINT, name STRING, update_time BIGINT"))
    assert typed.count() == records.count()
    assert typed.where("_op IS NULL OR _sec IS NULL").count() == 0


def test_catalog_registration_counts_rows_per_day_and_reruns(spark, small_dir, scratch):
    from changeflow.plans import snapshots
    snap = spark.read.parquet(os.path.join(small_dir, "package_snapshot.parquet"))
    want = {r.dt: r["count"] for r in snap.groupBy("dt").count().collect()}
    first = {r.dt: r.n for r in snapshots.register_snapshot_table(
        spark, small_dir, database="ods_check", location=os.path.join(scratch, "a")).collect()}
    again = {r.dt: r.n for r in snapshots.register_snapshot_table(
        spark, small_dir, database="ods_check", location=os.path.join(scratch, "b")).collect()}
    assert first == want == again
    assert spark.catalog.currentDatabase() == "ods_check"
    spark.catalog.setCurrentDatabase("default")
