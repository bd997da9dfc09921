"""Streaming jobs: final results equal the stated results, in one batch and across a restart.

For the restart case the input table lands in two parts (split by seq); the job runs on
the first part, stops, the second part lands, and the job resumes from its checkpoint.
"""

import os

import pytest
from conftest import assert_same, duck, rows_of
from pyspark.sql import functions as F

from changeflow.plans import feeds_sql, streams_sql
from changeflow.streaming import jobs

SINGLE = [
    (jobs.word_counts, "text_lines", feeds_sql.WORD_COUNT_SQL),
    (jobs.device_model_counts, "device_lines", streams_sql.STREAM_DEVICE_MODEL_COUNTS_SQL),
    (jobs.dedupe_envelopes, "change_envelopes", streams_sql.STREAM_DEDUPE_ENVELOPES_SQL),
    (jobs.heartbeat_lag, "change_envelopes", streams_sql.STREAM_HEARTBEAT_LAG_SQL),
    (jobs.change_counts_hourly, "change_envelopes", streams_sql.STREAM_CHANGE_COUNTS_HOURLY_SQL),
    (jobs.event_type_hourly, "event_lines", streams_sql.STREAM_EVENT_TYPE_HOURLY_SQL),
]


@pytest.mark.parametrize("job,table,statement", SINGLE, ids=[c[0].__name__ for c in SINGLE])
def test_stream_matches_sql(spark, sf_dir, job, table, statement):
    assert_same(job(spark, sf_dir), duck(sf_dir), statement)


def _land_in_two_parts(spark, src_dir, landing, table):
    rows = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    order = rows.columns[0]
    cut = rows.approxQuantile(order, [0.5], 0.0)[0]
    target = os.path.join(landing, f"{table}.parquet")
    rows.where(F.col(order) <= cut).write.mode("overwrite").parquet(target)
    return lambda: rows.where(F.col(order) > cut).write.mode("append").parquet(target)


@pytest.mark.parametrize("job,table,statement", SINGLE, ids=[c[0].__name__ for c in SINGLE])
def test_stream_resumes_after_stop(spark, data_root, scratch, job, table, statement):
    src = os.path.join(data_root, "odd")
    landing = os.path.join(scratch, "landing")
    land_rest = _land_in_two_parts(spark, src, landing, table)
    if table == "change_envelopes" or job is jobs.device_model_counts:
        spark.read.parquet(os.path.join(src, "capture_tables.parquet")).write.parquet(
            os.path.join(landing, "capture_tables.parquet"))
    out = os.path.join(scratch, "job")
    job(spark, landing, out_root=out)
    land_rest()
    result = job(spark, landing, out_root=out)
    assert_same(result, duck(src), statement)


def test_running_counts_continue_across_restart(spark, data_root, scratch):
    from changeflow.plans import devices, words
    from changeflow.streaming import running
    src = os.path.join(data_root, "odd")
    for table, job, batch in (("text_lines", running.word_running_count, words.running_word_count),
                              ("device_lines", running.device_running_count, devices.running_model_count)):
        landing = os.path.join(scratch, table, "landing")
        land_rest = _land_in_two_parts(spark, src, landing, table)
        out = os.path.join(scratch, table, "job")
        job(spark, landing, out_root=out)
        land_rest()
        streamed = job(spark, landing, out_root=out)
        want = batch(spark, src)
        assert rows_of(streamed) == rows_of(want.select(*streamed.columns))


def test_retract_report_stream_equals_batch(spark, sf_dir):
    from changeflow.plans import capture as batch_capture
    from changeflow.streaming import capture
    assert rows_of(capture.retract_report(spark, sf_dir)) == rows_of(batch_capture.retract_report(spark, sf_dir))


def test_spark_watermark_windows_batch_by_batch(spark, scratch):
    """Event rows land one file per micro-batch (made-up events); Spark's watermark decides."""
    from datetime import datetime
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "job")
    batches = [[(1, "a,x,1,101000"), (2, "b,x,2,107999")], [(3, "c,x,50,100500"), (4, "d,x,50,100100"),
               (5, "e,y,7,104999")], [(6, "f,x,3,108000")], [(7, "g,x,99,104000")]]
    target = os.path.join(landing, "event_lines.parquet")
    result = None
    for rows in batches:
        df = spark.createDataFrame([(s, datetime(2024, 3, 3, 0, 0, s), v) for s, v in rows],
                                   "seq bigint, arrival_ts timestamp, value string")
        df.coalesce(1).write.mode("append").parquet(target)
        result = jobs.periodic_watermark_longest(spark, landing, out_root=out)
    emitted = {(r.type, r.id) for r in result.collect()}
    # [100000, 105000) closed with c (ties go to the first arrival) and e; g came too late;
    # [105000, 110000) is still open, so f is not emitted yet.
    assert emitted == {("x", "c"), ("y", "e")}


def _land_change_log(spark, src, landing):
    land_rest = _land_in_two_parts(spark, src, landing, "change_envelopes")
    spark.read.parquet(os.path.join(src, "capture_tables.parquet")).write.parquet(
        os.path.join(landing, "capture_tables.parquet"))
    return land_rest


def test_capture_streams_lose_and_repeat_nothing_across_restart(spark, data_root, scratch):
    from changeflow.plans import capture as batch_capture
    from changeflow.streaming import capture
    src = os.path.join(data_root, "odd")
    landing = os.path.join(scratch, "landing")
    land_rest = _land_change_log(spark, src, landing)
    roots = {name: os.path.join(scratch, name) for name in ("package", "tables", "topics")}
    capture.capture_package_changes(spark, landing, out_root=roots["package"])
    capture.capture_by_table(spark, landing, out_root=roots["tables"])
    capture.deliver_topics(spark, landing, out_root=roots["topics"])
    land_rest()
    package = capture.capture_package_changes(spark, landing, out_root=roots["package"])
    tables = capture.capture_by_table(spark, landing, out_root=roots["tables"])
    topics = capture.deliver_topics(spark, landing, out_root=roots["topics"])
    assert rows_of(package) == rows_of(batch_capture.capture_package_changes(spark, src))
    assert rows_of(tables) == rows_of(batch_capture.capture_by_table(spark, src))
    assert rows_of(topics) == rows_of(batch_capture.topic_records(spark, src))
    # The snapshot of all tables ends with one read, which may be of another table.
    assert rows_of(spark.read.parquet(os.path.join(roots["package"], "snapshot_end")).drop("batch").distinct()) == rows_of(
        batch_capture.snapshot_end_offset(spark, src))
    for root in ("tables", "topics"):  # what is in neither is set aside whole
        broken = spark.read.parquet(os.path.join(roots[root], "quarantine"))
        assert {"before", "after", "source"} <= set(broken.columns)


def test_live_capture_returns_its_running_queries(spark, small_dir, scratch):
    from changeflow.streaming import capture
    queries = capture.deliver_topics(spark, small_dir, out_root=scratch, available_now=False)
    try:
        assert [q.isActive for q in queries] == [True]
        queries[0].processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    assert spark.read.parquet(os.path.join(scratch, "topics")).count() > 0


def test_wall_clock_windows_count_every_token(spark, sf_dir):
    from changeflow.plans import words
    windows = jobs.wall_clock_word_windows(spark, sf_dir)
    total = windows.agg(F.sum("n")).first()[0]
    assert total == words.word_count(spark, sf_dir).agg(F.sum("n")).first()[0]


def test_a_batch_that_breaks_off_is_run_again_whole(spark, data_root, scratch, monkeypatch):
    from changeflow.plans import capture as batch_capture
    from changeflow.streaming import capture, landing
    src = os.path.join(data_root, "odd")
    folder = os.path.join(scratch, "landing")
    land_rest = _land_in_two_parts(spark, src, folder, "change_envelopes")
    root = os.path.join(scratch, "job")
    capture.captured_lines_and_end(spark, folder, root)
    land_rest()

    def broken(*_):
        raise RuntimeError("stopped after the outputs were written")

    with monkeypatch.context() as m:
        m.setattr(landing.SeenValues, "remember", broken)
        with pytest.raises(Exception, match="stopped after"):
            capture.captured_lines_and_end(spark, folder, root)
    got = capture.captured_lines_and_end(spark, folder, root)
    want = batch_capture.capture_package_changes(spark, src)
    assert rows_of(got.where("kind = 'line'").select("seq", "value")) == rows_of(want.select("_sec", "value"))
    ends = batch_capture.snapshot_end_offset(spark, src).select("file", "pos").distinct()
    assert rows_of(got.where("kind = 'snapshot_end'").select("file", "pos")) == rows_of(ends)


def test_seen_values_stay_few_and_late_ones_are_new(spark, scratch):
    from changeflow.streaming.landing import SeenValues
    seen = SeenValues(f"{scratch}/seen")
    batches = [range(0, 5000, 2), range(1, 5000, 2), [7, 7, 9000, -1], [6000, 9000]]
    known = set()
    for version, batch in enumerate(batches):
        new = seen.unseen(spark.createDataFrame([(i, "x") for i in batch], "seq long, text string"), version)
        assert sorted(r.seq for r in new.collect()) == sorted(set(batch) - known)
        seen.remember(new, version)
        known |= set(batch)
    assert {tuple(r) for r in seen.table.read(spark, seen.schema).collect()} == {
        (-1, -1, -1), (0, 0, 4095), (1, 4096, 4999), (1, 6000, 6000), (2, 9000, 9000)}


def test_malformed_device_lines_are_set_aside_by_the_counting_stream(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    folder, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    land_rest = _land_in_two_parts(spark, src, folder, "device_lines")
    jobs.device_quarantine(spark, folder, root)
    land_rest()
    set_aside, counted = jobs.device_quarantine(spark, folder, root), jobs.device_model_counts(spark, folder, root)
    assert_same(set_aside, duck(src), streams_sql.STREAM_DEVICE_QUARANTINE_SQL)
    lines = spark.read.parquet(os.path.join(src, "device_lines.parquet")).count()
    assert set_aside.count() + counted.agg(F.sum("n")).first()[0] == lines


def test_captured_files_roll_by_rows_and_by_batch(spark, data_root, scratch):
    from changeflow.streaming import capture
    src = os.path.join(data_root, "odd")
    folder, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    land_rest = _land_change_log(spark, src, folder)
    capture.capture_by_table(spark, folder, out_root=root, max_records_per_file=50)
    land_rest()
    landed = capture.capture_by_table(spark, folder, out_root=root, max_records_per_file=50).count()
    sizes = {}
    for path, _, names in os.walk(f"{root}/tables"):
        for name in names:
            if name.startswith("part-"):
                with open(os.path.join(path, name), encoding="utf-8") as f:
                    sizes[os.path.join(path, name)] = sum(1 for _ in f)
    assert sum(sizes.values()) == landed and max(sizes.values()) == 50
    assert {p.split("batch=")[1][0] for p in sizes} == {"0", "1"}
