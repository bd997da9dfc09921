"""Change-log jobs on a short log with the results written out by hand (all rows are made up)."""

import json

import pytest
from changeflow.plans import capture, monitoring

SOURCE = "struct<db:string,table:string,snapshot:string,file:string,pos:bigint,row:int,ts_ms:bigint>"


def _image(**fields):
    return json.dumps(fields)


A, B = _image(id=1, name="a", code="x"), _image(id=1, name="b", code="x")
C1, C2 = _image(id=2, name="c", update_time=1), _image(id=2, name="c", update_time=2)


def _at(file, pos, commit_ms, snapshot="false"):
    return ("shop", "package_info", snapshot, f"mysql-bin.{file:06d}", pos, 0, commit_ms)


LOG = [
    (1, "r", None, A, _at(1, 4, 1000, "last"), 1010),
    (2, "u", A, B, _at(1, 100, 2000), 2020),
    (3, "u", A, B, _at(1, 100, 2000), 2520),  # the change of seq 2, sent again
    (3, "u", A, B, _at(1, 100, 2000), 2520),  # and delivered twice
    (4, "d", B, None, _at(1, 300, 4000), 4030),
    (5, "c", None, C1, _at(1, 200, 3000), 4100),  # behind seq 4 in the log
    (6, None, None, None, None, None),
    (7, "c", None, A, _at(2, 10, 5000), 5005),  # row 1 is back, in the next log file
    (8, "u", C1, C2, _at(2, 20, 6000), 6040),
]


def _written(spark, folder, rows):
    spark.createDataFrame(rows, f"seq bigint, op string, before string, after string, source {SOURCE}, ts_ms bigint") \
        .write.parquet(f"{folder}/change_envelopes.parquet")
    return folder


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    return _written(spark, str(tmp_path_factory.mktemp("log")), LOG)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_repeated_deliveries(spark, log_dir):
    kept = capture.dedupe_envelopes(spark, log_dir)
    assert sorted(r.seq for r in kept.collect()) == [1, 2, 4, 5, 6, 7, 8]
    assert _rows(capture.log_changes_resent(spark, log_dir)) == {("same_seq", 3, 2, None), ("resent", 2, 2, 500)}


def test_order_and_lag(spark, log_dir):
    assert _rows(monitoring.out_of_order_arrivals(spark, log_dir)) == {
        (5, "shop", "package_info", 1, 200, 0, 1000)}
    # Lags: 5, 10, 20, 30, 40, 520, 1100.
    assert _rows(monitoring.capture_lag_stats(spark, log_dir)) == {("shop", "package_info", 7, 5, 30, 1100, 1100)}


def test_changed_fields(spark, log_dir):
    where = ("shop", "package_info")
    assert _rows(monitoring.row_image_diff(spark, log_dir)) == {
        (2, *where, 1, "name", '"a"', '"b"'), (3, *where, 1, "name", '"a"', '"b"'),
        (8, *where, 2, "update_time", "1", "2")}
    assert [(r.updates, r.noop_updates) for r in monitoring.noop_updates(spark, log_dir).collect()] == [(3, 1)]


def test_additions_and_retractions(spark, log_dir):
    lines = {(r.seq, r.idx): r.line for r in capture.retract_report(spark, log_dir).collect()}
    a, b, c = "1\ax\aa", "1\ax\ab", "2\anull\ac"
    assert lines == {
        (1, 0): f"INSERT\a{a}", (2, 0): f"DELETE\a{a}", (2, 1): f"INSERT\a{b}", (3, 0): f"DELETE\a{a}",
        (3, 1): f"INSERT\a{b}", (4, 0): f"DELETE\a{b}", (5, 0): f"INSERT\a{c}", (7, 0): f"INSERT\a{a}",
        (8, 0): f"DELETE\a{c}", (8, 1): f"INSERT\a{c}"}


def test_broken_images_emit_nothing(spark, scratch):
    rows = [(1, "u", A[:9], B, _at(1, 1, 1), 1), (2, "c", None, "[1]", _at(1, 2, 1), 1), (3, "d", A[:9], None, _at(1, 3, 1), 1)]
    report = capture.retract_report(spark, _written(spark, scratch, rows))
    assert [(r.seq, r.idx, r.op, r.name) for r in report.collect()] == [(1, 0, "INSERT", "b")]
