"""The snapshot merge equals replaying every change row by row (inputs made up for the test)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow.operators.latest import latest_per_key
from changeflow.operators.merge import merge_snapshot

COLS = ["id", "name", "cost"]
ids = st.integers(1, 6)
snapshots = st.dictionaries(ids, st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 9)), max_size=6)
changes = st.lists(st.tuples(ids, st.sampled_from(["INSERT", "UPDATE", "DELETE"]),
                             st.sampled_from(["x", "y", None]), st.integers(0, 9),
                             st.integers(1, 3), st.integers(0, 5)), max_size=15)


def _replay(snapshot, rows):
    state = {k: (k, *v) for k, v in snapshot.items()}
    for key, op, name, cost, *_ in sorted(rows, key=lambda r: (r[4], r[5], r[6])):
        if op == "DELETE":
            state.pop(key, None)
        else:
            state[key] = (key, name, cost)
    return sorted(state.values(), key=repr)


def _merge(spark, snapshot, rows):
    snap = spark.createDataFrame([(k, *v) for k, v in snapshot.items()], "id bigint, name string, cost bigint")
    ch = spark.createDataFrame(rows, "id bigint, _op string, name string, cost bigint, _file_seq bigint, "
                                     "_pos bigint, _sec bigint")
    latest = latest_per_key(ch, ["id"], ["_file_seq", "_pos", "_sec"])
    return sorted((tuple(r) for r in merge_snapshot(snap, latest, COLS).collect()), key=repr)


@settings(max_examples=10, deadline=None)
@given(snapshot=snapshots, raw=changes)
def test_merge_equals_replay_and_ignores_repeats(spark, snapshot, raw):
    rows = [(k, op, n, c, f, p, i) for i, (k, op, n, c, f, p) in enumerate(raw)]
    want = _replay(snapshot, rows)
    assert _merge(spark, snapshot, rows) == want
    assert _merge(spark, snapshot, rows + rows) == want


dup_snapshots = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["a", None]), st.integers(0, 3)),
                         max_size=8)


@settings(max_examples=10, deadline=None)
@given(snapshot=dup_snapshots, raw=changes)
def test_both_merge_forms_agree_with_repeated_and_null_keys(spark, snapshot, raw):
    from changeflow.operators.merge import merge_snapshot_full_outer
    snap = spark.createDataFrame(snapshot, "id bigint, name string, cost bigint")
    rows = [(k if i % 5 else None, op, n, c, f, p, i) for i, (k, op, n, c, f, p) in enumerate(raw)]
    ch = spark.createDataFrame(rows, "id bigint, _op string, name string, cost bigint, _file_seq bigint, "
                                     "_pos bigint, _sec bigint")
    latest = latest_per_key(ch, ["id"], ["_file_seq", "_pos", "_sec"])
    a = sorted((tuple(r) for r in merge_snapshot(snap, latest, COLS).collect()), key=repr)
    b = sorted((tuple(r) for r in merge_snapshot_full_outer(snap, latest, COLS).collect()), key=repr)
    assert a == b
