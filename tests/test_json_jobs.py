"""JSON-valued jobs against brute-force Python over the same rows (values compared parsed)."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import pandas as pd
import pytest

from changeflow.plans import capture, monitoring


ABSENT = object()


def _load(data_dir):
    df = pd.read_parquet(os.path.join(data_dir, "change_envelopes.parquet"))
    return df.drop_duplicates(subset=["seq"])


def _parse(text):
    return json.loads(text, parse_float=Decimal)


def _same(x, y):
    if isinstance(x, bool) or isinstance(y, bool):
        return type(x) is type(y) and x == y
    if isinstance(x, (int, Decimal)) and isinstance(y, (int, Decimal)):
        return Decimal(x) == Decimal(y)
    return json.dumps(x, sort_keys=True, default=str) == json.dumps(y, sort_keys=True, default=str)


def _updates(df):
    return df[(df.op == "u") & df.before.notna() & df.after.notna()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_row_image_diff(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = {}
    for r in _updates(_load(data_dir)).itertuples():
        b, a = _parse(r.before), _parse(r.after)
        for k in set(b) | set(a):
            if k not in b or k not in a or not _same(b[k], a[k]):
                source = r.source or {"db": None, "table": None}
                want[r.seq, k] = (source["db"], source["table"], a.get("id"), b.get(k, ABSENT), a.get(k, ABSENT))
    got = monitoring.row_image_diff(spark, data_dir).collect()
    assert Counter((r.seq, r.field) for r in got) == Counter(want.keys())
    for r in got:
        db, tbl, row_id, old, new = want[r.seq, r.field]
        assert (r.db, r.tbl, r.id) == (db, tbl, row_id)
        for text, value in ((r.old_value, old), (r.new_value, new)):
            assert (text is None) == (value is ABSENT)
            assert text is None or _same(_parse(text), value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_noop_updates(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = defaultdict(lambda: [0, 0])
    for r in _updates(_load(data_dir)).dropna(subset="source").itertuples():
        day = datetime.fromtimestamp(r.source["ts_ms"] / 1000, tz=timezone.utc).date()
        key = (r.source["db"], r.source["table"], day)
        b, a = _parse(r.before), _parse(r.after)
        b.pop("update_time", None)
        a.pop("update_time", None)
        noop = set(b) == set(a) and all(_same(b[k], a[k]) for k in b)
        want[key][0] += 1
        want[key][1] += int(noop)
    got = {(r.db, r.tbl, r.day): [r.updates, r.noop_updates]
           for r in monitoring.noop_updates(spark, data_dir).collect()}
    assert got == dict(want)


def _label(op, snapshot, snapshot_aware):
    if snapshot_aware and snapshot in ("true", "last"):
        return "SNAPSHOT"
    if op in ("c", "r"):
        return "INSERT"
    if op in ("d", "t"):
        return "DELETE"
    return "UPDATE"


def _expected_records(df, tables, snapshot_aware):
    out = {}
    for r in df.itertuples():
        if r.source is None or (r.op is None and r.before is None and r.after is None):
            continue
        name = f"{r.source['db']}.{r.source['table']}"
        if name not in tables:
            continue
        lab = _label(r.op, r.source["snapshot"], snapshot_aware)
        image = r.before if lab == "DELETE" else r.after
        if image is None:
            continue
        value = {k: v for k, v in _parse(image).items() if v is not None}
        pos = r.source["pos"]
        value.update({"_op": lab, "_pos": None if pos is None or pos != pos else int(pos), "_sec": int(r.seq)})
        value = {k: v for k, v in value.items() if v is not None}
        out[r.seq] = (name, value)
    return out


def _same_record(x, y):
    return set(x) == set(y) and all(_same(x[k], y[k]) for k in x)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_capture_package_changes_values(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = _expected_records(_load(data_dir), {"shop.package_info"}, snapshot_aware=True)
    got = {r._sec: r for r in capture.capture_package_changes(spark, data_dir).collect()}
    assert set(got) == set(want)
    for seq, r in got.items():
        value = _parse(r.value)
        assert value["_op"] == r._op and _same_record(value, want[seq][1])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_records_values(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    reg = pd.read_parquet(os.path.join(data_dir, "capture_tables.parquet"))
    tables = set(reg[reg.captured].table_name)
    want = _expected_records(_load(data_dir), tables, snapshot_aware=False)
    got = capture.topic_records(spark, data_dir).collect()
    assert Counter(r.seq for r in got) == Counter(want.keys())
    for r in got:
        assert r.key is None and r.topic == want[r.seq][0]
        assert _same_record(_parse(bytes(r.value).decode("utf-8")), want[r.seq][1])
