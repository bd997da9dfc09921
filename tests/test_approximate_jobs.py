"""Estimating jobs stay within their stated error bounds of the exact answers."""

import math
import os

import pytest
from conftest import duck

from changeflow.plans import devices, monitoring, words
from changeflow.plans import feeds_sql

FOLDERS = ["sf0.01", "odd"]


def _rank_ok(sorted_values, value, p):
    n = len(sorted_values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and any(abs(r - target) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_capture_lag_quantiles(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duck(d)
    lags = {}
    for db, tbl, lag in con.execute(
            "SELECT DISTINCT seq, source.db, source.\"table\", ts_ms - source.ts_ms FROM change_envelopes "
            "WHERE source IS NOT NULL AND ts_ms IS NOT NULL").fetchall()[0:0] or con.execute(
            "SELECT db, tbl, lag FROM (SELECT DISTINCT seq, source.db AS db, source.\"table\" AS tbl, "
            "ts_ms - source.ts_ms AS lag FROM change_envelopes WHERE source IS NOT NULL AND ts_ms IS NOT NULL)").fetchall():
        lags.setdefault((db, tbl), []).append(lag)
    for r in monitoring.capture_lag_quantiles_approx(spark, d).collect():
        values = sorted(lags[(r.db, r.tbl)])
        assert r.n == len(values)
        for col, p in (("p50_lag_ms", 0.5), ("p95_lag_ms", 0.95), ("p99_lag_ms", 0.99)):
            assert _rank_ok(values, r[col], p)


def _close(est, exact, rel, small_abs, small_limit):
    if exact < small_limit:
        return abs(est - exact) <= small_abs
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_keys_changed(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = dict(((db, tbl, day), (ch, k)) for db, tbl, day, ch, k in duck(d).execute("""
        WITH o AS (SELECT DISTINCT seq, source.db AS db, source."table" AS tbl,
                          CAST(make_timestamp(source.ts_ms * 1000) AS DATE) AS day,
                          coalesce(CASE WHEN json_type(after, '$.id') IN ('UBIGINT','BIGINT') THEN CAST(after ->> '$.id' AS BIGINT) END,
                                   CASE WHEN json_type(before, '$.id') IN ('UBIGINT','BIGINT') THEN CAST(before ->> '$.id' AS BIGINT) END) AS id
                   FROM change_envelopes
                   WHERE source IS NOT NULL AND NOT coalesce(source.snapshot IN ('true','last'), false))
        SELECT db, tbl, day, count(DISTINCT seq), count(DISTINCT id) FROM o WHERE id IS NOT NULL GROUP BY ALL
        """).fetchall())
    got = monitoring.distinct_keys_changed_approx(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        changes, keys = exact[(r.db, r.tbl, r.day)]
        assert r.changes == changes
        assert _close(r.approx_keys, keys, 0.05, 5, 100)


@pytest.mark.parametrize("folder", FOLDERS)
def test_device_distinct(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = {(s, m): (n, k) for s, m, n, k in duck(d).execute(
        "WITH " + feeds_sql.DEVICES_CTE + " SELECT send_date, model_name, count(*), count(DISTINCT lower(mac)) FROM p GROUP BY ALL").fetchall()}
    got = devices.distinct_devices_approx(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[(r.send_date, r.model_name)]
        assert r.reports == n and _close(r.approx_devices, k, 0.05, 2, 40)


@pytest.mark.parametrize("folder", FOLDERS)
def test_word_estimates(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    counts = dict(duck(d).execute(feeds_sql.WORD_COUNT_SQL).fetchall())
    total_tokens = sum(counts.values())
    vocab = len([w for w in counts if w != ""])
    (row,) = words.distinct_words_approx(spark, d).collect()
    assert row.tokens == total_tokens and _close(row.approx_words, vocab, 0.05, 0, 0)
    non_empty = {w: n for w, n in counts.items() if w != ""}
    big_n = sum(non_empty.values())
    got = {r.word: r.est_n for r in words.heavy_hitters(spark, d).collect()}
    for w, n in non_empty.items():
        if n >= 0.001 * big_n:
            assert w in got
        if n < 0.0005 * big_n:
            assert w not in got
    for w, est in got.items():
        assert non_empty[w] - 0.0005 * big_n <= est <= non_empty[w]
