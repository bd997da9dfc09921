"""Effects of filters in every order, against running the filters one after another."""

import os
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from changeflow.llm.filter_audit import document_filter_audit, filter_effects


def _replayed(rows, filters):
    """rows: (part, set of failed filters, lost) -> the expected row of each part, order and step."""
    want, sums = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations(filters):
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                removed = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                fails = [r for r in rows if r[0] == part and f in r[1]]
                want[part, "".join(order), step] = [len(left), len(removed), len(fails) - len(removed),
                                                    sum(r[1] == {f} for r in fails), sum(bool(r[2]) for r in removed)]
                sums[part, f] = sums.get((part, f), 0) + len(removed)
    return {k: (*v, sums[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_every_order(spark):
    rows = [("x", {"a"}, True), ("x", {"a", "b"}, None), ("x", {"a", "b", "c"}, True), ("x", set(), False), ("x", {"c"}, False),
            (None, {"b", "c"}, True), (None, {"b", "c"}, True), ("y", set(), True)]
    table = spark.createDataFrame([(p, *(f in s or None for f in "abc"), lost) for p, s, lost in rows],
                                  "part string, a boolean, b boolean, c boolean, n boolean")
    got = filter_effects(table, "abc", F.col("part"), {"gone": F.col("n")}).collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.gone, r.shapley)
            for r in got} == _replayed(rows, "abc")
    assert len(got) == 3 * 6 * 3 and all(r.filter == r.filter_order[r.step - 1] for r in got)
    assert filter_effects(table.limit(0), "abc", F.col("part")).count() == 0
    with pytest.raises(ValueError):
        filter_effects(table, "abcdefghi", F.col("part"))


def test_document_filters(spark, scratch):
    plain = " ".join(f"word{i}" for i in range(250))
    texts = [(1, plain, "en"), (2, plain, "en"), (3, "Aé b", "en"), (4, None, None), (5, "", ""), (6, "SHOUT " * 300, "de"),
             (7, f"{plain} 5%", "de"), (8, plain, "de"), (9, "w\x0bx\x85 y " * 80, "en"), (None, None, "en"),
             (10, "b é\n" * 100_000, "fr")]
    labels = [(1, 1, 0), (2, 1, 1), (2, None, 0), (3, 0, 1), (6, None, None), (99, 1, 1)]
    spark.createDataFrame([(*t, "more") for t in texts], "doc_id long, text string, lang string, digest string") \
        .write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    rows, toxic_rows = [], []
    for doc_id, text, lang in texts:
        text = text or ""
        words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        failed = {"A"} if len(words) < 200 else set()
        failed |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        failed |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text) else set()
        failed |= {"D"} if set(text) & set("#$%&*|") else set()
        failed |= {"E"} if doc_id and any(i and i < doc_id and (t or "") == text for i, t, _ in texts) else set()
        rows.append((lang or "", failed, doc_id in (1, 2)))
        toxic_rows.append((lang or "", failed, doc_id in (2, 3)))
    got = document_filter_audit(spark, scratch).collect()
    key = [(r.part, r.filter_order, r.step) for r in got]
    assert dict(zip(key, [(r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.shapley) for r in got])) == \
        _replayed(rows, "ABCDE")
    toxic = _replayed(toxic_rows, "ABCDE")
    assert len(got) == 4 * 600 and all(r.toxic_lost == toxic[k][4] for k, r in zip(key, got))
