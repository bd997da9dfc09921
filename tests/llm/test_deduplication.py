"""Near duplicates of texts and vectors against comparisons of all pairs. All rows are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from changeflow.llm.components import connected_components
from changeflow.llm.embeddings import near_duplicate_vectors
from changeflow.llm.minhash import near_duplicates, shingle_set


def components(ids, linked):
    up = {i: i for i in ids}

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    for a, b in linked:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_chain_and_star_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(5, 5)]
    got = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    want = components(range(1, 120), links)
    assert {r.node: r.component for r in got} == {i: c for i, c in want.items() if c != i}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_texts_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("changeflow.llm.minhash.BLOCK", 500)  # so that the larger groups are cut into blocks
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one"), (5, "one two"), (None, "one two"), (6, "ONE  two")]
    for group in range(6):
        base = rng.choices(words, k=60)
        for _ in range(3 if group else 30):
            text = [rng.choice(words) if rng.random() < 0.05 else w for w in base]
            rows.append((10 + len(rows), " ".join(text)))
    rows += rows[-2:]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("other column"))
    got = near_duplicates(docs, shingle_words=2).collect()
    sets = {i: set(shingle_set(t.encode(), 2).tolist()) if t else set() for i, t in rows if i is not None}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(sets, linked)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert len(set(want.values())) < len(want)


def test_long_text_hashes_like_its_parts():
    text = b"alpha beta gamma " * 80_000
    assert len(shingle_set(text, 5)) == 3


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("changeflow.llm.embeddings.BLOCK", 16)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + rng.standard_normal(16) * 0.25).astype("f4").tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 1), (203, [0.0] * 16, 1),
             (204, [float("nan")] * 16, 1), (205, [None] + [1.0] * 15, 1), (206, [], 1), (207, rows[1][1][:8], 1), rows[3]]
    got = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = {i: (np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows[:121]}
    linked = [(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1]
              and good[a][0] @ good[b][0] >= 0.93]
    want = components([r[0] for r in rows], linked)
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {
        i: (sum(i in pair for pair in linked), want[i]) for i in want}
    assert linked
