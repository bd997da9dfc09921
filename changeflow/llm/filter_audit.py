"""How filters of a corpus overlap: what each removes in every order they can be applied in.

The sets of filters already applied form a lattice.  A row is still there in a state if it fails none
of the state's filters, so one count per set of failed filters gives every state and every edge (one
more filter applied) without running the filters in each order.  Counting the orders that reach an
edge's start (forward) and those that lead on from its end (backward) tells in how many orders the
edge is taken; these numbers weight its removals for the filter's Shapley sum.  The steps of each
single order are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import blake2b
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.shared import written
from changeflow.sources.tables import read_table

MOST_FILTERS = 8  # every order is returned, and there are n! of them


def _orders_through(n: int) -> dict[tuple[int, int], int]:
    """For each edge (filters applied before, as bits; filter applied next): the orders that take it."""
    full = 2**n - 1
    forward, backward = [1] + [0] * full, [0] * full + [1]
    for state in range(full):
        for i in range(n):
            if not state >> i & 1:
                forward[state | 1 << i] += forward[state]
    for state in range(full - 1, -1, -1):
        backward[state] = sum(backward[state | 1 << i] for i in range(n) if not state >> i & 1)
    return {(state, i): forward[state] * backward[state | 1 << i]
            for state in range(full) for i in range(n) if not state >> i & 1}


def filter_effects(rows: DataFrame, filters: Sequence[str], part: Column,
                   lost: Mapping[str, Column] | None = None) -> DataFrame:
    """What each filter does at each step of every order, for each value of ``part``.

    ``filters`` names boolean columns of ``rows`` that say that a row fails (NULL: it passes).  Returned
    for each part, ``filter_order`` (the names in order, joined) and ``step`` (from 1): ``filter``, and
    the numbers of rows ``kept`` after the step, ``removed`` in it, ``redundant`` (failing the filter but
    removed earlier) and ``unique_fails`` (failing no other filter); ``shapley``, the filter's removals
    summed over all orders; and for each entry of ``lost`` the removed rows for which it is true.
    A NULL part is a part of its own, and no rows give no parts.
    """
    n, lost = len(filters), lost or {}
    if not 0 < n <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters can be compared, not {n}")
    session = rows.sparkSession
    failed = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    profile = rows.select(part.alias("part"), failed.alias("failed"), *(c.alias(k) for k, c in lost.items())) \
        .groupBy("part", "failed").agg(F.count("*").alias("n"), *(F.count_if(k).alias(k) for k in lost))

    there, fails = F.expr("failed & before = 0"), F.expr("failed & shiftleft(1, i) != 0")
    edges = (profile.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(2**n - 1))))
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
             .where("before & shiftleft(1, i) = 0").groupBy("part", "before", "i")
             .agg(*(F.sum(F.when(there & hit, F.col(c)).otherwise(0)).alias(name) for name, hit, c in [
                 ("kept", ~fails, "n"), ("removed", fails, "n"), *((k, fails, k) for k in lost)])))
    orders = _orders_through(n)
    taken = session.createDataFrame([(*edge, times) for edge, times in orders.items()], "before int, i int, times long")
    same = Window.partitionBy("part", "i")
    alone = F.expr(f"before = {2**n - 1} - shiftleft(1, i)")
    edges = (edges.join(F.broadcast(taken), ["before", "i"])
             .withColumns({"shapley": F.sum(F.col("times") * F.col("removed")).over(same),
                           "fails": F.max(F.when(F.col("before") == 0, F.col("removed"))).over(same),
                           "unique_fails": F.max(F.when(alone, F.col("removed"))).over(same)}))
    steps = session.createDataFrame(
        [("".join(filters[i] for i in order), step + 1, filters[i], sum(1 << j for j in order[:step]), i)
         for order in permutations(range(n)) for step, i in enumerate(order)],
        "filter_order string, step int, filter string, before int, i int")
    return edges.join(F.broadcast(steps), ["before", "i"]).select(
        "part", "filter_order", "step", "filter", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails", *lost, "shapley")


def with_repeats(rows: DataFrame, row_id: str, digest: str, name: str) -> DataFrame:
    """Add the boolean column ``name``: whether a row with a smaller ``row_id`` has the same ``digest``.

    Rows that share the smallest id don't repeat each other, and a row without id repeats nothing.
    Only digests that occur twice are joined back; they are written first, so that Spark knows their
    size when it picks the join and can split the rows of a very frequent one.
    """
    first = rows.groupBy(F.col(digest).alias("_same")).agg(F.min(row_id).alias("_first"), F.count("*").alias("_n")) \
        .where("_n > 1").select("_same", "_first")
    return (rows.join(written(first, "repeated-texts"), F.col(digest) == F.col("_same"), "left")
            .withColumn(name, F.coalesce(F.col("_first") < F.col(row_id), F.lit(False))).drop("_same", "_first"))


def _text_checks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    capitals, continuation = bytes(range(0x41, 0x5B)), bytes(range(0x80, 0xC0))
    for batch in batches:
        short, repetitive, shouting, marked, digests = [], [], [], [], []
        for value in batch.column(2):
            text = value.as_py() or b""
            words = text.split()
            points = len(text.translate(None, continuation))
            short.append(len(words) < 200)
            repetitive.append(100 * len(set(words)) < 50 * len(words))
            shouting.append(100 * (len(text) - len(text.translate(None, capitals))) > 3 * points)
            marked.append(len(text) != len(text.translate(None, b"#$%&*|")))
            digests.append(blake2b(text, digest_size=16).digest())
        flags = [pa.array(c, pa.bool_()) for c in (short, repetitive, shouting, marked)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *flags, pa.array(digests, pa.binary())],
                                         names=["doc_id", "lang", *"ABCD", "digest"])


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five filters on all documents, for each language: A few words, B few distinct words, C many capitals,
    D symbols, E the text of a document with a smaller id."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.col("text").cast("binary").alias("text"))
    checked = written(docs.mapInArrow(
        _text_checks, "doc_id long, lang string, A boolean, B boolean, C boolean, D boolean, digest binary"), "text-checks")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = with_repeats(checked, "doc_id", "digest", "E").join(labels, "doc_id", "left")
    return filter_effects(rows, "ABCDE", F.col("lang"),
                          {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}).drop("filter")
