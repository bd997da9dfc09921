"""Blocked ordered scans equal the plain window formulations on random inputs.

Inputs are made up for the test: a few keys (one of them hot, one NULL) over unique
sequence numbers, split into several blocks so that hot keys span block boundaries.
"""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.operators.ordered import keyed_next, running_count, running_max_before

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(-50, 50)),
    min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(i * 3 + 1, k, v) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, k string, v bigint")


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, blocks=st.integers(1, 5))
def test_running_max_before(spark, rows, blocks):
    df = _frame(spark, rows)
    got = sorted(running_max_before(df, "seq", "v", "m", blocks=blocks).select("seq", "m").collect())
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = sorted(df.select("seq", F.max("v").over(w).alias("m")).collect())
    assert got == want


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, blocks=st.integers(1, 5))
def test_running_count(spark, rows, blocks):
    df = _frame(spark, rows)
    got = sorted(running_count(df, ["k"], ["seq"], "n", blocks=blocks).select("seq", "n").collect())
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = sorted(df.select("seq", F.count(F.lit(1)).over(w).alias("n")).collect())
    assert got == want


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, blocks=st.integers(1, 5))
def test_keyed_next(spark, rows, blocks):
    df = _frame(spark, rows)
    got = sorted(keyed_next(df, ["k"], ["seq"], {"v": "next_v", "seq": "next_seq"}, rank_col="rank", blocks=blocks)
                 .select("seq", "next_v", "next_seq", "rank").collect())
    w = Window.partitionBy("k").orderBy("seq")
    want = sorted(df.select("seq", F.lead("v").over(w).alias("next_v"), F.lead("seq").over(w).alias("next_seq"),
                            F.row_number().over(w).alias("rank")).collect())
    assert got == want


def test_null_order_values_come_first(spark):
    df = spark.createDataFrame([(None, "k", 5), (1, "k", 1), (2, "k", 7), (3, "k", 2)], "o bigint, k string, v bigint")
    got = {r.o: (r.next_v, r.rank) for r in keyed_next(df, ["k"], ["o"], {"v": "next_v"}, rank_col="rank", blocks=2).collect()}
    assert got == {None: (1, 1), 1: (7, 2), 2: (2, 3), 3: (None, 4)}
