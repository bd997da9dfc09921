"""Word feed: token counts, running counts, top words, windows and vocabulary estimates.

Tokens come from splitting each line on U+0020 only (see ``java_split``); empty tokens
between or before spaces are real tokens, case is kept and nothing is normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.time import ms_to_timestamp, ts_to_utc_date, ts_window_start
from changeflow.operators.feeds import tokens
from changeflow.operators.ordered import running_count
from changeflow.session import run_dir
from changeflow.sinks.files import write_table
from changeflow.sources.tables import read_table


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def words(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    return tokens(text_lines(spark, data_dir), with_position=with_position)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return words(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every token (by seq, then position in the line), occurrences of it so far."""
    toks = words(spark, data_dir, with_position=True).select("seq", F.col("idx").cast("int").alias("idx"), "word")
    return running_count(toks, ["word"], ["seq", "idx"], "n", bounds_from=text_lines(spark, data_dir)) \
        .select("seq", "idx", "word", "n")


def top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent non-empty tokens; ties by the token's bytes (binary string order)."""
    counts = words(spark, data_dir).where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "n")


def window_counts(spark: SparkSession, data_dir: str, size_seconds: int = 10,
                  running_path: str | None = None) -> DataFrame:
    """All tokens together per epoch-aligned window of arrival time.

    The running count of each word is written to ``running_path``, a new folder.
    """
    write_table(running_word_count(spark, data_dir), running_path or run_dir(spark, "word_running_count"))
    size_ms = size_seconds * 1000
    lines = text_lines(spark, data_dir).select(
        ts_window_start("arrival_ts", size_ms).alias("_wstart"), "value")
    toks = tokens(lines)
    return toks.groupBy("_wstart").agg(F.count(F.lit(1)).alias("n")).select(
        ms_to_timestamp("_wstart").alias("window_start"),
        ms_to_timestamp(F.col("_wstart") + F.lit(size_ms)).alias("window_end"), "n")


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty word per UTC day of arrival."""
    lines = text_lines(spark, data_dir).select(ts_to_utc_date("arrival_ts").alias("day"), "value")
    return tokens(lines).where(F.col("word") != "").groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))


def heavy_hitters(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all non-empty tokens, with their counts.

    Counts are exact (a partial-aggregated group-by); the threshold is a scalar subquery
    over the same counts, so nothing is collected to the driver.
    """
    counts = words(spark, data_dir).where(F.col("word") != "").groupBy("word").agg(
        F.count(F.lit(1)).alias("est_n"))
    total = counts.select(F.sum("est_n")).scalar()
    return counts.where(F.col("est_n") >= total * F.lit(support))


def distinct_words_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact token total and estimated vocabulary (HyperLogLog++ over non-empty tokens)."""
    toks = words(spark, data_dir)
    return toks.agg(F.count(F.lit(1)).alias("tokens"),
                    F.approx_count_distinct(F.when(F.col("word") != "", F.col("word")), rsd).alias("approx_words"))
