"""Per-record running counts on a stream (a new total after every record).

Spark's streaming aggregations emit one value per key and micro-batch; a total after
*every* record needs keyed state updated record by record.  ``applyInPandasWithState``
holds the count per key in the checkpointed state store; within a micro-batch each key's
records are sorted by the order columns (across all Arrow chunks of that key) and numbered
from the stored count.  Only the records of one key in one micro-batch meet in a task, so
a hot key costs at most its share of one batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from changeflow.operators.feeds import parse_device_lines, tokens
from changeflow.sources.tables import stream_table
from changeflow.streaming.jobs import _root
from changeflow.streaming.runner import run


def running_counts(rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                   out_col: str = "n") -> DataFrame:
    """Streaming rows plus ``out_col``, the count of the key's records so far (this one included)."""
    fields = [rows.schema[c] for c in (*keys, *order_cols)]
    out_schema = StructType(fields + [StructField(out_col, LongType(), False)])
    state_schema = StructType([StructField("count", LongType(), False)])
    order = list(order_cols)
    cols = [f.name for f in fields]

    def count(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        batch = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="mergesort")
        batch = batch[cols].reset_index(drop=True)
        batch[out_col] = seen + pd.RangeIndex(1, len(batch) + 1)
        state.update((int(seen + len(batch)),))
        yield batch

    return rows.select(*cols).groupBy(*keys).applyInPandasWithState(
        count, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def device_running_count(spark: SparkSession, data_dir: str, day: str = "2024-03-05",
                         out_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """After every report of ``day``, the running number of reports of its model, as lines land."""
    root = _root(spark, out_root, "device_running_count_stream")
    good, _ = parse_device_lines(stream_table(spark, data_dir, "device_lines", max_files_per_trigger))
    rows = good.where(F.col("send_date") == day).select("model_name", "line_id")
    out = running_counts(rows, ["model_name"], ["line_id"]).select("line_id", "model_name", "n")
    run(out.writeStream.format("parquet").option("path", f"{root}/result"), f"{root}/checkpoint")
    return spark.read.schema("line_id BIGINT, model_name STRING, n BIGINT").parquet(f"{root}/result")


def word_running_count(spark: SparkSession, data_dir: str, out_root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """After every token, the running number of its occurrences, as word lines land."""
    root = _root(spark, out_root, "word_running_count_stream")
    lines = stream_table(spark, data_dir, "text_lines", max_files_per_trigger)
    toks = tokens(lines.select("seq", "value"), with_position=True) \
        .select("seq", F.col("idx").cast("int").alias("idx"), "word")
    out = running_counts(toks, ["word"], ["seq", "idx"]).select("seq", "idx", "word", "n")
    run(out.writeStream.format("parquet").option("path", f"{root}/result"), f"{root}/checkpoint")
    return spark.read.schema("seq BIGINT, idx INT, word STRING, n BIGINT").parquet(f"{root}/result")
