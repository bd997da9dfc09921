"""Streams that land each delivery once, in as many outputs as a job has, reading every batch once.

A batch writes ``<root>/<output>/batch=<id>`` for each output and, last, which ``seq`` values have been seen.  After a
failure the same batch runs again from the state before it and replaces its own folders, so nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators.envelopes import distinct_deliveries
from changeflow.streaming.runner import VersionedTable, run

SPAN = 4096


class SeenValues:
    """The values of a dense number column that batches have had, stored as unbroken runs.

    However long ago a value came, it is known; one that comes late for the first time is new.  A log without
    gaps costs one row per ``SPAN`` values.
    """

    def __init__(self, root: str, column: str = "seq"):
        self.table, self.column = VersionedTable(root), column
        self.schema = "span BIGINT, low BIGINT, high BIGINT"

    def unseen(self, rows: DataFrame, version: int) -> DataFrame:
        """The first of each value's rows in batch ``version``, if no earlier batch had it."""
        once = distinct_deliveries(rows, self.column)
        seen = self.table.previous(rows.sparkSession, version, self.schema)
        if seen is None:
            return once
        value = F.col(self.column)
        return once.join(seen, (F.floor(value / SPAN) == F.col("span")) & value.between(F.col("low"), F.col("high")), "left_anti")

    def remember(self, rows: DataFrame, version: int) -> None:
        value = F.col(self.column)
        runs = rows.select(F.floor(value / SPAN).alias("span"), value.alias("low"), value.alias("high"))
        seen = self.table.previous(rows.sparkSession, version, self.schema)
        in_order = Window.partitionBy("span").orderBy("low")  # at most SPAN rows
        apart = F.col("low") > F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) + 1
        runs = (runs if seen is None else runs.unionByName(seen)).withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        runs = runs.withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        self.table.write(runs.groupBy("span", "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("run"), version)


@dataclass
class Output:
    """What a job lands in one folder: ``rows`` makes it from the batch's new deliveries."""

    rows: Callable[[DataFrame], DataFrame]
    format: str = "parquet"
    partition_by: list[str] = field(default_factory=list)
    options: dict[str, str] = field(default_factory=dict)
    to_folder: bool = True


def land(log: DataFrame, root: str, outputs: dict[str, Output], available_now: bool = True,
         trigger_interval: str | None = None) -> StreamingQuery:
    """Run the stream ``log`` (with ``seq``) into ``outputs`` below ``root``."""
    seen = SeenValues(f"{root}/seen")

    def write(batch: DataFrame, version: int) -> None:
        new = seen.unseen(batch, version).persist()
        try:
            for name, output in outputs.items():
                writer = output.rows(new).write.format(output.format).options(**output.options)
                if output.to_folder:
                    writer.mode("overwrite").partitionBy(*output.partition_by).save(f"{root}/{name}/batch={version}")
                else:
                    writer.save()
            seen.remember(new, version)
        finally:
            new.unpersist()

    return run(log.writeStream.foreachBatch(write), f"{root}/checkpoint", available_now, trigger_interval)
