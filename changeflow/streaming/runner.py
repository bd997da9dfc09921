"""Running streams and publishing their results idempotently.

``VersionedTable`` is the sink used by stateful jobs: micro-batch ``N`` writes the table's
complete new contents to ``<root>/v=N`` (overwriting a partial earlier attempt), so a batch
replayed after a failure produces the same version, and readers always open the newest
complete version.  A fold over batches reads version ``N-1`` and writes version ``N``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

VERSION_PREFIX = "v="


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None, timeout_s: int | None = None) -> StreamingQuery:
    """Start a stream with its checkpoint; with ``available_now`` process what is there and stop."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    query = w.start()
    if available_now:
        query.awaitTermination(timeout_s)
        if query.exception():
            raise query.exception()
    return query


class VersionedTable:
    """A table published as one complete folder per micro-batch id."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{version:010d}"

    def versions(self, spark: SparkSession) -> list[int]:
        """Complete versions (those whose writer committed a ``_SUCCESS`` marker), ascending."""
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(VERSION_PREFIX) and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len(VERSION_PREFIX):]))
        return sorted(found)

    def latest(self, spark: SparkSession) -> int | None:
        v = self.versions(spark)
        return v[-1] if v else None

    def write(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(self.path(version))

    def read(self, spark: SparkSession, schema=None, version: int | None = None) -> DataFrame | None:
        version = self.latest(spark) if version is None else version
        if version is None:
            return None
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(self.path(version))

    def previous(self, spark: SparkSession, version: int, schema=None) -> DataFrame | None:
        """The newest complete version older than ``version`` (the state a batch folds into)."""
        older = [v for v in self.versions(spark) if v < version]
        return self.read(spark, schema, older[-1]) if older else None


def changed_rows_sink(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for update-mode aggregates: each version holds the rows that changed."""
    return lambda batch, batch_id: table.write(batch, batch_id)


def newest_rows(table: VersionedTable, spark: SparkSession, schema: str, keys: list[str],
                before: int | None = None) -> DataFrame:
    """What a table of changed rows holds in the end, or before a version: the row of each key's newest version."""
    paths = [table.path(v) for v in table.versions(spark) if before is None or v < before]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, v BIGINT").option("basePath", table.root).parquet(*paths)
    values = [c for c in rows.columns if c not in (*keys, "v")]
    return rows.groupBy(*keys).agg(*[F.max_by(c, "v").alias(c) for c in values])


def complete_sink(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for complete-mode aggregates: each batch is the whole result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
    return write


def fold_sink(table: VersionedTable, fold: Callable[[DataFrame | None, DataFrame, int], DataFrame],
              schema=None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that folds each batch into the previous version of the table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = table.previous(spark, batch_id, schema)
        batch.persist()  # a fold may read it more than once
        try:
            table.write(fold(prev, batch, batch_id), batch_id)
        finally:
            batch.unpersist()
    return write
