"""A stored table that batches change in part: rows live in hash buckets, and a batch rewrites only those it touches.

Batch ``N`` writes the new contents of its buckets to ``<root>/v=N/_bucket=b``.  A bucket's rows are
those of its newest version, so nothing is replaced in place and readers always see whole batches.  A
batch that is run again after a failure reads the versions before its own and writes the same folder.
From time to time a batch rewrites all buckets; older versions are not read from then on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.streaming.runner import VersionedTable

BUCKET = "_bucket"


class BucketedTable:
    """``keys`` place a row in one of ``buckets``; ``schema`` is the rows' DDL text."""

    def __init__(self, root: str, schema: str, keys: list[str], buckets: int = 64, rewrite_every: int = 50):
        self.versions = VersionedTable(root)
        self.schema, self.keys, self.buckets, self.rewrite_every = schema, keys, buckets, rewrite_every

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _newest(self, spark: SparkSession, before: int | None) -> tuple[dict[int, str], int]:
        """The folder of each bucket's newest version, and how many versions hold them."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        found, used = {}, 0
        for version in reversed(self.versions.versions(spark)):
            if before is not None and version >= before:
                continue
            root = path(self.versions.path(version))
            fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            names = [status.getPath().getName() for status in fs.listStatus(root)]
            for name in names:
                if name.startswith(f"{BUCKET}="):
                    found.setdefault(int(name.split("=")[1]), f"{self.versions.path(version)}/{name}")
            used += 1
            if "_whole" in names:
                break
        return found, used

    def read(self, spark: SparkSession, before: int | None = None, buckets: set[int] | None = None) -> DataFrame:
        """Current rows, or those that batch ``before`` starts from; of ``buckets`` only, if given."""
        found, _ = self._newest(spark, before)
        paths = [p for b, p in found.items() if buckets is None or b in buckets]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def touched(self, rows: DataFrame, version: int) -> set[int]:
        """The buckets that batch ``version`` rewrites: those of ``rows``, or all when it is time for that."""
        if self._newest(rows.sparkSession, version)[1] >= self.rewrite_every:
            return set(range(self.buckets))
        return {r[0] for r in rows.select(self.bucket()).distinct().collect()}  # at most `buckets` numbers

    def write(self, rows: DataFrame, version: int, buckets: set[int]) -> None:
        """Publish ``rows`` as the whole contents of ``buckets``, each of which must keep a row unless all are written."""
        path = self.versions.path(version)
        rows.withColumn(BUCKET, self.bucket()).repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        if len(buckets) == self.buckets:
            mark = rows.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_whole")
            mark.getFileSystem(rows.sparkSession.sparkContext._jsc.hadoopConfiguration()).create(mark, True).close()
