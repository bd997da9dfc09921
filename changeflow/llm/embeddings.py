"""Near-duplicate vectors by random-hyperplane hashing, with exact cosines.

Vectors are compared only within their label.  Equal vectors form one class with a count.  Each of
several tables cuts space by random hyperplanes; classes on the same side of all of a table's
planes share a bucket, and every pair in a bucket is compared by its exact cosine, as a matrix
product.  A large bucket is dealt into blocks that meet each other pairwise, so no task holds more
than two blocks and no pair leaves a task: what leaves is one row per linked vector, with its number
of links and one link that keeps the block's components together.

The number of planes follows the largest label's size, so buckets stay about as large at any scale,
and the number of tables follows from the planes and the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.components import connected_components
from changeflow.llm.shared import written
from changeflow.sources.tables import read_table

BUCKET = 256  # aimed-at mean number of vectors in a bucket
BLOCK = 512
RECALL = 0.9999  # of pairs exactly at the threshold; closer pairs are found more surely


def hyperplane_tables(rows_of_a_label: int, min_cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Planes in a table, and tables."""
    planes = min(30, max(3, math.ceil(math.log2(max(1, rows_of_a_label) / BUCKET))))
    meet = (1 - math.acos(min_cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _coded(planes: int, tables: int):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals = {}
        weights = 1 << np.arange(planes, dtype=np.int64)
        for batch in batches:
            codes = []
            for vector in batch.column(batch.schema.get_field_index("embedding")):
                v = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if len(v) not in normals:
                    normals[len(v)] = np.random.default_rng(len(v)).standard_normal((tables * planes, len(v)))
                side = normals[len(v)] @ (v / np.abs(v).max()) > 0
                codes.append((side.reshape(tables, planes) @ weights).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "codes"])

    return code


def _linked(min_cosine: float):
    def link(key: tuple, rows: pa.Table) -> pa.Table:
        table, one, other = (k.as_py() for k in key[-3:])
        node = rows["node"].to_numpy()
        x = np.stack([v.values.to_numpy(zero_copy_only=False) for v in rows["embedding"]]).astype(np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
        near = x @ x.T >= min_cosine
        np.fill_diagonal(near, False)
        if one != other:
            block = rows["block"].to_numpy()
            near &= block[:, None] != block[None, :]
        some = np.flatnonzero(near.any(axis=1))
        near, node = near[np.ix_(some, some)], node[some]
        lowest = node.copy()
        while len(some):
            reached = np.minimum(lowest, np.where(near, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (reached == lowest).all():
                break
            lowest = reached
        codes = np.stack([c.values.to_numpy() for c in rows["codes"]])[some]
        for t in range(table):  # a pair counts in the first table where it meets
            near &= codes[:, t][:, None] != codes[:, t][None, :]
        return pa.table({"node": pa.array(node, pa.int64()), "up": pa.array(lowest, pa.int64()),
                         "links": pa.array(near @ rows["copies"].to_numpy()[some], pa.int64())})

    return link


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors with equal labels and lengths are linked if their cosine, in double precision, is at
    least ``min_cosine``.  ``component_id`` is the smallest ``vec_id`` reachable, ``kept`` marks it.
    A row links with nothing if its id, label or vector is NULL, or the vector is empty, all zero or
    holds NULL, NaN or infinite components.  A row that repeats both id and vector counts once.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists("embedding", lambda v: v != 0))
    vectors = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = (vectors.where("usable").groupBy("label", "embedding")
               .agg(F.min("vec_id").alias("node"), F.countDistinct("vec_id").alias("copies")))
    classes = written(classes, "vectors")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    planes, tables = hyperplane_tables(largest, min_cosine)
    kind = vectors.schema["embedding"].dataType.simpleString()
    label = vectors.schema["label"].dataType.simpleString()
    coded = written(classes.mapInArrow(_coded(planes, tables), f"label {label}, embedding {kind}, node long, "
                                       "copies long, codes array<int>"), "codes")
    bucket = ["label", "size", "code", "table"]
    dealt = coded.select("*", F.size("embedding").alias("size"), F.posexplode("codes").alias("table", "code"))
    sizes = dealt.groupBy(*bucket).count().where("count > 1").select(
        *bucket, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    met = (dealt.join(sizes, bucket)
           .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumns({"p": F.least("block", "other"), "q": F.greatest("block", "other")}))
    found = (met.groupBy("label", "size", "code", "table", "p", "q")
             .applyInArrow(_linked(min_cosine), "node long, up long, links long"))
    found = written(found, "links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = connected_components(found.select(F.col("node").alias("a"), F.col("up").alias("b")))
    of_class = (classes.join(counts, "node", "left").join(placed, "node", "left")
                .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
                        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                        F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (vectors.join(of_class, F.col("usable") & (F.col("label") == F.col("_label"))
                         & (F.col("embedding") == F.col("_embedding")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
