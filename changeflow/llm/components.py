"""Connected components of a link table, by alternating star contractions.

Each round re-hangs every node's larger neighbours below its smallest one (large star), then
its smaller neighbours (small star).  Rounds grow with the logarithm of the longest chain, a
round moves each link a constant number of times, and hubs are only ever aggregated or joined,
so adaptive execution can split them.  The joins merge sorted sides; a broadcast in each round would
cost the driver more memory than it saves time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.shared import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``: two node ids).

    ``component`` is the smallest id reachable; smallest nodes themselves are not returned.
    Links of a node with itself, repeated links and NULL ends are ignored; no links, no rows.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct(),
        "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("up").alias("node"), F.col("node").alias("up")))
        lowest = both.groupBy("node").agg(F.least(F.min("up"), F.first("node")).alias("low"))
        large = (both.where("up > node").join(lowest.hint("merge"), "node")
                 .select(F.col("up").alias("node"), F.col("low").alias("up")).distinct())
        lowest = large.groupBy("node").agg(F.min("up").alias("low"))
        small = (large.join(lowest.hint("merge"), "node").where("up <> low")
                 .select(F.col("up").alias("node"), F.col("low").alias("up")))
        edges = written(small.union(lowest).distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "up"))).first()
        if state == seen:
            return edges.select("node", F.col("up").alias("component"))
        seen = state
