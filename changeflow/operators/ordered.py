"""Scans in a global order (delivery ``seq``) that stay distributed.

Several reports need, for every row, something about *all earlier rows*: the largest
event time seen so far (a per-row watermark) or the number of earlier occurrences of the
same key (a running count).  A window with no ``partitionBy`` would pull the whole feed
into one task, and a window partitioned by a hot key would do the same for that key.

Instead the order column is cut into contiguous ranges ("blocks") at sampled quantiles.
Each block is scanned on its own, a small per-block summary is prefix-combined over the
blocks, and the result is joined back.  The summary has one row per block (per key and
block for keyed scans), so its size is bounded by the block count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"
KEY_BLOCK = "_key_block"


def _block_count(df: DataFrame, blocks: int | None) -> int:
    if blocks:
        return blocks
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def with_order_blocks(df: DataFrame, order_col: str, blocks: int | None = None,
                      bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``_block``: the index of the contiguous range of ``order_col`` a row falls in.

    Range bounds come from ``approxQuantile`` (a bounded list on the driver) and a
    binary-search bucketizer runs in the JVM.  Bounds only balance the blocks; results do
    not depend on where they fall, so ``bounds_from`` may name a cheaper frame holding the
    same order column (the raw table before parsing) to sample from.
    """
    from pyspark.ml.feature import Bucketizer

    n = _block_count(df, blocks)
    probs = [i / n for i in range(1, n)]
    sample = (bounds_from if bounds_from is not None else df).select(order_col)
    bounds = sample.approxQuantile(order_col, probs, max(1.0 / (4 * n), 1e-5)) if probs else []
    splits = [float("-inf")] + sorted({float(b) for b in bounds if b is not None}) + [float("inf")]
    if len(splits) < 3:
        # One block (a single value, or one block asked for): nothing to cut.
        return df.withColumn(BLOCK, F.lit(0))
    # NULL order values sort first, so they join the first block (as minus infinity).
    keyed = df.withColumn("_block_at", F.coalesce(F.col(order_col).cast("double"), F.lit(float("-inf"))))
    bucketizer = Bucketizer(splits=splits, inputCol="_block_at", outputCol=BLOCK, handleInvalid="keep")
    return bucketizer.transform(keyed).withColumn(BLOCK, F.col(BLOCK).cast("int")).drop("_block_at")


def running_max_before(df: DataFrame, order_col: str, value_col: str | dict[str, str], out_col: str | None = None,
                       blocks: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Add the largest value among rows with a smaller ``order_col`` (NULL for the first row).

    ``value_col``/``out_col`` name one column, or ``value_col`` maps several value columns to
    their output columns so one pass serves them all.  ``order_col`` must be unique.  The
    per-block maxima are taken from the rows as the window partitioned them, so they cost
    no further shuffle.
    """
    pairs = value_col if isinstance(value_col, dict) else {value_col: out_col}
    b = with_order_blocks(df, order_col, blocks, bounds_from)
    within = Window.partitionBy(BLOCK).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = b
    for i, v in enumerate(pairs):
        local = local.withColumn(f"_local_max{i}", F.max(v).over(within))
    per_block = local.groupBy(BLOCK).agg(*[F.max(v).alias(f"_block_max{i}") for i, v in enumerate(pairs)])
    # One row per block: the prefix over blocks is tiny, so an unpartitioned window is fine.
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(BLOCK, *[F.max(f"_block_max{i}").over(earlier).alias(f"_carried_max{i}")
                                        for i in range(len(pairs))])
    out = local.join(F.broadcast(carried), BLOCK, "left")
    for i, target in enumerate(pairs.values()):
        out = out.withColumn(target, F.greatest(f"_local_max{i}", f"_carried_max{i}"))
    return out.drop(BLOCK, *[f"_local_max{i}" for i in range(len(pairs))],
                    *[f"_carried_max{i}" for i in range(len(pairs))])


def running_sum(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_col: str,
                out_col: str, blocks: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows with the same ``keys`` up to and
    including this one in order.

    The first order column is cut into blocks, so a hot key is summed by many tasks: each
    sums inside its (key, block), and the sums of earlier blocks of the key are added from
    a per-(key, block) summary.  The (key, block) pair is one struct column, so the per-row
    side stays partitioned as its window left it and NULL keys match each other.
    """
    b = with_order_blocks(df, order_cols[0], blocks, bounds_from).withColumn(KEY_BLOCK, F.struct(*keys, BLOCK))
    within = (Window.partitionBy(KEY_BLOCK).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.withColumn("_local_sum", F.sum(value_col).over(within))
    per_block = local.groupBy(KEY_BLOCK).agg(F.sum(value_col).alias("_block_sum"))
    earlier = (Window.partitionBy(*[F.col(KEY_BLOCK).getField(k) for k in keys])
               .orderBy(F.col(KEY_BLOCK).getField(BLOCK)).rowsBetween(Window.unboundedPreceding, -1))
    carried = per_block.select(KEY_BLOCK, F.coalesce(F.sum("_block_sum").over(earlier), F.lit(0))
                               .alias("_carried_sum"))
    joined = local.join(carried, KEY_BLOCK, "inner")
    return (joined.withColumn(out_col, F.col("_local_sum") + F.col("_carried_sum"))
            .drop("_local_sum", "_carried_sum", BLOCK, KEY_BLOCK))


def running_count(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], out_col: str,
                  blocks: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: rows with the same ``keys`` up to and including this one in order
    (a blocked running sum of ones, so hot keys are spread over many tasks)."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    return running_sum(ones, keys, order_cols, "_one", out_col, blocks, bounds_from).drop("_one")


def keyed_next(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
               next_cols: dict[str, str], rank_col: str | None = None,
               blocks: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """For every row, values of the next row of the same key in order, and its 1-based rank.

    ``next_cols`` maps a source column to the output column holding the next row's value
    (NULL for the last row of a key).  Blocks cut on the first order column keep a hot key
    spread over many tasks: inside a (key, block) ``lead``/``row_number`` do the work, and a
    per-(key, block) summary supplies the first row of the following block and the number
    of rows in earlier blocks.
    """
    b = with_order_blocks(df, order_cols[0], blocks, bounds_from).withColumn(KEY_BLOCK, F.struct(*keys, BLOCK))
    w = Window.partitionBy(KEY_BLOCK).orderBy(*order_cols)
    local = b.withColumn("_last_in_block", F.lead(F.lit(1)).over(w).isNull())
    for src, out in next_cols.items():
        local = local.withColumn(out, F.lead(src).over(w))
    if rank_col:
        local = local.withColumn("_local_rank", F.row_number().over(w))
    srcs = list(next_cols)
    per_block = local.groupBy(KEY_BLOCK).agg(
        F.count(F.lit(1)).alias("_block_n"),
        F.min_by(F.struct(*srcs), F.struct(*order_cols)).alias("_first"))
    wk = (Window.partitionBy(*[F.col(KEY_BLOCK).getField(k) for k in keys])
          .orderBy(F.col(KEY_BLOCK).getField(BLOCK)))
    summary = per_block.select(
        KEY_BLOCK,
        F.coalesce(F.sum("_block_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_carried_n"),
        F.lead("_first").over(wk).alias("_next_first"))
    joined = local.join(summary, KEY_BLOCK, "inner")
    for src, out in next_cols.items():
        joined = joined.withColumn(out, F.when(F.col("_last_in_block"), F.col("_next_first").getField(src))
                                   .otherwise(F.col(out)))
    if rank_col:
        joined = joined.withColumn(rank_col, F.col("_local_rank") + F.col("_carried_n"))
    return joined.drop("_last_in_block", "_local_rank", "_carried_n", "_next_first", BLOCK, KEY_BLOCK)


def keyed_last_before(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_col: str, out_col: str,
                      blocks: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """For every row, the last non-NULL ``value_col`` among earlier rows of the same key (NULL if there is none).

    This is an as-of lookup when rows of two tables are put together and only one of them has
    the value, and a look at the previous row when all rows have it.  Each (key, block) finds
    its own, and a summary carries the last value of earlier blocks over, so a hot key is
    spread over many tasks.
    """
    b = with_order_blocks(df, order_cols[0], blocks, bounds_from).withColumn(KEY_BLOCK, F.struct(*keys, BLOCK))
    within = Window.partitionBy(KEY_BLOCK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local_last", F.last(value_col, ignorenulls=True).over(within))
    order = F.when(F.col(value_col).isNotNull(), F.struct(*order_cols))
    per_block = local.groupBy(KEY_BLOCK).agg(F.max_by(value_col, order).alias("_block_last"))
    earlier = (Window.partitionBy(*[F.col(KEY_BLOCK).getField(k) for k in keys])
               .orderBy(F.col(KEY_BLOCK).getField(BLOCK)).rowsBetween(Window.unboundedPreceding, -1))
    carried = per_block.select(KEY_BLOCK, F.last("_block_last", ignorenulls=True).over(earlier).alias("_carried_last"))
    joined = local.join(carried, KEY_BLOCK, "inner")
    return (joined.withColumn(out_col, F.coalesce("_local_last", "_carried_last"))
            .drop("_local_last", "_carried_last", BLOCK, KEY_BLOCK))
