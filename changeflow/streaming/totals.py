"""Totals over a table that follows its change log: a change takes its row out of the old group and adds it to the new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.cdc import DELETE
from changeflow.operators import envelopes as env
from changeflow.operators.latest import latest_per_key
from changeflow.plans.changes import LOG_ORDER, registry_typed, split_table_name
from changeflow.plans.keyed_state import ORDER_TABLE
from changeflow.session import run_dir
from changeflow.sources.tables import stream_table
from changeflow.streaming.buckets import BucketedTable
from changeflow.streaming.runner import run

#: Money written as digits with an optional dot and one or two decimals.
AMOUNT = r"\A[0-9]+(\.[0-9]{1,2})?\z"
ORDER = "id BIGINT, package_id BIGINT, status INT, amount DECIMAL(38,2), _deleted BOOLEAN, _file_seq BIGINT, _pos BIGINT, _row INT, seq BIGINT"
TOTAL = "package_id BIGINT, status INT, orders BIGINT, amount DECIMAL(38,2)"
GROUP = ["package_id", "status"]


def _order_changes(log: DataFrame) -> DataFrame:
    changes = env.usable(env.flatten(env.for_table(log, *split_table_name(ORDER_TABLE)))).drop("id")
    changes = changes.where(F.json_object_keys("image").isNotNull())
    rows = registry_typed(changes, "image", "id BIGINT, package_id BIGINT, status INT, pay_amount STRING", ("_op", *LOG_ORDER))
    amount = F.when(F.col("pay_amount").rlike(AMOUNT), F.col("pay_amount").try_cast("decimal(38,2)"))
    return rows.select("id", *GROUP, F.coalesce(amount, F.lit(0).cast("decimal(38,2)")).alias("amount"),
                       (F.col("_op") == DELETE).alias("_deleted"), *LOG_ORDER)


def order_totals_by_package(spark: SparkSession, data_dir: str, out_root: str | None = None,
                            max_files_per_trigger: int | None = None, buckets: int = 64) -> DataFrame:
    """Orders and their amounts per package and status, kept current batch by batch.

    ``<out_root>/orders`` holds each order's latest change in log order, deletes included, so late and
    repeated changes alter nothing.  What a batch changes there becomes "minus old, plus new" per group, which is
    added to ``<out_root>/totals``.  Both tables rewrite only the buckets that the batch touches.
    """
    root = (out_root or run_dir(spark, "order_totals_by_package")).rstrip("/")
    orders = BucketedTable(f"{root}/orders", ORDER, ["id"], buckets)
    totals = BucketedTable(f"{root}/totals", TOTAL, GROUP, buckets)

    def fold(batch: DataFrame, version: int) -> None:
        session = batch.sparkSession
        latest = latest_per_key(batch, ["id"], list(LOG_ORDER)).persist()
        try:
            touched = orders.touched(latest, version)
            if not touched:
                return
            before = orders.read(session, version, touched)
            now = latest_per_key(before.unionByName(latest), ["id"], list(LOG_ORDER))
            orders.write(now.select(*before.columns), version, touched)
        finally:
            latest.unpersist()
        # The totals start from the files just written, and an order that stayed as it was cancels itself out.
        after = orders.read(session, version + 1, touched)
        signed = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
        change = (signed.where("not _deleted").groupBy(*GROUP)
                  .agg(F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("amount")).cast("decimal(38,2)").alias("amount"))
                  .where("orders <> 0 or amount <> 0").persist())
        try:
            touched = totals.touched(change, version)
            if touched:
                now = (totals.read(session, version, touched).unionByName(change).groupBy(*GROUP)
                       .agg(F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("amount")))
                # Emptied groups stay as zeros, so that their bucket has a newer version, until all buckets are written.
                totals.write(now if len(touched) < buckets else now.where("orders > 0"), version, touched)
        finally:
            change.unpersist()

    log = stream_table(spark, data_dir, "change_envelopes", max_files_per_trigger)
    run(_order_changes(log).writeStream.foreachBatch(fold), f"{root}/checkpoint")
    return totals.read(spark).where("orders > 0")
