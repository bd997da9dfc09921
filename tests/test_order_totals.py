"""Order totals kept by a stream: against SQL, and batch by batch on made-up orders."""

import json
import os
from decimal import Decimal

import pytest
from conftest import assert_same, duck

from changeflow.plans.streams_sql import ORDER_TOTALS_BY_PACKAGE_SQL
from changeflow.streaming.totals import order_totals_by_package

ENVELOPE = ("seq bigint, op string, before string, after string, source struct<db:string,table:string,snapshot:string,"
            "file:string,pos:bigint,row:int,ts_ms:bigint>, ts_ms bigint")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(order_totals_by_package(spark, data_dir, buckets=4), duck(data_dir), ORDER_TOTALS_BY_PACKAGE_SQL)


def _order(order_id, package, status, paid):
    return json.dumps({"id": order_id, "package_id": package, "status": status, "pay_amount": paid})


def test_updates_leave_their_old_group(spark, scratch):
    a, paid, free = _order(1, 7, 0, "1.50"), _order(1, 7, 1, "1.50"), _order(2, 7, 0, "free")
    batches = [
        [(1, "c", None, a, 1), (1, "c", None, a, 1), (2, "r", None, free, 2)],
        [(3, "u", a, paid, 3), (4, "c", None, "[1]", 4)],
        [(1, "c", None, a, 1), (5, "u", paid, _order(1, 8, 1, "9"), 2)],  # delivered again, and late: behind seq 3 in the log
        [(6, "d", free, None, 6), (7, "c", None, _order(3, None, None, "2.555"), 7), (8, "u", None, _order(4, 7, 1, "3"), 8)],
        [(9, "d", paid, None, 9)],
    ]
    want = [
        {(7, 0, 2, "1.50")}, {(7, 0, 1, "0.00"), (7, 1, 1, "1.50")}, {(7, 0, 1, "0.00"), (7, 1, 1, "1.50")},
        {(None, None, 1, "0.00"), (7, 1, 2, "4.50")}, {(None, None, 1, "0.00"), (7, 1, 1, "3.00")},
    ]
    for batch, totals in zip(batches, want):
        rows = [(seq, op, before, after, ("shop", "package_order", "false", "log.000001", pos, 0, 0), 0)
                for seq, op, before, after, pos in batch]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/change_envelopes.parquet")
        got = order_totals_by_package(spark, scratch, out_root=f"{scratch}/out", buckets=4)  # stopped and started again
        assert {tuple(r) for r in got.collect()} == {(*t[:3], Decimal(t[3])) for t in totals}
