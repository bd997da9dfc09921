"""Loads into the warehouse and of text files: each day and each file counts once. All rows are made up but for the sample tables."""

import json
import os
from datetime import date

import pytest
from conftest import assert_same, duck

from changeflow.plans.file_loads import load_device_files, loaded_line_counts, loaded_lines
from changeflow.plans.warehouse import nightly_load
from changeflow.plans.warehouse_sql import NIGHTLY_LOAD_SQL

ENVELOPE = ("seq bigint, op string, before string, after string, source struct<db:string,table:string,snapshot:string,"
            "file:string,pos:bigint,row:int,ts_ms:bigint>, ts_ms bigint")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_warehouse_accounts_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(nightly_load(spark, data_dir), duck(data_dir), NIGHTLY_LOAD_SQL)


def test_a_day_loaded_again_replaces_only_its_partition(spark, scratch):
    def row(a, b, v=0):
        return json.dumps({"a": a, "b": b, "v": v})

    day, start = 86_400_000, 1_709_424_000_000  # 2024-03-03
    changes = [("r", None, row(1, "x"), start - day, "last"), ("r", None, row(2, "x"), start - day, "true"),
               ("u", row(1, "x"), row(1, "x", 5), start + 1, "false"), ("c", None, row(1, "y"), start + 2, "false"),
               ("d", row(2, "x"), None, start + day, "false"), ("c", None, row(None, "z"), start + day, "false"),
               ("c", None, json.dumps({"a": 3}), start + day, "false"), ("u", None, row(1, "y", 7), start + 2 * day, "false")]
    spark.createDataFrame([(i, op, before, after, ("s", "t", snapshot, "log.1", i, 0, ms), ms)
                           for i, (op, before, after, ms, snapshot) in enumerate(changes)], ENVELOPE) \
        .write.parquet(f"{scratch}/change_envelopes.parquet")
    spark.createDataFrame([("s", "t", ["a", "b"], "a BIGINT, b STRING, v INT", True), ("s", "none", ["a"], "a BIGINT", True),
                           ("s", "u", ["a"], "a BIGINT", False)],
                          "db string, tbl string, key_columns array<string>, columns_ddl string, captured boolean") \
        .write.parquet(f"{scratch}/capture_tables.parquet")
    root = f"{scratch}/warehouse"

    def load(first, last):
        return {tuple(r)[1:] for r in nightly_load(spark, scratch, first, last, root).collect() if r.tbl == "t" or r.rows_after}

    def rows(of):
        return {tuple(r) for r in spark.read.parquet(f"{root}/s.t/day={of}").collect()}

    want = {("t", date(2024, 3, 3), 2, 1, 1, 0, 3), ("t", date(2024, 3, 4), 3, 0, 0, 1, 2), ("t", date(2024, 3, 5), 2, 0, 1, 0, 2)}
    assert load("2024-03-03", "2024-03-05") == want
    assert rows("2024-03-03") == {(1, "x", 5), (2, "x", 0), (1, "y", 0)} and rows("2024-03-05") == {(1, "x", 5), (1, "y", 7)}
    files = sorted(os.listdir(f"{root}/s.t/day=2024-03-05"))
    assert load("2024-03-04", "2024-03-04") == {r for r in want if r[1] == date(2024, 3, 4)}
    assert rows("2024-03-04") == {(1, "x", 5), (1, "y", 0)} and files == sorted(os.listdir(f"{root}/s.t/day=2024-03-05"))


def test_files_are_loaded_once(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    os.makedirs(landing)

    def land(name, text):
        with open(f"{landing}/{name}", "w", newline="") as f:
            f.write(text)

    land("a+1 %é.txt", "m1,x,2024-03-03\r\nm2,y,2024-03-03,more\n\nbad\rline,2\n,,\r\nm3,,soon\n")
    land("empty.txt", "")
    assert load_device_files(spark, landing, table) == 1 and load_device_files(spark, landing, table) == 0
    land("b.txt", "m1,x,2024-03-03\n")
    land("empty.txt", "now,it,landed\n")
    land("a+1 %é.txt", "known,by,name\n")
    # A load that failed before its end: its lines have no record.
    spark.read.parquet(f"{table}/lines").where("not malformed").drop("load", "malformed", "report_day") \
        .write.parquet(f"{table}/lines/malformed=false/report_day=2024-03-03/load=failed")
    assert load_device_files(spark, landing, table) == 2
    want = {("empty.txt", "landed", 1), ("a+1 %é.txt", "2024-03-03", 2), ("a+1 %é.txt", "soon", 1), ("a+1 %é.txt", None, 3), ("b.txt", "2024-03-03", 1)}
    assert {tuple(r) for r in loaded_line_counts(spark, table).collect()} == want
    assert {r.value for r in loaded_lines(spark, table).where("malformed").collect()} == {"", "bad\rline,2", ",,"}
