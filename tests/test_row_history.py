"""Row history jobs and device retention: hand-written rows (made up) and SQL over the sample tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from changeflow.operators.ordered import keyed_last_before
from changeflow.plans import devices
from changeflow.plans import row_history_sql as sql

ENVELOPE = ("seq bigint, op string, before string, after string, source struct<db:string,table:string,snapshot:string,"
            "file:string,pos:bigint,row:int,ts_ms:bigint>, ts_ms bigint")


def _log(spark, folder, table, *changes):
    """Changes as (seq, op, before, after, file, pos, commit_ms[, snapshot])."""
    rows = [(seq, op, before and json.dumps(before), after and json.dumps(after),
             ("shop", at[3] if len(at) > 3 else table, at[4] if len(at) > 4 else "false", f"log.{at[0]:06d}", at[1], 0, at[2]), 0)
            for seq, op, before, after, *at in changes]
    spark.createDataFrame(rows, ENVELOPE).write.mode("append").parquet(f"{folder}/change_envelopes.parquet")
    return folder


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_last_value_before_across_blocks(spark):
    rows = spark.range(400).select((F.col("id") % 2).alias("key"), "id", F.when(F.col("id") % 50 < 2, F.col("id")).alias("value"))
    got = {r.id: r.last for r in keyed_last_before(rows, ["key"], ["id"], "value", "last", blocks=16).collect()}
    assert got == {i: next((j for j in range(i - 2, -1, -2) if j % 50 < 2), None) for i in range(400)}


def test_retention(spark, scratch):
    lines = ["AB,m,2024-01-01", "ab,n,2024-01-01,x", "ab,m,2024-03-09", "cd,m,2024-01-01", "ef,m,2024-02-30", "ef,m,2024-03-09", "gh,m"]
    spark.createDataFrame([(i, "f", i, v) for i, v in enumerate(lines)], "line_id long, file_name string, line_no int, value string") \
        .write.parquet(f"{scratch}/device_lines.parquet")
    got = {(str(r.first_day), str(r.day), r.devices, r.share) for r in devices.retention(spark, scratch).collect()}
    assert got == {("2024-01-01", "2024-01-01", 2, 1.0), ("2024-01-01", "2024-03-09", 1, 0.5), ("2024-03-09", "2024-03-09", 1, 1.0)}
