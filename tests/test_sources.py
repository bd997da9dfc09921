"""Sources: text folders (batch and stream), JSON envelopes, schema projection."""

import os

from pyspark.sql import functions as F

from changeflow.operators.envelopes import project_by_schema
from changeflow.sources.envelopes import envelopes_from_topic, read_envelope_json
from changeflow.sources.text import scan_text_lines, stream_text_lines
from changeflow.streaming.runner import run


def test_text_lines_batch_and_stream(spark, scratch):
    # The lines below are made up for the test.
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("x,1\n\ny y\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("last line without newline")
    batch = scan_text_lines(spark, folder)
    assert sorted(r.value for r in batch.collect()) == ["", "last line without newline", "x,1", "y y"]
    assert batch.select("line_id").distinct().count() == 4
    stream = stream_text_lines(spark, folder)
    out = os.path.join(scratch, "out")
    run(stream.select("value").writeStream.format("parquet").option("path", out), os.path.join(scratch, "ck"))
    assert spark.read.parquet(out).count() == 4


def test_envelopes_round_trip_through_json(spark, small_dir, scratch):
    rows = spark.read.parquet(os.path.join(small_dir, "change_envelopes.parquet"))
    path = os.path.join(scratch, "env")
    rows.write.json(path)
    back = read_envelope_json(spark, path)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    records = rows.select(F.col("seq").alias("offset"),
                          F.to_json(F.struct("op", "before", "after", "source", "ts_ms")).cast("binary").alias("value"))
    framed = envelopes_from_topic(records)
    assert framed.exceptAll(rows).count() == 0


def test_project_by_schema_leaves_out_op(spark):
    df = spark.createDataFrame([(1, "c", "n", "x")], "id int, code string, name string, OP string")
    assert project_by_schema(df, ["id", "code", "name", "OP"]).columns == ["id", "code", "name"]
