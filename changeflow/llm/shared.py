"""Tables written half-way through a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeflow.session import run_dir


def written(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` to a new folder of the shared storage and return the table read from it.

    The plan of what follows starts at these files, so a lost executor costs a read and not a
    recomputation, and values that a recomputation could change are settled.
    """
    spark = rows.sparkSession
    path = run_dir(spark, f"llm/{job}")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
