"""Change envelopes arriving as JSON text (JSON-lines files or message-bus values)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.sources.tables import ENVELOPE_SCHEMA


def envelope_from_json(value: str | Column, seq: str | Column) -> list:
    """Envelope columns from one JSON text per change, with ``seq`` taken from the transport.

    ``before`` and ``after`` stay JSON text (any table shape); ``seq`` is the delivery offset
    the transport assigns (a file line number, a topic offset).
    """
    v = F.col(value) if isinstance(value, str) else value
    schema = ENVELOPE_SCHEMA.replace("seq BIGINT, ", "")
    parsed = F.from_json(v, schema)
    s = F.col(seq) if isinstance(seq, str) else seq
    return [s.cast("bigint").alias("seq"), *[parsed.getField(n).alias(n)
                                            for n in ("op", "before", "after", "source", "ts_ms")]]


def read_envelope_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines envelopes (one object per line with a ``seq`` field) as envelope rows."""
    return spark.read.schema(ENVELOPE_SCHEMA).json(path)


def envelopes_from_topic(records: DataFrame) -> DataFrame:
    """Envelopes from message-bus records (``value`` bytes, ``offset``), batch or stream."""
    return records.select(*envelope_from_json(F.col("value").cast("string"), F.col("offset")))
