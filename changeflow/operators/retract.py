"""Changes as a retract stream: additions and retractions of whole rows.

A keyed table followed through its change log emits, per change, the rows it adds and
removes: an insert (or snapshot read) adds the after row, a delete retracts the before
row, an update retracts the before row (when the log carries it) and adds the after row.
Each envelope expands locally (``posexplode`` of at most two entries); nothing shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.cdc import DELETE, INSERT, is_snapshot_read

# Field separator of the delimited export: the BEL control character, U+0007.
BEL = "\u0007"


def retractions(envelopes: DataFrame, schema: str) -> DataFrame:
    """``seq, idx, op`` plus the columns of ``schema`` read from the row each entry carries.

    An image that is no JSON object counts as missing.
    """
    op = F.col("op")
    has_before, has_after = (F.json_object_keys(image).isNotNull() for image in ("before", "after"))
    before = F.struct(F.lit(DELETE).alias("op"), F.col("before").alias("image"))
    after = F.struct(F.lit(INSERT).alias("op"), F.col("after").alias("image"))
    empty = F.array().cast("array<struct<op:string,image:string>>")
    entries = (F.when(is_snapshot_read() | op.isin("c", "r"),
                      F.when(has_after, F.array(after)).otherwise(empty))
               .when(op == "d", F.when(has_before, F.array(before)).otherwise(empty))
               .when(op == "t", empty)
               .when(has_after,
                     F.when(has_before, F.array(before, after)).otherwise(F.array(after)))
               .otherwise(empty))
    exploded = envelopes.select("seq", F.posexplode(entries).alias("idx", "_e"))
    return exploded.select("seq", F.col("idx").cast("int").alias("idx"), F.col("_e.op").alias("op"),
                           F.from_json(F.col("_e.image"), schema).alias("_row")).select("seq", "idx", "op", "_row.*")


def delimited(columns: Sequence[str], sep: str = BEL, null_text: str = "null"):
    """Values joined by ``sep`` with NULL written as ``null``; no escaping, no trailing separator."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in columns])
