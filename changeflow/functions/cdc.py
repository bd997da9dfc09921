"""Expressions over change envelopes (``seq, op, before, after, source, ts_ms``).

An envelope describes one row change: ``op`` is ``r`` (snapshot read), ``c``, ``u``, ``d``
or ``t``; ``before``/``after`` are JSON row images; ``source`` holds the database, table,
snapshot flag, log file, position and row index of the change and its commit time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation labels of flat change rows.
SNAPSHOT = "SNAPSHOT"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# Snapshot-flag values that mark a row read by the initial snapshot.
SNAPSHOT_FLAGS = ("true", "last")
# Operation codes that create a row and those that remove one.
CREATE_OPS = ("c", "r")
REMOVE_OPS = ("d", "t")


def is_tombstone() -> Column:
    """A tombstone carries no operation and no image; it follows a delete and holds nothing."""
    return F.col("op").isNull() & F.col("before").isNull() & F.col("after").isNull()


def is_snapshot_read() -> Column:
    """Whether the initial snapshot produced the change (flag ``true`` or ``last``)."""
    return F.coalesce(F.col("source.snapshot").isin(*SNAPSHOT_FLAGS), F.lit(False))


def change_label(snapshot_aware: bool = True) -> Column:
    """Operation label of a change.

    With ``snapshot_aware`` rows of the initial snapshot are labelled SNAPSHOT whatever
    their op; otherwise the op alone decides: c/r INSERT, d/t DELETE, anything else UPDATE.
    """
    op = F.col("op")
    by_op = (F.when(op.isin(*CREATE_OPS), F.lit(INSERT))
             .when(op.isin(*REMOVE_OPS), F.lit(DELETE))
             .otherwise(F.lit(UPDATE)))
    if snapshot_aware:
        return F.when(is_snapshot_read(), F.lit(SNAPSHOT)).otherwise(by_op)
    return by_op


def change_image(label: str | Column = "_op") -> Column:
    """The row image a labelled change carries: ``before`` for deletes, ``after`` otherwise."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.when(lab == DELETE, F.col("before")).otherwise(F.col("after"))


def file_number(c: str | Column = "source.file") -> Column:
    """The log file's sequence number: the digits after the last dot (``mysql-bin.000150`` -> 150)."""
    f = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.regexp_extract(f, "\\.([0-9]+)\\z", 1), F.lit("")).try_cast("bigint")


def image_id(image: str | Column) -> Column:
    """The numeric ``id`` field of a JSON row image (NULL when absent, null or not an integer)."""
    img = F.col(image) if isinstance(image, str) else image
    return F.from_json(img, "id BIGINT").getField("id")

