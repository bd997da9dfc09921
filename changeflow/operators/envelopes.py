"""Change-log envelopes to flat change rows, and the checks that guard them.

Every function takes and returns DataFrames.  Nothing here shuffles except
``distinct_deliveries``; callers project the columns they need first so the scan reads
only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.cdc import (
    DELETE, change_image, change_label, file_number, image_id, is_snapshot_read, is_tombstone,
)

# Metadata names a flat change row sets itself; a source column with one of these names
# would be overwritten in the exported JSON, so such images are rejected.
RESERVED_FIELDS = ("_op", "_pos", "_sec")


def distinct_deliveries(envelopes: DataFrame, key: str = "seq") -> DataFrame:
    """One row per delivery ``seq``.

    Rows sharing a ``seq`` are exact copies, so grouping by ``seq`` alone and keeping any
    copy is enough.  Hashing the 8-byte key (not the whole row with its JSON images) keeps
    the aggregation cheap, the map-side partial aggregation drops copies before the
    shuffle, and partitioning on ``seq`` spreads evenly even when one table key is hot.
    """
    others = [c for c in envelopes.columns if c != key]
    if not others:
        return envelopes.distinct()
    once = envelopes.groupBy(key).agg(*[F.any_value(c).alias(c) for c in others])
    return once.select(*envelopes.columns)


def drop_tombstones(envelopes: DataFrame) -> DataFrame:
    return envelopes.where(~is_tombstone())


def for_table(envelopes: DataFrame, db: str, table: str) -> DataFrame:
    """Envelopes of one captured table (exact match on database and table)."""
    return envelopes.where((F.col("source.db") == db) & (F.col("source.table") == table))


def for_tables(envelopes: DataFrame, tables: DataFrame) -> DataFrame:
    """Envelopes whose ``db``/``table`` appear in ``tables`` (columns ``db``, ``tbl``).

    The table list is a registry of captured tables, a handful of rows, so it is joined
    by broadcast and the envelope side never shuffles.
    """
    wanted = tables.select(F.col("db").alias("_db"), F.col("tbl").alias("_tbl")).distinct()
    return (envelopes.join(F.broadcast(wanted),
                           (F.col("source.db") == F.col("_db")) & (F.col("source.table") == F.col("_tbl")),
                           "left_semi"))


def flatten(envelopes: DataFrame, snapshot_aware: bool = True) -> DataFrame:
    """Label each envelope and pick its row image; tombstones are skipped.

    Output columns: ``seq, db, tbl, op, snapshot, _op, _file_seq, _pos, _row, commit_ms,
    ts_ms, image, id`` where ``image`` is the JSON text the label needs (NULL when the
    envelope lacks it) and ``id`` the image's numeric id.
    """
    labelled = drop_tombstones(envelopes).withColumn("_op", change_label(snapshot_aware))
    return (labelled.select(
        "seq",
        F.col("source.db").alias("db"),
        F.col("source.table").alias("tbl"),
        "op",
        is_snapshot_read().alias("snapshot"),
        "_op",
        file_number("source.file").alias("_file_seq"),
        F.col("source.pos").alias("_pos"),
        F.col("source.row").alias("_row"),
        F.col("source.ts_ms").alias("commit_ms"),
        "ts_ms",
        change_image("_op").alias("image"),
        F.col("source").isNull().alias("_no_source"),
    ).withColumn("id", image_id("image")))


def usable(changes: DataFrame) -> DataFrame:
    """Flat changes that carry a source and the image their label needs."""
    return changes.where(~F.col("_no_source") & F.col("image").isNotNull())


def quarantine_reason(snapshot_aware: bool = True) -> Column:
    """The first check an envelope fails, or NULL when it can be used downstream.

    In order: ``tombstone``; ``no_source``; ``no_image`` (after for snapshot reads, c, r, u
    and unknown ops, before for d and t); ``bad_json`` (the image is not a JSON object);
    ``reserved_field`` (the image has a field named like flat-row metadata); ``no_key``
    (no numeric ``id``).
    """
    label = change_label(snapshot_aware)
    image = F.when(label == DELETE, F.col("before")).otherwise(F.col("after"))
    keys = F.json_object_keys(image)
    return (F.when(is_tombstone(), F.lit("tombstone"))
            .when(F.col("source").isNull(), F.lit("no_source"))
            .when(image.isNull(), F.lit("no_image"))
            .when(keys.isNull(), F.lit("bad_json"))
            .when(F.arrays_overlap(keys, F.array(*[F.lit(n) for n in RESERVED_FIELDS])),
                  F.lit("reserved_field"))
            .when(image_id(image).isNull(), F.lit("no_key")))


def export_json(changes: DataFrame, image: str = "image") -> Column:
    """JSON text of a flat change: ``_op``, ``_pos``, ``_sec`` and every non-NULL image field."""
    fields = F.from_json(F.col(image), "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: ~F.is_variant_null(v) & ~k.isin(*RESERVED_FIELDS))
    meta = F.create_map(
        F.lit("_op"), F.col("_op").cast("variant"),
        F.lit("_pos"), F.col("_pos").cast("variant"),
        F.lit("_sec"), F.col("_sec").cast("variant"),
    )
    return F.to_json(F.map_concat(meta, kept))


def project_by_schema(rows: DataFrame, field_names) -> DataFrame:
    """Select a record type's fields by name, leaving out an ``op`` field in any letter case.

    The operation travels separately (as the change label), so a record type that declares
    it does not select it twice.
    """
    names = [n for n in field_names if n.lower() != "op"]
    return rows.select(*names)
