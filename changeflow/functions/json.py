"""JSON row images as maps of typed values, and value comparison between two images."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def image_fields(c: str | Column) -> Column:
    """A JSON object image as ``map<string, variant>`` (NULL when it is not an object)."""
    return F.from_json(F.col(c) if isinstance(c, str) else c, "map<string,variant>")


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _plain_number(text: Column) -> Column:
    """A number's JSON text without trailing zeros after the point, so equal values read alike."""
    short = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(short == "-0", F.lit("0")).otherwise(short)


def values_differ(a: Column, b: Column) -> Column:
    """Whether two image values differ; NULL arguments mean the field is absent.

    Absent differs from present (even from JSON null); numbers compare by value (1.5 and
    1.50 are equal) with all their digits, or as doubles where one is written with an exponent;
    everything else compares by its JSON text, so strings compare exactly.
    """
    text_a, text_b = F.to_json(a), F.to_json(b)
    same_number = F.when(F.concat(text_a, text_b).contains("E"), text_a.try_cast("double") == text_b.try_cast("double")) \
        .otherwise(_plain_number(text_a) == _plain_number(text_b))
    return (F.when(a.isNull() & b.isNull(), F.lit(False))
            .when(a.isNull() | b.isNull(), F.lit(True))
            .when(text_a == text_b, F.lit(False))
            .when(_is_number(a) & _is_number(b), ~F.coalesce(same_number, F.lit(False)))
            .otherwise(F.lit(True)))


def value_text(v: Column) -> Column:
    """A text that is the same for equal image values (see ``values_differ``) and for no others."""
    text = F.to_json(v)
    double = text.try_cast("double")
    written_out = F.coalesce(double.try_cast("decimal(38,18)").cast("string"), double.cast("string"))
    number = _plain_number(F.when(text.contains("E"), written_out).otherwise(text))
    return F.when(_is_number(v), number).otherwise(text)


def field_digests(image: str | Column, leave_out: tuple[str, ...] = ()) -> Column:
    """A JSON object image as a map from the hash of each field's name to the hash of its value."""
    entries = F.transform(F.map_entries(F.map_filter(image_fields(image), lambda k, v: ~k.isin(*leave_out))),
                          lambda e: F.struct(F.xxhash64(e["key"]), F.xxhash64(value_text(e["value"]))))
    return F.map_from_entries(entries)
