"""Raw text feeds to typed rows: device reports, timed events and word lines.

Lines are split with the feed's own rule (see ``java_split``): no quoting, no trimming,
trailing empty fields dropped.  Malformed lines are not errors; they are split off with a
reason so a job can store them next to its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.text import is_blank, java_split, strict_date, strict_long

DEVICE_FIELDS = ("mac", "model_name", "send_date")
EVENT_FIELDS = ("id", "type", "duration", "start_ms")


def _fields(value: str, sep: str = ","):
    return java_split(F.col(value), sep)


def with_fields(lines: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """Add ``_fields``, the split line, computed once per row.

    The split is produced by a generator over a one-element array: filters on fields read
    from it cannot be pushed below the generator, so the optimizer does not inline the
    split into every predicate that reads a field.
    """
    return lines.select("*", F.inline(F.array(F.struct(_fields(value, sep).alias("_fields")))))


def split_device_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_fields`` (the comma fields) and ``mac``, ``model_name``, ``send_date`` as written.

    Lines with fewer than three fields get NULL fields and ``_parsed`` false.
    """
    f = F.col("_fields")
    return (with_fields(lines, value)
            .withColumn("_parsed", F.coalesce(F.size(f) >= 3, F.lit(False)))
            .withColumn("mac", F.when(F.col("_parsed"), F.get(f, 0)))
            .withColumn("model_name", F.when(F.col("_parsed"), F.get(f, 1)))
            .withColumn("send_date", F.when(F.col("_parsed"), F.get(f, 2))))


def parse_device_lines(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """(parsed device rows, malformed lines).  Extra fields are ignored; ``NULL`` is a model name."""
    split = split_device_lines(lines, value)
    good = split.where("_parsed").drop("_fields", "_parsed")
    bad = split.where(~F.col("_parsed")).drop("_fields", "_parsed", *DEVICE_FIELDS) \
        .withColumn("reason", F.lit("too_few_fields"))
    return good, bad


def device_line_reason(value: str = "value"):
    """First device-line rule a line breaks, or NULL: field count, MAC, model, date."""
    f = _fields(value)
    n = F.size(f)
    return (F.when(n < 3, F.lit("too_few_fields"))
            .when(n > 3, F.lit("extra_fields"))
            .when(~F.get(f, 0).rlike("\\A[0-9A-Fa-f]{12}\\z"), F.lit("bad_mac"))
            .when((F.get(f, 1) == "") | (F.get(f, 1) == "NULL"), F.lit("bad_model"))
            .when(strict_date(F.get(f, 2)).isNull(), F.lit("bad_date")))


#: Epoch milliseconds of the first and the last full day of the calendar.
EVENT_TIMES = (-62_135_596_800_000 + 86_400_000, 253_402_300_799_999 - 86_400_000)


def split_event_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Drop blank lines; add ``id, type, duration, start_ms`` and ``_valid`` for the rest.

    ``duration`` and ``start_ms`` must be an optional sign then ASCII digits that fit in
    64 bits; a line with fewer than four fields, a bad number or an event time outside the years
    1 to 9999 is not valid (window bounds of such times can't be computed).
    """
    kept = with_fields(lines.where(~is_blank(F.col(value))), value)
    f = F.col("_fields")
    dur = strict_long(F.get(f, 2))
    start = strict_long(F.get(f, 3))
    dated = start.between(*EVENT_TIMES)
    enough = F.size(f) >= 4
    return (kept
            .withColumn("id", F.when(enough, F.get(f, 0)))
            .withColumn("type", F.when(enough, F.get(f, 1)))
            .withColumn("duration", F.when(enough, dur))
            .withColumn("start_ms", F.when(enough & dated, start))
            .withColumn("_valid", enough & F.col("duration").isNotNull() & F.col("start_ms").isNotNull())
            .withColumn("reason", F.when(~enough, F.lit("too_few_fields"))
                        .when(F.col("duration").isNull(), F.lit("bad_duration"))
                        .when(~dated, F.lit("start_out_of_range"))
                        .when(F.col("start_ms").isNull(), F.lit("bad_start_ms")))
            .drop("_fields"))


def parse_event_lines(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """(valid events, malformed lines with ``reason``).  Blank lines are in neither."""
    split = split_event_lines(lines, value)
    good = split.where("_valid").drop("_valid", "reason")
    bad = split.where(~F.col("_valid")).drop("_valid", *EVENT_FIELDS)
    return good, bad


def tokens(lines: DataFrame, value: str = "value", with_position: bool = False) -> DataFrame:
    """One row per space-separated token (``word``), optionally with its 0-based ``idx``.

    Only U+0020 separates; tabs and other white space stay inside tokens, case is kept.
    """
    parts = java_split(F.col(value), " ")
    others = [c for c in lines.columns if c != value]
    if with_position:
        return lines.select(*others, F.posexplode(parts).alias("idx", "word"))
    return lines.select(*others, F.explode(parts).alias("word"))
