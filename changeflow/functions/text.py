"""Text expressions: line splitting, blank tests and strict number and date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(c: str | Column, sep: str) -> Column:
    """Split text on a literal separator the way line-oriented feeds are tokenised.

    Leading and inner empty fields are kept, trailing empty fields are dropped, an empty
    text gives one empty field and a text made only of separators gives none.  NULL stays
    NULL.  (Spark's ``split`` keeps trailing empty fields, so they are stripped first.)
    The expression has no conditional branches, so a projection evaluates the stripped
    text once however many fields are read from the result.
    """
    s = _col(c)
    quoted = "\\Q" + sep + "\\E"
    stripped = F.regexp_replace(s, f"(?:{quoted})+\\z", "")
    parts = F.split(stripped, quoted, -1)
    only_separators = ((stripped == "") & (s != "")).cast("int")
    return F.slice(parts, 1, F.size(parts) - only_separators)


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty, and text made only of Unicode white space (tabs, no-break spaces...)."""
    s = _col(c)
    return s.isNull() | s.rlike("\\A[\\p{IsWhite_Space}]*\\z")


def strict_long(c: str | Column) -> Column:
    """Parse an optional sign followed by ASCII digits as BIGINT; anything else is NULL.

    Unlike a plain cast this rejects surrounding spaces and decimals (`` 7``, ``12.5``);
    values that overflow 64 bits are NULL too.
    """
    s = _col(c)
    return F.when(s.rlike("\\A[+-]?[0-9]+\\z"), s.try_cast("bigint"))


def strict_date(c: str | Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else NULL."""
    s = _col(c)
    return F.when(s.rlike("\\A[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), F.try_to_date(s, "yyyy-MM-dd"))


def lower_mac(c: str | Column) -> Column:
    """Device identity: the MAC text in lower case, nothing else changed."""
    return F.lower(_col(c))
