"""Time expressions that do not depend on the session time zone.

Change logs carry epoch milliseconds.  Days and hours are UTC, and every conversion is
done with epoch arithmetic so the results are the same whatever ``spark.sql.session.timeZone``
a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds to an instant (TIMESTAMP)."""
    return F.timestamp_millis(_col(c))


def ms_to_timestamp_ntz(c: str | Column) -> Column:
    """Epoch milliseconds to the UTC wall-clock time (TIMESTAMP_NTZ)."""
    return F.timestamp_add("MILLISECOND", _col(c), F.expr(_EPOCH_NTZ))


def ntz_to_ms(c: str | Column) -> Column:
    """A UTC wall-clock time (TIMESTAMP_NTZ) to epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), _col(c))


def ms_to_utc_date(c: str | Column) -> Column:
    """The UTC calendar day of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(MS_PER_DAY)).cast("int"))


def ts_to_utc_date(c: str | Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(MS_PER_DAY * 1000)).cast("int"))


def window_start_ms(c: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned, half-open window of ``size_ms`` holding the time (floor)."""
    ms = _col(c)
    return ms - F.pmod(ms, F.lit(size_ms))


def ts_window_start(c: str | Column, size_ms: int) -> Column:
    """Start (as epoch ms) of the epoch-aligned window holding an instant, to the microsecond."""
    us = F.unix_micros(_col(c))
    return F.floor((us - F.pmod(us, F.lit(size_ms * 1000))) / F.lit(1000)).cast("bigint")
