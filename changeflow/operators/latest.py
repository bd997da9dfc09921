"""Latest change per key and the keyed state it defines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.cdc import DELETE


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for every key, the row with the greatest ``order`` tuple.

    Written as an aggregate (``max_by`` of the row by its order struct) rather than a
    ranking window: the aggregate combines rows map-side before the shuffle, so a key that
    holds a large share of all changes is reduced to one row per input partition instead
    of landing whole in one task.  NULL keys form one group.
    """
    payload = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*payload), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*keys).agg(best.alias("_latest")).select(*keys, "_latest.*")


def current_state(changes: DataFrame, keys: Sequence[str], order: Sequence[str],
                  label: str = "_op") -> DataFrame:
    """Rows whose latest change is not a delete: the table as the change log leaves it."""
    latest = latest_per_key(changes, keys, order)
    return latest.where(~F.col(label).eqNullSafe(DELETE))
