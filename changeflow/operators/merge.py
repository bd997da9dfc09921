"""Daily snapshot merge: previous day's snapshot + latest change per key -> next day.

Rules, per key:

* a key with no kept change keeps its snapshot rows unchanged (NULL keys never match);
* a kept INSERT or UPDATE gives the change's row, taken wholly from the image (NULL fields
  stay NULL, never the old value), once per snapshot row with that key and at least once;
* a kept DELETE gives nothing.

The merge is written as two parts whose union is the next day:

* every snapshot row left-joined to the kept change of its key (NULL keys never match);
* kept INSERT/UPDATEs whose key is not in the snapshot (NULL keys included), once each.

Each part computes the latest changes from its input; write them to a table first where that
matters.  Left and anti joins can be split by adaptive execution when one key is repeated on many snapshot rows.
``merge_snapshot_full_outer`` is the same merge as one full outer join (the shape of a warehouse
``FULL JOIN`` statement); a full outer join cannot be split on a hot key, so the jobs use the
two-part form.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.cdc import DELETE


def merge_snapshot(previous: DataFrame, latest: DataFrame, columns: Sequence[str],
                   key: str = "id", label: str = "_op",
                   to_rows: Callable[[DataFrame, tuple[str, ...]], DataFrame] | None = None) -> DataFrame:
    """Merge ``previous`` snapshot rows with ``latest`` (one labelled change row per key).

    By default ``latest`` carries ``key``, ``label`` and every name in ``columns`` with the
    snapshot's types.  With ``to_rows``, ``latest`` may carry the change in any form (for
    example ``key, label, image``): ``to_rows(rows, keep)`` turns the changes into ``columns``,
    after the columns named by ``keep``.  Returns ``columns`` in order.
    """
    to_rows = to_rows or (lambda rows, keep: rows.select(*keep, *columns))
    changes = latest.where(F.col(label).isNotNull())
    rows = previous.select(F.col(key).alias("_row_key"), F.struct(*columns).alias("_previous"))
    matched = rows.join(changes, rows["_row_key"] == changes[key], "left").drop("_row_key")
    # Distinct keys on the anti side, so a key repeated on many snapshot rows is one row
    # per input partition before the shuffle.
    known = previous.where(F.col(key).isNotNull()).select(F.col(key).alias("_row_key")).distinct()
    new_keys = changes.join(known, changes[key] == known["_row_key"], "left_anti")
    both = matched.unionByName(new_keys, allowMissingColumns=True)
    unchanged = F.col(label).isNull()
    merged = to_rows(both.where(unchanged | (F.col(label) != DELETE)), ("_previous", label))
    return merged.select(*[F.when(unchanged, F.col("_previous").getField(c)).otherwise(F.col(c)).alias(c)
                           for c in columns])


def merge_snapshot_full_outer(previous: DataFrame, latest: DataFrame, columns: Sequence[str],
                              key: str = "id", label: str = "_op") -> DataFrame:
    """The same merge as one full outer equi-join on the key (plain equality)."""
    s = previous.select(*columns).alias("s")
    d = latest.select(label, *columns).alias("d")
    joined = s.join(d, F.col(f"s.{key}") == F.col(f"d.{key}"), "full_outer")
    no_change = F.col(f"d.{label}").isNull()
    kept = joined.where(no_change | (F.col(f"d.{label}") != DELETE))
    return kept.select(*[
        F.when(no_change, F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in columns
    ])
