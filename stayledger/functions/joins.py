"""Broadcasts behind a checked size.

A broadcast copies one side of a join to every executor, so it is only safe
when that side is known to be small. ``fits`` counts at most ``max_rows + 1``
rows of a table, which stops early on a large one, and remembers the answer
for that DataFrame. ``broadcast_if`` marks a side for broadcast only when its
check passed; otherwise the join is planned as a shuffle join, and adaptive
execution may still broadcast the side if it measures it as small at run time.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A rate card, or anything keyed by its entries, above this many rows is
# joined by shuffle instead of broadcast.
MAX_BROADCAST_ROWS = 200_000

_checked: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def fits(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (default
    ``MAX_BROADCAST_ROWS``)."""
    if max_rows is None:
        max_rows = MAX_BROADCAST_ROWS
    key = (max_rows,)
    known = _checked.get(df, {})
    if key not in known:
        known[key] = df.limit(max_rows + 1).count() <= max_rows
        _checked[df] = known
    return known[key]


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """``df`` marked for broadcast when ``small`` holds, else unchanged."""
    return F.broadcast(df) if small else df
