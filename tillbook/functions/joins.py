"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast without a shuffle; beyond it a shuffle join is used.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small`` unchanged.

    Meant for lookup tables (literal lists, manifests).  The check reads at
    most ``max_rows + 1`` rows of the lookup, never the large side.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
