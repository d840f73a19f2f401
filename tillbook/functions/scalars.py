"""Attach one-row aggregates (anchors, means) to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a global aggregate (exactly one row) to every row of ``df``.

    The aggregate is broadcast; it is one row by construction (``DataFrame.agg``
    without grouping), so the broadcast never grows with the data.
    """
    key = "_scalar_key"
    return df.withColumn(key, F.lit(0)).join(
        F.broadcast(one_row.withColumn(key, F.lit(0))), key
    ).drop(key)
