"""Distributed ordering primitives: global positions, lag and prefix scans.

A window partitioned by an entity (customer, product) puts the whole entity
into one task, and one wholesale account can hold a tenth of all lines.  These
helpers give the same answers with bounded tasks:

* ``with_global_position`` range-partitions on the full sort key (which ends in
  a unique tie-breaker, so a hot entity spreads over many ranges), writes the
  sorted ranges to the checkpoint folder so every later read sees the same
  rows in the same order, and numbers rows by per-range counts plus the
  offsets of earlier ranges (a table of one row per range).
* ``lag_by_position`` joins each row to the row one position earlier, an
  equi-join on a unique key.
* ``prefix_max_by_position`` computes running maxima per range and carries the
  maxima of earlier ranges in.
* ``running`` does the same for sums, minima and maxima within keys, in either direction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import checkpoint_dir

POSITION = "_pos"
RANGE = "_range"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def default_ranges(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def with_global_position(
    df: DataFrame, order: Sequence[Column], num_ranges: int | None = None
) -> DataFrame:
    """Add ``_pos`` (1-based rank in ``order``) and ``_range`` (its range number).

    ``order`` must be a total order (end it with a unique key), otherwise ties
    are numbered in an arbitrary but fixed way.
    """
    checkpoint_dir(df.sparkSession)
    n = num_ranges or default_ranges(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumns(
        {RANGE: F.shiftright(mid, _ROW_BITS), "_row": mid.bitwiseAND((1 << _ROW_BITS) - 1)}
    )
    sizes = tagged.groupBy(RANGE).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(RANGE, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    # One row per range: bounded by the range count, not by the data.
    return (
        tagged.join(F.broadcast(offsets), RANGE)
        .withColumn(POSITION, F.col("_offset") + F.col("_row") + 1)
        .drop("_offset", "_row")
    )


def lag_by_position(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    offset: int = 1,
) -> DataFrame:
    """Attach the ``values`` of the row ``offset`` positions earlier (negative: later)
    when it belongs to the same ``keys``.

    ``df`` must carry ``_pos`` from ``with_global_position`` with ``keys``
    leading the order.  Missing neighbours give NULLs.
    """
    prev = df.select(
        (F.col(POSITION) + offset).alias(POSITION),
        *[F.col(k).alias(f"_pk_{k}") for k in keys],
        *[F.col(v).alias(f"{prefix}{v}") for v in values],
    )
    joined = df.join(prev, POSITION, "left")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_pk_{k}"))
    out = joined.withColumns(
        {
            f"{prefix}{v}": F.when(same, F.col(f"{prefix}{v}")).otherwise(F.lit(None))
            for v in values
        }
    )
    return out.drop(*[f"_pk_{k}" for k in keys])


def prefix_max_by_position(df: DataFrame, value: str, name: str, inclusive: bool = True) -> DataFrame:
    """Running maximum of ``value`` over all rows at or before (or strictly before) ``_pos``.

    Each range is scanned by its own task; range maxima are carried forward
    through a table of one row per range.
    """
    upto = 0 if inclusive else -1
    in_range = Window.partitionBy(RANGE).orderBy(POSITION).rowsBetween(Window.unboundedPreceding, upto)
    local = df.withColumn("_local_max", F.max(value).over(in_range))
    range_max = df.groupBy(RANGE).agg(F.max(value).alias("_range_max"))
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carry = range_max.select(RANGE, F.max("_range_max").over(earlier).alias("_carry"))
    return (
        local.join(F.broadcast(carry), RANGE)
        .withColumn(name, F.greatest(F.col("_local_max"), F.col("_carry")))
        .drop("_local_max", "_carry")
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    how: str = "sum",
    reverse: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Running ``how`` (sum, min or max) of ``value`` over the rows of the same ``keys`` up to each row.

    ``df`` must carry ``_pos`` and ``_range`` from ``with_global_position`` with ``keys`` leading
    the order.  ``reverse`` runs from the last row back; without ``inclusive`` a row's own value
    is left out.  A key that spans several ranges is scanned by several tasks: each range's total
    is carried on.  At most one key goes on from one range into the next, so there are no more
    carried rows than ranges.
    """
    aggregate = getattr(F, how)
    upto = 0 if inclusive else -1

    def direction(column: str) -> Column:
        return F.col(column).desc() if reverse else F.col(column).asc()

    in_range = Window.partitionBy(RANGE, *keys).orderBy(direction(POSITION)).rowsBetween(Window.unboundedPreceding, upto)
    local = df.withColumn("_local", aggregate(value).over(in_range))
    parts = df.groupBy(RANGE, *keys).agg(aggregate(value).alias("_part"))
    earlier = Window.partitionBy(*keys).orderBy(direction(RANGE)).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        F.col(RANGE).alias("_in"), *(F.col(k).alias(f"_ck_{k}") for k in keys), aggregate("_part").over(earlier).alias("_carry")
    ).where(F.col("_carry").isNotNull())
    match = F.col(RANGE) == F.col("_in")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_ck_{k}"))
    joined = local.join(F.broadcast(carried), match, "left")
    if how == "sum":
        both = F.coalesce(F.col("_local") + F.col("_carry"), F.col("_local"), F.col("_carry"))
    else:
        both = (F.least if how == "min" else F.greatest)(F.col("_local"), F.col("_carry"))
    return joined.withColumn(name, both).drop("_local", "_carry", "_in", *(f"_ck_{k}" for k in keys))


def equal_count_tile(position: Column, total: Column, tiles: int = 5) -> Column:
    """Tile number 1..``tiles`` of the 1-based ``position`` among ``total`` rows.

    With ``total = tiles * q + r`` the first ``r`` tiles hold ``q + 1`` rows and
    the rest ``q``, as SQL ``NTILE`` does.
    """
    q = F.floor(total / tiles).cast("long")
    r = (total - q * tiles).cast("long")
    big = r * (q + 1)
    in_big = F.floor((position - 1) / (q + 1)) + 1
    in_small = F.floor((position - big - 1) / F.when(q == 0, F.lit(1)).otherwise(q)) + r + 1
    return F.when(position <= big, in_big).otherwise(in_small).cast("int")
