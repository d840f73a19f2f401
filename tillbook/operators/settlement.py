"""Settle returned units against earlier purchases, the latest purchase first.

Per customer and product, purchases put units on a stack and returns take them off again.  The
stack's height after every line follows from running sums and minima over the lines in time
order, and the units of a purchase that stay are those below the lowest later height.  So the
settlement needs no task that holds all lines of a customer or product: the running values come
from ``tillbook.functions.ordering``, which spreads a hot customer over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.ordering import POSITION, RANGE, running, with_global_position
from tillbook.operators.cleaning import CLEAN_SALES_CTE
from tillbook.plans.tables import stored_once

_PAIR = ["customerid", "stockcode"]
_LINE = ["customerid", "stockcode", "invoice", "invoicedate", "quantity", "price", "is_return"]


def settle_returns(known: DataFrame) -> DataFrame:
    """Every known-customer line with ``settled``: its units returned (purchases) or taken from purchases (returns).

    A return takes units from purchases of the same customer and stock code dated at or before it,
    from the latest one first, and no unit twice.  Purchases at equal times are used by invoice,
    then price, then quantity, smallest first.  Lines without a date or stock code settle nothing.
    """
    # Ordering reads the lines twice and the undated ones are added later: cleaning them each time would cost most.
    lines = stored_once(known.select(*_LINE), "settlement_lines")
    dated = F.col("invoicedate").isNotNull() & F.col("stockcode").isNotNull()
    # The purchase to be used first comes last: it lies on top.
    order = [F.col(c).asc() for c in (*_PAIR, "invoicedate", "is_return")]
    order += [F.col(c).desc() for c in ("invoice", "price", "quantity")]
    units = F.abs(F.col("quantity").cast("long"))
    placed = with_global_position(lines.where(dated).withColumn("_units", units), order)
    bought = F.col("is_return") == 0
    placed = placed.withColumn("_change", F.when(bought, F.col("_units")).otherwise(-F.col("_units")))

    summed = running(placed, _PAIR, "_change", "_sum")
    lowest = running(summed, _PAIR, "_sum", "_low", how="min", inclusive=False)
    # Units that found no purchase never left the stack, so they are added back from then on.
    missing = -F.least(F.lit(0), F.coalesce("_low", F.lit(0)))
    before = F.col("_sum") - F.col("_change") + missing
    heights = lowest.withColumns({"_before": before, "_height": F.greatest(F.lit(0), before + F.col("_change"))})
    later = running(heights, _PAIR, "_height", "_lowest_later", how="min", reverse=True)
    kept = F.greatest(F.lit(0), F.col("_lowest_later") - F.col("_before"))
    settled = F.when(bought, F.col("_units") - kept).otherwise(F.least("_units", "_before"))
    done = later.select(*_LINE, settled.alias("settled"))
    return done.unionByName(lines.where(~dated).withColumn("settled", F.lit(0).cast("long")))


def net_purchases(settled: DataFrame) -> DataFrame:
    """What every purchase line earned after returns."""
    left = F.col("quantity") - F.col("settled")
    return settled.where(F.col("is_return") == 0).select(
        "customerid",
        "stockcode",
        "invoice",
        "invoicedate",
        "quantity",
        "price",
        F.col("settled").cast("int").alias("returned_quantity"),
        (left.cast("decimal(10,0)") * F.col("price")).cast("decimal(23,3)").alias("net_amount"),
    )


def returns_without_purchase(settled: DataFrame) -> DataFrame:
    """Return lines with units that no purchase covers, and how many."""
    unmatched = F.abs(F.col("quantity").cast("long")) - F.col("settled")
    lines = settled.where(F.col("is_return") == 1).withColumn("unmatched_quantity", unmatched)
    return lines.where(F.col("unmatched_quantity") > 0).drop("settled", "is_return")


# Reference SQL (DuckDB) --------------------------------------------------------------

NET_PURCHASES_SQL = f"""WITH {CLEAN_SALES_CTE},
numbered AS (
    SELECT *, CASE WHEN is_return = 0 THEN quantity ELSE -abs(CAST(quantity AS BIGINT)) END AS change,
           row_number() OVER (PARTITION BY customerid, stockcode
                              ORDER BY invoicedate, is_return, invoice DESC, price DESC, quantity DESC) AS n
    FROM customer_sales WHERE invoicedate IS NOT NULL AND stockcode IS NOT NULL
),
sums AS (SELECT *, sum(change) OVER (PARTITION BY customerid, stockcode ORDER BY n) AS total FROM numbered),
heights AS (
    SELECT *, total - least(0, min(total) OVER (PARTITION BY customerid, stockcode ORDER BY n)) AS height FROM sums
),
later AS (
    SELECT *, min(height) OVER (PARTITION BY customerid, stockcode ORDER BY n
                                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS lowest
    FROM heights
),
bought AS (
    SELECT customerid, stockcode, invoice, invoicedate, quantity, price,
           CAST(quantity - greatest(0, lowest - (height - quantity)) AS INTEGER) AS returned_quantity
    FROM later WHERE is_return = 0
    UNION ALL
    SELECT customerid, stockcode, invoice, invoicedate, quantity, price, 0
    FROM purchases WHERE invoicedate IS NULL OR stockcode IS NULL
)
SELECT *, CAST(CAST(quantity - returned_quantity AS DECIMAL(10,0)) * price AS DECIMAL(23,3)) AS net_amount FROM bought"""
