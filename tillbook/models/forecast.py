"""Monthly demand forecast per product: a least-squares trend over the recent months.

For each product, net units per month over the ``window`` months up to the
latest month with sales are fitted with a straight line (months without
sales count as zero units), and the line is extended ``horizon`` months.
The fit needs only five sums per product (n, sum t, sum t^2 are fixed by the
window; sum y and sum t*y come from the data), so it is one partially
aggregated group-by with no densified product x month grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.scalars import with_scalars
from tillbook.functions.time import month_start
from tillbook.operators.cohorts import month_offset


def product_demand_forecast(sales: DataFrame, window: int = 12, horizon: int = 3) -> DataFrame:
    """Forecast net units for the next ``horizon`` months of every product with dated sales.

    A product without sales in the window is forecast to sell nothing.
    """
    monthly = (
        sales.where(F.col("invoicedate").isNotNull() & F.col("stockcode").isNotNull())
        .groupBy("stockcode", month_start("invoicedate").alias("month_start"))
        .agg(F.sum("quantity").cast("double").alias("_units"))
    )
    origin = monthly.agg(F.max("month_start").alias("_origin"))
    # t = 0 for the oldest month of the window, window - 1 for the origin month.
    placed = with_scalars(monthly, origin).withColumn(
        "_t", (month_offset(F.col("month_start"), F.col("_origin")) + (window - 1)).cast("double")
    )
    recent = (F.col("_t") >= 0) & (F.col("_t") <= window - 1)
    units = F.when(recent, F.col("_units")).otherwise(0.0)
    sums = placed.groupBy("stockcode", "_origin").agg(F.sum(units).alias("_sy"), F.sum(F.col("_t") * units).alias("_sty"))
    n = float(window)
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    slope = (F.lit(n) * F.col("_sty") - F.lit(st) * F.col("_sy")) / F.lit(n * stt - st * st)
    intercept = (F.col("_sy") - slope * F.lit(st)) / F.lit(n)
    fitted = sums.select("stockcode", "_origin", slope.alias("slope"), intercept.alias("_a"))
    steps = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    return steps.select(
        "stockcode",
        F.add_months(F.col("_origin").cast("date"), F.col("months_ahead")).cast("timestamp_ntz").alias(
            "month_start"
        ),
        F.col("months_ahead").cast("int"),
        (F.col("_a") + F.col("slope") * (F.lit(window - 1) + F.col("months_ahead"))).alias(
            "forecast_units"
        ),
        "slope",
    )
