"""Invoice-level views: the invoice table, monthly order KPIs and order-value quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numeric import round_half_up_div, sum_exact
from tillbook.functions.time import month_start
from tillbook.operators.cleaning import CLEAN_SALES_CTE, ratio_sql

ORDER_VALUE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def invoice_summary(sales: DataFrame) -> DataFrame:
    """One row per invoice: buyer, time and country (the smallest non-NULL value when lines
    disagree), line count, units, signed value and whether any line is a return."""
    return sales.groupBy("invoice").agg(
        F.min("customerid").alias("customerid"),
        F.min("invoicedate").alias("invoicedate"),
        F.min("country").alias("country"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("long").alias("total_units"),
        sum_exact("totalamount").alias("invoice_value"),
        (F.max("is_return") == 1).alias("is_credit"),
    )


def monthly_order_kpis(sales: DataFrame) -> DataFrame:
    """Orders, buyers, units, revenue and average order value per month over non-return lines."""
    agg = (
        sales.where((F.col("is_return") == 0) & F.col("invoicedate").isNotNull())
        .groupBy(month_start("invoicedate").alias("month_start"))
        .agg(
            F.count_distinct("invoice").alias("orders"),
            F.count_distinct("customerid").alias("buyers"),
            F.sum("quantity").cast("long").alias("units"),
            sum_exact("totalamount").alias("revenue"),
        )
    )
    aov = round_half_up_div("revenue", "orders", places=2, num_scale=3)
    return agg.withColumn("avg_order_value", aov).orderBy("month_start")


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th / 99th percentiles of purchase-invoice value per month.

    Invoices are summed first (partial aggregation), then each month keeps a
    mergeable quantile sketch whose rank error is about ``1 / accuracy``.
    """
    orders = (
        sales.where(F.col("is_return") == 0)
        .groupBy("invoice")
        .agg(sum_exact("totalamount").alias("_value"), F.min("invoicedate").alias("_first"))
        .where(F.col("_first").isNotNull())
    )
    qs = list(ORDER_VALUE_QUANTILES)
    agg = orders.groupBy(month_start("_first").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx(F.col("_value").cast("double"), qs, accuracy).alias("_q"),
    )
    names = ["p25", "p50", "p75", "p90", "p99"]
    return agg.select(
        "month_start", "n_orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

INVOICE_SUMMARY_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT invoice, min(customerid) AS customerid, min(invoicedate) AS invoicedate, min(country) AS country,
       count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST(sum(totalamount) AS DECIMAL(38,3)) AS invoice_value, max(is_return) = 1 AS is_credit
FROM clean_sales GROUP BY invoice"""

MONTHLY_ORDER_KPIS_SQL = f"""WITH {CLEAN_SALES_CTE},
m AS (
    SELECT CAST(date_trunc('month', invoicedate) AS TIMESTAMP) AS month_start,
           count(DISTINCT invoice) AS orders, count(DISTINCT customerid) AS buyers,
           CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(totalamount) AS DECIMAL(38,3)) AS revenue
    FROM clean_sales WHERE is_return = 0 AND invoicedate IS NOT NULL GROUP BY 1
)
SELECT *, {ratio_sql("revenue * 1000", "orders * 1000", 2)} AS avg_order_value FROM m ORDER BY 1"""
