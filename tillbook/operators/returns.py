"""Return rates over known-customer lines.

Sold and returned units come from one conditional aggregation instead of two
aggregations and an outer join.  A group whose key holds a NULL never matches
a returns group in a join, so such groups report zero returns here too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numeric import round_half_up_div
from tillbook.functions.ordering import POSITION, RANGE, running, with_global_position
from tillbook.functions.time import month_start
from tillbook.operators.cleaning import CLEAN_SALES_CTE, ratio_sql

# Shown when a group returned more units than it sold: U+26A0 U+FE0F, a space, then text.
INCOMPLETE_HISTORY_FLAG = "⚠️ Incomplete sales history"
VALID_FLAG = "Valid"


def _measures(keys: list[str]) -> list[Column]:
    sale = F.col("is_return") == 0
    keys_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], F.lit(True))
    returned = (F.col("is_return") == 1) & keys_present
    return [
        F.sum(F.when(sale, F.col("quantity"))).cast("long").alias("total_sales_qty"),
        F.coalesce(F.sum(F.when(returned, F.abs(F.col("quantity").cast("long")))), F.lit(0))
        .cast("long")
        .alias("total_return_qty"),
        F.count(F.when(sale, 1)).alias("_sale_lines"),
    ]


def return_rates(known: DataFrame, keys: list[str]) -> DataFrame:
    """Sold units, returned units and the return percentage per key; sales-side groups only."""
    agg = known.groupBy(*keys).agg(*_measures(keys)).where(F.col("_sale_lines") > 0)
    pct = round_half_up_div("total_return_qty", "total_sales_qty", places=2, factor=100)
    return agg.drop("_sale_lines").withColumn("return_percentage", pct)


def quality_flag() -> Column:
    return (
        F.when(F.col("total_return_qty") > F.col("total_sales_qty"), F.lit(INCOMPLETE_HISTORY_FLAG))
        .otherwise(F.lit(VALID_FLAG))
    )


def return_rate_by_product(known: DataFrame) -> DataFrame:
    """Return rate per (stock code, description), flagged when returns exceed sales."""
    return (
        return_rates(known, ["stockcode", "description"])
        .withColumn("data_quality_flag", quality_flag())
        .orderBy(F.col("return_percentage").desc_nulls_first(), "stockcode", "description")
    )


def return_rate_by_country(known: DataFrame) -> DataFrame:
    """Return rate per raw country value."""
    return (
        return_rates(known, ["country"])
        .withColumnRenamed("country", "country_name")
        .orderBy(F.col("return_percentage").desc_nulls_first(), F.col("country_name").asc_nulls_last())
    )


def return_rate_by_product_country(known: DataFrame) -> DataFrame:
    """Return rate per product and raw country, ranked inside the country by the exact rate.

    Ranks come from positions in one order of all countries, so the products of a large country
    spread over many tasks.
    """
    rates = return_rates(known, ["stockcode", "description", "country"])
    exact_rate = F.col("total_return_qty").cast("double") / F.col("total_sales_qty").cast("double")
    order = [F.col("country").asc(), F.col("_rate").desc(), F.col("stockcode").asc(), F.col("description").asc()]
    placed = with_global_position(rates.withColumn("_rate", exact_rate), order)
    tied = running(placed, ["country", "_rate"], POSITION, "_first_tied", how="min")
    ranked = running(tied, ["country"], POSITION, "_first", how="min")
    return (
        ranked.withColumn("data_quality_flag", quality_flag())
        .withColumn("rank_by_return", (F.col("_first_tied") - F.col("_first") + 1).cast("int"))
        .drop("_rate", "_first_tied", "_first", POSITION, RANGE)
        .orderBy(F.col("return_percentage").desc_nulls_first(), "country", "rank_by_return", "stockcode")
    )


def return_rate_by_month(known: DataFrame) -> DataFrame:
    """Units sold and returned per invoice month."""
    dated = known.where(F.col("invoicedate").isNotNull())
    sale = F.col("is_return") == 0
    agg = dated.groupBy(month_start("invoicedate").alias("month_start")).agg(
        F.coalesce(F.sum(F.when(sale, F.col("quantity"))), F.lit(0)).cast("long").alias("total_sales_qty"),
        F.coalesce(F.sum(F.when(~sale, F.abs(F.col("quantity").cast("long")))), F.lit(0))
        .cast("long")
        .alias("total_return_qty"),
    )
    pct = round_half_up_div("total_return_qty", "total_sales_qty", places=2, factor=100)
    return agg.withColumn("return_percentage", pct).orderBy("month_start")


# Reference SQL (DuckDB) --------------------------------------------------------------


def _rates_sql(keys: list[str]) -> str:
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    cols = ", ".join(keys)
    return f"""rates AS (
    SELECT {cols},
           CAST(sum(quantity) FILTER (WHERE is_return = 0) AS BIGINT) AS total_sales_qty,
           CAST(coalesce(sum(abs(quantity)) FILTER (WHERE is_return = 1 AND {present}), 0) AS BIGINT)
               AS total_return_qty
    FROM customer_sales GROUP BY {cols}
    HAVING count(*) FILTER (WHERE is_return = 0) > 0
)"""


_PCT = ratio_sql("total_return_qty", "total_sales_qty", 2, 100)
_FLAG = f"CASE WHEN total_return_qty > total_sales_qty THEN '{INCOMPLETE_HISTORY_FLAG}' ELSE 'Valid' END"

RETURN_RATE_BY_PRODUCT_SQL = f"""WITH {CLEAN_SALES_CTE}, {_rates_sql(["stockcode", "description"])}
SELECT stockcode, description, total_sales_qty, total_return_qty,
       {_PCT} AS return_percentage, {_FLAG} AS data_quality_flag
FROM rates"""

RETURN_RATE_BY_COUNTRY_SQL = f"""WITH {CLEAN_SALES_CTE}, {_rates_sql(["country"])}
SELECT country AS country_name, total_sales_qty, total_return_qty, {_PCT} AS return_percentage
FROM rates"""

RETURN_RATE_BY_PRODUCT_COUNTRY_SQL = f"""WITH {CLEAN_SALES_CTE}, {_rates_sql(["stockcode", "description", "country"])}
SELECT stockcode, description, country, total_sales_qty, total_return_qty,
       {_PCT} AS return_percentage, {_FLAG} AS data_quality_flag,
       CAST(rank() OVER (PARTITION BY country
                         ORDER BY CAST(total_return_qty AS DOUBLE) / total_sales_qty DESC) AS INTEGER)
           AS rank_by_return
FROM rates"""

RETURN_RATE_BY_MONTH_SQL = f"""WITH {CLEAN_SALES_CTE},
m AS (
    SELECT CAST(date_trunc('month', invoicedate) AS TIMESTAMP) AS month_start,
           CAST(coalesce(sum(quantity) FILTER (WHERE is_return = 0), 0) AS BIGINT) AS total_sales_qty,
           CAST(coalesce(sum(abs(quantity)) FILTER (WHERE is_return = 1), 0) AS BIGINT) AS total_return_qty
    FROM customer_sales WHERE invoicedate IS NOT NULL GROUP BY 1
)
SELECT month_start, total_sales_qty, total_return_qty, {_PCT} AS return_percentage FROM m ORDER BY 1"""
