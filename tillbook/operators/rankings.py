"""Top performers: customers, products and countries.

Global top-k uses ``orderBy().limit()``, which Spark executes as a per-partition
top-k followed by a merge of k rows per partition (TakeOrderedAndProject).
Per-country top-k filters a ``rank`` window; Spark inserts a WindowGroupLimit
before the shuffle, so even the country holding most lines sends at most
k-plus-ties rows per partition to the final window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numeric import sum_exact
from tillbook.functions.text import title_case
from tillbook.functions.time import month_start
from tillbook.operators.cleaning import CLEAN_SALES_CTE, title_case_sql


def _round2(c):
    return F.round(c, 2).cast("decimal(38,2)")


def top_customers(known: DataFrame, n: int = 10) -> DataFrame:
    """Best (customer, title-cased country) pairs by net revenue at 2 places."""
    return (
        known.groupBy(
            F.col("customerid").alias("customer_id"), title_case("country").alias("country_name")
        )
        .agg(_round2(sum_exact("totalamount")).alias("total_revenue"))
        .orderBy(
            F.col("total_revenue").desc_nulls_first(),
            F.col("customer_id").asc_nulls_last(),
            F.col("country_name").asc_nulls_last(),
        )
        .limit(n)
    )


def top_products_by_revenue(sales: DataFrame, n: int = 10) -> DataFrame:
    """Best (description, title-cased country) pairs by net revenue at 2 places."""
    return (
        sales.groupBy(
            F.col("description").alias("product_name"), title_case("country").alias("country_name")
        )
        .agg(_round2(sum_exact("totalamount")).alias("total_revenue"))
        .orderBy(
            F.col("total_revenue").desc_nulls_first(),
            F.col("product_name").asc_nulls_last(),
            F.col("country_name").asc_nulls_last(),
        )
        .limit(n)
    )


def top_products_by_quantity(sales: DataFrame, n: int = 10) -> DataFrame:
    """Best (description, title-cased country) pairs by net units."""
    return (
        sales.groupBy(
            F.col("description").alias("product_name"), title_case("country").alias("country_name")
        )
        .agg(F.sum("quantity").cast("long").alias("total_quantity"))
        .orderBy(
            F.col("total_quantity").desc_nulls_first(),
            F.col("product_name").asc_nulls_last(),
            F.col("country_name").asc_nulls_last(),
        )
        .limit(n)
    )


def top_countries(sales: DataFrame, n: int = 10) -> DataFrame:
    """Best title-cased countries by net revenue at 2 places."""
    return (
        sales.groupBy(title_case("country").alias("country_name"))
        .agg(_round2(sum_exact("totalamount")).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("country_name").asc_nulls_last())
        .limit(n)
    )


def _ranked_within(df: DataFrame, part: str, value: str, n: int, rank_name: str) -> DataFrame:
    w = Window.partitionBy(part).orderBy(F.col(value).desc_nulls_first())
    return df.withColumn(rank_name, F.rank().over(w).cast("int")).where(F.col(rank_name) <= n)


def top_customers_per_country(known: DataFrame, n: int = 10) -> DataFrame:
    """Customers ranked by unrounded net revenue inside each raw country; ranks up to ``n``.

    Ties share a rank, so a country may list more than ``n`` customers.
    """
    sums = known.groupBy("customerid", "country").agg(sum_exact("totalamount").alias("_rev"))
    ranked = _ranked_within(sums, "country", "_rev", n, "rank_per_country")
    return ranked.select(
        F.col("customerid").alias("customer_id"),
        title_case("country").alias("country_name"),
        _round2(F.col("_rev")).alias("total_revenue"),
        "rank_per_country",
    ).orderBy(
        F.col("country_name").asc_nulls_last(),
        "rank_per_country",
        F.col("customer_id").asc_nulls_last(),
    )


def top_products_per_country(sales: DataFrame, n: int = 10) -> DataFrame:
    """Descriptions ranked by unrounded net revenue inside each raw country; ranks up to ``n``."""
    sums = sales.groupBy("description", "country").agg(sum_exact("totalamount").alias("_rev"))
    ranked = _ranked_within(sums, "country", "_rev", n, "rank_per_country")
    return ranked.select(
        F.col("description").alias("product_name"),
        title_case("country").alias("country_name"),
        _round2(F.col("_rev")).alias("total_revenue"),
        "rank_per_country",
    ).orderBy(
        F.col("country_name").asc_nulls_last(),
        "rank_per_country",
        F.col("product_name").asc_nulls_last(),
    )


def top_products_per_month(sales: DataFrame, n: int = 10) -> DataFrame:
    """Best descriptions by net revenue in each invoice month, all countries together."""
    sums = (
        sales.where(F.col("invoicedate").isNotNull())
        .groupBy(month_start("invoicedate").alias("month_start"), F.col("description").alias("product_name"))
        .agg(sum_exact("totalamount").alias("revenue"))
    )
    ranked = _ranked_within(sums, "month_start", "revenue", n, "rank_in_month")
    return ranked.orderBy("month_start", "rank_in_month", "product_name")


# Reference SQL (DuckDB) --------------------------------------------------------------
# Ties at the cut are broken by the group keys, ascending, as in the DataFrame version.

_COUNTRY = title_case_sql("country")

TOP_CUSTOMERS_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT customerid AS customer_id, {_COUNTRY} AS country_name,
       CAST(round(sum(totalamount), 2) AS DECIMAL(38,2)) AS total_revenue
FROM customer_sales GROUP BY 1, 2
ORDER BY 3 DESC, 1, 2 LIMIT 10"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT description AS product_name, {_COUNTRY} AS country_name,
       CAST(round(sum(totalamount), 2) AS DECIMAL(38,2)) AS total_revenue
FROM clean_sales GROUP BY 1, 2
ORDER BY 3 DESC, 1, 2 LIMIT 10"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT description AS product_name, {_COUNTRY} AS country_name,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM clean_sales GROUP BY 1, 2
ORDER BY 3 DESC, 1, 2 LIMIT 10"""

TOP_COUNTRIES_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT {_COUNTRY} AS country_name, CAST(round(sum(totalamount), 2) AS DECIMAL(38,2)) AS total_revenue
FROM clean_sales GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""WITH {CLEAN_SALES_CTE},
ranked AS (
    SELECT customerid, country, sum(totalamount) AS rev,
           rank() OVER (PARTITION BY country ORDER BY sum(totalamount) DESC) AS r
    FROM customer_sales GROUP BY customerid, country
)
SELECT customerid AS customer_id, {_COUNTRY} AS country_name,
       CAST(round(rev, 2) AS DECIMAL(38,2)) AS total_revenue, CAST(r AS INTEGER) AS rank_per_country
FROM ranked WHERE r <= 10"""

TOP_PRODUCTS_PER_COUNTRY_SQL = f"""WITH {CLEAN_SALES_CTE},
ranked AS (
    SELECT description, country, sum(totalamount) AS rev,
           rank() OVER (PARTITION BY country ORDER BY sum(totalamount) DESC) AS r
    FROM clean_sales GROUP BY description, country
)
SELECT description AS product_name, {_COUNTRY} AS country_name,
       CAST(round(rev, 2) AS DECIMAL(38,2)) AS total_revenue, CAST(r AS INTEGER) AS rank_per_country
FROM ranked WHERE r <= 10"""

TOP_PRODUCTS_PER_MONTH_SQL = f"""WITH {CLEAN_SALES_CTE},
ranked AS (
    SELECT CAST(date_trunc('month', invoicedate) AS TIMESTAMP) AS month_start, description AS product_name,
           CAST(sum(totalamount) AS DECIMAL(38,3)) AS revenue,
           rank() OVER (PARTITION BY CAST(date_trunc('month', invoicedate) AS TIMESTAMP)
                        ORDER BY sum(totalamount) DESC) AS r
    FROM clean_sales WHERE invoicedate IS NOT NULL GROUP BY 1, 2
)
SELECT month_start, product_name, revenue, CAST(r AS INTEGER) AS rank_in_month
FROM ranked WHERE r <= 10 ORDER BY 1, 4, 2"""
