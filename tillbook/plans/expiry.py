"""Removing the customer ids of long-inactive buyers from the stored sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.joins import bounded_broadcast
from tillbook.functions.scalars import with_scalars
from tillbook.operators.cleaning import CLEAN_SALES_CTE, customer_sales
from tillbook.plans.replace import PLACES, current_path, publish_table
from tillbook.schema import SALES_COLUMNS, SALES_SCHEMA

INACTIVE_DAYS = 730


def expired_customers(sales: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """Customers whose latest line, returns included, is more than ``days`` times 24 hours older than the latest of all.

    Customers without a dated line don't expire.
    """
    latest = sales.agg(F.max("invoicedate").alias("_latest"))
    last = customer_sales(sales).groupBy("customerid").agg(F.max("invoicedate").alias("_last"))
    limit = F.col("_latest") - F.make_dt_interval(F.lit(days))
    return with_scalars(last, latest).where(F.col("_last") < limit).select("customerid")


def without_expired_ids(sales: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """All sales lines, with a NULL ``customerid`` on every line of an expired customer."""
    # Not checkpointed: that would keep the very ids that have to go.
    expired = bounded_broadcast(expired_customers(sales, days).withColumn("_expired", F.lit(True)))
    # Anonymous lines stay out of the join: they would all meet in one task.
    known = customer_sales(sales).join(expired, "customerid", "left")
    kept = known.withColumn("customerid", F.when(F.col("_expired").isNull(), F.col("customerid")))
    return kept.select(*SALES_COLUMNS).union(sales.where(F.col("customerid").isNull()).select(*SALES_COLUMNS))


def expire_customers(spark: SparkSession, sales_target: str, known_target: str, days: int = INACTIVE_DAYS) -> str:
    """Rewrite both stored tables without the ids of expired customers; returns the path of the sales.

    ``known_target`` loses the lines of these customers.  A stored table keeps its former version, so
    both tables are written as often as they have versions: afterwards none holds an expired
    id.  The ids are looked up for the first version only, and the others are copies of it.  A run that stops
    halfway is completed by the next one, which changes nothing otherwise.
    """
    rows = without_expired_ids(spark.read.schema(SALES_SCHEMA).parquet(current_path(spark, sales_target)), days)
    for _ in PLACES:
        path = publish_table(rows, sales_target)
        rows = spark.read.schema(SALES_SCHEMA).parquet(path)
        publish_table(customer_sales(rows), known_target)
    return path


# Reference SQL (DuckDB) --------------------------------------------------------------

CUSTOMER_DATA_EXPIRY_SQL = f"""WITH {CLEAN_SALES_CTE},
expired AS (
    SELECT customerid FROM customer_sales GROUP BY 1
    HAVING max(invoicedate) < (SELECT max(invoicedate) FROM clean_sales) - INTERVAL {INACTIVE_DAYS * 24} HOUR
)
SELECT s.* REPLACE (CASE WHEN e.customerid IS NULL THEN s.customerid END AS customerid)
FROM clean_sales s LEFT JOIN expired e USING (customerid)"""
