"""The sales, customer and product tables published together as one release.

A release is one folder with four tables, replaced as a whole (see ``replace``): readers ask for the
current folder once and read all tables from it.  A new release is written beside the current one
and checked; only then do readers get it.  After a failed write or check the former release stays.
A replaced release keeps its place until the next one is written there, so that readers who
have already opened it can finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numeric import sum_exact
from tillbook.operators.cleaning import CLEAN_SALES_SQL, clean_sales, customer_sales
from tillbook.operators.products import PRODUCT_DIMENSION_SQL, product_dimension
from tillbook.operators.profiles import CUSTOMER_DIMENSION_SQL, customer_dimension
from tillbook.plans.replace import current_path, replace_table

RELEASED_TABLES = ("clean_sales", "customer_sales", "product_dimension", "customer_dimension")


class ReleaseError(Exception):
    """The tables of a release do not fit together."""


def _check_keys(lines: DataFrame, table: DataFrame, key: str, name: str) -> None:
    """Stop unless every ``key`` of ``lines`` has exactly one row in ``table``."""
    rows = table.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    wanted = lines.select(key).where(F.col(key).isNotNull()).distinct()
    wrong = wanted.join(rows, key, "left").where(F.coalesce("_rows", F.lit(0)) != 1).limit(5).collect()
    if wrong:
        raise ReleaseError(f"{name} does not have one row for each {key}, such as {[r[key] for r in wrong]}")


def check_release(tables: dict[str, DataFrame]) -> None:
    """Every customer and product of the sales has one row in its own table."""
    _check_keys(tables["customer_sales"], tables["customer_dimension"], "customerid", "customer_dimension")
    _check_keys(tables["clean_sales"], tables["product_dimension"], "stockcode", "product_dimension")


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the release that is current now; all of them come from the same one."""
    path = current_path(spark, root)
    if path is None:
        raise ReleaseError(f"nothing was released at {root}")
    return {name: spark.read.parquet(f"{path}/{name}") for name in RELEASED_TABLES}


def publish_release(raw: DataFrame, terms: DataFrame, root: str) -> str:
    """Build, check and publish a release from raw invoice lines; returns its folder.

    Each table is built from the stored one before it, so the lines are cleaned once.
    """
    spark = raw.sparkSession

    def write(path: str) -> None:
        tables: dict[str, DataFrame] = {}

        def store(name: str, table: DataFrame) -> None:
            table.write.mode("overwrite").parquet(f"{path}/{name}")
            tables[name] = spark.read.schema(table.schema).parquet(f"{path}/{name}")

        store("clean_sales", clean_sales(raw, terms))
        store("customer_sales", customer_sales(tables["clean_sales"]))
        store("product_dimension", product_dimension(tables["clean_sales"]))
        store("customer_dimension", customer_dimension(tables["customer_sales"]))
        check_release(tables)

    return replace_table(spark, root, write)


def release_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and net amount of each released table; products have no amount."""
    zero = F.lit(0).cast("decimal(38,3)")
    net = (F.coalesce("total_revenue", zero) + F.coalesce("returned_amount", zero)).cast("decimal(38,3)")
    amounts = {"clean_sales": F.col("totalamount"), "customer_sales": F.col("totalamount"), "customer_dimension": net}

    def row(name: str) -> DataFrame:
        amount = F.coalesce(sum_exact(amounts[name]), zero) if name in amounts else F.lit(None).cast("decimal(38,3)")
        counted = tables[name].agg(F.count(F.lit(1)).alias("n_rows"), amount.alias("amount"))
        return counted.select(F.lit(name).alias("table_name"), "n_rows", "amount")

    first, *others = (row(name) for name in RELEASED_TABLES)
    for other in others:
        first = first.union(other)
    return first


# Reference SQL (DuckDB) --------------------------------------------------------------

SALES_RELEASE_SQL = f"""WITH customers AS ({CUSTOMER_DIMENSION_SQL}),
products AS ({PRODUCT_DIMENSION_SQL}),
lines AS ({CLEAN_SALES_SQL})
SELECT 'clean_sales' AS table_name, count(*) AS n_rows, CAST(coalesce(sum(totalamount), 0) AS DECIMAL(38,3)) AS amount FROM lines
UNION ALL SELECT 'customer_sales', count(*), coalesce(sum(totalamount), 0) FROM lines WHERE customerid IS NOT NULL
UNION ALL SELECT 'product_dimension', count(*), NULL FROM products
UNION ALL SELECT 'customer_dimension', count(*), coalesce(sum(coalesce(total_revenue, 0) + returned_amount), 0) FROM customers"""
