"""Feed-quality reports over raw lines: country spellings, lateness and batch health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, elapsed_micros, month_start
from tillbook.operators.cleaning import gather_equal_lines
from tillbook.schema import RAW_COLUMNS


def country_variants_report(raw: DataFrame) -> DataFrame:
    """Raw country spellings folded onto a trimmed, lower-cased key, with line counts.

    Lines are counted per raw spelling first; the window then runs over the
    handful of distinct spellings only.
    """
    per_value = raw.groupBy(F.col("country").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    keyed = per_value.withColumn("country_key", F.lower(F.trim("raw_country")))
    w = Window.partitionBy("country_key")
    return keyed.select(
        "country_key",
        "raw_country",
        "n_lines",
        F.count("raw_country").over(w).alias("n_variants"),
    ).orderBy(F.col("country_key").asc_nulls_last(), F.col("raw_country").asc_nulls_last())


def late_arrivals_by_month(feed: DataFrame, lateness_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Per invoice month: lines, lines ingested more than a day after their invoice time,
    and the largest delay in whole seconds (floor; negative allowed)."""
    delay = elapsed_micros("invoicedate", "ingested_at")
    agg = (
        feed.where(F.col("invoicedate").isNotNull())
        .groupBy(month_start("invoicedate").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(delay > lateness_micros, 1)).alias("late_lines"),
            F.max(delay).alias("_max_delay"),
        )
    )
    m = F.col("_max_delay")
    seconds = ((m - F.pmod(m, F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND).cast("long")
    return agg.select("month_start", "lines", "late_lines", seconds.alias("max_delay_seconds"))


def batch_quality_metrics(feed: DataFrame) -> DataFrame:
    """Per delivered batch, the count of lines failing each validation.

    Lines are first grouped on (batch, eight raw columns): equal lines share
    every flag, so the second aggregation weighs each group by its copies and
    gets the within-batch duplicate count for free.
    """
    groups = gather_equal_lines(feed).groupBy("batch_id", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    c = F.col("_copies")

    def weighted(cond):
        return F.sum(F.when(cond, c).otherwise(0)).cast("long")

    return (
        groups.groupBy("batch_id")
        .agg(
            F.sum(c).cast("long").alias("n_lines"),
            weighted(F.col("invoicedate").isNull()).alias("null_invoicedate"),
            weighted(F.col("customerid").isNull()).alias("null_customerid"),
            weighted(F.col("price").isNull() | (F.col("price") <= 0)).alias("bad_price"),
            weighted(F.col("quantity").isNull() | (F.col("quantity") == 0)).alias("bad_quantity"),
            weighted(F.col("description").isNull() | (F.trim("description") == "")).alias(
                "blank_description"
            ),
            (F.sum(c) - F.count(F.lit(1))).cast("long").alias("duplicate_lines"),
        )
        .orderBy("batch_id")
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

COUNTRY_VARIANTS_REPORT_SQL = """
WITH v AS (SELECT country AS raw_country, count(*) AS n_lines FROM invoice_lines GROUP BY 1)
SELECT lower(trim(raw_country)) AS country_key, raw_country, n_lines,
       count(raw_country) OVER (PARTITION BY lower(trim(raw_country))) AS n_variants
FROM v ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

LATE_ARRIVALS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', invoicedate) AS TIMESTAMP) AS month_start, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(invoicedate) > 86400000000) AS late_lines,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(invoicedate)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM invoice_lines WHERE invoicedate IS NOT NULL GROUP BY 1"""

BATCH_QUALITY_METRICS_SQL = """
SELECT batch_id, count(*) AS n_lines,
       count(*) FILTER (WHERE invoicedate IS NULL) AS null_invoicedate,
       count(*) FILTER (WHERE customerid IS NULL) AS null_customerid,
       count(*) FILTER (WHERE price IS NULL OR price <= 0) AS bad_price,
       count(*) FILTER (WHERE quantity IS NULL OR quantity = 0) AS bad_quantity,
       count(*) FILTER (WHERE description IS NULL OR trim(description) = '') AS blank_description,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT l2.invoice, l2.stockcode, l2.description,
                   l2.quantity, l2.invoicedate, l2.price, l2.customerid, l2.country
                   FROM invoice_lines l2 WHERE l2.batch_id = l.batch_id)) AS duplicate_lines
FROM invoice_lines l GROUP BY batch_id ORDER BY batch_id"""
