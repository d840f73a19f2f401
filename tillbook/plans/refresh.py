"""The full refresh: rebuild the clean tables once, then compute and store every report.

The clean sales table is written first and every report reads the stored
copy, so the deduplication shuffle runs once per refresh instead of once per
report.  Reports are stored as Parquet under ``<target>/reports/<name>``, and each
replaces its earlier version once it is complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import cohorts, ltv, rankings, returns, rfm, trends
from tillbook.plans.replace import publish_table
from tillbook.plans.storage import publish_clean_tables
from tillbook.plans.tables import stored_once
from tillbook.schema import SALES_SCHEMA

# The sixteen reports of the refresh: name -> (source table, report function).
REPORTS = {
    "revenue_by_year": ("days", trends.revenue_by_year),
    "revenue_by_calendar_month": ("days", trends.revenue_by_calendar_month),
    "monthly_revenue": ("days", trends.monthly_revenue),
    "revenue_mom_growth": ("days", trends.revenue_mom_growth),
    "revenue_rolling_avg": ("days", trends.revenue_rolling_avg),
    "top_customers": ("known", rankings.top_customers),
    "top_products_by_revenue": ("sales", rankings.top_products_by_revenue),
    "top_products_by_quantity": ("sales", rankings.top_products_by_quantity),
    "top_countries": ("sales", rankings.top_countries),
    "top_customers_per_country": ("known", rankings.top_customers_per_country),
    "return_rate_by_product": ("known", returns.return_rate_by_product),
    "return_rate_by_country": ("known", returns.return_rate_by_country),
    "return_rate_by_product_country": ("known", returns.return_rate_by_product_country),
    "rfm_segment_summary": (
        "orders",
        lambda k: rfm.rfm_segment_summary(rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(k)))),
    ),
    "cohort_retention": ("orders", cohorts.cohort_retention),
    "customer_ltv": ("orders", ltv.customer_ltv),
}


def refresh_reports(raw: DataFrame, terms: DataFrame, target: str) -> DataFrame:
    """Rebuild ``sales`` and ``customer_sales`` under ``target``, store all reports,
    and return one row per stored report with its row count and path."""
    spark: SparkSession = raw.sparkSession
    root = target.rstrip("/")
    sales_path, known_path = publish_clean_tables(raw, terms, f"{root}/sales", f"{root}/customer_sales")
    tables = {
        "sales": spark.read.schema(SALES_SCHEMA).parquet(sales_path),
        "known": spark.read.schema(SALES_SCHEMA).parquet(known_path),
    }
    # Summed once for the reports that need no single lines.
    tables["days"] = stored_once(trends.day_totals(tables["sales"]), "day_totals")
    tables["orders"] = stored_once(ltv.order_totals(tables["known"]), "order_totals")
    summaries = []
    for name, (source, report) in REPORTS.items():
        path = publish_table(report(tables[source]), f"{root}/reports/{name}")
        summaries.append(
            spark.read.parquet(path)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("report"), "rows", F.lit(path).alias("path"))
        )
    return reduce(DataFrame.unionByName, summaries)
