"""Customer tables for campaigns and models: one row per customer, and one per customer and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numeric import sum_exact
from tillbook.functions.scalars import with_scalars
from tillbook.functions.text import title_case
from tillbook.functions.time import month_start
from tillbook.operators.cleaning import purchases, title_case_sql
from tillbook.operators.cohorts import customer_cohorts
from tillbook.operators.ltv import LTV_CTE, customer_ltv, customer_order_summary, order_totals
from tillbook.operators.rfm import rfm_ctes, rfm_metrics, rfm_scores, rfm_segments
from tillbook.plans.tables import stored_once


def _or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0).cast("decimal(38,3)"))


def home_countries(known: DataFrame) -> DataFrame:
    """Each customer's country with the most lines (ties: the smallest name), and the amount returned.

    Lines are counted per customer and country before they meet in one group.
    """
    returned = F.when(F.col("is_return") == 1, F.col("totalamount"))
    per_country = known.groupBy("customerid", title_case("country").alias("country_name")).agg(
        F.count(F.lit(1)).alias("_lines"), sum_exact(returned).alias("_returned")
    )
    # min_by passes over rows whose order is NULL: those without a country.
    rank = F.when(F.col("country_name").isNotNull(), F.struct((-F.col("_lines")).alias("n"), F.col("country_name")))
    return per_country.groupBy("customerid").agg(
        F.min_by("country_name", rank).alias("country_name"),
        _or_zero(sum_exact("_returned")).alias("returned_amount"),
    )


def customer_dimension(known: DataFrame) -> DataFrame:
    """One row per known customer: home country, cohort, segment, orders, revenue, lifetime value and returns.

    Customers who only returned goods have NULLs for all that comes from purchases.
    """
    orders = stored_once(order_totals(known), "order_totals")
    segments = rfm_segments(rfm_scores(rfm_metrics(orders))).select("customerid", "segment")
    return (
        home_countries(known)
        .join(customer_cohorts(orders), "customerid", "left")
        .join(segments, "customerid", "left")
        .join(customer_order_summary(orders), "customerid", "left")
        .join(customer_ltv(orders).select("customerid", "estimated_ltv"), "customerid", "left")
        .select(
            "customerid",
            "country_name",
            "cohort_month",
            "segment",
            "total_orders",
            "total_revenue",
            "first_purchase",
            "last_purchase",
            "estimated_ltv",
            "returned_amount",
        )
    )


def customer_month_history(known: DataFrame) -> DataFrame:
    """Orders, revenue and returns of every buyer for every month since the first purchase, quiet months included.

    Lines are summed per customer, invoice and month first; the running sums then go over months, of
    which a customer has no more than the calendar.  Returns outside these months count nowhere.
    """
    month = month_start("invoicedate").alias("month_start")
    dated = known.where(F.col("invoicedate").isNotNull())
    per_invoice = purchases(dated).groupBy("customerid", "invoice", month).agg(sum_exact("totalamount").alias("revenue"))
    keys = ["customerid", "month_start"]
    bought = per_invoice.groupBy(*keys).agg(F.count("invoice").alias("orders"), sum_exact("revenue").alias("revenue"))
    first = per_invoice.groupBy("customerid", "invoice").agg(F.min("month_start").alias("month_start"))
    started = first.groupBy(*keys).agg(F.count("invoice").alias("_new_orders"))
    returned = dated.where("is_return = 1").groupBy("customerid", month).agg(sum_exact("totalamount").alias("returned_amount"))

    latest = purchases(dated).agg(F.max(month).alias("_last"))
    months = F.sequence(F.col("_first").cast("date"), F.col("_last").cast("date"), F.expr("interval 1 month"))
    begun = purchases(dated).groupBy("customerid").agg(F.min(month).alias("_first"))
    calendar = with_scalars(begun, latest).select("customerid", F.explode(months.cast("array<timestamp_ntz>")).alias("month_start"))

    so_far = Window.partitionBy("customerid").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    number = F.year("month_start") * 12 + F.month("month_start")
    last_bought = F.max(F.when(F.col("orders").isNotNull(), number)).over(so_far)
    return (
        calendar.join(bought, keys, "left")
        .join(started, keys, "left")
        .join(returned, keys, "left")
        .select(
            *keys,
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            _or_zero("revenue").alias("revenue"),
            _or_zero("returned_amount").alias("returned_amount"),
            F.coalesce(F.sum("_new_orders").over(so_far), F.lit(0)).cast("long").alias("orders_to_date"),
            F.sum("revenue").over(so_far).cast("decimal(38,3)").alias("revenue_to_date"),
            (number - last_bought).cast("int").alias("months_since_purchase"),
        )
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

CUSTOMER_DIMENSION_SQL = f"""WITH {LTV_CTE},{rfm_ctes("purchases")},
countries AS (
    SELECT customerid, {title_case_sql("country")} AS country_name, count(*) AS n
    FROM customer_sales WHERE country IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY n DESC, country_name) = 1
),
everyone AS (
    SELECT customerid, coalesce(sum(totalamount) FILTER (is_return = 1), 0) AS returned_amount
    FROM customer_sales GROUP BY 1
)
SELECT e.customerid, c.country_name, h.cohort_month, s.segment, o.total_orders, o.total_revenue,
       o.first_purchase, o.last_purchase, l.estimated_ltv, e.returned_amount
FROM everyone e LEFT JOIN countries c USING (customerid) LEFT JOIN customer_cohorts h USING (customerid)
LEFT JOIN rfm_segments s USING (customerid) LEFT JOIN customer_order_summary o USING (customerid)
LEFT JOIN customer_ltv l USING (customerid)"""

CUSTOMER_MONTH_HISTORY_SQL = f"""WITH {LTV_CTE},
bought AS (SELECT *, date_trunc('month', invoicedate) AS m FROM purchases WHERE invoicedate IS NOT NULL),
calendar AS (
    SELECT customerid, unnest(generate_series(min(m), (SELECT max(m) FROM bought), INTERVAL 1 MONTH)) AS m
    FROM bought GROUP BY customerid
),
sent_back AS (
    SELECT customerid, date_trunc('month', invoicedate) AS m, sum(totalamount) AS amount
    FROM customer_sales WHERE is_return = 1 GROUP BY 1, 2
)
SELECT c.customerid, CAST(c.m AS TIMESTAMP) AS month_start,
       count(DISTINCT b.invoice) FILTER (b.m = c.m) AS orders,
       coalesce(sum(b.totalamount) FILTER (b.m = c.m), 0) AS revenue,
       coalesce(any_value(r.amount), 0) AS returned_amount,
       count(DISTINCT b.invoice) AS orders_to_date,
       sum(b.totalamount) AS revenue_to_date,
       date_diff('month', max(b.m), c.m) AS months_since_purchase
FROM calendar c JOIN bought b ON b.customerid = c.customerid AND b.m <= c.m
LEFT JOIN sent_back r ON r.customerid = c.customerid AND r.m = c.m
GROUP BY c.customerid, c.m"""
