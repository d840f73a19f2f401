"""Revenue trends over the clean sales table (net of returns, anonymous lines included).

Every report is one partially aggregated group-by; the month-level windows
run on at most one row per month of history, so their single-partition sort
is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numeric import round_half_up_div, sum_exact, unscaled
from tillbook.functions.text import title_case
from tillbook.functions.time import day_of, iso_weekday, month_start
from tillbook.operators.cleaning import CLEAN_SALES_CTE, clean_new_lines, cleaning_ctes, ratio_sql, title_case_sql
from tillbook.schema import RAW_COLUMNS


def day_totals(sales: DataFrame) -> DataFrame:
    """Revenue per invoice day, with the columns that the reports by month and year read from sales lines."""
    day = day_of("invoicedate").cast("timestamp_ntz").alias("invoicedate")
    return sales.groupBy(day).agg(sum_exact("totalamount").alias("totalamount"))


def revenue_by_year(sales: DataFrame) -> DataFrame:
    """Exact net revenue per invoice year; newest first, the undated (NULL) year first."""
    return (
        sales.groupBy(F.year("invoicedate").cast("int").alias("invoice_year"))
        .agg(sum_exact("totalamount").alias("total_revenue"))
        .orderBy(F.col("invoice_year").desc_nulls_first())
    )


def revenue_by_calendar_month(sales: DataFrame) -> DataFrame:
    """Seasonality: net revenue per month number pooled across years, highest first."""
    return (
        sales.groupBy(F.month("invoicedate").cast("int").alias("invoice_month"))
        .agg(sum_exact("totalamount").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("invoice_month").asc_nulls_last())
    )


def _monthly(sales: DataFrame) -> DataFrame:
    return sales.groupBy(month_start("invoicedate").alias("month_start")).agg(
        sum_exact("totalamount").alias("total_revenue")
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue per calendar month that has lines; oldest first, undated last."""
    return _monthly(sales).orderBy(F.col("month_start").asc_nulls_last())


def revenue_mom_growth(sales: DataFrame) -> DataFrame:
    """Growth against the previous month row (however far back), in percent at 2 places.

    The first month is its own predecessor (growth 0.00); a zero predecessor
    gives NULL and a negative one flips the sign.
    """
    w = Window.orderBy(F.col("month_start").asc_nulls_last())
    monthly = _monthly(sales)
    prev = F.coalesce(F.lag("total_revenue").over(w), F.col("total_revenue"))
    with_prev = monthly.withColumn("prev_month_revenue", prev)
    growth = round_half_up_div(
        unscaled(F.col("total_revenue") - F.col("prev_month_revenue"), 3),
        unscaled("prev_month_revenue", 3),
        places=2,
        factor=100,
    )
    return with_prev.withColumn("mom_growth_pct", growth).orderBy(
        F.col("month_start").asc_nulls_last()
    )


def revenue_rolling_avg(sales: DataFrame, periods: int = 3) -> DataFrame:
    """Mean of this month row and up to ``periods - 1`` earlier rows, at 2 places."""
    w = Window.orderBy(F.col("month_start").asc_nulls_last()).rowsBetween(-(periods - 1), 0)
    monthly = _monthly(sales)
    rolled = monthly.select(
        F.col("month_start").alias("Month"),
        F.col("total_revenue").alias("Revenue"),
        F.sum("total_revenue").over(w).alias("_sum"),
        F.count("total_revenue").over(w).alias("_n"),
    )
    return rolled.select(
        "Month",
        "Revenue",
        round_half_up_div("_sum", "_n", places=2, num_scale=3).alias("rolling_3m_avg"),
    ).orderBy(F.col("Month").asc_nulls_last())


def revenue_by_country_month(sales: DataFrame) -> DataFrame:
    """Net revenue and line count per title-cased country and invoice month."""
    return sales.groupBy(
        title_case("country").alias("country_name"), month_start("invoicedate").alias("month_start")
    ).agg(sum_exact("totalamount").alias("total_revenue"), F.count(F.lit(1)).alias("lines"))


def country_mix_shift(sales: DataFrame) -> DataFrame:
    """Each country's share of a month's revenue and its change from the previous month with lines.

    A country without lines in a month is listed with revenue 0 if it had some in the previous
    one, so its loss shows.  The first month is its own predecessor.  Shares are NULL in a month
    whose revenue adds up to 0.
    """
    cells = revenue_by_country_month(sales.where(F.col("invoicedate").isNotNull())).drop("lines")
    # One row per month of history.
    in_order = Window.orderBy("month_start")
    months = cells.groupBy("month_start").agg(sum_exact("total_revenue").alias("_all")).select(
        "month_start",
        "_all",
        F.coalesce(F.lag("_all").over(in_order), F.col("_all")).alias("_all_before"),
        F.lag("month_start").over(in_order).isNull().alias("_first"),
        F.lead("month_start").over(in_order).alias("_next"),
    )
    dated = cells.join(F.broadcast(months), "month_start")
    revenue, none = F.col("total_revenue"), F.lit(0).cast("decimal(38,3)")
    own = dated.select("month_start", "country_name", revenue, F.when(F.col("_first"), revenue).otherwise(none).alias("_before"))
    carried = dated.where(F.col("_next").isNotNull()).select(
        F.col("_next").alias("month_start"), "country_name", none.alias("total_revenue"), revenue.alias("_before")
    )
    both = own.union(carried).groupBy("month_start", "country_name").agg(
        sum_exact("total_revenue").alias("total_revenue"), sum_exact("_before").alias("_before")
    )
    found = both.join(F.broadcast(months.select("month_start", "_all", "_all_before")), "month_start")

    def share(part: str, whole: str):
        return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole).cast("double"))

    change = (100 * (share("total_revenue", "_all") - share("_before", "_all_before"))).cast("decimal(38,12)")
    return found.select(
        "month_start",
        "country_name",
        "total_revenue",
        round_half_up_div(unscaled("total_revenue", 3), unscaled("_all", 3), places=2, factor=100).alias("share_pct"),
        F.round(change, 2).cast("decimal(38,2)").alias("share_change"),
    ).orderBy("month_start", F.col("country_name").asc_nulls_last())


def month_close_restatement(feed: DataFrame, terms: DataFrame) -> DataFrame:
    """Each month's revenue when it closed, now, and the difference that late lines made.

    ``feed`` holds the raw columns and ``ingested_at``.  A line arrives with its first copy, so
    later deliveries of the same line change nothing.  A month closes when the next one begins.
    """
    first_copies = feed.groupBy(*RAW_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))
    clean = clean_new_lines(first_copies, terms).where(F.col("invoicedate").isNotNull())
    month = month_start("invoicedate")
    close = F.add_months(month.cast("date"), 1).cast("timestamp_ntz")
    none = F.lit(0).cast("decimal(38,3)")
    sums = clean.groupBy(month.alias("month_start")).agg(
        F.coalesce(sum_exact(F.when(F.col("ingested_at") < close, F.col("totalamount"))), none).alias("revenue_at_close"),
        sum_exact("totalamount").alias("final_revenue"),
    )
    restated = sums.withColumn("restated_revenue", (F.col("final_revenue") - F.col("revenue_at_close")).cast("decimal(38,3)"))
    pct = round_half_up_div(unscaled("restated_revenue", 3), unscaled("revenue_at_close", 3), places=2, factor=100)
    return restated.withColumn("restated_pct", pct).orderBy("month_start")


def anonymous_revenue_share(sales: DataFrame) -> DataFrame:
    """Each month's net revenue split between known and anonymous buyers."""
    known = F.col("customerid").isNotNull()
    zero = F.lit(0).cast("decimal(38,3)")
    return sales.groupBy(month_start("invoicedate").alias("month_start")).agg(
        sum_exact("totalamount").alias("total_revenue"),
        F.coalesce(sum_exact(F.when(known, F.col("totalamount"))), zero).alias("known_revenue"),
        F.coalesce(sum_exact(F.when(~known, F.col("totalamount"))), zero).alias("anonymous_revenue"),
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue, orders, units and buyers per calendar day; no gaps filled."""
    return (
        sales.where(F.col("invoicedate").isNotNull())
        .groupBy(day_of("invoicedate").alias("invoice_day"))
        .agg(
            sum_exact("totalamount").alias("revenue"),
            F.count_distinct("invoice").alias("orders"),
            F.sum("quantity").cast("long").alias("units"),
            F.count_distinct("customerid").alias("customers"),
        )
        .orderBy("invoice_day")
    )


def weekday_hour_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue and orders by ISO weekday and wall-clock hour, for staffing views."""
    return (
        sales.where(F.col("invoicedate").isNotNull())
        .groupBy(
            iso_weekday("invoicedate").alias("weekday"),
            F.hour("invoicedate").cast("int").alias("hour"),
        )
        .agg(sum_exact("totalamount").alias("revenue"), F.count_distinct("invoice").alias("orders"))
        .orderBy("weekday", "hour")
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

_MONTH = "CAST(date_trunc('month', invoicedate) AS TIMESTAMP)"

REVENUE_BY_YEAR_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT CAST(year(invoicedate) AS INTEGER) AS invoice_year,
       CAST(sum(totalamount) AS DECIMAL(38,3)) AS total_revenue
FROM clean_sales GROUP BY 1 ORDER BY 1 DESC NULLS FIRST"""

REVENUE_BY_CALENDAR_MONTH_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT CAST(month(invoicedate) AS INTEGER) AS invoice_month,
       CAST(sum(totalamount) AS DECIMAL(38,3)) AS total_revenue
FROM clean_sales GROUP BY 1 ORDER BY 2 DESC NULLS FIRST"""

_MONTHLY_CTE = f"""{CLEAN_SALES_CTE},
monthly AS (
    SELECT {_MONTH} AS month_start, CAST(sum(totalamount) AS DECIMAL(38,3)) AS total_revenue
    FROM clean_sales GROUP BY 1
)"""

MONTHLY_REVENUE_SQL = f"WITH {_MONTHLY_CTE} SELECT * FROM monthly ORDER BY month_start NULLS LAST"

REVENUE_MOM_GROWTH_SQL = f"""WITH {_MONTHLY_CTE},
with_prev AS (
    SELECT month_start, total_revenue,
           coalesce(lag(total_revenue) OVER (ORDER BY month_start NULLS LAST), total_revenue)
               AS prev_month_revenue
    FROM monthly
)
SELECT month_start, total_revenue, prev_month_revenue,
       {ratio_sql("(total_revenue - prev_month_revenue) * 1000", "prev_month_revenue * 1000", 2, 100)}
           AS mom_growth_pct
FROM with_prev ORDER BY month_start NULLS LAST"""

REVENUE_ROLLING_AVG_SQL = f"""WITH {_MONTHLY_CTE},
rolled AS (
    SELECT month_start, total_revenue,
           sum(total_revenue) OVER w AS s, count(total_revenue) OVER w AS n
    FROM monthly
    WINDOW w AS (ORDER BY month_start NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT month_start AS "Month", total_revenue AS "Revenue",
       {ratio_sql("s * 1000", "n * 1000", 2)} AS rolling_3m_avg
FROM rolled ORDER BY 1 NULLS LAST"""

REVENUE_BY_COUNTRY_MONTH_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT {title_case_sql("country")} AS country_name, {_MONTH} AS month_start,
       CAST(sum(totalamount) AS DECIMAL(38,3)) AS total_revenue, count(*) AS lines
FROM clean_sales GROUP BY 1, 2"""

ANONYMOUS_REVENUE_SHARE_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT {_MONTH} AS month_start,
       CAST(sum(totalamount) AS DECIMAL(38,3)) AS total_revenue,
       CAST(coalesce(sum(totalamount) FILTER (WHERE customerid IS NOT NULL), 0) AS DECIMAL(38,3)) AS known_revenue,
       CAST(coalesce(sum(totalamount) FILTER (WHERE customerid IS NULL), 0) AS DECIMAL(38,3)) AS anonymous_revenue
FROM clean_sales GROUP BY 1"""

DAILY_REVENUE_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT CAST(invoicedate AS DATE) AS invoice_day,
       CAST(sum(totalamount) AS DECIMAL(38,3)) AS revenue,
       count(DISTINCT invoice) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT customerid) AS customers
FROM clean_sales WHERE invoicedate IS NOT NULL GROUP BY 1 ORDER BY 1"""

WEEKDAY_HOUR_REVENUE_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT CAST(isodow(invoicedate) AS INTEGER) AS weekday, CAST(hour(invoicedate) AS INTEGER) AS hour,
       CAST(sum(totalamount) AS DECIMAL(38,3)) AS revenue, count(DISTINCT invoice) AS orders
FROM clean_sales WHERE invoicedate IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

MONTH_CLOSE_RESTATEMENT_SQL = f"""WITH {cleaning_ctes(
    "SELECT invoice, stockcode, description, quantity, invoicedate, price, customerid, country, "
    "min(ingested_at) AS ingested_at FROM invoice_lines GROUP BY ALL",
    carry="ingested_at,",
)},
sums AS (
    SELECT {_MONTH} AS month_start, CAST(sum(totalamount) AS DECIMAL(38,3)) AS final_revenue,
           CAST(coalesce(sum(totalamount) FILTER (WHERE ingested_at < date_trunc('month', invoicedate) + INTERVAL 1 MONTH), 0)
                AS DECIMAL(38,3)) AS revenue_at_close
    FROM clean_sales WHERE invoicedate IS NOT NULL GROUP BY 1
)
SELECT month_start, revenue_at_close, final_revenue, final_revenue - revenue_at_close AS restated_revenue,
       {ratio_sql("(final_revenue - revenue_at_close) * 1000", "revenue_at_close * 1000", factor=100)} AS restated_pct
FROM sums ORDER BY month_start"""

COUNTRY_MIX_SHIFT_SQL = f"""WITH {CLEAN_SALES_CTE},
cells AS (
    SELECT {_MONTH} AS m, {title_case_sql("country")} AS country_name, sum(totalamount) AS revenue
    FROM clean_sales WHERE invoicedate IS NOT NULL GROUP BY 1, 2
),
months AS (SELECT m, sum(revenue) AS total, coalesce(lag(m) OVER (ORDER BY m), m) AS before FROM cells GROUP BY m),
listed AS (
    SELECT DISTINCT months.m, before, country_name FROM months JOIN cells ON cells.m IN (months.m, months.before)
),
shares AS (
    SELECT l.m, l.country_name, coalesce(c.revenue, 0) AS revenue, t.total, coalesce(p.revenue, 0) AS revenue_before,
           b.total AS total_before
    FROM listed l JOIN months t ON t.m = l.m JOIN months b ON b.m = l.before
    LEFT JOIN cells c ON c.m = l.m AND c.country_name IS NOT DISTINCT FROM l.country_name
    LEFT JOIN cells p ON p.m = l.before AND p.country_name IS NOT DISTINCT FROM l.country_name
)
SELECT m AS month_start, country_name, CAST(revenue AS DECIMAL(38,3)) AS total_revenue,
       {ratio_sql("revenue * 1000", "total * 1000", factor=100)} AS share_pct,
       CASE WHEN total <> 0 AND total_before <> 0 THEN CAST(round(CAST(100 * (CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE)
           - CAST(revenue_before AS DOUBLE) / CAST(total_before AS DOUBLE)) AS DECIMAL(38,12)), 2) AS DECIMAL(38,2)) END AS share_change
FROM shares ORDER BY 1, 2"""
