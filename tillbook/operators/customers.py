"""Per-customer sequences: purchase gaps, country history and return matching.

Each of these follows a customer's lines in time order.  A window partitioned
by customer would put the wholesale account holding a tenth of all lines into
a single task, so the sequences are built on the distributed positions of
``tillbook.functions.ordering`` after reducing lines to distinct points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numeric import round_half_up_div, sum_exact
from tillbook.functions.ordering import (
    POSITION,
    RANGE,
    lag_by_position,
    prefix_max_by_position,
    with_global_position,
)
from tillbook.functions.text import title_case
from tillbook.functions.time import MICROS_PER_DAY, elapsed_micros, month_start, whole_days
from tillbook.operators.cleaning import CLEAN_SALES_CTE, purchases, ratio_sql, title_case_sql


def customer_interpurchase_gaps(known: DataFrame) -> DataFrame:
    """Orders, and mean, median and longest gap in days between a buyer's distinct order times.

    An order time is the earliest invoice time of an invoice.  The median is
    found by position in a global (customer, gap) order, so no customer's gaps
    are ever gathered into one task.
    """
    dated = purchases(known).where(F.col("invoicedate").isNotNull())
    orders = dated.groupBy("customerid", "invoice").agg(F.min("invoicedate").alias("_t"))
    n_orders = orders.groupBy("customerid").agg(F.count(F.lit(1)).alias("n_orders"))

    times = orders.select("customerid", "_t").distinct()
    cid, t = F.col("customerid"), F.col("_t")
    ordered = with_global_position(times, [cid.asc(), t.asc()])
    with_prev = lag_by_position(ordered, ["customerid"], ["_t"])
    gaps = with_prev.where(F.col("prev__t").isNotNull()).select(
        "customerid",
        (elapsed_micros("prev__t", "_t") / MICROS_PER_DAY).cast("double").alias("_gap"),
    )

    stats = gaps.groupBy("customerid").agg(
        F.avg("_gap").alias("mean_gap_days"),
        F.max("_gap").alias("max_gap_days"),
        F.count(F.lit(1)).alias("_k"),
    )
    ranked = with_global_position(gaps, [cid.asc(), F.col("_gap").asc()]).drop(RANGE)
    starts = ranked.groupBy("customerid").agg(F.min(POSITION).alias("_start"))
    bounds = stats.join(starts, "customerid").select(
        "customerid",
        (F.col("_start") + F.floor((F.col("_k") - 1) / 2)).cast("long").alias("_lo"),
        (F.col("_start") + F.floor(F.col("_k") / 2)).cast("long").alias("_hi"),
    )
    middle = ranked.select(POSITION, "_gap")
    lo = bounds.join(middle.withColumnRenamed(POSITION, "_lo").withColumnRenamed("_gap", "_g_lo"), "_lo")
    both = lo.join(middle.withColumnRenamed(POSITION, "_hi").withColumnRenamed("_gap", "_g_hi"), "_hi")
    medians = both.select(
        "customerid", ((F.col("_g_lo") + F.col("_g_hi")) / 2).cast("double").alias("median_gap_days")
    )
    return (
        n_orders.join(stats.drop("_k"), "customerid", "left")
        .join(medians, "customerid", "left")
        .select("customerid", "n_orders", "mean_gap_days", "median_gap_days", "max_gap_days")
    )


def repeat_purchase_rate_by_cohort(known: DataFrame, days: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Share of each acquisition cohort whose second order came within ``days`` days of the first."""
    dated = purchases(known).where(F.col("invoicedate").isNotNull())
    orders = dated.groupBy("customerid", "invoice").agg(F.min("invoicedate").alias("_t"))
    first = orders.groupBy("customerid").agg(F.min(F.struct("_t", "invoice")).alias("_first"))
    other = F.when(F.col("invoice") != F.col("_first.invoice"), F.col("_t"))
    customers = orders.join(first, "customerid").groupBy("customerid").agg(
        F.min("_first._t").alias("_start"), F.min(other).alias("_second")
    )
    gap = elapsed_micros("_start", "_second")
    counts = customers.groupBy(month_start("_start").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *(F.count(F.when(gap <= d * MICROS_PER_DAY, 1)).alias(f"_within_{d}") for d in days),
    )
    rates = [round_half_up_div(f"_within_{d}", "cohort_size", places=2, factor=100).alias(f"repeat_{d}d_pct") for d in days]
    return counts.select("cohort_month", "cohort_size", *rates).orderBy("cohort_month")


def customer_reactivation(known: DataFrame, inactive_days: int = 90) -> DataFrame:
    """Customers who bought again after ``inactive_days`` days or more, per month, and what they spent in it."""
    dated = purchases(known).where(F.col("invoicedate").isNotNull())
    times = dated.select("customerid", F.col("invoicedate").alias("_t")).distinct()
    ordered = with_global_position(times, [F.col("customerid").asc(), F.col("_t").asc()])
    gap = elapsed_micros("prev__t", "_t")
    back = (
        lag_by_position(ordered, ["customerid"], ["_t"])
        .where(gap >= inactive_days * MICROS_PER_DAY)
        .select("customerid", month_start("_t").alias("month_start"))
        .distinct()
    )
    spent = dated.groupBy("customerid", month_start("invoicedate").alias("month_start")).agg(
        sum_exact("totalamount").alias("_revenue")
    )
    return (
        back.join(spent, ["customerid", "month_start"])
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("reactivated_customers"), sum_exact("_revenue").alias("reactivated_revenue"))
        .orderBy("month_start")
    )


def customer_country_history(known: DataFrame) -> DataFrame:
    """Slowly changing dimension: the periods in which each buyer bought from one country.

    Lines are ordered by time, equal times by country; consecutive lines with
    the same (trimmed, title-cased) country form a period, and going back to
    an earlier country opens a new one.  Periods come from two global orders
    (see ``price_changes``); each period ends where the next one starts.
    """
    points = (
        known.where(F.col("invoicedate").isNotNull())
        .select("customerid", "invoicedate", F.trim(title_case("country")).alias("country_name"))
        .distinct()
    )
    cid, ts, cn = F.col("customerid"), F.col("invoicedate"), F.col("country_name")
    by_time = with_global_position(points, [cid.asc(), ts.asc(), cn.asc_nulls_first()])
    by_time = by_time.withColumnRenamed(POSITION, "_p_time").drop(RANGE)
    by_country = with_global_position(by_time, [cid.asc(), cn.asc_nulls_first(), ts.asc()])
    runs = by_country.withColumn("_run", F.col("_p_time") - F.col(POSITION))
    periods = runs.groupBy("customerid", "country_name", "_run").agg(
        F.min("invoicedate").alias("valid_from")
    )
    ordered = with_global_position(
        periods.drop("_run"), [cid.asc(), F.col("valid_from").asc(), cn.asc_nulls_first()]
    )
    nxt = lag_by_position(ordered, ["customerid"], ["valid_from"], prefix="next_", offset=-1)
    return nxt.select(
        "customerid",
        "country_name",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        F.col("next_valid_from").isNull().alias("is_current"),
    )


def return_to_purchase_match(known: DataFrame) -> DataFrame:
    """Match each returned line to the buyer's latest earlier purchase of the same product.

    Purchases and returns of a (customer, product) are merged into one global
    time order, purchases before returns at equal times and, among purchases at
    one time, the smallest invoice last.  The match of a return is then the
    running maximum of purchase positions, checked to share the return's key.
    """
    base = known.where(F.col("invoicedate").isNotNull() & F.col("stockcode").isNotNull())
    buys = (
        base.where(F.col("is_return") == 0)
        .groupBy("customerid", "stockcode", "invoicedate")
        .agg(F.min("invoice").alias("invoice"))
        .select("customerid", "stockcode", "invoicedate", "invoice", F.lit(0).alias("_kind"),
                F.lit(None).cast("int").alias("quantity"))
    )
    rets = base.where(F.col("is_return") == 1).select(
        "customerid", "stockcode", "invoicedate", "invoice", F.lit(1).alias("_kind"), "quantity"
    )
    events = buys.unionByName(rets)
    order = [
        F.col("customerid").asc(),
        F.col("stockcode").asc(),
        F.col("invoicedate").asc(),
        F.col("_kind").asc(),
        F.col("invoice").asc(),
        F.col("quantity").asc(),
    ]
    ranked = with_global_position(events, order)
    scanned = prefix_max_by_position(
        ranked.withColumn("_buy_pos", F.when(F.col("_kind") == 0, F.col(POSITION))),
        "_buy_pos",
        "_match_pos",
    )
    returns_only = scanned.where(F.col("_kind") == 1)
    buy_rows = ranked.where(F.col("_kind") == 0).select(
        F.col(POSITION).alias("_match_pos"),
        F.col("customerid").alias("_m_cust"),
        F.col("stockcode").alias("_m_code"),
        F.col("invoice").alias("_m_invoice"),
        F.col("invoicedate").alias("_m_date"),
    )
    joined = returns_only.join(buy_rows, "_match_pos", "left")
    same = (F.col("_m_cust") == F.col("customerid")) & (F.col("_m_code") == F.col("stockcode"))
    p_inv = F.when(same, F.col("_m_invoice"))
    p_date = F.when(same, F.col("_m_date"))
    return joined.select(
        "customerid",
        "stockcode",
        F.col("invoice").alias("return_invoice"),
        F.col("invoicedate").alias("return_date"),
        F.col("quantity").alias("return_quantity"),
        p_inv.alias("purchase_invoice"),
        p_date.alias("purchase_date"),
        whole_days(p_date, F.col("invoicedate")).alias("days_to_return"),
    )


def approx_distinct_products_by_country(sales: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct products and buyers per title-cased country, with exact line counts."""
    return sales.groupBy(title_case("country").alias("country_name")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("description", rsd).alias("n_products"),
        F.approx_count_distinct("customerid", rsd).alias("n_customers"),
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

CUSTOMER_INTERPURCHASE_GAPS_SQL = f"""WITH {CLEAN_SALES_CTE},
dated AS (SELECT * FROM purchases WHERE invoicedate IS NOT NULL),
orders AS (SELECT customerid, invoice, min(invoicedate) AS t FROM dated GROUP BY 1, 2),
n AS (SELECT customerid, count(*) AS n_orders FROM orders GROUP BY 1),
times AS (SELECT DISTINCT customerid, t FROM orders),
gaps AS (
    SELECT customerid,
           (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY customerid ORDER BY t))) / 86400000000.0 AS gap
    FROM times
),
s AS (
    SELECT customerid, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days, max(gap) AS max_gap_days
    FROM gaps WHERE gap IS NOT NULL GROUP BY 1
)
SELECT n.customerid, n.n_orders, CAST(s.mean_gap_days AS DOUBLE) AS mean_gap_days,
       CAST(s.median_gap_days AS DOUBLE) AS median_gap_days, CAST(s.max_gap_days AS DOUBLE) AS max_gap_days
FROM n LEFT JOIN s USING (customerid)"""

_COUNTRY_NAME_SQL = title_case_sql("country")

CUSTOMER_COUNTRY_HISTORY_SQL = f"""WITH {CLEAN_SALES_CTE},
points AS (
    SELECT DISTINCT customerid, invoicedate, trim({_COUNTRY_NAME_SQL}) AS country_name
    FROM customer_sales WHERE invoicedate IS NOT NULL
),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY invoicedate, country_name NULLS FIRST)
            - row_number() OVER (PARTITION BY customerid, country_name ORDER BY invoicedate) AS run
    FROM points
),
periods AS (SELECT customerid, country_name, min(invoicedate) AS valid_from FROM marked GROUP BY 1, 2, run)
SELECT customerid, country_name, valid_from,
       lead(valid_from) OVER (PARTITION BY customerid ORDER BY valid_from, country_name NULLS FIRST) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customerid ORDER BY valid_from, country_name NULLS FIRST) IS NULL
           AS is_current
FROM periods"""

RETURN_TO_PURCHASE_MATCH_SQL = f"""WITH {CLEAN_SALES_CTE},
base AS (SELECT * FROM customer_sales WHERE invoicedate IS NOT NULL AND stockcode IS NOT NULL),
rets AS (SELECT * FROM base WHERE is_return = 1),
buys AS (SELECT customerid, stockcode, invoicedate, min(invoice) AS invoice FROM base WHERE is_return = 0 GROUP BY 1, 2, 3)
SELECT r.customerid, r.stockcode, r.invoice AS return_invoice, r.invoicedate AS return_date,
       r.quantity AS return_quantity, b.invoice AS purchase_invoice, b.invoicedate AS purchase_date,
       CAST((epoch_us(r.invoicedate) - epoch_us(b.invoicedate)) // 86400000000 AS INTEGER) AS days_to_return
FROM rets r ASOF LEFT JOIN buys b
  ON r.customerid = b.customerid AND r.stockcode = b.stockcode AND r.invoicedate >= b.invoicedate"""

_DATED_PURCHASES = f"""{CLEAN_SALES_CTE},
dated AS (
    SELECT * FROM clean_sales WHERE customerid IS NOT NULL AND is_return = 0 AND invoicedate IS NOT NULL
)"""

_WITHIN_SQL = ", ".join(
    f"{ratio_sql(f'count(*) FILTER (gap <= {d} * 86400000000)', 'count(*)', factor=100)} AS repeat_{d}d_pct" for d in (30, 60, 90)
)

REPEAT_PURCHASE_RATE_BY_COHORT_SQL = f"""WITH {_DATED_PURCHASES},
orders AS (SELECT customerid, invoice, min(invoicedate) AS t FROM dated GROUP BY customerid, invoice),
numbered AS (SELECT customerid, t, row_number() OVER (PARTITION BY customerid ORDER BY t) AS n FROM orders),
buyers AS (
    SELECT a.t AS first, epoch_us(b.t) - epoch_us(a.t) AS gap
    FROM numbered a LEFT JOIN numbered b ON b.customerid = a.customerid AND b.n = 2 WHERE a.n = 1
)
SELECT CAST(date_trunc('month', first) AS TIMESTAMP) AS cohort_month, count(*) AS cohort_size, {_WITHIN_SQL}
FROM buyers GROUP BY cohort_month"""

CUSTOMER_REACTIVATION_SQL = f"""WITH {_DATED_PURCHASES},
gaps AS (
    SELECT customerid, invoicedate AS t, lag(invoicedate) OVER (PARTITION BY customerid ORDER BY invoicedate) AS p FROM dated
),
back AS (
    SELECT DISTINCT customerid, date_trunc('month', t) AS m FROM gaps WHERE epoch_us(t) - epoch_us(p) >= 90 * 86400000000
)
SELECT CAST(m AS TIMESTAMP) AS month_start, count(DISTINCT customerid) AS reactivated_customers,
       CAST(sum(totalamount) AS DECIMAL(38,3)) AS reactivated_revenue
FROM back JOIN dated USING (customerid) WHERE date_trunc('month', invoicedate) = m GROUP BY m"""
