"""What sold goods cost, from the product master's history, and the margin per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.joins import bounded_broadcast
from tillbook.functions.numeric import round_half_up_div, sum_exact
from tillbook.functions.ordering import lag_by_position, with_global_position
from tillbook.functions.scalars import with_scalars
from tillbook.functions.time import month_start
from tillbook.operators.cleaning import CLEAN_SALES_CTE, ratio_sql
from tillbook.schema import SALES_COLUMNS
from tillbook.session import checkpoint_dir

MASTER_COLUMNS = ["department", "category", "unit_cost"]


def revision_periods(revisions: DataFrame) -> DataFrame:
    """When each product revision holds: from ``valid_from`` up to, not including, ``valid_to`` (NULL: still holds).

    Of revisions of one product from the same time, the largest ``revision_id`` holds.  Rows without a
    product or time hold never.
    """
    dated = revisions.where(F.col("stockcode").isNotNull() & F.col("valid_from").isNotNull())
    latest = F.max_by(F.struct(*MASTER_COLUMNS), F.struct("revision_id", *MASTER_COLUMNS)).alias("_master")
    one = dated.groupBy("stockcode", "valid_from").agg(latest).select("stockcode", "valid_from", "_master.*")
    ordered = with_global_position(one, [F.col("stockcode").asc(), F.col("valid_from").asc()])
    following = lag_by_position(ordered, ["stockcode"], ["valid_from"], prefix="_next_", offset=-1)
    return following.select("stockcode", "valid_from", F.col("_next_valid_from").alias("valid_to"), *MASTER_COLUMNS)


def costed_sales(sales: DataFrame, revisions: DataFrame, dated: DataFrame | None = None) -> DataFrame:
    """Every sales line with its product's department, category and unit cost at the time of sale, its cost and margin.

    A period is repeated for each month of sales that it touches, so a line meets only its product's
    revisions of its own month, and a popular product's lines are spread by month.  Lines without a
    date or a revision stay, with NULLs; a cost that the revision doesn't state isn't taken from
    an earlier one.

    The months are those between the first and last ``invoicedate`` of ``dated``, which must cover those of ``sales``
    (the default).  Give the lines that ``sales`` are cleaned from, so that they aren't cleaned for their dates alone.
    """
    checkpoint_dir(sales.sparkSession)
    month = month_start("invoicedate")
    # One row, read from the lines once.
    history = (sales if dated is None else dated).agg(F.min(month).alias("_first"), F.max(month).alias("_last")).checkpoint(eager=True)
    start = F.greatest(month_start("valid_from"), F.col("_first"))
    end = F.least(month_start("valid_to"), F.col("_last"))
    months = F.when(start <= end, F.sequence(start.cast("date"), end.cast("date"), F.expr("interval 1 month")))
    periods = with_scalars(revision_periods(revisions), history).select(
        F.col("stockcode").alias("_code"), F.explode(months).alias("_month"), "valid_from", "valid_to", *MASTER_COLUMNS
    )
    sold = F.col("invoicedate")
    match = (
        (F.col("stockcode") == F.col("_code"))
        & (month_start("invoicedate").cast("date") == F.col("_month"))
        & (sold >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (sold < F.col("valid_to")))
    )
    cost = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost")).cast("decimal(23,3)")
    return (
        sales.join(bounded_broadcast(periods), match, "left")
        .select(*SALES_COLUMNS, *MASTER_COLUMNS, cost.alias("cost_amount"))
        .withColumn("margin", (F.col("totalamount") - F.col("cost_amount")).cast("decimal(24,3)"))
    )


def margin_by_category(costed: DataFrame) -> DataFrame:
    """Revenue, cost, margin and buyers per month for each category, each department and the whole range.

    The lines are first summed per customer and category, so that the three levels and the distinct
    buyers are taken from those sums.  Lines without a department or category form groups of their own.
    """
    known_cost = F.when(F.col("unit_cost").isNotNull(), F.col("totalamount"))
    names = [month_start("invoicedate").alias("month_start"), "department", "category"]
    per_customer = costed.groupBy(*names, "customerid").agg(
        sum_exact("totalamount").alias("_revenue"), sum_exact(known_cost).alias("_costed"), sum_exact("cost_amount").alias("_cost")
    )
    keys = [F.col(c) for c in ("month_start", "department", "category")]
    zero = F.lit(0).cast("decimal(38,3)")
    levels = per_customer.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.grouping_id().alias("_level"),
        sum_exact("_revenue").alias("revenue"),
        F.coalesce(sum_exact("_costed"), zero).alias("costed_revenue"),
        F.coalesce(sum_exact("_cost"), zero).alias("cost"),
        F.count_distinct("customerid").alias("buyers"),
    )
    level = F.when(F.col("_level") == 0, "category").when(F.col("_level") == 1, "department").otherwise("all")
    margin = (F.col("costed_revenue") - F.col("cost")).cast("decimal(38,3)")
    return levels.withColumn("margin", margin).select(
        "month_start",
        level.alias("level"),
        "department",
        "category",
        "revenue",
        "costed_revenue",
        "cost",
        "margin",
        round_half_up_div("margin", "costed_revenue", 2, num_scale=3, den_scale=3, factor=100).alias("margin_pct"),
        "buyers",
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

_COSTED_CTE = f"""{CLEAN_SALES_CTE},
master AS (
    SELECT * FROM product_revisions
    QUALIFY row_number() OVER (PARTITION BY stockcode, valid_from ORDER BY revision_id DESC) = 1
),
costed AS (
    SELECT s.*, m.department, m.category, m.unit_cost,
           CAST(CAST(s.quantity AS DECIMAL(10,0)) * m.unit_cost AS DECIMAL(23,3)) AS cost_amount
    FROM clean_sales s ASOF LEFT JOIN master m ON s.stockcode = m.stockcode AND s.invoicedate >= m.valid_from
)"""

COSTED_SALES_SQL = f"""WITH {_COSTED_CTE}
SELECT *, CAST(totalamount - cost_amount AS DECIMAL(24,3)) AS margin FROM costed"""

MARGIN_BY_CATEGORY_SQL = f"""WITH {_COSTED_CTE},
levels AS (
    SELECT CAST(date_trunc('month', invoicedate) AS TIMESTAMP) AS month_start, l.level,
           CASE WHEN l.level <> 'all' THEN department END AS department,
           CASE WHEN l.level = 'category' THEN category END AS category,
           sum(totalamount) AS revenue,
           coalesce(sum(totalamount) FILTER (unit_cost IS NOT NULL), 0) AS costed_revenue,
           coalesce(sum(cost_amount), 0) AS cost, count(DISTINCT customerid) AS buyers
    FROM costed, (VALUES ('category'), ('department'), ('all')) l(level)
    GROUP BY 1, 2, 3, 4
)
SELECT month_start, level, department, category, revenue, costed_revenue, cost, costed_revenue - cost AS margin,
       {ratio_sql("(costed_revenue - cost) * 1000", "costed_revenue * 1000", 2, 100)} AS margin_pct, buyers
FROM levels"""
