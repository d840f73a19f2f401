"""Product views: the product table, catalogue conflicts, price history and basket analysis."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.joins import bounded_broadcast
from tillbook.functions.numeric import sum_exact
from tillbook.functions.ordering import POSITION, RANGE, running, with_global_position
from tillbook.functions.scalars import with_scalars
from tillbook.functions.time import month_start
from tillbook.operators.cleaning import CLEAN_SALES_CTE
from tillbook.plans.tables import stored_once
from tillbook.session import checkpoint_dir


def product_dimension(sales: DataFrame) -> DataFrame:
    """One row per stock code: its usual description, description count, price range,
    activity span and line count.

    Two aggregation levels and no join: (code, description) groups first, then
    the code keeps the description with the most lines (ties to the smallest in
    code-point order) through ``min_by`` on (-lines, description).
    """
    pairs = (
        sales.where(F.col("stockcode").isNotNull())
        .groupBy("stockcode", "description")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("price").alias("_min_price"),
            F.max("price").alias("_max_price"),
            F.min("invoicedate").alias("_first"),
            F.max("invoicedate").alias("_last"),
        )
    )
    return pairs.groupBy("stockcode").agg(
        F.min_by("description", F.struct((-F.col("_n")).alias("n"), F.col("description"))).alias(
            "description"
        ),
        F.count(F.lit(1)).alias("n_descriptions"),
        F.min("_min_price").alias("min_price"),
        F.max("_max_price").alias("max_price"),
        F.min("_first").alias("first_sold"),
        F.max("_last").alias("last_sold"),
        F.sum("_n").cast("long").alias("n_lines"),
    )


def product_abc_classes(sales: DataFrame, a_share: Decimal = Decimal("0.8"), b_share: Decimal = Decimal("0.95")) -> DataFrame:
    """Class products by the share of net revenue that the better-selling products before them hold.

    Below ``a_share`` a product is ``A``, below ``b_share`` ``B``, else ``C``; products that earned
    nothing are always ``C``.  Shares count negative revenue as 0.  The order and its running sum
    spread over all tasks.
    """
    earned = sales.groupBy(F.col("description").alias("product_name")).agg(sum_exact("totalamount").alias("revenue"))
    gain = F.greatest(F.col("revenue"), F.lit(0).cast("decimal(38,3)"))
    ranked = with_global_position(earned.withColumn("_gain", gain), [F.col("revenue").desc(), F.col("product_name").asc()])
    summed = running(ranked, [], "_gain", "_upto").withColumn("_upto", F.col("_upto").cast("decimal(38,3)"))
    totals = with_scalars(summed, ranked.agg(sum_exact("_gain").alias("_total")))

    def below(share: Decimal):
        # Whole thousandths on both sides keep the comparison exact.
        digits = -min(0, share.as_tuple().exponent)
        before = ((F.col("_upto") - F.col("_gain")) * 1000).cast("decimal(38,0)")
        total = (F.col("_total") * 1000).cast("decimal(38,0)")
        return (before * F.lit(10**digits)).cast("decimal(38,0)") < (total * F.lit(int(share.scaleb(digits)))).cast("decimal(38,0)")

    group = F.when(F.col("revenue") <= 0, "C").when(below(a_share), "A").when(below(b_share), "B").otherwise("C")
    share = F.when(F.col("_total") > 0, F.col("_upto").cast("double") / F.col("_total").cast("double"))
    classed = totals.select(POSITION, "product_name", "revenue", share.alias("cumulative_share"), group.alias("abc_class"))
    return classed.orderBy(POSITION).drop(POSITION)


def product_description_conflicts(sales: DataFrame) -> DataFrame:
    """(code, description) pairs where the code has several descriptions or the
    description several codes, for catalogue cleanup."""
    pairs = (
        sales.where(F.col("stockcode").isNotNull())
        .groupBy("stockcode", "description")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    per_code = pairs.groupBy("stockcode").agg(F.count(F.lit(1)).alias("code_variants"))
    per_desc = pairs.groupBy("description").agg(F.count(F.lit(1)).alias("description_variants"))
    return (
        pairs.join(per_code, "stockcode")
        .join(per_desc, "description")
        .where((F.col("code_variants") > 1) | (F.col("description_variants") > 1))
        .select("stockcode", "description", "n_lines", "code_variants", "description_variants")
    )


def price_changes(sales: DataFrame) -> DataFrame:
    """Each product's price history: one row per run of consecutive lines at one price.

    Lines are ordered by invoice time, equal times by price.  Runs are found
    with two global orders over distinct (code, time, price) points: in
    (code, time, price) order and in (code, price, time) order, the difference
    of the two positions is constant along a run and grows between runs of the
    same price.  Both orders are range-partitioned, so a best-selling product
    is spread over many tasks rather than one window partition.
    """
    points = (
        sales.where(
            (F.col("is_return") == 0)
            & F.col("stockcode").isNotNull()
            & F.col("invoicedate").isNotNull()
        )
        .groupBy("stockcode", "invoicedate", "price")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    code, ts, price = F.col("stockcode"), F.col("invoicedate"), F.col("price")
    by_time = with_global_position(points, [code.asc(), ts.asc(), price.asc()])
    by_time = by_time.withColumnRenamed(POSITION, "_p_time").drop(RANGE)
    by_price = with_global_position(by_time, [code.asc(), price.asc(), ts.asc()])
    runs = by_price.withColumn("_run", F.col("_p_time") - F.col(POSITION))
    return (
        runs.groupBy("stockcode", "price", "_run")
        .agg(
            F.min("invoicedate").alias("valid_from"),
            F.max("invoicedate").alias("valid_to"),
            F.sum("_n").cast("long").alias("n_lines"),
        )
        .drop("_run")
        .orderBy("stockcode", "valid_from", "price")
    )


def _baskets(sales: DataFrame) -> DataFrame:
    """Distinct (invoice, product) pairs of non-return lines, stored; a product is its description."""
    items = sales.where(F.col("is_return") == 0).select("invoice", F.col("description").alias("product"))
    return stored_once(items.distinct(), "baskets")


def _pair_counts(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Invoices holding both products, for each unordered pair (a < b) of ``products``.

    Products are numbered by name, so that an invoice is a short list of numbers and a pair two of them.
    """
    numbered = with_global_position(products.select("product"), [F.col("product").asc()]).select("product", POSITION)
    names = bounded_broadcast(numbered)
    invoices = baskets.join(names, "product").groupBy("invoice").agg(F.array_sort(F.collect_list(POSITION)).alias("_items"))
    firsts = invoices.select("_items", F.posexplode("_items").alias("_at", "_a"))
    pairs = firsts.select("_a", F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("_b"))
    counts = pairs.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("n_invoices"))

    def named(side: str) -> DataFrame:
        return bounded_broadcast(numbered.select(F.col(POSITION).alias(f"_{side}"), F.col("product").alias(f"product_{side}")))

    return counts.join(named("a"), "_a").join(named("b"), "_b").select("product_a", "product_b", "n_invoices")


def product_pair_counts(sales: DataFrame, n: int = 100, probe_products: int = 200) -> DataFrame:
    """The ``n`` product pairs bought together on the most invoices, with their support.

    Pairs are only formed among candidate products.  A first pass counts the
    pairs of the ``probe_products`` most frequent products; the ``n``-th best
    of those counts is a lower bound of the true ``n``-th count, and no product
    bought on fewer invoices can belong to a top pair.  The exact pass then
    forms pairs of products above that bound only.
    """
    baskets = _baskets(sales)
    item_counts = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("_n_item"))
    n_baskets = baskets.agg(F.count_distinct("invoice").alias("_baskets"))

    probe = item_counts.orderBy(F.col("_n_item").desc(), "product").limit(probe_products)
    best_probe_pairs = (
        _pair_counts(baskets, probe)
        .orderBy(F.col("n_invoices").desc(), "product_a", "product_b")
        .limit(n)
    )
    # Fewer than n probe pairs give no bound: every product stays a candidate.
    bound = best_probe_pairs.agg(
        F.when(F.count(F.lit(1)) >= n, F.min("n_invoices")).otherwise(F.lit(1)).alias("_bound")
    )
    candidates = with_scalars(item_counts, bound).where(F.col("_n_item") >= F.col("_bound"))
    candidates = candidates.select("product")
    pairs = _pair_counts(baskets, candidates)
    top = pairs.orderBy(F.col("n_invoices").desc(), "product_a", "product_b").limit(n)
    return (
        with_scalars(top, n_baskets)
        .select(
            "product_a",
            "product_b",
            "n_invoices",
            (F.col("n_invoices") / F.col("_baskets")).cast("double").alias("support"),
        )
        .orderBy(F.col("n_invoices").desc(), "product_a", "product_b")
    )


def association_rules_pairs(
    sales: DataFrame, min_support: float = 0.002, min_confidence: float = 0.3
) -> DataFrame:
    """One-to-one rules 'baskets with A also hold B' passing support and confidence floors.

    A rule's support is at most its antecedent's, so products below
    ``min_support`` are dropped before any pair is formed (the Apriori bound).
    """
    baskets = _baskets(sales)
    n_baskets = baskets.agg(F.count_distinct("invoice").alias("_N"))
    items = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("_n_item"))
    frequent = with_scalars(items, n_baskets).where(
        (F.col("_n_item") / F.col("_N")) >= min_support
    )
    pairs = stored_once(_pair_counts(baskets, frequent), "product_pairs")
    both_ways = pairs.select(
        F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "n_invoices"
    ).unionByName(
        pairs.select(
            F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "n_invoices"
        )
    )
    ante = frequent.select(
        F.col("product").alias("antecedent"), F.col("_n_item").alias("_n_a"), "_N"
    )
    cons = frequent.select(F.col("product").alias("consequent"), F.col("_n_item").alias("_n_b"))
    rules = (
        both_ways.join(ante, "antecedent")
        .join(cons, "consequent")
        .select(
            "antecedent",
            "consequent",
            F.col("n_invoices").alias("n_ab"),
            (F.col("n_invoices") / F.col("_N")).cast("double").alias("support"),
            (F.col("n_invoices") / F.col("_n_a")).cast("double").alias("confidence"),
            "_n_b",
            "_N",
        )
        .withColumn("lift", F.col("confidence") / (F.col("_n_b") / F.col("_N")))
        .where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))
    )
    return rules.select("antecedent", "consequent", "n_ab", "support", "confidence", "lift").orderBy(
        F.col("lift").desc(), "antecedent", "consequent"
    )


def _bucket(row: Column, width: int) -> Column:
    """Bucket of a product in one row of the unit summary; each row hashes differently."""
    return F.pmod(F.xxhash64("description", row), F.lit(width)).cast("int")


def unit_summary(lines: DataFrame, rows: int = 3, width: int = 1 << 16) -> DataFrame:
    """Units sold, returns left out, per hash bucket of the product, in ``rows`` independent hashings.

    The summary has at most ``rows * width`` counters however many products there are, and
    summaries of parts of the lines add up.  Returned units only lower a product's total, so the
    smallest of its counters is never below its net units.
    """
    places = F.explode(F.array(*(F.struct(F.lit(r).alias("row"), _bucket(F.lit(r), width).alias("bucket")) for r in range(rows))))
    sold = lines.where(F.col("quantity") > 0).select("quantity", places.alias("_at"))
    return sold.groupBy("_at.row", "_at.bucket").agg(F.sum("quantity").alias("most"))


def _net_units(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.col("description").alias("product_name")).agg(F.sum("quantity").cast("long").alias("total_quantity"))


def approx_top_products_by_quantity(sales: DataFrame, n: int = 10, rows: int = 3, width: int = 1 << 16) -> DataFrame:
    """The ``n`` products with the largest net units, found through a summary of fixed size.

    1. ``unit_summary`` bounds every product's net units from above.
    2. The exact totals of the products in the fullest ``2 * n`` buckets give a floor: the ``n``-th
       largest of them is not above the true ``n``-th largest total.
    3. Only products whose counters all reach the floor can be among the ``n``; they are counted exactly.

    Totals are therefore exact.  The tasks hold counters and totals of products near the top, not
    of the whole catalogue, as long as the ``n``-th total is large against what the small products
    in a bucket sell together; a larger ``width`` keeps that so.  With fewer than ``n`` products, all count.
    """
    checkpoint_dir(sales.sparkSession)
    lines = sales.select("description", "quantity").checkpoint(eager=True)
    summary = unit_summary(lines, rows, width).checkpoint(eager=True)

    def inside(found: DataFrame, row: int, buckets: DataFrame) -> DataFrame:
        # At most ``width`` buckets.
        return found.withColumn("bucket", _bucket(F.lit(row), width)).join(F.broadcast(buckets), "bucket", "left_semi").drop("bucket")

    fullest = summary.where("row = 0").orderBy(F.desc("most"), "bucket").limit(2 * n).select("bucket")
    first = _net_units(inside(lines, 0, fullest)).orderBy(F.desc("total_quantity")).limit(n).collect()
    near_top = lines
    if len(first) == n and first[-1].total_quantity > 0:
        for row in range(rows):
            reached = summary.where((F.col("row") == row) & (F.col("most") >= first[-1].total_quantity)).select("bucket")
            near_top = inside(near_top, row, reached)
    return _net_units(near_top).orderBy(F.col("total_quantity").desc(), "product_name").limit(n)


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Invoices per number of distinct products bought, in the month of their earliest line."""
    baskets = (
        sales.where(F.col("is_return") == 0)
        .groupBy("invoice")
        .agg(F.count_distinct("description").alias("n_products"), F.min(month_start("invoicedate")).alias("month_start"))
    )
    return (
        baskets.groupBy("month_start", "n_products")
        .agg(F.count(F.lit(1)).alias("n_invoices"))
        .orderBy(F.asc_nulls_last("month_start"), "n_products")
    )


def price_elasticity_by_product(sales: DataFrame) -> DataFrame:
    """Units sold per product and price, with the slope of log units on log price (NULL for one price)."""
    prices = sales.where(F.col("is_return") == 0).groupBy("stockcode", "price").agg(F.sum("quantity").alias("units"))
    slope = F.regr_slope(F.ln(F.col("units").cast("double")), F.ln(F.col("price").cast("double")))
    slopes = prices.groupBy("stockcode").agg(F.when(F.count(F.lit(1)) > 1, slope).alias("elasticity"))
    return prices.join(slopes, "stockcode").orderBy("stockcode", "price")


# Reference SQL (DuckDB) --------------------------------------------------------------

PRODUCT_ABC_CLASSES_SQL = f"""WITH {CLEAN_SALES_CTE},
earned AS (
    SELECT description AS product_name, CAST(sum(totalamount) AS DECIMAL(38,3)) AS revenue FROM clean_sales GROUP BY 1
),
shares AS (
    SELECT *, sum(greatest(revenue, 0)) OVER (ORDER BY revenue DESC, product_name) AS upto,
           sum(greatest(revenue, 0)) OVER () AS total
    FROM earned
)
SELECT product_name, revenue,
       CASE WHEN total > 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C'
            WHEN (upto - revenue) * 100 < total * 80 THEN 'A'
            WHEN (upto - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares ORDER BY revenue DESC, product_name"""

PRODUCT_DIMENSION_SQL = f"""WITH {CLEAN_SALES_CTE},
pairs AS (
    SELECT stockcode, description, count(*) AS n FROM clean_sales
    WHERE stockcode IS NOT NULL GROUP BY 1, 2
),
usual AS (
    SELECT stockcode, description FROM (
        SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY n DESC, description) AS r
        FROM pairs) WHERE r = 1
)
SELECT c.stockcode, u.description, count(DISTINCT c.description) AS n_descriptions,
       min(c.price) AS min_price, max(c.price) AS max_price,
       min(c.invoicedate) AS first_sold, max(c.invoicedate) AS last_sold, count(*) AS n_lines
FROM clean_sales c JOIN usual u USING (stockcode)
GROUP BY c.stockcode, u.description"""

PRODUCT_DESCRIPTION_CONFLICTS_SQL = f"""WITH {CLEAN_SALES_CTE},
pairs AS (
    SELECT stockcode, description, count(*) AS n_lines FROM clean_sales
    WHERE stockcode IS NOT NULL GROUP BY 1, 2
),
v AS (
    SELECT *, count(*) OVER (PARTITION BY stockcode) AS code_variants,
              count(*) OVER (PARTITION BY description) AS description_variants
    FROM pairs
)
SELECT * FROM v WHERE code_variants > 1 OR description_variants > 1"""

PRICE_CHANGES_SQL = f"""WITH {CLEAN_SALES_CTE},
points AS (
    SELECT stockcode, invoicedate, price, count(*) AS n FROM clean_sales
    WHERE is_return = 0 AND stockcode IS NOT NULL AND invoicedate IS NOT NULL
    GROUP BY 1, 2, 3
),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY invoicedate, price)
            - row_number() OVER (PARTITION BY stockcode, price ORDER BY invoicedate) AS run
    FROM points
)
SELECT stockcode, price, min(invoicedate) AS valid_from, max(invoicedate) AS valid_to,
       CAST(sum(n) AS BIGINT) AS n_lines
FROM marked GROUP BY stockcode, price, run ORDER BY 1, 3, 2"""

_BASKETS_CTE = f"""{CLEAN_SALES_CTE},
baskets AS (SELECT DISTINCT invoice, description AS product FROM clean_sales WHERE is_return = 0),
n_baskets AS (SELECT count(DISTINCT invoice) AS n FROM baskets),
items AS (SELECT product, count(*) AS n_item FROM baskets GROUP BY 1)"""

ASSOCIATION_RULES_PAIRS_SQL = f"""WITH {_BASKETS_CTE},
frequent AS (SELECT product FROM items WHERE CAST(n_item AS DOUBLE) / (SELECT n FROM n_baskets) >= 0.002),
fb AS (SELECT * FROM baskets WHERE product IN (SELECT product FROM frequent)),
pairs AS (
    SELECT a.product AS antecedent, b.product AS consequent, count(*) AS n_ab
    FROM fb a JOIN fb b ON a.invoice = b.invoice AND a.product <> b.product GROUP BY 1, 2
)
SELECT p.antecedent, p.consequent, p.n_ab,
       CAST(p.n_ab AS DOUBLE) / (SELECT n FROM n_baskets) AS support,
       CAST(p.n_ab AS DOUBLE) / ia.n_item AS confidence,
       (CAST(p.n_ab AS DOUBLE) / ia.n_item) / (CAST(ib.n_item AS DOUBLE) / (SELECT n FROM n_baskets)) AS lift
FROM pairs p JOIN items ia ON ia.product = p.antecedent JOIN items ib ON ib.product = p.consequent
WHERE CAST(p.n_ab AS DOUBLE) / (SELECT n FROM n_baskets) >= 0.002
  AND CAST(p.n_ab AS DOUBLE) / ia.n_item >= 0.3
ORDER BY lift DESC"""

PRODUCT_PAIR_COUNTS_SQL = f"""WITH {_BASKETS_CTE},
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_invoices
    FROM baskets a JOIN baskets b ON a.invoice = b.invoice AND a.product < b.product GROUP BY 1, 2
)
SELECT product_a, product_b, n_invoices, CAST(n_invoices AS DOUBLE) / (SELECT n FROM n_baskets) AS support
FROM pairs ORDER BY n_invoices DESC, product_a, product_b LIMIT 100"""

APPROX_TOP_PRODUCTS_BY_QUANTITY_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT description AS product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM clean_sales GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {CLEAN_SALES_CTE},
baskets AS (
    SELECT invoice, count(DISTINCT description) AS n_products, min(invoicedate) AS t
    FROM clean_sales WHERE is_return = 0 GROUP BY invoice
)
SELECT CAST(date_trunc('month', t) AS TIMESTAMP) AS month_start, n_products, count(*) AS n_invoices
FROM baskets GROUP BY 1, 2"""

PRICE_ELASTICITY_BY_PRODUCT_SQL = f"""WITH {CLEAN_SALES_CTE},
prices AS (
    SELECT stockcode, price, CAST(sum(quantity) AS BIGINT) AS units FROM clean_sales WHERE is_return = 0 GROUP BY stockcode, price
)
SELECT *, CASE WHEN count(*) OVER (PARTITION BY stockcode) > 1
               THEN regr_slope(ln(CAST(units AS DOUBLE)), ln(CAST(price AS DOUBLE))) OVER (PARTITION BY stockcode) END AS elasticity
FROM prices"""
