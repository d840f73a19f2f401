"""Cleaning: raw invoice lines to the clean sales table.

Order of steps (each is a lazy DataFrame transform):

1. ``dedup_lines``        keep one of each set of rows equal on the eight raw columns
2. ``fill_description``   NULL or '' -> 'Unknown', then strip surrounding spaces
3. ``valid_lines``        price > 0 and quantity <> 0 (NULL fails)
4. ``exclude_admin_lines`` drop administrative stock codes and service descriptions
5. ``title_case_description``
6. ``line_amount``        totalamount = quantity * price, exact decimal
7. ``return_flag``        is_return = 1 for a 'C' invoice or a negative quantity

Title-casing costs more than all other expressions together.  It comes after the exclusion, so
Catalyst leaves it out of jobs that don't use the description.

The only shuffle is the deduplication, hashed on all eight columns, so no key
skew can concentrate it; validity filters are pushed into the Parquet scan
below it by Catalyst.  The exclusion lookup is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.joins import bounded_broadcast
from tillbook.functions.numeric import sum_exact
from tillbook.functions.ordering import default_ranges
from tillbook.functions.text import title_case
from tillbook.schema import AMOUNT_TYPE, RAW_COLUMNS, SALES_COLUMNS


# So many lines at most are compared in one task, whatever the size of the feed.
LINES_PER_TASK = 250_000


def gather_equal_lines(lines: DataFrame) -> DataFrame:
    """Send lines equal on the eight raw columns to the same task, before anything groups them.

    Few lines have copies, so grouping them where they are read keeps nearly every line of a file
    in memory and saves no traffic.  Meant for jobs that need whole lines: an aggregate that
    ignores copies gets by without this shuffle.
    """
    tasks = -(-lines.count() // LINES_PER_TASK)
    return lines.repartition(*([tasks] if tasks > default_ranges(lines) else []), *RAW_COLUMNS)


def dedup_lines(raw: DataFrame) -> DataFrame:
    """One row per set of raw lines equal on all eight columns (NULLs equal)."""
    return raw.select(*RAW_COLUMNS).dropDuplicates(RAW_COLUMNS)


def clean_description(default: str = "Unknown") -> Column:
    """NULL or empty description becomes ``default``; then surrounding spaces are stripped."""
    d = F.col("description")
    return F.trim(F.coalesce(F.when(d != "", d), F.lit(default)))


def fill_description(lines: DataFrame, default: str = "Unknown") -> DataFrame:
    return lines.withColumn("description", clean_description(default))


def is_valid() -> Column:
    """Positive price and non-zero quantity; a NULL in either fails."""
    return F.coalesce((F.col("price") > 0) & (F.col("quantity") != 0), F.lit(False))


def valid_lines(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("price") > 0) & (F.col("quantity") != 0))


def title_case_description(lines: DataFrame) -> DataFrame:
    return lines.withColumn("description", title_case("description"))


def amount() -> Column:
    return (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast(AMOUNT_TYPE)


def line_amount(lines: DataFrame) -> DataFrame:
    return lines.withColumn("totalamount", amount())


def return_flag_expr(prefix: str = "C") -> Column:
    """1 when the invoice starts with ``prefix`` (case-sensitive) or the quantity is negative."""
    flagged = F.col("invoice").startswith(prefix) | (F.col("quantity") < 0)
    return F.when(flagged, 1).otherwise(0).cast("int")


def return_flag(lines: DataFrame, prefix: str = "C") -> DataFrame:
    return lines.withColumn("is_return", return_flag_expr(prefix))


def _terms_of(terms: DataFrame, kind: str, column: str) -> DataFrame:
    values = (
        terms.where(F.col("exclusion_type") == kind)
        .select(F.col("exclusion_value").alias(column))
        .where(F.col(column).isNotNull())
        .distinct()
    )
    return bounded_broadcast(values)


def _is_ascii(text: Column | str) -> Column:
    return F.length(text) == F.octet_length(text)


def exclude_admin_lines(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Drop lines whose stock code or title-cased description is an exclusion term.

    Two hash anti joins against broadcast lookups instead of one join on an OR
    condition, which Spark would plan as a nested loop.  ASCII descriptions have the same title
    case when they are equal in lower case, which is far cheaper to tell; only others are title-cased.
    """
    kept = lines.join(_terms_of(terms, "stockcode", "stockcode"), "stockcode", "left_anti")
    term = F.col("_term")
    named = terms.where(F.col("exclusion_type") == "description").select(F.col("exclusion_value").alias("_term")).where(term.isNotNull())
    # An ASCII description never becomes a term that isn't in title case itself.
    reachable = _is_ascii(term) & (title_case(term) == term)
    lowered = named.where(reachable).select(F.lit(True).alias("_ascii"), F.lower(term).alias("_text"))
    keys = bounded_broadcast(lowered.union(named.select(F.lit(False), term)).distinct())
    plain = _is_ascii("description")
    text = F.when(plain, F.lower("description")).otherwise(title_case("description"))
    return kept.join(keys, (plain == F.col("_ascii")) & (text == F.col("_text")), "left_anti")


def _finish_lines(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.transform(title_case_description).transform(line_amount).transform(lambda df: return_flag(df, prefix))


def normalize_lines(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """All steps but the exclusion, on already deduplicated lines; extra columns pass through."""
    return _finish_lines(lines.transform(fill_description).transform(valid_lines), prefix)


def prepared_lines(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Deduplicated, valid, normalized lines with amount and return flag (before exclusion)."""
    return normalize_lines(dedup_lines(raw), prefix)


def clean_new_lines(lines: DataFrame, terms: DataFrame, prefix: str = "C") -> DataFrame:
    """Clean lines already deduplicated elsewhere (incremental loads); extra columns pass."""
    filled = lines.transform(fill_description).transform(valid_lines)
    return _finish_lines(exclude_admin_lines(filled, terms), prefix)


def clean_sales(raw: DataFrame, terms: DataFrame, prefix: str = "C") -> DataFrame:
    """The clean sales table: eight raw columns, then ``totalamount`` and ``is_return``."""
    return clean_new_lines(dedup_lines(raw), terms, prefix).select(*SALES_COLUMNS)


def customer_sales(sales: DataFrame) -> DataFrame:
    """Clean lines with a customer id (repeats kept)."""
    return sales.where(F.col("customerid").isNotNull())


def purchases(known: DataFrame) -> DataFrame:
    """Known-customer lines that are not returns."""
    return known.where(F.col("is_return") == 0)


def cleaning_funnel(raw: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows surviving each cleaning checkpoint, computed in a single pass.

    Distinct lines carry their copy count, and the exclusion lookups are
    joined as flags rather than filters, so one aggregation yields all six
    counts.
    """
    distinct = gather_equal_lines(raw.select(*RAW_COLUMNS)).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    lines = distinct.withColumn("_valid", is_valid())
    lines = lines.withColumn("description", title_case(clean_description()))
    code_terms = _terms_of(terms, "stockcode", "stockcode").withColumn("_code_hit", F.lit(True))
    desc_terms = _terms_of(terms, "description", "description").withColumn("_desc_hit", F.lit(True))
    lines = lines.join(code_terms, "stockcode", "left").join(desc_terms, "description", "left")
    is_sale = F.col("_valid") & F.col("_code_hit").isNull() & F.col("_desc_hit").isNull()
    is_known = is_sale & F.col("customerid").isNotNull()
    is_purchase = is_known & (return_flag_expr() == 0)
    counts = lines.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("raw"),
        F.count(F.lit(1)).alias("distinct"),
        F.count(F.when(F.col("_valid"), 1)).alias("valid"),
        F.count(F.when(is_sale, 1)).alias("sales"),
        F.count(F.when(is_known, 1)).alias("known"),
        F.count(F.when(is_purchase, 1)).alias("purchases"),
    )
    stages = ["raw", "distinct", "valid", "sales", "known", "purchases"]
    pairs = ", ".join(f"'{s}', `{s}`" for s in stages)
    return counts.selectExpr(f"stack({len(stages)}, {pairs}) as (stage, rows)").select(
        "stage", F.col("rows").cast("long")
    )


def excluded_lines_report(raw: DataFrame, terms: DataFrame) -> DataFrame:
    """Lines removed as administrative, per matching exclusion term.

    A line matching both a stock-code and a description term counts under both.
    """
    lines = prepared_lines(raw)
    by_code = lines.join(
        _terms_of(terms, "stockcode", "stockcode"), "stockcode", "inner"
    ).select(F.lit("stockcode").alias("exclusion_type"), F.col("stockcode").alias("exclusion_value"), "totalamount")
    by_desc = lines.join(
        _terms_of(terms, "description", "description"), "description", "inner"
    ).select(F.lit("description").alias("exclusion_type"), F.col("description").alias("exclusion_value"), "totalamount")
    return (
        by_code.unionByName(by_desc)
        .groupBy("exclusion_type", "exclusion_value")
        .agg(F.count(F.lit(1)).alias("lines"), sum_exact("totalamount").alias("total_amount"))
    )


def duplicate_lines_report(feed: DataFrame) -> DataFrame:
    """Raw lines delivered more than once, with copy and batch counts and ingestion span."""
    return (
        gather_equal_lines(feed)
        .groupBy(*RAW_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") > 1)
    )


# Reference SQL (DuckDB, input tables registered as views under their names) ----------
#
# The reports' reference queries are built on these common table expressions.
# ``TITLE_CASE_SQL`` title-cases the expression put in place of ``@``; DuckDB has no
# initcap, so words are split out, recased and joined again.

TITLE_CASE_SQL = (
    r"array_to_string(list_transform(regexp_extract_all(@, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), "
    r"lambda w: upper(w[1]) || lower(w[2:])), '')"
)


def title_case_sql(expr: str) -> str:
    """``TITLE_CASE_SQL`` applied to a SQL expression."""
    return TITLE_CASE_SQL.replace("@", expr)


def ratio_sql(num: str, den: str, places: int = 2, factor: int = 1) -> str:
    """SQL for ``factor * num / den`` rounded half away from zero, exactly, from integer terms."""
    m = factor * 10**places
    a, b = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    units = f"(sign({a}) * sign({b}) * ((2 * {m} * abs({a}) + abs({b})) // (2 * abs({b}))))"
    step = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return (
        f"(CASE WHEN {b} = 0 THEN NULL ELSE "
        f"CAST(CAST({units} AS DECIMAL(36,0)) * {step} AS DECIMAL(38,{places})) END)"
    )


_STOCKCODE_SQL = ", ".join(f"'{v}'" for v in ("M", "D", "ADJUST", "ADJUST2", "TEST001", "TEST002", "CRUK", "S", "AMAZONFEE"))
_DESCRIPTION_SQL = ", ".join(
    f"'{v}'"
    for v in ("Bank Charges", "Carriage", "Discount", "Postage", "Manual", "Next Day Carriage", "Dotcom Postage")
)

_RAW_LIST = "invoice, stockcode, description, quantity, invoicedate, price, customerid, country"


def cleaning_ctes(dedup_sql: str, carry: str = "") -> str:
    """The cleaning steps as CTEs ``dedup``, ``prepared``, ``clean_sales``, ``customer_sales``
    and ``purchases`` over a given deduplication query; ``carry`` lists extra columns
    (with a trailing comma) passed through from it."""
    return f"""
dedup AS ({dedup_sql}),
prepared AS (
    SELECT invoice, stockcode,
           {title_case_sql("trim(coalesce(nullif(description, ''), 'Unknown'))")} AS description,
           quantity, invoicedate, price, customerid, country, {carry}
           CAST(CAST(quantity AS DECIMAL(10,0)) * price AS DECIMAL(23,3)) AS totalamount,
           CAST(CASE WHEN starts_with(invoice, 'C') OR quantity < 0 THEN 1 ELSE 0 END AS INTEGER) AS is_return
    FROM dedup
    WHERE price > 0 AND quantity <> 0
),
clean_sales AS (
    SELECT * FROM prepared
    WHERE (stockcode IS NULL OR stockcode NOT IN ({_STOCKCODE_SQL}))
      AND description NOT IN ({_DESCRIPTION_SQL})
),
customer_sales AS (SELECT * FROM clean_sales WHERE customerid IS NOT NULL),
purchases AS (SELECT * FROM customer_sales WHERE is_return = 0)"""


CLEAN_SALES_CTE = cleaning_ctes(f"SELECT DISTINCT {_RAW_LIST} FROM invoice_lines")

LOAD_INVOICE_LINES_SQL = """
SELECT invoice, stockcode, description, quantity, invoicedate, price, customerid, country
FROM invoice_lines"""

CLEAN_SALES_SQL = f"WITH {CLEAN_SALES_CTE} SELECT * FROM clean_sales"

CUSTOMER_SALES_SQL = f"WITH {CLEAN_SALES_CTE} SELECT * FROM customer_sales"

CLEANING_FUNNEL_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT 'raw' AS stage, (SELECT count(*) FROM invoice_lines) AS rows
UNION ALL SELECT 'distinct', (SELECT count(*) FROM dedup)
UNION ALL SELECT 'valid', (SELECT count(*) FROM prepared)
UNION ALL SELECT 'sales', (SELECT count(*) FROM clean_sales)
UNION ALL SELECT 'known', (SELECT count(*) FROM customer_sales)
UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases)"""

EXCLUDED_LINES_REPORT_SQL = f"""WITH {CLEAN_SALES_CTE},
hits AS (
    SELECT 'stockcode' AS exclusion_type, stockcode AS exclusion_value, totalamount
    FROM prepared WHERE stockcode IN ({_STOCKCODE_SQL})
    UNION ALL
    SELECT 'description', description, totalamount
    FROM prepared WHERE description IN ({_DESCRIPTION_SQL})
)
SELECT exclusion_type, exclusion_value, count(*) AS lines,
       CAST(sum(totalamount) AS DECIMAL(38,3)) AS total_amount
FROM hits GROUP BY 1, 2"""

DUPLICATE_LINES_REPORT_SQL = """
SELECT invoice, stockcode, description, quantity, invoicedate, price, customerid, country,
       count(*) AS copies, count(DISTINCT batch_id) AS batches,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM invoice_lines
GROUP BY ALL
HAVING count(*) > 1"""
