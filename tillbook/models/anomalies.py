"""Invoice anomaly flags: value, size or return share far from the customer's or country's norm.

Norms are means and standard deviations (exact, mergeable aggregates) per
customer and per country over invoice-level rows; an invoice is flagged when
a measure lies more than ``z_limit`` deviations from the norm of the other
invoices, if there are at least ``min_invoices`` others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import title_case
from tillbook.plans.tables import stored_once


def invoice_measures(sales: DataFrame) -> DataFrame:
    """One row per invoice: buyer, country, value, line count and returned share of units."""
    units = F.abs(F.col("quantity").cast("long"))
    return sales.groupBy("invoice").agg(
        F.min("customerid").alias("customerid"),
        F.min(F.trim(title_case("country"))).alias("country_name"),
        F.sum("totalamount").cast("double").alias("invoice_value"),
        F.count(F.lit(1)).cast("double").alias("n_lines"),
        (
            F.sum(F.when(F.col("is_return") == 1, units).otherwise(0))
            / F.sum(units)
        ).cast("double").alias("return_share"),
    )


def _norms(inv: DataFrame, key: str, measures: list[str], prefix: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(f"{prefix}_n")]
    for m in measures:
        aggs += [F.avg(m).alias(f"{prefix}_{m}_mean"), F.stddev_samp(m).alias(f"{prefix}_{m}_sd")]
    return inv.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def _z(m: str, prefix: str) -> Column:
    """Deviations from the norm of the other invoices; NULL if those are all equal.

    An invoice in its own norm would hide itself: among ten, no score could exceed 2.85.
    """
    n, sd = F.col(f"{prefix}_n"), F.col(f"{prefix}_{m}_sd")
    off = F.col(m) - F.col(f"{prefix}_{m}_mean")
    squares = (n - 1) * sd * sd
    others = squares - off * off * n / (n - 1)
    # A remainder this small is rounding error.
    return F.when((n > 2) & (others > squares * 1e-12), off * n / (n - 1) / F.sqrt(others / (n - 2)))


def invoice_anomaly_flags(sales: DataFrame, z_limit: float = 3.0, min_invoices: int = 5) -> DataFrame:
    """Every invoice with its z-scores and flags; ``is_anomaly`` when any flag is raised."""
    inv = stored_once(invoice_measures(sales), "invoice_measures")
    measures = ["invoice_value", "n_lines", "return_share"]
    by_customer = _norms(inv, "customerid", measures, "c")
    by_country = _norms(inv, "country_name", measures, "k")
    joined = inv.join(by_customer, "customerid", "left").join(by_country, "country_name", "left")

    def flag(m: str, prefix: str) -> Column:
        enough = F.col(f"{prefix}_n") > min_invoices
        return F.coalesce(enough & (F.abs(_z(m, prefix)) > z_limit), F.lit(False))

    flags = {
        "value_vs_customer": flag("invoice_value", "c"),
        "size_vs_customer": flag("n_lines", "c"),
        "value_vs_country": flag("invoice_value", "k"),
        "size_vs_country": flag("n_lines", "k"),
        "return_share_vs_country": flag("return_share", "k"),
    }
    out = joined.select(
        "invoice",
        "customerid",
        "country_name",
        "invoice_value",
        F.col("n_lines").cast("long").alias("n_lines"),
        "return_share",
        _z("invoice_value", "c").alias("z_value_customer"),
        _z("invoice_value", "k").alias("z_value_country"),
        *[c.alias(name) for name, c in flags.items()],
    )
    any_flag = F.lit(False)
    for name in flags:
        any_flag = any_flag | F.col(name)
    return out.withColumn("is_anomaly", any_flag)
