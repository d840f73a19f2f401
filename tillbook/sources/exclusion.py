"""The lookup of administrative and service lines removed from sales."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Stock codes of administrative lines, matched exactly and case-sensitively.
DEFAULT_STOCKCODE_TERMS = (
    "M",
    "D",
    "ADJUST",
    "ADJUST2",
    "TEST001",
    "TEST002",
    "CRUK",
    "S",
    "AMAZONFEE",
)

# Title-cased descriptions of service lines, matched exactly and case-sensitively.
DEFAULT_DESCRIPTION_TERMS = (
    "Bank Charges",
    "Carriage",
    "Discount",
    "Postage",
    "Manual",
    "Next Day Carriage",
    "Dotcom Postage",
)


def exclusion_terms(
    spark: SparkSession,
    stockcodes: Iterable[str] = DEFAULT_STOCKCODE_TERMS,
    descriptions: Iterable[str] = DEFAULT_DESCRIPTION_TERMS,
) -> DataFrame:
    """The (exclusion_type, exclusion_value) lookup; its size is that of the given lists."""
    rows = [("stockcode", v) for v in stockcodes] + [("description", v) for v in descriptions]
    return spark.createDataFrame(rows, "exclusion_type string, exclusion_value string")
