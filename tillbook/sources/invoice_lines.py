"""The till and web-shop invoice-line feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import LINE_FEED_SCHEMA, RAW_COLUMNS


def invoice_line_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The feed as stored by the loader: eight line columns plus ``ingested_at`` and ``batch_id``.

    The schema is declared, never inferred, so a drifting file fails loudly
    instead of silently changing types.
    """
    return spark.read.schema(LINE_FEED_SCHEMA).format(fmt).load(path)


def load_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw invoice lines: the eight line columns, every delivered row kept as is."""
    return invoice_line_feed(spark, path, fmt).select(*RAW_COLUMNS)
