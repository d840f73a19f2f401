"""Declared schemas of the input feeds and the clean tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eight columns that identify an invoice line as delivered.
RAW_COLUMNS = [
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "price",
    "customerid",
    "country",
]

RAW_SCHEMA = StructType(
    [
        StructField("invoice", StringType()),
        StructField("stockcode", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoicedate", TimestampNTZType()),
        StructField("price", DecimalType(12, 3)),
        StructField("customerid", LongType()),
        StructField("country", StringType()),
    ]
)

# The line feed as the loader stores it: the raw line plus delivery metadata.
LINE_FEED_SCHEMA = StructType(
    RAW_SCHEMA.fields
    + [
        StructField("ingested_at", TimestampNTZType()),
        StructField("batch_id", LongType()),
    ]
)

# The wholesale channel's text export: every field as delivered text.
EXPORT_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", StringType()),
        StructField("invoice_date", StringType()),
        StructField("unit_price", StringType()),
        StructField("customer_id", StringType()),
        StructField("country", StringType()),
    ]
)

BATCH_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("source", StringType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("declared_lines", LongType()),
        StructField("status", StringType()),
    ]
)

# What the returns desk noted for credit notes; a later note corrects an earlier one.
RETURN_NOTE_SCHEMA = StructType(
    [
        StructField("note_id", LongType()),
        StructField("invoice", StringType()),
        StructField("original_invoice", StringType()),
        StructField("reason", StringType()),
    ]
)

# The product master as a history: a row holds from ``valid_from`` until the product's next row.
REVISION_SCHEMA = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("stockcode", StringType()),
        StructField("valid_from", TimestampNTZType()),
        StructField("department", StringType()),
        StructField("category", StringType()),
        StructField("unit_cost", DecimalType(12, 3)),
    ]
)

AMOUNT_TYPE = DecimalType(23, 3)
SUM_TYPE = "decimal(38,3)"

SALES_COLUMNS = RAW_COLUMNS + ["totalamount", "is_return"]

SALES_SCHEMA = StructType(
    RAW_SCHEMA.fields
    + [
        StructField("totalamount", AMOUNT_TYPE),
        StructField("is_return", IntegerType()),
    ]
)
