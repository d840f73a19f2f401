"""Why goods come back, per product and sales channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numeric import round_half_up_div
from tillbook.operators.cleaning import ratio_sql
from tillbook.operators.returns import INCOMPLETE_HISTORY_FLAG, VALID_FLAG, quality_flag
from tillbook.sources.exports import COMBINED_SALES_CTE


def invoice_channels(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """The channel of each invoice: the source of the first received batch with a line of it.

    ``lines`` has ``invoice`` and ``batch_id``.  The channel is NULL if no batch is on record.
    """
    delivered = lines.select("invoice", "batch_id").distinct()
    known = batches.select("batch_id", "source", "received_at")
    return (
        delivered.join(known, "batch_id", "left")
        .groupBy("invoice")
        .agg(F.min(F.when(F.col("received_at").isNotNull(), F.struct("received_at", "batch_id", "source"))).alias("_first"))
        .select("invoice", F.col("_first.source").alias("channel"))
    )


def product_return_reasons(known: DataFrame, channels: DataFrame, notes: DataFrame) -> DataFrame:
    """Return rate and main reason per product and sales channel.

    Sales count in their invoice's channel, returns in that of the invoice the goods were bought on,
    as the return note states.  Without a note, or if no line of that invoice was delivered, they
    count in the credit note's own channel.  The latest note of a credit note holds.  NULL is a
    channel like any other.
    """
    product = ["stockcode", "description"]
    units = F.sum(F.abs(F.col("quantity").cast("long"))).alias("units")
    lines = known.groupBy("invoice", *product, "is_return").agg(units)
    sold = lines.where(F.col("is_return") == 0).join(channels, "invoice", "left").select(
        *product, "channel", F.lit(None).cast("string").alias("reason"), F.col("units").alias("sold"), F.lit(0).cast("long").alias("returned")
    )
    latest = notes.groupBy("invoice").agg(F.max(F.struct("note_id", "original_invoice", "reason")).alias("note"))
    bought_on = channels.select(F.col("invoice").alias("original"), F.struct("channel").alias("_stated"))
    noted = lines.where(F.col("is_return") == 1).join(latest, "invoice", "left").join(channels, "invoice", "left")
    channel = F.when(F.col("_stated").isNotNull(), F.col("_stated.channel")).otherwise(F.col("channel"))
    returned = noted.join(bought_on, F.col("note.original_invoice") == F.col("original"), "left").select(
        *product, channel.alias("channel"), F.col("note.reason").alias("reason"), F.lit(None).cast("long").alias("sold"), F.col("units").alias("returned")
    )
    by_reason = sold.union(returned).groupBy(*product, "channel", "reason").agg(
        F.sum("sold").alias("sold"), F.sum("returned").alias("returned")
    )
    given = F.when(F.col("reason").isNotNull(), F.struct((-F.col("returned")).alias("fewest"), F.col("reason")))
    totals = by_reason.groupBy(*product, "channel").agg(
        F.sum("sold").alias("total_sales_qty"), F.sum("returned").alias("total_return_qty"), F.min(given).alias("_main")
    )
    pct = round_half_up_div("total_return_qty", "total_sales_qty", places=2, factor=100)
    return totals.where(F.col("total_sales_qty").isNotNull()).select(
        *product,
        "channel",
        "total_sales_qty",
        "total_return_qty",
        pct.alias("return_percentage"),
        quality_flag().alias("data_quality_flag"),
        F.col("_main.reason").alias("main_reason"),
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

PRODUCT_RETURN_REASONS_SQL = f"""WITH {COMBINED_SALES_CTE},
delivered AS (
    SELECT invoice, batch_id FROM invoice_lines
    UNION SELECT invoice_no, batch_id FROM checked WHERE reason IS NULL
),
channels AS (
    SELECT invoice, arg_min(source, (received_at, batch_id)) AS channel
    FROM delivered LEFT JOIN invoice_batches USING (batch_id) GROUP BY invoice
),
notes AS (
    SELECT * FROM return_notes QUALIFY row_number() OVER (PARTITION BY invoice ORDER BY note_id DESC) = 1
),
known AS (SELECT * FROM clean_sales WHERE customerid IS NOT NULL),
sold AS (
    SELECT stockcode, description, channel, sum(quantity) AS sold
    FROM known JOIN channels USING (invoice) WHERE is_return = 0 GROUP BY ALL
),
returned AS (
    SELECT k.stockcode, k.description, CASE WHEN o.invoice IS NOT NULL THEN o.channel ELSE c.channel END AS channel,
           n.reason, sum(abs(CAST(k.quantity AS BIGINT))) AS returned
    FROM known k JOIN channels c USING (invoice) LEFT JOIN notes n USING (invoice)
    LEFT JOIN channels o ON o.invoice = n.original_invoice
    WHERE is_return = 1 GROUP BY ALL
),
totals AS (
    SELECT s.stockcode, s.description, s.channel, CAST(any_value(s.sold) AS BIGINT) AS total_sales_qty,
           CAST(coalesce(sum(r.returned), 0) AS BIGINT) AS total_return_qty,
           arg_min(r.reason, (-r.returned, r.reason)) FILTER (WHERE r.reason IS NOT NULL) AS main_reason
    FROM sold s LEFT JOIN returned r ON s.stockcode IS NOT DISTINCT FROM r.stockcode
        AND s.description = r.description AND s.channel IS NOT DISTINCT FROM r.channel
    GROUP BY s.stockcode, s.description, s.channel
)
SELECT stockcode, description, channel, total_sales_qty, total_return_qty,
       {ratio_sql("total_return_qty", "total_sales_qty", 2, 100)} AS return_percentage,
       CASE WHEN total_return_qty > total_sales_qty THEN '{INCOMPLETE_HISTORY_FLAG}' ELSE '{VALID_FLAG}' END AS data_quality_flag,
       main_reason
FROM totals"""
