"""Continuous versions of the loading and reporting jobs.

Sources are folders where the loader drops Parquet files (the line feed or
the wholesale export); each job keeps its offsets and operator state in its
own checkpoint folder, so a stopped job restarts where it left off.

* ``stream_clean_sales``        dedup state + row-wise cleaning, appended per epoch
* ``stream_monthly_revenue``    running month totals, upserted per month partition
* ``stream_customer_totals``    invoice-level running totals, merged by customer bucket
* ``stream_parse_invoice_exports`` typed rows and quarantine, appended per epoch
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.numeric import sum_exact
from tillbook.functions.ordering import default_ranges
from tillbook.functions.time import month_start
from tillbook.operators.cleaning import clean_new_lines
from tillbook.plans.stored import read_stored
from tillbook.schema import EXPORT_SCHEMA, LINE_FEED_SCHEMA, RAW_COLUMNS, SALES_COLUMNS
from tillbook.sources.exports import PARSED_COLUMNS, REJECT_COLUMNS, annotate_exports
from tillbook.streaming.sinks import overwrite_partitions, write_epoch

CUSTOMER_BUCKETS = 64
# Every distinct line stays in the deduplication state, which may exceed the executors' memory: it is kept on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The line feed as a stream of arriving Parquet files, oldest file first."""
    reader = spark.readStream.schema(LINE_FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def export_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def clean_line_stream(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Deduplicate on the eight raw columns against everything read so far, then clean.

    The dedup keys live in the state store (checkpointed), so copies that
    arrive far apart are still dropped.
    """
    deduped = lines.select(*RAW_COLUMNS).dropDuplicates(RAW_COLUMNS)
    return clean_new_lines(deduped, terms).select(*SALES_COLUMNS)


def _start(spark: SparkSession, df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    # A query keeps the settings that it starts with; the session gets its own back.
    former = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        return w.start()
    finally:
        for name, value in former.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stream_clean_sales(
    lines: DataFrame, terms: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append cleaned lines to ``sink``, one partition per epoch."""
    cleaned = clean_line_stream(lines, terms)
    writer = cleaned.writeStream.outputMode("append").foreachBatch(
        lambda df, epoch: write_epoch(df, epoch, sink)
    )
    return _start(lines.sparkSession, writer, checkpoint, available_now)


def stream_monthly_revenue(
    lines: DataFrame, terms: DataFrame, result: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep exact revenue per invoice month; late lines update their month, never dropped.

    Each epoch emits the months whose totals changed, with their new totals;
    the sink replaces exactly those month partitions.
    """
    monthly = (
        clean_line_stream(lines, terms)
        .groupBy(month_start("invoicedate").alias("month_start"))
        .agg(sum_exact("totalamount").alias("total_revenue"))
    )
    writer = monthly.writeStream.outputMode("update").foreachBatch(
        lambda df, epoch: overwrite_partitions(df, result, "month_start")
    )
    return _start(lines.sparkSession, writer, checkpoint, available_now)


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("customerid"), F.lit(CUSTOMER_BUCKETS)).cast("int")


def _merge_customer_invoices(batch: DataFrame, invoices_path: str, totals_path: str) -> None:
    """Upsert invoice-level totals, then recompute the customer totals of touched buckets."""
    spark = batch.sparkSession
    # Computed once: every use below would run the stateful plan again.
    batch = batch.withColumn("_bucket", _bucket()).checkpoint(eager=True)
    touched = batch.select("_bucket").distinct()
    current = read_stored(spark, invoices_path, batch.schema).join(F.broadcast(touched), "_bucket", "left_semi")
    keys = [current["customerid"].eqNullSafe(batch["customerid"]), current["invoice"].eqNullSafe(batch["invoice"])]
    merged = current.join(batch, keys, "left_anti").unionByName(batch)
    # Cut lineage before overwriting the partitions this plan reads.
    merged = merged.checkpoint(eager=True)
    # Few files per bucket: otherwise every task writes one to each.
    ranges = default_ranges(merged)
    overwrite_partitions(merged.repartitionByRange(ranges, "_bucket", "customerid", "invoice"), invoices_path, "_bucket")
    totals = merged.groupBy("_bucket", "customerid").agg(
        F.count("invoice").alias("total_orders"),
        sum_exact("_revenue").alias("total_revenue"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
    )
    overwrite_partitions(totals.repartitionByRange(ranges, "_bucket", "customerid"), totals_path, "_bucket")


def stream_customer_totals(
    lines: DataFrame,
    terms: DataFrame,
    invoices_path: str,
    totals_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each known customer's orders, spend and purchase span, merged by customer.

    The state store holds one running total per (customer, invoice); each
    epoch's changed invoices replace their stored rows, and the customers of
    the touched hash buckets are re-totalled from the invoice table.
    """
    per_invoice = (
        clean_line_stream(lines, terms)
        .where(F.col("customerid").isNotNull() & (F.col("is_return") == 0))
        .groupBy("customerid", "invoice")
        .agg(
            sum_exact("totalamount").alias("_revenue"),
            F.min("invoicedate").alias("_first"),
            F.max("invoicedate").alias("_last"),
        )
    )
    writer = per_invoice.writeStream.outputMode("update").foreachBatch(
        lambda df, epoch: _merge_customer_invoices(df, invoices_path, totals_path)
    )
    return _start(lines.sparkSession, writer, checkpoint, available_now)


def stream_parse_invoice_exports(
    exports: DataFrame, typed: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse arriving export rows; typed rows and rejects are stored per epoch."""

    def handle(df: DataFrame, epoch: int) -> None:
        annotated = annotate_exports(df).checkpoint(eager=True)
        write_epoch(annotated.where(F.col("reason").isNull()).select(*PARSED_COLUMNS), epoch, typed)
        write_epoch(annotated.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), epoch, quarantine)

    writer = exports.writeStream.outputMode("append").foreachBatch(handle)
    return _start(exports.sparkSession, writer, checkpoint, available_now)
