"""Where the input tables live and where jobs write their own tables.

A data folder holds one Parquet dataset per table: ``invoice_lines.parquet``,
``invoice_exports.parquet``, ``invoice_batches.parquet``, ``return_notes.parquet`` and
``product_revisions.parquet``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean_sales, customer_sales, gather_equal_lines
from tillbook.schema import RETURN_NOTE_SCHEMA, REVISION_SCHEMA
from tillbook.session import checkpoint_dir
from tillbook.sources.batches import batch_manifest
from tillbook.sources.exclusion import exclusion_terms
from tillbook.sources.exports import invoice_exports
from tillbook.sources.invoice_lines import invoice_line_feed, load_invoice_lines

LINES = "invoice_lines"
EXPORTS = "invoice_exports"
BATCHES = "invoice_batches"
NOTES = "return_notes"
REVISIONS = "product_revisions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_line_feed(spark, table_path(data_dir, LINES))


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_invoice_lines(spark, table_path(data_dir, LINES))


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_exports(spark, table_path(data_dir, EXPORTS))


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_manifest(spark, table_path(data_dir, BATCHES))


def return_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RETURN_NOTE_SCHEMA).parquet(table_path(data_dir, NOTES))


def product_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(REVISION_SCHEMA).parquet(table_path(data_dir, REVISIONS))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales computed from the data folder's invoice lines."""
    return clean_sales(raw_lines(spark, data_dir), exclusion_terms(spark))


def whole_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows as ``sales``, for jobs that use every line rather than a summary that ignores copies."""
    return clean_sales(gather_equal_lines(raw_lines(spark, data_dir)), exclusion_terms(spark))


def known(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_sales(sales(spark, data_dir))


def workspace(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for tables a job writes itself."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tillbook/{name}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` from a new table in the workspace, for jobs whose steps would each compute it again."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the jobs on a data folder keep the table ``name`` from run to run.

    That is a folder under the one that ``spark.tillbook.tables.dir`` names, or else under the shared
    checkpoint folder.  Each data folder has tables of its own.
    """
    root = spark.conf.get("spark.tillbook.tables.dir", None) or f"{checkpoint_dir(spark).rstrip('/')}/tillbook/tables"
    own = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{own}/{name}"
