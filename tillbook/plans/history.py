"""Stored slowly changing customer-country history, merged by customer bucket.

The history is partitioned by a hash bucket of the customer id.  A merge
recomputes the periods of the customers that received new lines and replaces
only their buckets, closing each such customer's open period where a new one
starts.  Running the merge again on the same input rewrites the same buckets
with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillbook.operators.customers import customer_country_history

HISTORY_BUCKETS = 64
HISTORY_SCHEMA = StructType(
    [
        StructField("customerid", LongType()),
        StructField("country_name", StringType()),
        StructField("valid_from", TimestampNTZType()),
        StructField("valid_to", TimestampNTZType()),
        StructField("is_current", BooleanType()),
        StructField("_bucket", IntegerType()),
    ]
)


def _bucket(col: str = "customerid"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(HISTORY_BUCKETS)).cast("int")


def merge_country_history(known: DataFrame, new_lines: DataFrame, target: str) -> None:
    """Merge the periods implied by ``new_lines`` into the history stored at ``target``.

    ``known`` holds every known-customer line so far (the new ones included);
    only buckets of customers present in ``new_lines`` are rewritten.
    """
    touched = new_lines.select(_bucket().alias("_bucket")).distinct()
    lines = known.withColumn("_bucket", _bucket()).join(F.broadcast(touched), "_bucket", "left_semi")
    periods = customer_country_history(lines.drop("_bucket")).withColumn("_bucket", _bucket())
    (
        periods.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket")
        .parquet(target)
    )


def read_country_history(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(target).drop("_bucket")
