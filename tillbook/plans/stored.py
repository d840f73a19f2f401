"""Reading stored tables: those that a job may not have written yet, and rows with one of many ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was ever written there.

    Every other failure is raised: taking an unreadable table for an empty one would load
    its lines again or overwrite them.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def among(column: str, ids: Iterable[int]) -> Column:
    """Whether ``column`` is one of ``ids``; quicker to build than ``isin`` for thousands of them."""
    return F.expr(f"`{column}` IN ({', '.join(str(int(i)) for i in ids)})")
