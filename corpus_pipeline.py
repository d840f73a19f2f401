"""Turn raw documents into training ids: identify languages, drop copies, clean, mix and encode.

Every stage takes ``(spark, docs, data_dir)``, works on all rows that its predecessor kept and
returns a DataFrame, which ``run`` writes as Parquet and reads again for the next stage.  All
stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm import decontamination, language_id, mixture, set_join, token_store
from tillbook.plans.tables import table_path, workspace


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose text is recognised as one of the labelled languages."""
    return language_id.recognised_documents(docs, language_id.train(docs.where(~language_id.held_out())))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of equal rows that repeat an id, one stays.  Rows without an id stay.
    """
    found = set_join.similar_documents(docs)
    keep = found.where("doc_id = component_id").select("doc_id").distinct()
    names = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)]
    rows = docs.toDF(*names)
    repeated = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.xxhash64(*names))
    chosen = rows.join(keep, "doc_id", "left_semi").withColumn("copy_number", F.row_number().over(repeated))
    once = chosen.where("copy_number = 1").select(*names)
    return once.union(rows.where("doc_id is null")).toDF(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark question."""
    return decontamination.clean_documents(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixture.mixed_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the mix into a keyed binary store and return each document's place in it."""
    return token_store.stored_documents(docs, token_store.byte_level_file())


STAGES = [
    ("language ID", identify_language),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    folder = workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
