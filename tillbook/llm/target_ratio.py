"""Keep documents that read like trusted text: hashed n-gram likelihood ratios and base rules.

Words and word pairs are hashed into a fixed number of buckets.  One multinomial over the buckets
describes trusted documents, another the whole corpus.  A document's score is the mean logarithm
of the two models' ratio over its n-grams, in whole millionths, so that sums are exact and never
depend on their order.  Documents below the score that nearly all trusted documents reach are
dropped, together with those that fail the base rules on length and repetition.

Everything runs as DataFrame expressions, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.scalars import with_scalars
from tillbook.plans.tables import table_path, workspace

BUCKETS = 1 << 14
# The trusted model is fitted to this many labelled documents at most, those with the smallest id hashes.
MAX_TRUSTED = 100_000
# Share of trusted documents that the threshold leaves out, in thousandths.
TRUSTED_LOSS = 5
SMOOTHING = 1.0
MIN_WORDS = 10
REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_BLANKS = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_BLANKS)) != "")
    return F.size(lines) - F.size(F.array_distinct(lines))


def _repeated_words(hashes: Column) -> Column:
    """Words inside five-word windows that occur at least twice."""
    starts = F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*(hashes[i + k] for k in range(REPEAT_WINDOW))))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(rows: Column) -> Column:
            twice = F.filter(
                rows,
                lambda r, j: (F.get(rows, j - 1)["h"].eqNullSafe(r["h"])) | (F.get(rows, j + 1)["h"].eqNullSafe(r["h"])),
            )
            reach = F.transform(twice, lambda r: F.sequence(r["i"], r["i"] + REPEAT_WINDOW - 1))
            return F.size(F.array_distinct(F.flatten(reach)))

        # A one-element array binds a value, so that it is computed once for all uses.
        count = F.transform(F.array(ordered), positions)[0]
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(count)

    return F.when(F.size(hashes) <= REPEAT_WINDOW, F.lit(0)).otherwise(F.transform(F.array(windows), covered)[0])


def _split(documents: DataFrame) -> DataFrame:
    """Number the rows and hash each text's words once; the generator keeps that from being repeated."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    hashes = F.transform(_words(F.col("text")), lambda w: F.xxhash64(w))
    return rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.explode_outer(F.array(hashes)).alias("word")
    ).withColumn("following", F.slice("word", 2, F.greatest(F.size("word") - 1, F.lit(0))))


def _ngrams(split: DataFrame, *columns: str) -> DataFrame:
    """A row per word with the buckets of the word and of the pair that it starts."""
    rows = split.select(*columns, F.explode_outer(F.arrays_zip("word", "following")).alias("pair"))
    pair = F.xxhash64("pair.word", F.coalesce("pair.following", F.lit(0)))
    return rows.select(
        *columns, F.pmod("pair.word", F.lit(BUCKETS)).alias("single"), F.when(F.col("pair").isNotNull(), F.pmod(pair, F.lit(BUCKETS))).alias("double")
    )


def _fitting() -> Column:
    """Whether a trusted document fits the model; the others set the threshold."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0


def ngram_ratios(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Log ratio per bucket between trusted documents and all: ``(bucket, ratio)`` in millionths.

    ``trusted`` lists ``doc_id``; at most ``MAX_TRUSTED`` of them are used, so the list can be broadcast.
    """
    chosen = trusted.where(_fitting()).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED)
    marked = _split(documents).join(F.broadcast(chosen.withColumn("trusted", F.lit(1))), "doc_id", "left")
    grams = _ngrams(marked, "trusted").select("trusted", F.explode(F.array("single", "double")).alias("bucket"))
    counts = grams.where("bucket is not null").groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("trusted").alias("t"))
    totals = counts.agg(F.sum("n").alias("all_n"), F.sum("t").alias("all_t"))

    def share(count: str, total: str) -> Column:
        return F.log((F.col(count) + SMOOTHING) / (F.col(total) + SMOOTHING * BUCKETS))

    return with_scalars(counts, totals).select(
        "bucket", F.round((share("t", "all_t") - share("n", "all_n")) * 1e6).cast("long").alias("ratio")
    )


def judged_documents(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Word statistics, base rules and verdict for every row of ``documents`` (``doc_id``, ``text``).

    ``score`` is the mean log ratio per n-gram and ``threshold`` what a document must reach to be
    ``kept``.  NULL and wordless texts fail the base rules and have a NULL score.  Without trusted
    documents nothing but the base rules applies.  Repeated rows are judged each by themselves,
    other columns are ignored.
    """
    spark = documents.sparkSession
    folder = workspace(spark, "target_ratio")
    ngram_ratios(documents, trusted).write.parquet(f"{folder}/ratios")
    ratios = spark.read.parquet(f"{folder}/ratios")

    text, hashes = F.col("text"), F.col("word")
    counted = _split(documents).select(
        "row",
        "doc_id",
        F.size(hashes).cast("long").alias("n_words"),
        _without(text, _BLANKS).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, _SYMBOLS)).cast("long").alias("n_symbols"),
        _repeated_lines(text).cast("long").alias("n_dup_lines"),
        _repeated_words(hashes).cast("long").alias("n_repeat_words"),
        "word",
        "following",
    )
    own = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # One row per bucket at most.
    scored = (
        _ngrams(counted, "row", *own)
        .join(F.broadcast(ratios.toDF("single", "single_ratio")), "single", "left")
        .join(F.broadcast(ratios.toDF("double", "double_ratio")), "double", "left")
        .groupBy("row")
        .agg(*(F.first(c).alias(c) for c in own), F.sum(F.col("single_ratio") + F.col("double_ratio")).alias("total"))
    )
    score = F.floor(F.col("total") / (2 * F.col("n_words"))).cast("long")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    scored.withColumns({"score": F.when(F.col("n_words") > 0, score), "base_failed": failed}).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")

    # Trusted documents by score in steps of a thousandth, from the lowest: a few thousand rows at most.
    steps = (
        scores.where("not base_failed")
        .where(~_fitting())
        .join(trusted.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy(F.floor(F.col("score") / 1000).alias("step"))
        .count()
    )
    upto = F.sum("count").over(Window.orderBy("step")) * 1000
    everyone = F.sum("count").over(Window.partitionBy())
    threshold = steps.select("step", (upto > everyone * TRUSTED_LOSS).alias("reached")).where("reached").agg(
        (F.min("step") * 1000).alias("threshold")
    )
    good = F.col("threshold").isNull() | (F.col("score") >= F.col("threshold"))
    return with_scalars(scores, threshold).select(
        *own, "base_failed", (~F.col("base_failed") & good).alias("kept"), (F.col("score") / 1e6).alias("score"), (F.col("threshold") / 1e6).alias("threshold")
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long").alias("doc_id"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document, with the folder's good labels as trusted text."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return judged_documents(spark.read.parquet(table_path(data_dir, "documents")), trusted_documents(labels))
