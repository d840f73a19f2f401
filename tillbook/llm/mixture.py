"""Mix documents of several sources to target weights with a low-discrepancy schedule.

The schedule has a fixed number of slots.  Slot ``i`` stands at the fractional part of
``i`` times the golden ratio, and the source whose share of the target weights covers that
point gets the slot, so any stretch of slots holds each source close to its share.  The
documents of a source are shuffled by hash into one stream of words, repeated as often as
its target needs, and dealt into as many equal blocks as the source has slots; the n-th slot
of a source takes the documents that start in its n-th block.  Documents stay whole.  The stream
stops at the last document that ends before the target, and the gap that is left goes to the
document, among those not reached, whose size comes nearest to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.joins import bounded_broadcast
from tillbook.functions.ordering import default_ranges
from tillbook.llm.words import word_count
from tillbook.plans.tables import table_path, workspace

GOLDEN = 0.6180339887498949
SLOTS = 1 << 16
MAX_REPEATS = 3
ROWS_PER_BUCKET = 20_000


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, for a table with one row ``(source, source_size)`` each.

    Sources in code-point order, NULL last, weigh 1, 2, 3 and so on in turn, and share the sum
    of all sizes by weight.  No target exceeds ``max_repeats`` times its source's size; the
    excess goes to the others by weight.  With sources sorted by the share at which they reach
    their limit, the common share per weight is the largest one that is left after some first
    sources are filled.  The windows here see one row per source.
    """
    numbered = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    limited = numbered.withColumns(
        {"weight": (F.col("place") - 1) % 3 + 1, "most": F.col("source_size") * max_repeats}
    )
    order = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(F.sum("most").over(before), F.lit(0))
    left = F.sum("source_size").over(everything) - filled
    shares = limited.withColumn("share", left / F.sum("weight").over(rest))
    common = F.max("share").over(everything)
    return shares.withColumn("target", F.least(F.col("most").cast("double"), common * F.col("weight"))).select(
        "source", "place", "source_size", "target"
    )


def slot_schedule(targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Give ``slots`` golden-ratio points to the sources by their targets.

    Returns ``(place, rank, slot)``: the source's n-th block (from 0) comes at ``slot``.  A
    source too small for any point gets one slot at the end.
    """
    total = Window.partitionBy()
    until = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = targets.where("target > 0").select(
        "place", (F.coalesce(F.sum("target").over(until), F.lit(0.0)) / F.sum("target").over(total)).alias("at")
    )
    spark = targets.sparkSession
    points = spark.range(slots, numPartitions=1).select(
        F.lit(None).cast("int").alias("place"), (F.col("id") * GOLDEN % 1.0).alias("at"), F.col("id").alias("slot")
    )
    both = starts.select("place", "at", F.lit(None).cast("long").alias("slot")).union(points)
    covering = F.last("place", ignorenulls=True).over(
        Window.orderBy("at", F.asc_nulls_last("place")).rowsBetween(Window.unboundedPreceding, 0)
    )
    given = both.select(covering.alias("place"), "slot").where("slot is not null")
    none = starts.join(given.select("place").distinct(), "place", "left_anti").select("place", (F.col("place") + slots).alias("slot"))
    rank = F.row_number().over(Window.partitionBy("place").orderBy("slot")) - 1
    return given.union(none).select("place", rank.cast("long").alias("rank"), "slot")


def _gap_fillers(streams: DataFrame) -> DataFrame:
    """Per source the document, by its start in the stream, that best fills the gap before the target.

    Returns ``mix_place``, ``mix_last`` (the start) and ``mix_last_copy`` (the pass over the source in
    which the target lies).  Sources whose gap is better left open have no row.
    """
    end = F.col("mix_start") + F.col("mix_size")
    target = F.col("mix_limit") % F.col("mix_source_size")
    reached = streams.where((F.col("mix_start") < target) & (target < end)).select(
        "mix_place", F.col("mix_start").alias("reached"), (target - F.col("mix_start")).alias("gap")
    )
    miss = F.abs(F.col("mix_size") - F.col("gap"))
    best = (
        streams.join(reached, "mix_place")
        .where("mix_start >= reached")
        .groupBy("mix_place")
        .agg(
            F.min(F.struct(miss.alias("miss"), "mix_start")).alias("best"),
            F.first("gap").alias("gap"),
            F.first(F.expr("mix_limit div mix_source_size")).alias("mix_last_copy"),
        )
    )
    return best.where("best.miss < gap").select("mix_place", F.col("best.mix_start").alias("mix_last"), "mix_last_copy")


def mixture_plan(documents: DataFrame, slots: int = SLOTS, seed: int = 17) -> DataFrame:
    """Decide how often the mix takes each document of ``documents``.

    Needs ``doc_id``, ``text`` and ``source``; all columns stay.  Adds under names with a leading
    ``mix_``: ``size`` (words), ``source_size``, ``target`` (words to take from the source),
    ``taken`` (words taken, repeats counted) and ``copies``, an array of ``(slot, words)`` with one
    entry per time that the document is taken.  Every copy is whole, so what a source gives differs
    from its target by the gap that no document fills, at most half of one document.  Documents
    without words are never taken.  NULL is a source of its own.  Repeated rows count each by
    themselves; which of two equal rows comes first makes no difference.  Running it again gives
    the same plan.
    """
    spark = documents.sparkSession
    folder = workspace(spark, "mixture")
    buckets = 1 + documents.count() // ROWS_PER_BUCKET
    sized = documents.withColumns(
        {
            "mix_size": word_count("text"),
            "mix_order": F.xxhash64("doc_id", F.lit(seed)),
            "mix_tie": F.xxhash64("text"),
        }
    ).withColumn("mix_bucket", F.pmod("mix_order", F.lit(buckets)))

    # One row per source and bucket of about ROWS_PER_BUCKET documents.
    sized.groupBy("source", "mix_bucket").agg(F.sum("mix_size").alias("words")).write.parquet(f"{folder}/buckets")
    parts = spark.read.parquet(f"{folder}/buckets")
    source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size"))).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    slot_schedule(targets, slots).write.parquet(f"{folder}/schedule")
    schedule = spark.read.parquet(f"{folder}/schedule")

    earlier = Window.partitionBy("source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    blocks = schedule.groupBy("place").agg(F.count(F.lit(1)).alias("mix_blocks"))
    offsets = (
        parts.withColumn("mix_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets, parts["source"].eqNullSafe(targets["source"]))
        .join(blocks, "place", "left")
        .select(
            parts["source"].alias("mix_source"),
            F.col("mix_bucket").alias("mix_part"),
            "mix_before",
            F.col("place").alias("mix_place"),
            F.col("source_size").alias("mix_source_size"),
            F.col("target").alias("mix_target"),
            "mix_blocks",
        )
    )
    upto = (
        Window.partitionBy("source", "mix_bucket")
        .orderBy("mix_order", "doc_id", "mix_tie")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = (
        sized.withColumn("mix_upto", F.sum("mix_size").over(upto))
        .join(offsets, F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("mix_bucket") == F.col("mix_part")))
        .withColumn("mix_start", F.col("mix_before") + F.col("mix_upto") - F.col("mix_size"))
        .withColumn("mix_limit", F.round("mix_target").cast("long"))
    )

    streams = ["mix_place", "mix_start", "mix_size", "mix_limit", "mix_source_size"]
    placed.where("mix_size > 0").select(*streams).write.parquet(f"{folder}/streams")
    last = _gap_fillers(spark.read.parquet(f"{folder}/streams"))

    def words(copy: int):
        left = F.col("mix_limit") - F.col("mix_start") - copy * F.col("mix_source_size")
        fills = (F.col("mix_last") == F.col("mix_start")) & (F.col("mix_last_copy") == copy)
        return F.when((left >= F.col("mix_size")) | fills, F.col("mix_size")).otherwise(0).cast("long")

    # One row per source, so that whole texts don't move for it.
    taken = placed.join(bounded_broadcast(last), "mix_place", "left")
    for copy in range(MAX_REPEATS):
        rank = ((F.col("mix_start") + copy * F.col("mix_source_size")) / F.col("mix_limit") * F.col("mix_blocks")).cast("long")
        # At most SLOTS rows and one per source, whatever the size of the corpus.
        lookup = F.broadcast(
            schedule.select(
                F.col("place").alias("mix_place"), F.col("rank").alias(f"mix_rank_{copy}"), F.col("slot").alias(f"mix_slot_{copy}")
            )
        )
        taken = taken.withColumns(
            {f"mix_words_{copy}": words(copy), f"mix_rank_{copy}": F.when(words(copy) > 0, F.least(rank, F.col("mix_blocks") - 1))}
        ).join(lookup, ["mix_place", f"mix_rank_{copy}"], "left")
    copies = F.array(
        *(F.struct(F.col(f"mix_slot_{c}").alias("slot"), F.col(f"mix_words_{c}").alias("words")) for c in range(MAX_REPEATS))
    )
    return taken.select(
        *documents.columns,
        "mix_size",
        "mix_source_size",
        "mix_target",
        sum((F.col(f"mix_words_{c}") for c in range(MAX_REPEATS)), F.lit(0)).cast("long").alias("mix_taken"),
        F.filter(copies, lambda c: c["words"] > 0).alias("mix_copies"),
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as its source's target asks for.

    Returns the columns of ``documents``, in the order of the schedule: partitions and the rows in
    them follow the slots, and the documents of one slot are shuffled.
    """
    names = [c if c in ("doc_id", "text", "source") else f"column_{i}" for i, c in enumerate(documents.columns)]
    rows = mixture_plan(documents.toDF(*names)).select(*names, F.explode("mix_copies.slot").alias("mix_slot"))
    rows = rows.withColumn("mix_order", F.xxhash64("doc_id", "mix_slot"))
    ordered = rows.repartitionByRange(default_ranges(documents), "mix_slot", "mix_order").sortWithinPartitions("mix_slot", "mix_order")
    return ordered.select(*names).toDF(*documents.columns)


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document, its source's size and target, and the words that the mix takes from it."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    return mixture_plan(documents).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        F.col("mix_taken").alias("taken"),
        F.transform("mix_copies", lambda c: c["slot"]).alias("slots"),
    )
