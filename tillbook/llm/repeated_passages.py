"""Find passages that repeat across documents, with a sparse suffix array.

Suffixes start only at minimisers: positions whose hash of eight words is the smallest among
neighbouring ones.  Every run of 50 words belongs to the first of its smallest hashes, so equal runs
belong to equal minimisers at the same distance.  All suffixes are sorted by their words.  Those that
start with the same eight words become neighbours, and the hashes of all runs around them tell which
runs another document holds as well.

Spark sorts the suffixes by range on their content, document and position, so a passage that very
many documents share spreads over many tasks.  Each task settles the runs that it sees in two
documents and passes on the others, with one row for each settled run, if suffixes with the same
eight words can be in other tasks too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.words import hashed_words, mix, text_blocks
from tillbook.plans.tables import table_path, workspace

MIN_WORDS = 50
KEY_WORDS = 8
REACH = MIN_WORDS - KEY_WORDS
# Rows compared at once.
_CHUNK = 30_000
_SUFFIX = "suffix binary, before binary, doc_id long, place long, nearest long, farthest long"
_FOUND = "doc_id long, first_word long, n_words long, run long, other_id long"
_FACTORS = mix(np.arange(1, 2 * REACH + 1, dtype=np.uint64)) | np.uint64(1)


def _running(values: np.ndarray, size: int, pick) -> np.ndarray:
    """Minimum or maximum of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:-rest], values[rest:]) if rest else values


def minimisers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Selected positions, the hashes of the ``KEY_WORDS`` words that start there, and their runs.

    The runs of ``MIN_WORDS`` words that belong to a position start between the last two numbers of
    words before it.
    """
    count = len(words) - KEY_WORDS + 1
    if count <= REACH:
        none = np.empty(0, np.int64)
        return none, np.empty(0, np.uint64), none, none
    keys = np.zeros(count, np.uint64)
    for i in range(KEY_WORDS):
        keys = keys * np.uint64(0xD1342543DE82EF95) + words[i : i + count]
    keys = mix(keys)
    lowest = _running(keys, REACH + 1, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    lowest = np.concatenate([edge, lowest, edge])
    chosen = np.flatnonzero(_running(lowest, REACH + 1, np.maximum) == keys)
    own = lowest[(chosen + REACH)[:, None] - np.arange(REACH + 1)] == keys[chosen][:, None]
    nearest, farthest = own.argmax(1), REACH - own[:, ::-1].argmax(1)
    # Of equal hashes in a run, the first one has it.
    equal = np.flatnonzero(keys[chosen[1:]] == keys[chosen[:-1]]) + 1
    farthest[equal] = np.minimum(farthest[equal], chosen[equal] - chosen[equal - 1] - 1)
    return chosen, keys[chosen], nearest, farthest


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch):
            words, bounds = hashed_words(block["text"], fold_case=False)
            at, keys, nearest, farthest = minimisers(words)
            document = np.searchsorted(bounds, at, side="right") - 1
            nearest = np.maximum(nearest, MIN_WORDS - (bounds[document + 1] - at))
            farthest = np.minimum(farthest, at - bounds[document])
            inside = nearest <= farthest
            at, keys, document, nearest, farthest = (x[inside] for x in (at, keys, document, nearest, farthest))
            short = np.concatenate([np.zeros(REACH, ">u2"), (words >> np.uint64(48)).astype(">u2"), np.zeros(REACH, ">u2")])
            around = np.arange(REACH)
            after = short[(at + REACH + KEY_WORDS)[:, None] + around]
            before = short[(at + REACH - 1)[:, None] - around]
            # Words outside of all runs would only take space.
            after[around >= REACH - nearest[:, None]] = 0
            before[around >= farthest[:, None]] = 0
            suffix = np.concatenate([keys.astype(">u8")[:, None].view(">u2"), after], axis=1)

            def packed(rows: np.ndarray) -> pa.Array:
                data = pa.py_buffer(np.ascontiguousarray(rows).tobytes())
                return pa.Array.from_buffers(pa.binary(rows.shape[1] * 2), len(rows), [None, data]).cast(pa.binary())

            yield pa.RecordBatch.from_arrays(
                [
                    packed(suffix),
                    packed(before),
                    block["doc_id"].take(pa.array(document)),
                    pa.array(at - bounds[document]),
                    pa.array(nearest),
                    pa.array(farthest),
                ],
                names=["suffix", "before", "doc_id", "place", "nearest", "farthest"],
            )


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u2").reshape(-1, width)


def _run_hashes(suffix: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hashes of the runs around each suffix, a column per number of words before it."""
    sums = np.zeros((2, len(suffix), REACH + 1), np.uint64)
    np.cumsum(before * _FACTORS[:REACH], axis=1, out=sums[0, :, 1:])
    np.cumsum(suffix[:, 4:] * _FACTORS[REACH:], axis=1, out=sums[1, :, 1:])
    keys = np.ascontiguousarray(suffix[:, :4]).view(">u8").astype(np.uint64)
    return mix(mix(keys + np.arange(REACH + 1, dtype=np.uint64)) + sums[0] + sums[1, :, ::-1])


def _groups(values: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each stretch of equal values starts, and its lowest and highest document."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return starts, np.minimum.reduceat(doc, starts), np.maximum.reduceat(doc, starts)


def _compared(rows: pa.Table, keys: np.ndarray, parted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Passages that two documents of ``rows`` share.

    For ``parted`` rows, whose key can be in other tasks or chunks too, also the runs seen in one
    document, and each run seen in several once, without a place.
    """
    doc = rows["doc_id"].to_numpy()
    starts, lowest, highest = _groups(keys, doc)
    needed = np.flatnonzero(parted | np.repeat(lowest < highest, np.diff(np.append(starts, len(keys)))))
    if not len(needed):
        return
    rows, doc, parted = rows.take(pa.array(needed)), doc[needed], parted[needed]
    place, nearest, farthest = (rows[n].to_numpy()[:, None] for n in ("place", "nearest", "farthest"))
    distance = np.arange(REACH + 1)
    row, distance = np.nonzero((distance >= nearest) & (distance <= farthest))
    runs = _run_hashes(_matrix(rows["suffix"], 4 + REACH), _matrix(rows["before"], REACH))[row, distance]
    order = np.argsort(runs)
    starts, lowest, highest = _groups(runs[order], doc[row[order]])
    shared = np.empty(len(runs), bool)
    shared[order] = np.repeat(lowest < highest, np.diff(np.append(starts, len(runs))))

    def batch(doc_id: np.ndarray, *others: np.ndarray | None) -> pa.RecordBatch:
        columns = [pa.nulls(len(doc_id), pa.int64()) if x is None else pa.array(x.astype(np.int64)) for x in others]
        return pa.RecordBatch.from_arrays([pa.array(doc_id), *columns], names=["doc_id", "first_word", "n_words", "run", "other_id"])

    # All runs of a row hold its key, so together they are one passage.
    found, far = row[shared], distance[shared]
    if len(found):
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        last = np.append(first[1:], len(found)) - 1
        yield batch(doc[found[first]], place[found[first], 0] - far[last], MIN_WORDS + far[last] - far[first], None, None)
    alone = parted[row] & ~shared
    owner = doc[row[alone]]
    yield batch(owner, place[row[alone], 0] - distance[alone], np.full(len(owner), MIN_WORDS), runs[alone].view(np.int64), owner)
    settled = np.flatnonzero((lowest < highest) & parted[row[order[starts]]])
    yield batch(lowest[settled], None, None, runs[order[starts[settled]]].view(np.int64), highest[settled])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes with the same key; the first and the last key can be in other ranges too."""
    waiting, size, parted = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        size += batch.num_rows
        if parted is None:
            parted = _keys(pa.Table.from_batches([batch.slice(0, 1)]))[0]
        if size >= _CHUNK:
            rows = pa.Table.from_batches(waiting)
            keys = _keys(rows)
            complete = int(np.searchsorted(keys, keys[-1]))
            if not complete:
                parted, complete = keys[-1], len(keys)
            yield from _compared(rows.slice(0, complete), keys[:complete], keys[:complete] == parted)
            waiting = rows.slice(complete).combine_chunks().to_batches()
            size = len(rows) - complete
    if size:
        rows = pa.Table.from_batches(waiting)
        keys = _keys(rows)
        yield from _compared(rows, keys, (keys == parted) | (keys == keys[-1]))


def _keys(rows: pa.Table) -> np.ndarray:
    data = b"".join(x[:8] for x in rows["suffix"].to_pylist())
    return np.frombuffer(data, ">u8").astype(np.uint64)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of ``MIN_WORDS`` words or more that another document holds as well.

    Takes ``doc_id`` and ``text``; returns ``doc_id, first_word, n_words`` per passage, overlapping
    ones joined, words counted from 0.  Documents that repeat nothing have no row.  NULL, empty and
    shorter texts never repeat.  Rows with the same id count as one document, and rows without an
    id are left out.  Words around a minimiser are compared by 16-bit hashes, so one edge in 65,000
    reaches a word too far.
    """
    spark = documents.sparkSession
    folder = workspace(spark, "repeated_passages")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["suffix", "doc_id", "place"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    suffixes = rows.where("doc_id is not null").mapInArrow(_suffixes, _SUFFIX)
    suffixes.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInArrow(_passages, _FOUND).write.parquet(folder)
    found = spark.read.schema(_FOUND).parquet(folder)
    # A task passes on a run with places in one document only, so a common run has a few rows per task.
    same = Window.partitionBy("run")
    parted = found.where("run is not null").withColumn("shared", F.min("doc_id").over(same) < F.max("other_id").over(same))
    names = ["doc_id", "first_word", "n_words"]
    spans = found.where("run is null").select(*names).union(parted.where("shared and first_word is not null").select(*names))

    end = F.col("first_word") + F.col("n_words")
    by_place = Window.partitionBy("doc_id").orderBy("first_word", "n_words")
    reached = F.max(end).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", (reached.isNull() | (reached < F.col("first_word"))).cast("int"))
    return (
        opened.withColumn("passage", F.sum("opens").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(F.min("first_word").alias("first_word"), (F.max(end) - F.min("first_word")).alias("n_words"))
        .drop("passage")
    )


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every long passage of the folder's documents that occurs in more than one of them."""
    return repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
