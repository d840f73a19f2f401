"""Exact similarity join of documents on their sets of five-word shingles.

Sets of similar size fall into one band.  Within a band, two sets whose Jaccard
similarity reaches the threshold differ in at most ``k`` shingles.  The shingle
domain is cut into more than ``k`` partitions, so two such sets agree on at least
one whole partition, and the hash of a set's share of a partition is a signature
that both emit.  Only sets that share a signature are compared.

* Documents with equal sets are one class and are compared once.
* Shingles that many documents share (found on a part of the documents) are set
  aside: a signature made of them alone is left out where the number of spare
  partitions proves that another one remains.  This choice changes the cost, never
  the result.
* In a group with one signature, every member is first compared with one centre.
  Members that this joins to one component need no further comparison, so a large
  group of copies costs one comparison per member.  The remaining pairs between
  different components are compared after an exact bound on small parity sketches
  has ruled out those that cannot match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.components import connected_components
from tillbook.llm.words import hashed_words, kept_by_worker, mix, send_small_batches, shingles, text_blocks
from tillbook.plans.tables import table_path, workspace

SHINGLE_WORDS = 5
SKETCH_LONGS = 8
SIGNATURES_PER_BUCKET = 1_000_000
# Documents whose hash falls into one of this many classes show which shingles are frequent.
FREQUENT_PART = 16
FREQUENT_MIN = 4
FREQUENT_MAX = 100_000
CANDIDATE_SLOTS = 1 << 20

_SKETCH = [f"s{i}" for i in range(SKETCH_LONGS)]
_CLASS_SCHEMA = "doc_id long, n_shingles long, class long, " + ", ".join(f"{s} long" for s in _SKETCH)
_GROUP_SCHEMA = "signature long, class long, centre long, members long"


def _bands() -> np.ndarray:
    """First set size of each band; a size's partners at 0.8 lie in its own or a neighbouring band."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 5 // 4 + 1)
    return np.array(starts)


BANDS = _bands()


def partitions_of(band: int) -> tuple[int, int]:
    """Number of domain partitions of a band, and how many of them similar sets agree on beyond the first."""
    differ = 2 * (int(BANDS[band + 1]) - 1) // 9
    spare = 3 + differ // 6
    return differ + 1 + spare, spare


def signatures(members: np.ndarray, rare: np.ndarray, band: int) -> np.ndarray:
    """Signatures of a sorted shingle set under the partitions of ``band``.

    ``rare`` marks the shingles not set aside.  Partitions without one are left out
    if there are no more of them than spare partitions.
    """
    count, spare = partitions_of(band)
    part = ((members >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    ends = np.searchsorted(part, np.arange(count + 1, dtype=np.uint64))
    sums = np.zeros(len(members) + 1, np.uint64)
    np.cumsum(mix(members + np.uint64(1)), out=sums[1:])
    rares = np.zeros(len(members) + 1, np.int64)
    np.cumsum(rare, out=rares[1:])
    places = np.arange(count, dtype=np.uint64) + (np.uint64(band) << np.uint64(40))
    found = mix(sums[ends[1:]] - sums[ends[:-1]] + mix(places + np.uint64(1)))
    telling = rares[ends[1:]] > rares[ends[:-1]]
    return found[telling] if count - int(telling.sum()) <= spare else found


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    kept_by_worker("sets", dict)
    for batch in batches:
        for block in text_blocks(batch):
            words, bounds = hashed_words(block["text"], fold_case=True)
            yield block, [
                np.unique(shingles(words[a:b], SHINGLE_WORDS)) for a, b in zip(bounds, bounds[1:])
            ]


def _class_of(members: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(members.tobytes()) - (1 << 63)


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, sets in _sets(batches):
        sketch = np.zeros((len(sets), SKETCH_LONGS), np.uint64)
        for row, members in zip(sketch, sets):
            bits = np.bincount((members & np.uint64(64 * SKETCH_LONGS - 1)).astype(np.int64), minlength=64 * SKETCH_LONGS)
            row[:] = np.packbits((bits & 1).astype(np.uint8)).view(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [
                block["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_class_of(s) if len(s) else None for s in sets], pa.int64()),
                *(pa.array(sketch[:, i].astype(np.int64)) for i in range(SKETCH_LONGS)),
            ],
            names=["doc_id", "n_shingles", "class", *_SKETCH],
        )


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets in _sets(batches):
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(values.astype(np.int64)), pa.array(counts)], names=["shingle", "n"]
        )


def _frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles of many documents, at most ``FREQUENT_MAX``; they only steer the cost of the join."""
    part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(FREQUENT_PART)) == 0)
    rows = (
        part.mapInArrow(_shingle_counts, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= FREQUENT_MIN)
        .orderBy(F.desc("n"), "shingle")
        .limit(FREQUENT_MAX)
        .select("shingle")
        .toPandas()
    )
    return np.sort(rows["shingle"].to_numpy(np.int64).astype(np.uint64))


def _packed_signatures(frequent: np.ndarray, buckets: int) -> Callable:
    """Emit each class's signatures once per task, packed by the bucket that they belong to."""
    frequent = np.append(frequent, np.uint64(0xFFFFFFFFFFFFFFFF))

    def pack(found: list[np.ndarray], owners: list[int]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate(found)
        owner = np.repeat(np.array(owners, np.int64), [len(f) for f in found])
        bucket = ((values >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        values, owner = values[order], owner[order]
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        full = np.flatnonzero(np.diff(ends))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(full, pa.int64()),
                pa.array([values[ends[i] : ends[i + 1]].tobytes() for i in full], pa.binary()),
                pa.array([owner[ends[i] : ends[i + 1]].tobytes() for i in full], pa.binary()),
            ],
            names=["bucket", "signatures", "classes"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        found, owners, size = [], [], 0
        for _, sets in _sets(batches):
            for members in sets:
                if not len(members) or (owner := _class_of(members)) in seen:
                    continue
                seen.add(owner)
                rare = frequent[np.searchsorted(frequent, members)] != members
                band = int(np.searchsorted(BANDS, len(members), side="right")) - 1
                for b in (band, band + 1):
                    found.append(signatures(members, rare, b))
                    owners.append(owner)
                    size += len(found[-1])
            if size > 600_000:
                yield from pack(found, owners)
                found, owners, size = [], [], 0
        if found:
            yield from pack(found, owners)

    return run


def _groups(bucket: pa.Table) -> pa.Table:
    """Classes of one bucket that share a signature, with the smallest as centre."""
    values = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in bucket["signatures"]])
    owner = np.concatenate([np.frombuffer(v.as_buffer(), np.int64) for v in bucket["classes"]])
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    first = np.append(True, values[1:] != values[:-1])
    shared = ~(first & np.append(first[1:], True))
    values, owner = values[shared], owner[shared]
    order = np.lexsort((owner, values))
    values, owner = values[order], owner[order]
    once = np.ones(len(values), bool)
    once[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[once], owner[once]
    _, start, members = np.unique(values, return_index=True, return_counts=True)
    centre, size = np.repeat(owner[start], members), np.repeat(members, members)
    keep = size > 1
    columns = [values[keep].astype(np.int64), owner[keep], centre[keep], size[keep]]
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["signature", "class", "centre", "members"])


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, sets in _sets(batches):
        yield pa.RecordBatch.from_arrays(
            [block["doc_id"], pa.array([s.tobytes() for s in sets], pa.binary())], names=["doc_id", "members"]
        )


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch["set_a"], batch["set_b"]):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            common = len(x) + len(y) - len(np.union1d(x, y))
            linked.append(100 * common >= 80 * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _possible(a: str, b: str):
    """True unless set sizes or sketches prove that two sets are less than 0.8 similar.

    Sets of that similarity differ in at most a ninth of their added sizes, and
    sketches of single-bit parities differ in no more places than the sets do.
    """
    n = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    apart = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SKETCH), F.lit(0))
    return (F.abs(F.col(f"{a}.n_shingles") - F.col(f"{b}.n_shingles")) * 9 <= n) & (apart * 9 <= n)


def _verified(docs: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """The pairs ``(a, b)`` of documents whose whole shingle sets reach the threshold.

    Only documents that are part of a pair go through the set computation: a table of
    at most ``CANDIDATE_SLOTS`` hash slots, small enough to broadcast, marks them, and
    the joins on the id drop the few others that share a slot.
    """
    spark = docs.sparkSession
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(CANDIDATE_SLOTS))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).select(slot.alias("slot")).distinct()
    marked = docs.withColumn("slot", slot).join(F.broadcast(wanted), "slot", "left_semi").drop("slot")
    marked.mapInArrow(_set_rows, "doc_id long, members binary").write.parquet(f"{path}/sets")
    # An id that several rows carry stands for its smallest set here; classes have one row each.
    sets = spark.read.parquet(f"{path}/sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("members").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("members").alias("set_b"))
    pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(
        _links, "a long, b long"
    ).write.parquet(f"{path}/links")
    return spark.read.parquet(f"{path}/links")


def similar_documents(documents: DataFrame) -> DataFrame:
    """Link documents whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one row per
    document: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the smallest
    ``doc_id`` reachable through links, itself included.  A text of fewer than five words is
    one shingle; NULL and wordless texts have none and link with nothing.  Repeated rows stay
    and form one component.  An empty table gives an empty result.  Intermediate tables go to
    the shared checkpoint folder.
    """
    spark = documents.sparkSession
    folder = workspace(spark, "set_join")
    send_small_batches(spark)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    docs.mapInArrow(_classes, _CLASS_SCHEMA).write.parquet(f"{folder}/documents")
    table = spark.read.parquet(f"{folder}/documents")
    first = [F.min(s).alias(s) for s in ("n_shingles", *_SKETCH)]
    (
        table.where("class is not null and doc_id is not null")
        .groupBy("class")
        .agg(F.min("doc_id").alias("node"), *first)
        .write.parquet(f"{folder}/classes")
    )
    classes = spark.read.parquet(f"{folder}/classes")

    total = table.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 + total // SIGNATURES_PER_BUCKET
    pack = _packed_signatures(_frequent_shingles(docs), buckets)
    packed = docs.where("doc_id is not null").mapInArrow(pack, "bucket long, signatures binary, classes binary")
    packed.groupBy("bucket").applyInArrow(_groups, _GROUP_SCHEMA).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    a, b = classes.alias("x"), classes.alias("y")
    pairs = groups.where("class <> centre").select("class", "centre").distinct()
    near = (
        pairs.join(a, pairs["class"] == F.col("x.class"))
        .join(b, pairs["centre"] == F.col("y.class"))
        .where(_possible("x", "y"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    links = _verified(docs, near, f"{folder}/centres")
    joined = connected_components(links, f"{folder}/joined")

    labelled = classes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_groups = groups.where("members > 2 and class <> centre").join(labelled, "class")
    several = (
        open_groups.groupBy("signature")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("signature")
    )
    open_groups.join(several, "signature", "left_semi").write.parquet(f"{folder}/open")
    left_over = spark.read.parquet(f"{folder}/open")
    x, y = left_over.alias("x"), left_over.alias("y")
    rest = (
        x.join(y, (F.col("x.signature") == F.col("y.signature")) & (F.col("x.component") < F.col("y.component")) & _possible("x", "y"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    links = links.union(_verified(docs, rest, f"{folder}/others"))
    final = connected_components(links, f"{folder}/final")

    named = classes.join(final, "node", "left").select("class", F.coalesce("component", "node").alias("component_id"))
    return table.join(named, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-copy component of every document in the folder."""
    return similar_documents(spark.read.parquet(table_path(data_dir, "documents")))
