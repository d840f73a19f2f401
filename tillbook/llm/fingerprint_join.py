"""Near-copy groups by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; each is set if more than half of the text's shingle hashes have it set.
Two fingerprints link if they differ in few bits.

Distinct fingerprints are cut into blocks.  Two that differ in at most ``radius`` bits agree on at
least ``k`` of ``radius + k`` blocks, so each is listed under every choice of ``k`` blocks.  The lists
are sorted together by key and number of set bits and cut into tiles of ``TILE`` rows, so a key
that very many fingerprints share spreads over many tasks.  Tiles that hold the same key are
compared as a whole by exclusive-or and bit counts, unless their numbers of set bits differ by more
than the radius, which rules out every pair.  A comparison passes on links that connect what it
found, not all pairs.  No link is lost: the choice of ``k`` changes only the cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.ordering import POSITION, with_global_position
from tillbook.llm.components import connected_components
from tillbook.llm.words import send_small_batches, text_blocks
from tillbook.plans.tables import table_path, workspace

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
# Fingerprints expected under one key if they were spread evenly.
KEY_SIZE = 256
# Rows of a tile that one task compares with another, and of the small tiles within it.
TILE = 32_768
SMALL_TILE = 64


def text_fingerprint(text: bytes) -> int:
    """Fingerprint of a UTF-8 text; A-Z count as a-z, a wordless text has none of the bits set."""
    words = text.lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
    size = min(SHINGLE_WORDS, len(words))
    starts = [0, *(spaces[: len(words) - size] + 1).tolist()]
    ends = [*spaces[size - 1 :].tolist(), len(flat)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(flat[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8)
        counts += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch):
            found = [text_fingerprint(t or b"") for t in block["text"].cast(pa.binary()).to_pylist()]
            marks = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([block["doc_id"], marks], names=["doc_id", "mark"])


def block_choices(count: int, radius: int = RADIUS) -> list[int]:
    """Masks of the bits that two fingerprints within ``radius`` agree on for at least one mask.

    More blocks have to agree the more fingerprints there are, so that a key's share stays small.
    """
    agree = 1
    while agree < 4 and count >> (64 * agree // (radius + agree)) > KEY_SIZE:
        agree += 1
    cuts = [64 * i // (radius + agree) for i in range(radius + agree + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, agree)]


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked rows the smallest label among them."""
    while (apart := label[a] != label[b]).any():
        a, b = a[apart], b[apart]
        lowest = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], lowest)
        np.minimum.at(label, label[b], lowest)
        while (label[label] != label).any():
            label = label[label]
    return label


def linking_pairs(keys: np.ndarray, marks: np.ndarray, radius: int) -> np.ndarray:
    """Label fingerprints that links among those with the same key connect.

    The rows are compared in small tiles in the order of key and set bits.  Every pair that a
    comparison finds is a link, whether its keys agree or not.
    """
    order = np.lexsort((np.bitwise_count(marks), keys))
    padded = np.append(order, np.full(-len(order) % SMALL_TILE, order[-1]))
    tiles = marks[padded].reshape(-1, SMALL_TILE)
    edge_keys = keys[padded].reshape(-1, SMALL_TILE)[:, [0, -1]]
    edge_bits = np.bitwise_count(tiles[:, [0, -1]]).astype(np.int64)
    label, count = np.arange(len(order)), len(tiles)
    for apart in range(count):
        here = np.arange(count - apart)
        if apart:
            same = edge_keys[here, 1] == edge_keys[here + apart, 0]
            here = here[same & (edge_bits[here + apart, 0] - edge_bits[here, 1] <= radius)]
            if not len(here):
                break
        for i in range(0, len(here), 128):
            x = here[i : i + 128]
            differ = np.bitwise_count(tiles[x][:, :, None] ^ tiles[x + apart][:, None, :])
            tile, row, column = np.nonzero(differ <= radius)
            a, b = x[tile] * SMALL_TILE + row, (x[tile] + apart) * SMALL_TILE + column
            label = _join(label, padded[a], padded[b])
    return label


def _tile_links(radius: int):
    def run(group: pa.Table) -> pa.Table:
        marks = group["mark"].to_numpy()
        label = linking_pairs(group["key"].to_numpy(), marks.view(np.uint64), radius)
        links = np.unique(np.stack([marks, marks[label]])[:, marks != marks[label]], axis=1)
        return pa.table({"a": links[0], "b": links[1]})

    return run


def _listed(marks: DataFrame, count: int, radius: int) -> DataFrame:
    """Every fingerprint under each of its keys, in tiles of the common order."""
    masks = [m - (1 << 64) if m >> 63 else m for m in block_choices(count, radius)]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("mark").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    rows = marks.select(F.explode(keys).alias("key"), F.bit_count("mark").alias("bits"), "mark")
    placed = with_global_position(rows, [F.col("key"), F.col("bits"), F.col("mark")])
    return placed.select(F.expr(f"({POSITION} - 1) div {TILE}").alias("tile"), "key", "bits", "mark")


def fingerprint_links(marks: DataFrame, count: int, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints (``mark``, long) as all links within ``radius`` do."""
    rows = _listed(marks, count, radius)
    edges = rows.groupBy("tile").agg(F.min(F.struct("key", "bits")).alias("first"), F.max(F.struct("key", "bits")).alias("last"))
    x, y = edges.alias("x"), edges.alias("y")
    reachable = (F.col("x.tile") < F.col("y.tile")) & (F.col("y.first.bits") - F.col("x.last.bits") <= radius)
    pairs = x.join(y, (F.col("x.last.key") == F.col("y.first.key")) & reachable).select(
        F.col("x.tile").alias("one"), F.col("y.tile").alias("other"), F.col("x.last.key").alias("shared")
    )
    both = pairs.withColumn("tile", F.explode(F.array("one", "other")))
    across = rows.join(both, (rows["tile"] == both["tile"]) & (rows["key"] == both["shared"])).select("one", "other", "key", "mark")
    within = rows.select(F.col("tile").alias("one"), F.col("tile").alias("other"), "key", "mark")
    return within.union(across).groupBy("one", "other").applyInArrow(_tile_links(radius), "a long, b long")


def near_copies(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or through others.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one row per input row:
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id``
    reachable through links, itself included.  A text of fewer than four words is one shingle.  NULL,
    empty and wordless texts have fingerprint zero and link like any other.  Repeated rows stay and
    share a component.  A row without ``doc_id`` connects others and gets their id, or NULL if it is
    alone.  Intermediate tables go to the shared checkpoint folder.
    """
    spark = documents.sparkSession
    folder = workspace(spark, "fingerprint_join")
    send_small_batches(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(_fingerprints, "doc_id long, mark long").write.parquet(f"{folder}/documents")
    table = spark.read.parquet(f"{folder}/documents")
    table.groupBy("mark").agg(F.min("doc_id").alias("lowest")).write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")
    fingerprint_links(marks.select("mark"), marks.count(), radius).distinct().write.parquet(f"{folder}/links")
    joined = connected_components(spark.read.parquet(f"{folder}/links"), f"{folder}/components")
    linked = marks.join(joined, marks["mark"] == joined["node"]).select("mark", "component", "lowest")
    lowest = linked.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = (
        marks.join(linked.join(lowest, "component").select("mark", "component_id"), "mark", "left")
        .select("mark", F.coalesce("component_id", "lowest").alias("component_id"))
    )
    hexadecimal = F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint")
    return table.join(named, "mark").select("doc_id", hexadecimal, "component_id")


def near_copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy component of every document in the folder."""
    return near_copies(spark.read.parquet(table_path(data_dir, "documents")))
