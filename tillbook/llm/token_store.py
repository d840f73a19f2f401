"""Token ids of documents in binary shards, with constant-time access by document key.

A store is a folder with

* ``shard-NNNNNN.ids``: the ids of consecutive documents in ascending key order, as raw
  little-endian 16-bit integers (32-bit for larger vocabularies) without any framing;
* ``index-NNNNNN.mph``: a minimal perfect hash over the keys of one hash range.  Its slots
  hold a fingerprint of the key, the shard, the offset in it and the number of ids;
* ``shards``: one row per shard with the number of ids before it.

The hash is built in levels: each level is a bit array where the keys that fall on a bit
alone stay, and the others go on to the next level.  A key's slot is the number of set
bits before its own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.encoding import encoder
from tillbook.llm.files import make_folder, read_whole, write_whole
from tillbook.llm.words import mix, send_small_batches, text_blocks
from tillbook.plans.tables import table_path, workspace

END_ID = 0
KEYS_PER_INDEX = 1_000_000
_SLOT = np.dtype([("mark", "<u4"), ("shard", "<u4"), ("offset", "<i8"), ("ids", "<i8"), ("copies", "<i4")])
_ENTRY = "key long, shard long, offset long, ids long"


def _seed(level: int) -> np.uint64:
    return np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimal perfect hash of distinct 64-bit keys.

    Returns the bits of all levels as 64-bit words, the number of set bits before each
    word, and the number of words per level.
    """
    rest, levels = keys.astype(np.uint64), []
    while len(rest):
        size = 64 * (1 + len(rest) * 3 // 128)
        place = (mix(rest + _seed(len(levels))) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        rest = rest[~alone[place]]
    words = np.concatenate(levels) if levels else np.empty(0, "<u8")
    before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
    return words, before, np.array([len(level) for level in levels], "<i8")


def find_slots(keys: np.ndarray, words: np.ndarray, before: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Slot of each key, or -1 for keys that no level holds; unknown keys may get any slot."""
    keys, slots = keys.astype(np.uint64), np.full(len(keys), -1, np.int64)
    first = 0
    for number, size in enumerate(levels):
        open_ = np.flatnonzero(slots < 0)
        place = mix(keys[open_] + _seed(number)) % np.uint64(64 * size)
        word, bit = (place >> np.uint64(6)).astype(np.int64) + first, place & np.uint64(63)
        here = (words[word] >> bit) & np.uint64(1) == 1
        below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        slots[open_[here]] = (before[word] + np.bitwise_count(below))[here]
        first += int(size)
    return slots


def _mark(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


def _id_type(tokenizer_file: str) -> str:
    return "<u2" if encoder(tokenizer_file).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def _shard_writer(path: str, tokenizer_file: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, kind, entries = TaskContext.get().partitionId(), _id_type(tokenizer_file), []

        def payload() -> Iterator[bytes]:
            offset = 0
            for batch in batches:
                for block in text_blocks(batch):
                    encoded = encoder(tokenizer_file).encode(block["text"])
                    lengths = np.array([len(ids) + 1 for ids in encoded], np.int64)
                    starts = offset + np.cumsum(lengths) - lengths
                    offset += int(lengths.sum())
                    entries.append((block["key"], starts, lengths))
                    yield b"".join(part for ids in encoded for part in (ids.astype(kind).tobytes(), np.array([END_ID], kind).tobytes()))

        write_whole(f"{path}/shard-{shard:06d}.ids", payload())
        for keys, starts, lengths in entries:
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(np.full(len(keys), shard), pa.int64()), pa.array(starts), pa.array(lengths)],
                names=["key", "shard", "offset", "ids"],
            )

    return run


def _index_writer(path: str) -> Callable:
    def run(part: pa.Table) -> pa.Table:
        order = part.sort_by([("key", "ascending"), ("shard", "ascending"), ("offset", "ascending")])
        keys, first, copies = np.unique(order["key"].to_numpy(), return_index=True, return_counts=True)
        words, before, levels = build_hash(keys)
        slots = np.zeros(len(keys), _SLOT)
        at = find_slots(keys, words, before, levels)
        slots["mark"][at], slots["copies"][at] = _mark(keys), copies
        for name in ("shard", "offset"):
            slots[name][at] = order[name].to_numpy()[first]
        slots["ids"][at] = np.add.reduceat(order["ids"].to_numpy(), first)
        number = part["part"][0].as_py()
        head = np.array([len(levels), len(words)], "<i8")
        arrays = (head, levels, words, before.astype("<i8"), slots)
        write_whole(f"{path}/index-{number:06d}.mph", (a.tobytes() for a in arrays))
        return pa.table({"part": [number], "keys": [len(keys)]})

    return run


def _open_index(path: str, part: int):
    data = read_whole(f"{path}/index-{part:06d}.mph")
    levels, words = np.frombuffer(data, "<i8", 2)
    at, arrays = 16, []
    for kind, count in (("<i8", levels), ("<u8", words), ("<i8", words)):
        arrays.append(np.frombuffer(data, kind, count, at))
        at += 8 * int(count)
    return np.frombuffer(data, _SLOT, -1, at), arrays


def write_store(documents: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id") -> int:
    """Encode ``text`` of every document and write a store to the new folder ``path``.

    Returns the number of index files, which readers need.  Each document's ids end with
    ``END_ID``; NULL and empty texts hold that id alone.  Rows that repeat a key lie side by
    side and share one index slot, which spans all of them.  Rows with a NULL key come first
    in the shards and have no slot.  Other columns are ignored.
    """
    spark = documents.sparkSession
    make_folder(path)
    send_small_batches(spark)
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col("text").cast("string").alias("text"))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(shards, "key").sortWithinPartitions("key", F.xxhash64("text"))
    ordered.mapInArrow(_shard_writer(path, tokenizer_file), _ENTRY).write.parquet(f"{path}/entries")
    entries = spark.read.parquet(f"{path}/entries")
    # One row per shard.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    entries.groupBy("shard").agg(F.sum("ids").alias("ids")).select(
        "shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before")
    ).write.parquet(f"{path}/shards")
    parts = 1 + entries.count() // KEYS_PER_INDEX
    entries.where("key is not null").withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts))).groupBy(
        "part"
    ).applyInArrow(_index_writer(path), "part long, keys long").write.parquet(f"{path}/indexes")
    return parts


def _searcher(path: str) -> Callable:
    def run(part: pa.Table) -> pa.Table:
        keys = part["key"].to_numpy()
        slots, arrays = _open_index(path, part["part"][0].as_py())
        levels, words, before = arrays
        at = find_slots(keys, words, before, levels)
        found = (at >= 0) & (slots["mark"][at] == _mark(keys))
        hit = slots[at[found]]
        columns = {"key": keys[found]} | {n: hit[n].astype(np.int64) for n in ("shard", "offset", "ids", "copies")}
        return pa.table(columns)

    return run


def locate(spark: SparkSession, path: str, parts: int, keys: DataFrame) -> DataFrame:
    """Look up the ``key`` column of ``keys`` in the index of a store.

    Returns ``key, shard, offset, ids, copies`` for the keys found.  A key that the store does
    not hold is taken for another one with a chance of one in four billion.
    """
    wanted = keys.select(F.col("key").cast("long").alias("key")).where("key is not null").distinct()
    written = spark.read.parquet(f"{path}/indexes").select("part")
    dealt = wanted.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts))).join(written, "part", "left_semi")
    return dealt.groupBy("part").applyInArrow(_searcher(path), "key long, shard long, offset long, ids long, copies long")


def _checksums(path: str, kind: str) -> Callable:
    def run(rows: pa.Table) -> pa.Table:
        ids = np.frombuffer(read_whole(f"{path}/shard-{rows['shard'][0].as_py():06d}.ids"), kind)
        spans = zip(rows["offset"].to_pylist(), rows["ids"].to_pylist())
        sums = [zlib.crc32(ids[a : a + n].astype("<u4").tobytes()) for a, n in spans]
        return rows.append_column("ids_crc32", pa.array(sums, pa.int64()))

    return run


def stored_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write a store of ``documents`` to the shared checkpoint folder and read every key back.

    Returns per ``doc_id``: ``start`` (ids of all documents before it), ``n_tokens`` (with the
    end id), ``ids_crc32`` (of the ids as little-endian 32-bit integers) and ``copies``, the
    rows that carry this key; their ids are counted together.
    """
    spark = documents.sparkSession
    path = workspace(spark, "token_store")
    parts = write_store(documents, path, tokenizer_file)
    found = locate(spark, path, parts, documents.select(F.col("doc_id").alias("key")))
    schema = "key long, shard long, offset long, ids long, copies long, ids_crc32 long"
    read = found.groupBy("shard").applyInArrow(_checksums(path, _id_type(tokenizer_file)), schema)
    return read.join(F.broadcast(spark.read.parquet(f"{path}/shards")), "shard").select(
        F.col("key").alias("doc_id"),
        (F.col("before") + F.col("offset")).alias("start"),
        F.col("ids").alias("n_tokens"),
        "ids_crc32",
        "copies",
    )


def byte_level_file(folder: str | None = None) -> str:
    """The byte-level tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from a store."""
    return stored_documents(spark.read.parquet(table_path(data_dir, "documents")), byte_level_file())
