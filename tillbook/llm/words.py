"""Words of whole texts: a native count and hashed words for vectorised operators.

A word is a maximal run of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are hashed in blocks of about this many bytes, so that temporary arrays stay small.
BLOCK_BYTES = 1 << 20

_kept: dict[Hashable, Any] = {}

# Rows sent to a Python worker at once; texts and shingle sets take several kilobytes each.
BATCH_ROWS = 1000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE = np.cumprod(np.full(16, 0xD1342543DE82EF95, np.uint64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def kept_by_worker(name: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` returns, kept by a Python worker from task to task.

    A worker keeps one such object; the next operator's takes its place, so the tables of
    a pipeline's stages don't add up in memory.
    """
    if name not in _kept:
        _kept.clear()
        # Arrow and the C library hold on to the memory of the operator before.
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
        _kept[name] = build()
    return _kept[name]


def send_small_batches(spark: SparkSession) -> None:
    """Have the session send at most ``BATCH_ROWS`` rows at once to Python workers.

    With the usual batches of 10,000 rows, long texts fill hundreds of megabytes on both sides.
    A lower setting stays as it is.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def hashed_sample(rows: DataFrame, size: int, total: int, *key: str) -> DataFrame:
    """Up to ``size`` rows, those whose ``key`` columns have the smallest hashes; copies of a key count once.

    ``total`` is the number of rows.  Only a range of hashes that about twice ``size`` rows fall into
    is sorted, so the task that picks them receives no more from a larger table.
    """
    share = min(1.0, 2 * size / max(total, 1))
    highest = min(int((2 * share - 1) * 2**63), 2**63 - 1)
    near = rows.withColumn("sample_hash", F.xxhash64(*key)).where(F.col("sample_hash") <= F.lit(highest))
    return near.dropDuplicates(["sample_hash"]).orderBy("sample_hash").limit(size).drop("sample_hash")


def word_count(text: Column | str) -> Column:
    """Number of words of a text as long; NULL has none."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(c, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_EXACT_CASE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CASE = _EXACT_CASE.copy()
_LOWER_CASE[65:91] = _EXACT_CASE[97:123]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * BLOCK_BYTES)
        _powers = np.cumprod(np.full(size, _BASE, np.uint64))
        _inverses = np.cumprod(np.full(size, _BASE_INVERSE, np.uint64))
    return _powers, _inverses


def hashed_words(texts: pa.Array, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of ``texts``.

    Returns the 64-bit word hashes in order and, per text, the index of its
    first word, with the total at the end.  Equal words have equal hashes; with
    ``fold_case`` the letters A-Z count as a-z.  NULL texts have no words.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    begin, end = int(offsets[0]), int(offsets[-1])
    if begin == end:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, end - begin, begin)
    bounds = offsets - begin
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    first[edge] = inside[1:-1][edge]
    last[edge - 1] = inside[1:-1][edge - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CASE if fold_case else _EXACT_CASE)[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends + 1] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words of one text; a shorter text is one run."""
    if not len(words):
        return words
    n = min(size, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total += words[i : len(words) - n + 1 + i] * _SHINGLE[i]
    return mix(total)


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts hold about ``BLOCK_BYTES`` together."""
    lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
