"""Find and collapse stretches of text that repeat themselves, such as looping output.

A run is a stretch of words with a smallest period ``q``: words ``q`` apart are identical, it is at
least ``max(MIN_WORDS, 2 q)`` words long, and no neighbouring word extends it.

Words that equal the words ``q`` places before them form a match on the diagonal of lag ``q``.  The
search reads a text once from left to right for each range of lags.  It keeps the diagonals that
match at present: each block of words looks up its earlier occurrences, which lengthen the matches
on their lags.  A diagonal that a block doesn't lengthen has ended; its exact ends are found
inside the neighbouring blocks, and a match that is long enough is emitted as a run at once.

Blocks grow with the lags, and a block looks back no further than twice its range's smallest lag.
So even a text that is one word repeated has no more than about 2.4 lookups a word in each range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.words import hashed_words, mix, send_small_batches, text_blocks

MIN_WORDS = 12
# Earlier occurrences looked up at once; matches that are still open go on in the next slice.
SLICE = 1 << 20
_STEP = 0xB5AD4ECEDA1CE2A9
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_SLOT_BITS = 21
_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class _Stretches:
    """Hashes of any stretch of a word sequence in constant time."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        self.shift = np.cumprod(np.full(len(words) + 1, _STEP_INVERSE, np.uint64))
        np.cumsum(words * np.cumprod(np.full(len(words), _STEP, np.uint64)), out=self.sums[1:])

    def __call__(self, at: np.ndarray, size: int) -> np.ndarray:
        return (self.sums[at + size] - self.sums[at]) * self.shift[at]


def _lag_ranges(longest: int) -> Iterator[tuple[int, int, int]]:
    """Ranges of lags and their block size.

    A run of period ``q`` matches over ``max(q, MIN_WORDS - q)`` words or more, which always cover a
    whole block: at least 6 words for lags below 8, at least ``q`` words beyond.
    """
    yield 1, 8, 3
    low = 8
    while 2 * low <= longest:
        yield low, 2 * low, low // 2
        low *= 2


def _repeated(at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose key occurs more than once, ordered by key and position, with the key's number."""
    slots = (mix(keys) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
    several = np.bincount(slots, minlength=1 << _SLOT_BITS)[slots] > 1
    at, keys = at[several], keys[several]
    order = np.argsort(keys, kind="stable")
    at, keys = at[order], keys[order]
    new = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.empty(0, bool)
    alone = new & np.append(new[1:], True) if len(keys) else new
    return at[~alone], np.cumsum(new)[~alone]


def _ends(hashes: _Stretches, lag: np.ndarray, begin: np.ndarray, end: np.ndarray, size: int, n: int):
    """Extend matches by the words beyond their first and last whole block."""
    begin, end = begin.copy(), end.copy()
    step = 1 << (size - 1).bit_length()
    while step := step // 2:
        at = begin - step
        inside = np.flatnonzero(at >= lag)
        same = hashes(at[inside], step) == hashes(at[inside] - lag[inside], step)
        begin[inside[same]] -= step
        inside = np.flatnonzero(end + step <= n)
        same = hashes(end[inside], step) == hashes(end[inside] - lag[inside], step)
        end[inside[same]] += step
    return begin, end


def _diagonals(at: np.ndarray, group: np.ndarray, low: int, high: int, size: int, n: int) -> Iterator[tuple]:
    """Matches of whole blocks: arrays of lag, first block and last block, emitted once they have ended."""
    code = group * (n + 1) + at
    blocks = np.flatnonzero(at % size == 0)
    blocks = blocks[np.argsort(at[blocks], kind="stable")]
    here = code[blocks]
    begin = np.searchsorted(code, np.maximum(here - (high - 1), group[blocks] * (n + 1)))
    found = np.maximum(np.searchsorted(code, here - low, side="right") - begin, 0)
    total = np.cumsum(found)
    none = np.empty(0, np.int64)
    lag, first, last = none, none, none
    start = 0
    while start < len(blocks):
        stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + SLICE, side="right")))
        part = slice(start, stop)
        count = found[part]
        places = np.arange(count.sum()) + np.repeat(begin[part] - np.cumsum(count) + count, count)
        position = np.repeat(at[blocks[part]], count)
        lag = np.concatenate([lag, position - at[places]])
        number = np.concatenate([last, position // size])
        first = np.concatenate([first, position // size])
        order = np.argsort(lag * (n + 1) + number)
        lag, number, first = lag[order], number[order], first[order]
        begins = np.append(True, (lag[1:] != lag[:-1]) | (number[1:] != number[:-1] + 1)) if len(lag) else np.empty(0, bool)
        closes = np.append(begins[1:], True) if len(lag) else begins
        lag, first, last = lag[begins], first[begins], number[closes]
        going_on = (last == at[blocks[stop - 1]] // size) & (stop < len(blocks))
        yield lag[~going_on], first[~going_on], last[~going_on]
        lag, first, last = lag[going_on], first[going_on], last[going_on]
        start = stop


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs in a sequence of word hashes, where texts start at ``bounds``; no run crosses a text's end.

    Returns start, length and period of each run, ordered by start and length.
    """
    n = len(words)
    text = np.repeat(np.arange(1, len(bounds), dtype=np.uint64), np.diff(bounds))
    hashes = _Stretches(mix(words ^ mix(text)))
    at, found = np.arange(n), []
    longest = int(np.diff(bounds).max(initial=0))
    for low, high, size in _lag_ranges(longest):
        at = at[at + size <= n]
        # A block that occurs once only isn't part of a longer block that occurs twice.
        at, group = _repeated(at, hashes(at, size))
        if not len(at):
            break
        for lag, first, last in _diagonals(at, group, low, high, size, n):
            begin, end = _ends(hashes, lag, first * size, (last + 1) * size, size, n)
            enough = end - begin >= np.maximum(lag, MIN_WORDS - lag)
            found.append(np.stack([begin - lag, end - begin + lag, lag])[:, enough])
        at = np.sort(at)
    if not found:
        return (np.empty(0, np.int64),) * 3
    start, length, period = np.concatenate(found, axis=1)
    # Multiples of the smallest period match over the same stretch.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])) if len(start) else slice(None)
    return start[smallest], length[smallest], period[smallest]


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch):
            words, bounds = hashed_words(block["text"], fold_case=False)
            start, length, period = find_runs(words, bounds)
            order = np.lexsort((period, start))
            start, length, period = start[order], length[order], period[order]
            ends = np.searchsorted(start, bounds)
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, start + length, -1)
            dropped = np.cumsum(cover[:-1]) > 0
            collapsed = []
            for text, a, b in zip(block["text"].cast(pa.binary()).to_pylist(), bounds, bounds[1:]):
                own = (text or b"").split()
                if dropped[a:b].any():
                    own = [own[i] for i in np.flatnonzero(~dropped[a:b])]
                collapsed.append(b" ".join(own))
            firsts = np.repeat(bounds[:-1], np.diff(ends))
            runs = pa.StructArray.from_arrays(
                [pa.array(start - firsts), pa.array(length), pa.array(period)], names=["start", "length", "period"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc_id"],
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Find every run of repeating words and write each text with its runs cut to one period.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id``, ``n_words``, ``runs`` (start, length and period in words, ordered by start, then
    period) and ``collapsed``: the words that no run repeats, joined by single spaces.  NULL, empty and
    wordless texts have no runs and an empty ``collapsed``.  Repeated rows are handled one by one.
    """
    send_small_batches(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_run_rows, _SCHEMA)


def run_report(documents: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and hashes of all runs and of the collapsed text per document.

    Of equally long runs the first one counts, then the one with the smallest period.
    ``exponent_milli`` tells how often the longest run repeats its period, in thousandths.
    """
    found = periodic_runs(documents)
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = found.withColumn("longest", F.array_max(ranked)).withColumns(
        {"start": -F.col("longest.s"), "length": F.col("longest.length"), "period": -F.col("longest.p")}
    )
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "start",
        "length",
        "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
