"""Find benchmark questions in documents, also with other numbers, names and units.

Numbers, names and units of measure become typed placeholders, in benchmark items and documents
alike.  A name is a run of capitalised words, so a name of two words can stand for one of one.
Hashes of template windows are looked up in a table of all benchmark windows.  Windows of one item
that follow each other in a document form a passage, and a passage counts if its slots are
consistent: each value of the benchmark text always stands for the same value in the document.

Capitals tell nothing in a text that is all upper or all lower case.  So the plain words, with case
folded, are looked up in the same way; their windows have no slots.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.words import kept_by_worker, shingles, text_blocks
from tillbook.plans.tables import table_path

WINDOW = 8
# Words of a template window that must be literal, unless the item is shorter.
MIN_LITERAL = 3
# A passage covers this many words of an item, or the whole of a shorter item.
MIN_PASSAGE = 13
# Benchmark items whose windows are held in memory at once; more items take further passes.
ITEMS_PER_PASS = 100_000

UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms"
    " ounce ounces pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds"
    " minute minutes hour hours day days week weeks month months year years dollar dollars euro euros"
    " cent cents percent km/h mph".split()
)
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*[%$€£]?")
_PUNCTUATION = ".,;:!?\"'()[]{}<>|*#&~`…“”„‘’«»¿¡—–"
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"


def template_word(word: str) -> str:
    """The word without punctuation in lower case, or the placeholder of its type."""
    bare = word.strip(_PUNCTUATION)
    if not bare.isalpha() and _NUMBER.fullmatch(bare):
        return NUMBER
    lower = bare.lower()
    if lower in UNITS:
        return UNIT
    return NAME if bare[:1].isupper() else lower


class _Words:
    """Codes of words: of their template and of their plain form.

    Words that the benchmark doesn't hold can't match it.  They share one code and aren't kept, so the
    table stays small.
    """

    _SLOTS = {NUMBER: 1, NAME: 2, UNIT: 3}
    OTHER = 4
    LIMIT = 100_000

    def __init__(self, vocabulary: frozenset[str] | None = None):
        self.vocabulary = vocabulary
        self.table: dict[str, int] = {}
        # Row 0 is that of the other words.
        self.codes = np.full((self.LIMIT + 1, 2), self.OTHER, np.uint64)

    def _learn(self, word: str) -> int:
        form, plain, code = template_word(word), word.strip(_PUNCTUATION).lower(), self.OTHER
        if self.vocabulary is None or plain in self.vocabulary:
            code = xxhash.xxh3_64_intdigest(plain.encode("utf-8", "surrogatepass")) | 8
        template = self._SLOTS.get(form, code)
        if template == code == self.OTHER:
            return 0
        if word not in self.table:
            self.table[word] = len(self.table) + 1
        self.codes[self.table[word]] = template, code
        return self.table[word]

    def codes_of(self, words: list[str]) -> np.ndarray:
        """Two rows of codes, templates and plain words; placeholders have small numbers."""
        codes = np.empty((2, len(words)), np.uint64)
        for i in range(0, len(words), 50_000):
            part = words[i : i + 50_000]
            if len(self.table) + len(part) > self.LIMIT:
                self.table.clear()
            numbers = np.fromiter(map(self.table.get, part, repeat(-1)), np.int64, len(part))
            known = self.vocabulary
            for place in np.flatnonzero(numbers < 0).tolist():
                word = part[place]
                plain = known is not None and word.isalpha() and word.islower() and word not in known
                numbers[place] = 0 if plain else self._learn(word)
            codes[:, i : i + len(part)] = self.codes[numbers].T
        return codes


def _tokens(words: list[str], table: _Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Templates and plain words as codes, each with the place of its first word and the end of the text.

    Capitalised words in a row are one name, unless punctuation divides them.
    """
    template, plain = table.codes_of(words)
    name = template == _Words._SLOTS[NAME]
    joined = np.flatnonzero(name[1:] & name[:-1]) + 1
    joined = joined[[words[i - 1][-1] not in _PUNCTUATION for i in joined]]
    first = np.delete(np.arange(len(words) + 1), joined)
    return [(template[first[:-1]], first), (plain, np.arange(len(words) + 1))]


class BenchmarkWindows:
    """Windows of benchmark items, of templates and of plain words: sorted hashes with their item and place."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(key, text.split()) for key, text in items]
        self.firsts, self.tables = [], []
        plain = _Words()
        tokens = [_tokens(words, plain) for _, words in self.items]
        # Units are looked up as well, so that they keep their type.
        self.vocabulary = UNITS.union(w.strip(_PUNCTUATION).lower() for _, words in self.items for w in words)
        self.mark = xxhash.xxh3_64_intdigest("\n".join(sorted(self.vocabulary)).encode("utf-8", "surrogatepass"))
        for form in range(2):
            hashes, places = [np.empty(0, np.uint64)], []
            for number, forms in enumerate(tokens):
                codes, _ = forms[form]
                if not len(codes):
                    continue
                found, size = shingles(codes, WINDOW), min(WINDOW, len(codes))
                literal = np.convolve(codes > 3, np.ones(size, int), "valid")
                telling = np.flatnonzero(literal >= min(MIN_LITERAL, size))
                hashes.append(found[telling])
                places += [(number, place, size) for place in telling.tolist()]
            hashes = np.concatenate(hashes)
            order = np.argsort(hashes, kind="stable")
            self.firsts.append([forms[form][1] for forms in tokens])
            sizes = sorted({size for _, _, size in places})
            self.tables.append((np.append(hashes[order], np.uint64(0xFFFFFFFFFFFFFFFF)), [places[i] for i in order], sizes))

    def _runs(self, form: int, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(item, begin, end, shift)`` in tokens for windows of one item that follow each other."""
        hashes, places, sizes = self.tables[form]
        runs: dict[tuple[int, int, int], list[int]] = {}
        for size in sizes:
            if size > len(codes):
                continue
            found = shingles(codes, size)
            at = np.searchsorted(hashes, found)
            for place in np.flatnonzero(hashes[at] == found):
                first = int(at[place])
                while hashes[first] == found[place] and first < len(places):
                    item, start, length = places[first]
                    if length == size:
                        runs.setdefault((item, int(place) - start, size), []).append(start)
                    first += 1
        for (item, shift, size), starts in runs.items():
            starts = sorted(starts)
            cuts = [0, *(i for i in range(1, len(starts)) if starts[i] > starts[i - 1] + size), len(starts)]
            for a, b in zip(cuts, cuts[1:]):
                yield item, starts[a], starts[b - 1] + size, shift

    def passages(self, words: list[str]) -> list[tuple[int, int, int]]:
        """``(item key, first word, number of words)`` of each benchmark passage in a text.

        What both forms find at the same words is one passage.
        """
        result: dict[int, list[tuple[int, int]]] = {}
        table = kept_by_worker(("words", self.mark), lambda: _Words(self.vocabulary))
        for form, (codes, first) in enumerate(_tokens(words, table)):
            for item, begin, end, shift in self._runs(form, codes):
                key, text = self.items[item]
                ours, theirs = self.firsts[form][item][begin : end + 1], first[begin + shift : end + shift + 1]
                if ours[-1] - ours[0] < min(MIN_PASSAGE, len(text)):
                    continue
                if form == 0 and not _consistent(_values(text, ours), _values(words, theirs)):
                    continue
                known, span = result.setdefault(key, []), (int(theirs[0]), int(theirs[-1]))
                if not any(a < span[1] and span[0] < b for a, b in known):
                    known.append(span)
        return [(key, a, b - a) for key, spans in result.items() for a, b in spans]


def _values(words: list[str], firsts: np.ndarray) -> list[str]:
    return [" ".join(w.strip(_PUNCTUATION) for w in words[a:b]) for a, b in zip(firsts, firsts[1:])]


def _consistent(item: list[str], text: list[str]) -> bool:
    """Whether equal slot values of the item stand for equal values in the text.

    A name at either end may go on outside the passage, so it isn't compared.
    """
    values: dict[str, str] = {}
    for place, (ours, theirs) in enumerate(zip(item, text)):
        form = template_word(ours)
        if form == NAME and place in (0, len(item) - 1):
            continue
        if form in (NUMBER, NAME, UNIT) and values.setdefault(ours, theirs) != theirs:
            return False
    return True


def _passes(benchmark: DataFrame, key: str) -> Iterator[BenchmarkWindows]:
    """The benchmark in blocks of bounded size."""
    items = []
    for row in benchmark.select(F.col(key).cast("long"), F.col("text").cast("string")).where("text is not null").toLocalIterator():
        items.append((row[0], row[1]))
        if len(items) == ITEMS_PER_PASS:
            yield BenchmarkWindows(items)
            items = []
    if items:
        yield BenchmarkWindows(items)


def _finder(windows: BenchmarkWindows) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                rows = [
                    (doc, *passage)
                    for doc, text in zip(block["doc_id"].to_pylist(), block["text"].to_pylist())
                    for passage in windows.passages((text or "").split())
                ]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "first_word", "n_words"]
                )

    return run


def leaked_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in ``documents``: ``doc_id, item_id, first_word, n_words``.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored.  Clean documents have no row; a document has one per passage, repeated rows each
    their own.  NULL and empty texts match nothing.  ``first_word`` counts from 0.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, first_word long, n_words long"
    result = documents.sparkSession.createDataFrame([], schema)
    for windows in _passes(benchmark, "item_id"):
        result = result.union(rows.mapInArrow(_finder(windows), schema))
    return result


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` without a benchmark passage, with all their columns."""

    def cleaner(windows: BenchmarkWindows) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in text_blocks(batch):
                    clean = [not windows.passages((t or "").split()) for t in block["text"].to_pylist()]
                    yield block.filter(pa.array(clean, pa.bool_()))

        return run

    for windows in _passes(benchmark, "item_id"):
        documents = documents.mapInArrow(cleaner(windows), documents.schema)
    return documents


def leaked_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in the folder's documents."""
    return leaked_passages(
        spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark"))
    )
