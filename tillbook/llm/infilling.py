"""Rearrange documents for fill-in-middle training with piece tables.

A piece table describes a text as a list of descriptors ``(buffer, start, length)`` over
buffers that never change: the document's own bytes and the bytes of three control marks.
Cutting splits a descriptor, rearranging permutes the list, and hashing walks over it, so no
text is copied until a result is asked for.  The inverse permutation restores the document.

A text consists of units: a run of the letters A-Z and a-z, or any other single character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.llm.words import send_small_batches, text_blocks
from tillbook.plans.tables import table_path

TEXT, MARKS = 0, 1
MARK_BYTES = b"<P><S><M>"
# Pieces 0 to 2 are prefix, middle and suffix; 3 to 5 are the marks before prefix, suffix and middle.
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

_CUT_SCHEMA = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
    "pieces array<struct<buffer:int,start:long,length:long>>, output string, output_sha256 string"
)


class PieceTable:
    """Content described by ``(buffer, start, length)`` descriptors over immutable buffers."""

    __slots__ = ("buffers", "pieces")

    def __init__(self, *buffers: bytes):
        self.buffers = buffers
        self.pieces = [(TEXT, 0, len(buffers[TEXT]))]

    def split(self, number: int, at: int) -> None:
        """Split a descriptor after ``at`` bytes; either part may be empty."""
        buffer, start, length = self.pieces[number]
        self.pieces[number : number + 1] = [(buffer, start, at), (buffer, start + at, length - at)]

    def arrange(self, order: Sequence[int]) -> None:
        """Put the descriptor that is now at ``order[i]`` at place ``i``."""
        self.pieces = [self.pieces[i] for i in order]

    def parts(self) -> Iterator[memoryview]:
        views = [memoryview(b) for b in self.buffers]
        return (views[buffer][start : start + length] for buffer, start, length in self.pieces)

    def content(self) -> bytes:
        return b"".join(self.parts())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.parts():
            digest.update(part)
        return digest.hexdigest()


def rearranged(text: bytes, first: int, second: int, form: str) -> PieceTable:
    """The table of ``text`` cut after ``first`` and ``second`` bytes, marked and put in the order of ``form``."""
    table = PieceTable(text, MARK_BYTES)
    if form != "plain":
        table.split(0, first)
        table.split(1, second - first)
        table.pieces += [(MARKS, i, 3) for i in (0, 3, 6)]
        table.arrange(ORDERS[form])
    return table


def restored(output: bytes, form: str) -> PieceTable:
    """The original text as a table over an output, found by its marks alone."""
    table = PieceTable(output)
    if form != "plain":
        order, place = ORDERS[form], 0
        for number in range(0, 6, 2):
            mark = MARK_BYTES[3 * (order[number] - 3) :][:3]
            at = output.index(mark, place)
            if number:
                table.split(number - 1, at - place)
            table.split(number, 3)
            place = at + 3
        table.arrange(np.argsort(order).tolist())
        del table.pieces[3:]
    return table


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _has_mark(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, whether one of the marks occurs in it."""
    if len(data) < 3:
        return np.zeros(len(bounds) - 1, bool)
    middle = data[1:-1]
    named = (middle == ord("P")) | (middle == ord("S")) | (middle == ord("M"))
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & named)
    text = np.searchsorted(bounds, at, side="right") - 1
    found = np.zeros(len(bounds) - 1, bool)
    found[text[at + 3 <= bounds[text + 1]]] = True
    return found


def _cutter(seed: int, moved_percent: int, suffix_first_percent: int) -> Callable:
    def rows(block: pa.RecordBatch) -> Iterator[tuple]:
        texts = [t or b"" for t in block["text"].cast(pa.binary()).to_pylist()]
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        letter = ((data | 32) - np.uint8(97)) < 26
        begins = (data & 0xC0) != 0x80
        characters = np.concatenate([[0], np.cumsum(begins)])
        joined = letter.copy()
        joined[1:] &= letter[:-1]
        joined[bounds[:-1][bounds[:-1] < len(data)]] = False
        units = np.append(np.flatnonzero(begins & ~joined), len(data))
        firsts = np.searchsorted(units[:-1], bounds)
        marked = _has_mark(data, bounds)
        for i, (doc_id, text) in enumerate(zip(block["doc_id"].to_pylist(), texts)):
            n = int(firsts[i + 1] - firsts[i])
            one, two, move, order = _draws(doc_id, seed)
            if not text or marked[i] or move % 100 >= moved_percent:
                form, counts, cuts = "plain", (None, None), (0, 0)
            else:
                form = "spm" if order % 100 < suffix_first_percent else "psm"
                places = units[firsts[i] + np.sort([one % (n + 1), two % (n + 1)])]
                counts = np.diff(characters[[bounds[i], *places]]).tolist()
                cuts = (places - bounds[i]).tolist()
            table = rearranged(text, *cuts, form)
            pieces = [dict(zip(("buffer", "start", "length"), piece)) for piece in table.pieces]
            yield doc_id, n, form, *counts, pieces, table.content(), table.sha256()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pa.struct([("buffer", pa.int32()), ("start", pa.int64()), ("length", pa.int64())])
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(piece), pa.binary(), pa.string()]
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "pieces", "output", "output_sha256"]
        for batch in batches:
            for block in text_blocks(batch):
                arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows(block)), kinds)]
                arrays[6] = arrays[6].cast(pa.string())
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def fill_in_middle(
    documents: DataFrame, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """Cut every text at two random places and move its middle to the end.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars``, the
    ``pieces`` of the piece table, the ``output`` text and its ``output_sha256``.

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first_percent`` of the rest
    * ``plain``: the text itself, without cuts: for texts that are NULL, empty or contain a mark,
      and for all but ``moved_percent`` of the others

    The choices follow from ``seed`` and ``doc_id`` alone, so reruns and repeated rows agree; a NULL
    ``doc_id`` counts as one more id.
    """
    send_small_batches(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_cutter(seed, moved_percent, suffix_first_percent), _CUT_SCHEMA)


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "output"):
            tables = [restored(*row) for row in zip(block["output"].cast(pa.binary()).to_pylist(), block["form"].to_pylist())]
            texts = pa.array([t.content() for t in tables], pa.binary()).cast(pa.string())
            yield block.append_column("restored", texts).append_column(
                "restored_sha256", pa.array([t.sha256() for t in tables], pa.string())
            )


def restored_texts(rearranged_documents: DataFrame) -> DataFrame:
    """Rebuild each text from ``output`` and ``form``, adding ``restored`` and ``restored_sha256``."""
    schema = StructType([*rearranged_documents.schema.fields, *(StructField(n, StringType()) for n in ("restored", "restored_sha256"))])
    return rearranged_documents.mapInArrow(_restore, schema)


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and hashes of every rearranged document, with the hash of the text restored from it."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return restored_texts(fill_in_middle(documents).drop("pieces")).drop("output", "restored")
