"""Web archives: one Zstandard frame per record, with a shared dictionary in the file.

Every archive file starts with a skippable frame that holds the dictionary, followed by a
``warcinfo`` record and the page records, each compressed on its own, so any record can be
read from its offset.  Of pages with equal payloads, one is stored and the others refer to it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.files import make_folder, read_whole, write_whole
from tillbook.llm.words import hashed_sample, text_blocks
from tillbook.plans.tables import table_path, workspace

# Payloads from this size on are stored once.
MIN_REVISIT_BYTES = 1000
# The dictionary is built from this many different payloads, those with the smallest hashes.
DICTIONARY_SAMPLE = 1000
DICTIONARY_BYTES = 64 << 10
SPREAD = 16
SKIPPABLE_MAGIC = 0x184D2A5D
_RECORD_ID = "<urn:page:{}>"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary of the samples; few or tiny samples are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = {"WARC-Type": kind, **headers, "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_record(page: dict, date: str) -> bytes:
    """A ``response`` with the payload, or a ``revisit`` that names the page holding it."""
    payload = page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Record-ID": _RECORD_ID.format(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if " " < c else "%20" for c in page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is None:
        return record("response", headers, http.encode() + payload)
    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers["WARC-Refers-To"] = _RECORD_ID.format(page["refers_to"])
    return record("revisit", headers, http.encode())


def _archive_writer(path: str, dictionary: bytes, date: str) -> Callable:
    def frames(batches: Iterator[pa.RecordBatch], counted: list[int]) -> Iterator[bytes]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared)
        yield struct.pack("<II", SKIPPABLE_MAGIC, len(dictionary)) + dictionary
        info = {"WARC-Record-ID": "<urn:archive:info>", "WARC-Date": date, "Content-Type": "application/warc-fields"}
        yield packer.compress(record("warcinfo", info, b"format: WARC File Format 1.1\r\n"))
        for batch in batches:
            for block in text_blocks(batch, "payload"):
                for page in block.to_pylist():
                    counted.append(1)
                    yield packer.compress(page_record(page, date))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, counted = f"pages-{TaskContext.get().partitionId():06d}.warc.zst", []
        size = write_whole(f"{path}/{name}", frames(batches, counted))
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [len(counted)], "bytes": [size]})

    return run


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new folder ``path``.

    Returns one row ``(file, records, bytes)`` per archive.  NULL html is an empty payload, a NULL
    url ``about:blank``.  Of equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with the largest
    ``page_id`` is stored, and rows that repeat that id are stored again.  A NULL ``page_id`` is
    written as ``None`` and never referred to.  ``date`` defaults to the time of writing.
    """
    spark = pages.sparkSession
    make_folder(path)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    heads = rows.select("digest", F.substring("payload", 1, 20_000).alias("p"))
    sample = hashed_sample(heads, DICTIONARY_SAMPLE, pages.count(), "digest")
    dictionary = build_dictionary([bytes(r.p) for r in sample.toLocalIterator() if len(r.p)])

    long = F.octet_length("payload") >= MIN_REVISIT_BYTES
    # Only payloads that occur more than once; their rows are spread so that a common page is no hot key.
    stored = (
        rows.where(long)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and holder is not null")
        .select("digest", "holder", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
    )
    spread = F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int")
    refers = F.when(long & ~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder"))
    found = rows.withColumn("spread", spread).join(stored, ["digest", "spread"], "left")
    records = found.select("page_id", "url", "payload", "digest", refers.alias("refers_to"))
    records.mapInArrow(_archive_writer(path, dictionary, date), "file string, records long, bytes long").write.parquet(
        f"{path}/files"
    )
    return spark.read.parquet(f"{path}/files")


def read_records(data) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one archive file."""
    view = memoryview(data)
    magic, size = struct.unpack_from("<II", view)
    if magic != SKIPPABLE_MAGIC:
        raise ValueError("the archive has no dictionary frame")
    shared = zstandard.ZstdCompressionDict(bytes(view[8 : 8 + size])) if size else None
    reader, at = zstandard.ZstdDecompressor(dict_data=shared), 8 + size
    while at < len(view):
        frame = reader.decompressobj()
        parts, fed = [], at
        while not frame.eof:
            if fed >= len(view):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(view[fed : fed + 65536]))
            fed = min(fed + 65536, len(view))
        at = fed - len(frame.unused_data)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[: int(headers["Content-Length"])]


def _page_of(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return None if number == "None" else int(number)


def _archive_reader(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows = []
                for headers, block in read_records(read_whole(f"{path}/{name}")):
                    if headers["WARC-Type"] == "warcinfo":
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = int(http.rpartition(b"Content-Length: ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    refers = None
                    if headers["WARC-Type"] == "revisit":
                        refers = _page_of(headers["WARC-Refers-To"])
                    elif len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {name}")
                    rows.append((_page_of(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], refers))
                columns = list(zip(*rows)) or [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                )

    return run


def archived_pages(files: DataFrame, path: str) -> DataFrame:
    """Read the archives listed in ``files`` and check every stored payload against its digest."""
    count = max(1, files.count())
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return files.select("file").repartition(count).mapInArrow(_archive_reader(path), schema)


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages of the folder and describe every record as read back."""
    path = workspace(spark, "warc")
    return archived_pages(write_archives(spark.read.parquet(table_path(data_dir, "pages")), path), path)
