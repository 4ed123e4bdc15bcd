"""Web archives (WARC 1.1) written and read by index.

Each task writes its pages as gzipped records to archive files of its own in a shared folder,
and one index row per record: archive, offset, length, URL and payload digest. Readers select
index rows first; the byte ranges they need are sorted, and neighbouring ones are read at once.

Of records with equal payloads, the one with the largest page id is a response and the others
revisit it; payloads under ``revisit_bytes`` are always written in full. Null payloads and URLs
count as empty. A repeated task writes new files, and the index names only those of the attempt
that succeeded.
"""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import record_batches

ARCHIVE_BYTES = 1 << 30
GAP_BYTES = 64 << 10  # unwanted bytes worth reading to save a request
READ_BYTES = 8 << 20
TASK_BYTES = 32 << 20  # compressed bytes that a task reads

INDEX_SCHEMA = "archive string, offset long, length long, page_id long, url string, digest string"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def _record(page_id, url: str, payload: bytes, refers_to, date: str) -> tuple[bytes, str]:
    """One gzipped record and the payload's digest."""
    digest = b32encode(sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": re.sub(r"\s", "%20", url),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(len(payload)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        payload = b""
    fields["Content-Length"] = str(len(payload))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + payload + b"\r\n\r\n", 3, mtime=0), digest


def write_archives(pages: DataFrame, folder: str, date: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """Write all pages to archives under a new shared folder and return their index.

    ``date`` is the capture time, as in 2025-01-31T12:00:00Z.
    """
    spark = pages.sparkSession
    text = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"),
                        F.coalesce(F.col(url_column).cast("string"), F.lit("")).alias("url"),
                        text.alias("payload"), F.sha2(text, 256).alias("content"))
    # Stored, so that the planner knows whether the repeated payloads are few enough to broadcast.
    rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("content").agg(
        F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n") \
        .write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    rows = rows.join(repeated, "content", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(f"{root}/archives", recursive=True)
        attempt = TaskContext.get().taskAttemptId()

        def records():
            number, file, at = 0, None, 0
            for batch in batches:
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if file is None or at >= ARCHIVE_BYTES:
                        if file:
                            file.close()
                        name, number, at = f"archives/{attempt}-{number}.warc.gz", number + 1, 0
                        file = store.open_output_stream(f"{root}/{name}", compression=None)
                    record, digest = _record(page_id, url, payload.encode(), refers_to, date)
                    file.write(record)
                    yield name, at, len(record), page_id, url, digest
                    at += len(record)
            if file:
                file.close()

        yield from record_batches(records(), pa.schema([
            ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()),
            ("url", pa.string()), ("digest", pa.string())]))

    rows.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of an index name, with their payloads (null for revisits)."""
    spark = index.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)

        def records():
            for archive, ranges in _coalesced(batches):
                start = ranges[0][0]
                with store.open_input_file(f"{root}/{archive}") as file:
                    data = file.read_at(ranges[-1][0] + ranges[-1][1] - start, start)
                for offset, length in ranges:
                    yield _parse(data[offset - start:offset - start + length])

        yield from record_batches(records(), pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]))

    ranges = index.select("archive", "offset", "length")
    # The index rows are tiny, so the records' own bytes say how many tasks share the reading.
    size = ranges.agg(F.sum("length")).first()[0] or 0
    tasks = max(-(-size // TASK_BYTES), spark.sparkContext.defaultParallelism)
    return ranges.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset") \
        .mapInArrow(read, RECORD_SCHEMA)


def _coalesced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Runs of sorted byte ranges that one read covers."""
    archive, held = None, []
    for batch in batches:
        for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            if held and (name != archive or offset - sum(held[-1]) > GAP_BYTES or offset - held[0][0] > READ_BYTES):
                yield archive, held
                held = []
            archive = name
            held.append((offset, length))
    if held:
        yield archive, held


def _parse(record: bytes) -> tuple:
    head, _, body = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(found[1]) if (found := re.search(r"(-?\d+)>", fields.get(name, ""))) else None
    common = page("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], page("WARC-Refers-To")
    if fields["WARC-Type"] == "revisit":
        return *common, int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    payload = body[:int(fields["Content-Length"])]
    digest = b32encode(sha1(payload).digest()).decode()
    if f"sha1:{digest}" != fields["WARC-Payload-Digest"]:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return *common, len(payload), digest, payload
