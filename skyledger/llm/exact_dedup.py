"""Exact deduplication of whole texts by Grace hashing.

Ids are integers. Two texts are equal when their bytes agree after lower-casing A-Z; null
counts as the empty text. Of equal texts the row with the largest id stays (a null id is the smallest;
of rows that repeat an id and a text, one stays).

Each task groups the texts of its own split first, so a text copied millions of times
reaches the shuffle once per split. The remaining texts are shuffled by digest and grouped
again. Both passes use :func:`grace_aggregate`: texts that don't fit the in-memory table go
to spill files by digest bits, and each file is grouped in turn.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import record_batches
from skyledger.session import new_run_folder

TABLE_BYTES = 64 << 20
SPILL_FILES = 16


class ContentTable:
    """Open-addressing table (linear probing) that compares complete contents."""

    def __init__(self) -> None:
        self.slots: list[int] = [-1] * 1024
        self.entries: list[list] = []  # [digest, content, value]
        self.bytes = 0

    def _slot(self, digest: bytes, content: bytes) -> int:
        """The slot of this content, or the free slot where it belongs."""
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[:8], "big") & mask
        while (entry := self.slots[at]) >= 0 and self.entries[entry][1] != content:
            at = (at + 1) & mask
        return at

    def find(self, digest: bytes, content: bytes) -> list | None:
        entry = self.slots[self._slot(digest, content)]
        return self.entries[entry] if entry >= 0 else None

    def add(self, digest: bytes, content: bytes, value) -> None:
        if 3 * len(self.entries) >= 2 * len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for number, (held, text, _) in enumerate(self.entries):
                self.slots[self._slot(held, text)] = number
        self.slots[self._slot(digest, content)] = len(self.entries)
        self.entries.append([digest, content, value])
        self.bytes += len(content) + 200


def grace_aggregate(rows: Iterable[tuple[bytes, object]], merge: Callable, table_bytes: int = TABLE_BYTES,
                    level: int = 0) -> Iterator[tuple[bytes, bytes, object]]:
    """Merge the values of equal contents; yields (SHA-256, content, merged value).

    Once the table is full, new contents go to spill files and known ones still merge, so
    copies take no memory. Every level of recursion splits by further digest bits.
    """
    table, spills = ContentTable(), []
    with tempfile.TemporaryDirectory() as folder:
        for content, value in rows:
            digest = sha256(content).digest()
            if entry := table.find(digest, content):
                entry[2] = merge(entry[2], value)
            elif table.bytes < table_bytes:
                table.add(digest, content, value)
            else:
                if not spills:
                    spills = [open(f"{folder}/{n}", "w+b") for n in range(SPILL_FILES)]
                pickle.dump((content, value), spills[digest[8 + level % 24] % SPILL_FILES])
        for digest, content, value in table.entries:
            yield digest, content, value
        del table
        for file in spills:
            file.seek(0)
            yield from grace_aggregate(_unspill(file), merge, table_bytes, level + 1)
            file.close()


def _unspill(file) -> Iterator[tuple[bytes, object]]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _contents(column: pa.Array) -> list[bytes]:
    return [(text or b"").lower() for text in column.cast(pa.binary()).to_pylist()]


def _rank(doc_id, row: int) -> tuple:
    return doc_id is not None, doc_id if doc_id is not None else 0, row


# -- every row with its group -------------------------------------------------------

def mark_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and the text's SHA-256.

    The grouping of each split is written once to the session's shared folder, so a lost
    executor costs a reread and never a different numbering of rows.
    """
    spark = docs.sparkSession
    pairs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def within_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a split with the split's best row of the same text; only that row carries the text."""
        first, ids = TaskContext.get().partitionId() << 33, []

        def rows():
            for batch in batches:
                for doc_id, content in zip(batch.column(0).to_pylist(), _contents(batch.column(1))):
                    ids.append(doc_id)
                    yield content, [len(ids) - 1]

        def merge(a, b):
            a.extend(b)
            return a

        def marked():
            for digest, content, members in grace_aggregate(rows(), merge, table_bytes):
                best = max(members, key=lambda n: _rank(ids[n], n))
                for n in members:
                    mine = n == best
                    yield (first + n, ids[n], first + best, digest.hex(), len(members) if mine else None,
                           content if mine else None)

        schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()),
                            ("head", pa.int64()), ("digest", pa.string()), ("n", pa.int64()), ("content", pa.binary())])
        yield from record_batches(marked(), schema)

    def across_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For the best row of each split: the best of all splits and the size of the whole group."""
        def rows():
            for batch in batches:
                for content, head, doc_id, n in zip(*(c.to_pylist() for c in batch.columns)):
                    yield content, (_rank(doc_id, head), n, [head])

        def merge(a, b):
            a[2].extend(b[2])
            return max(a[0], b[0]), a[1] + b[1], a[2]

        def totals():
            for _, _, (best, n, heads) in grace_aggregate(rows(), merge, table_bytes):
                for head in heads:
                    yield head, best[1] if best[0] else None, best[2], n

        schema = pa.schema([("head", pa.int64()), ("keep_id", pa.int64()),
                            ("keep_row", pa.int64()), ("group_size", pa.int64())])
        yield from record_batches(totals(), schema)

    folder = new_run_folder(spark, "exact-dedup")
    pairs.mapInArrow(within_split, "row long, doc_id long, head long, digest string, n long, content binary") \
        .write.parquet(folder)
    rows = spark.read.parquet(folder)
    heads = rows.where("content is not null").select("content", "head", "doc_id", "n", "digest")
    groups = heads.repartition("digest").drop("digest").mapInArrow(
        across_splits, "head long, keep_id long, keep_row long, group_size long")
    return rows.drop("content", "n").join(groups, "head").select(
        F.col("doc_id").alias(id_column), "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256"))


# -- only the rows that stay --------------------------------------------------------

def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The rows that stay, with all their columns. One shuffle, of each split's distinct texts."""
    names = docs.columns
    # Columns are addressed by position, so names that clash with nothing are enough.
    inner = docs.toDF(*[f"c{n}" for n in range(len(names))])
    id_at, text_at = names.index(id_column), names.index(text_column)
    digest = F.sha2(F.translate(F.coalesce(F.col(f"c{text_at}").cast("string"), F.lit("")),
                                "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), 256)

    def best_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def rows():
            nonlocal schema
            for batch in batches:
                schema = batch.schema
                columns = [c.to_pylist() for c in batch.columns]
                for row, content in zip(zip(*columns), _contents(batch.column(text_at))):
                    yield content, row

        def merge(a, b):
            return max(a, b, key=lambda row: _rank(row[id_at], 0))

        groups = grace_aggregate(rows(), merge, table_bytes)
        for first in groups:  # the schema is known from here on
            yield from record_batches((row for _, _, row in _chain(first, groups)), schema)

    local = inner.mapInArrow(best_rows, inner.schema)
    return local.repartition(digest).mapInArrow(best_rows, inner.schema).toDF(*names)


def _chain(first, rest):
    yield first
    yield from rest
