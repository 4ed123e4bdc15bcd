"""Ranked lexical search: the best documents for each of a set of items, exactly.

A document's vector holds, for each term of any item, how much that term adds to a score (its
impact, a whole number). A score is then the sum of the impacts of an item's terms. Vectors are put in order
of length and cut into buckets. An item skips

1. a bucket whose longest vector is too short to reach the item's tenth-best score so far, by the
   Cauchy-Schwarz inequality or by the sum of the bucket's largest impacts of its terms;
2. within a bucket, all documents without any of the terms that such a score needs: of the
   others, even the largest impacts together fall short.

What survives is scored exactly in integers. Every task keeps its best documents for each item, and the best
of these are ranked. Items are searched in blocks of bounded size, each against all documents.

Terms are runs of letters and digits, where every character beyond ASCII counts as a letter and
only A-Z are lower-cased. Null texts have none. Documents with a null id count in the statistics
but are not ranked. Rows that share an id are ranked each for itself, and so are repeated items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import new_run_folder

TOP = 10
# Text of the items that one block may hold on average; a block's terms are sent to every task.
BLOCK_BYTES = 16 << 20
BUCKET = 1024
PIECE_BYTES = 4 << 20
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def count_terms(text: str | None) -> Counter:
    """How often each term occurs in a text."""
    data, at, counts = (text or "").encode().translate(FOLDED), 0, Counter()
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        counts.update(data[at:end].split())
        at = end
    return counts


def search(docs: DataFrame, items: DataFrame, top: int = TOP, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per item and document found: item_id, rank (from 1), doc_id, score. Equal scores go by id."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    asked = items.select(F.col(item_column).cast("long").alias("item_id"),
                         F.col(item_text_column).cast("string").alias("text"))
    blocks = max(math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES), 1)
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        best = _search_block(texts, [(row.item_id, sorted(count_terms(row.text))) for row in own.toLocalIterator()], top)
        found = best if found is None else found.unionByName(best)
    return found.withColumnsRenamed({"item_id": item_column, "doc_id": id_column})


def _search_block(texts: DataFrame, items: list[tuple[int | None, list[bytes]]], top: int) -> DataFrame:
    spark, folder = texts.sparkSession, new_run_folder(texts.sparkSession, "search")
    vocabulary = {term: n for n, term in enumerate(sorted({term for _, terms in items for term in terms}))}
    shared = spark.sparkContext.broadcast(vocabulary)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in (batch.slice(at, 1000) for batch in batches for at in range(0, len(batch), 1000)):
            sizes, ends, terms, counts = [], [0], [], []
            for text in part.column(1):
                held = count_terms(text.as_py())
                sizes.append(held.total())
                for term in held.keys() & known.keys() if len(known) < len(held) else filter(known.__contains__, held):
                    terms.append(known[term])
                    counts.append(held[term])
                ends.append(len(terms))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(counts, pa.int64()))],
                ["doc_id", "size", "terms", "counts"])

    texts.mapInArrow(vectors, "doc_id long, size long, terms array<int>, counts array<long>").write.parquet(folder)
    stored = spark.read.parquet(folder)
    docs, words = stored.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One row per term of the block.
    for term, holding in stored.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * docs + 2) / (2 * holding + 1)))
    asked = [(number, item, np.array([vocabulary[term] for term in terms], np.int64))
             for number, (item, terms) in enumerate(items) if terms]
    plan = spark.sparkContext.broadcast((asked, weights, docs, words))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights, docs, words = plan.value
        best = Best([terms for _, _, terms in asked], len(weights), top)
        for batch in batches:
            ids, sizes, terms, counts = batch.columns
            # Exact in Python's integers, of any size.
            length = np.array([10 + 90 * size * docs // words for size in sizes.to_pylist()], np.int64)
            lengths = terms.value_lengths().to_numpy()
            term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy()
            impacts = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * np.repeat(length, lengths)))
            best.add(ids.to_numpy(), lengths, term, impacts)
        rows = [(number, item, doc, score) for (number, item, _), found in zip(asked, best.found)
                for score, doc in zip(*(column.tolist() for column in found))]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                         ["number", "item_id", "doc_id", "score"])

    candidates = stored.where("doc_id is not null and size(terms) > 0").mapInArrow(
        rank, "number long, item_id long, doc_id long, score long") if asked and words else spark.createDataFrame(
        [], "number long, item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
    return candidates.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


class Best:
    """The best vectors seen so far for each item: scores and ids, best first."""

    def __init__(self, items: list[np.ndarray], terms: int, top: int):
        self.items, self.top = items, top
        self.all_terms = np.concatenate(items)
        self.starts = np.cumsum([0, *map(len, items)])[:-1]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        self.needed = np.ones(len(items), np.int64)  # the least score that can still enter
        self.largest = np.zeros(terms, np.int64)  # impact of each term in the bucket at hand
        self.asked = np.zeros(terms, bool)

    def add(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Search a batch of sparse vectors, given as lengths and the terms and impacts of all in a row."""
        starts = np.cumsum(lengths) - lengths
        norms = np.sqrt(np.add.reduceat(impacts.astype(np.float64) ** 2, starts)) if len(ids) else np.zeros(0)
        order = np.argsort(-norms, kind="stable")
        for at in range(0, len(order), BUCKET):
            chosen = order[at:at + BUCKET]
            entries = _ranges(starts[chosen], lengths[chosen])
            self._search_bucket(ids[chosen], lengths[chosen], terms[entries], impacts[entries], norms[chosen[0]])

    def _search_bucket(self, ids, lengths, terms, impacts, norm) -> None:
        starts = np.cumsum(lengths) - lengths
        by_term = np.argsort(terms, kind="stable")
        held, first = np.unique(terms[by_term], return_index=True)
        last = np.append(first[1:], len(terms))
        vector = np.repeat(np.arange(len(ids)), lengths)[by_term]
        self.largest[held] = np.maximum.reduceat(impacts[by_term], first)

        most = self.largest[self.all_terms]
        shared = np.add.reduceat((most > 0).astype(np.int64), self.starts)
        norm *= 1 + 1e-9  # never below the true length, whatever the rounding
        reach = np.minimum(np.add.reduceat(most, self.starts), np.sqrt(shared) * norm)
        for item in np.flatnonzero(reach >= self.needed).tolist():
            own = self.items[item]
            own = own[np.argsort(self.largest[own])]
            rising = self.largest[own]
            # The terms with the smallest impacts cannot reach the needed score alone, even all together.
            without = np.minimum(np.cumsum(rising), np.sqrt(np.cumsum(rising > 0)) * norm)
            key = own[without >= self.needed[item]]
            places = np.searchsorted(held, key[self.largest[key] > 0])
            hit = np.zeros(len(ids), bool)
            for n in places.tolist():
                hit[vector[first[n]:last[n]]] = True
            alive = np.flatnonzero(hit)
            if len(alive):
                self.asked[own] = True
                entries = _ranges(starts[alive], lengths[alive])
                scores = np.add.reduceat(np.where(self.asked[terms[entries]], impacts[entries], 0),
                                         np.cumsum(lengths[alive]) - lengths[alive])
                self.asked[own] = False
                self._keep(item, scores, ids[alive])
        self.largest[held] = 0

    def _keep(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        able = scores >= self.needed[item]
        scores = np.append(self.found[item][0], scores[able])
        ids = np.append(self.found[item][1], ids[able])
        best = np.lexsort((ids, -scores))[:self.top]
        self.found[item] = scores[best], ids[best]
        if len(best) == self.top:
            self.needed[item] = scores[best[-1]]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
