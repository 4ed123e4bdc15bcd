"""Near-duplicate groups of documents by DartMinHash signatures and banded joins.

Documents are compared by their word shingles (five words in a row, lower case, without
punctuation), each weighted by how often it occurs; the similarity of two documents is the sum of
the smaller weights over the sum of the larger ones. Documents at or above the threshold are
linked, and linked documents form a group.

DartMinHash gives each shingle a region as wide as its weight and throws hashed darts into it.
The darts of all regions fall in order of time, and each signature coordinate keeps the earliest
dart that carries its number. Two signatures agree in a coordinate as often as the documents are
similar, and short and long documents cost about as many darts.

Documents with the same shingles are one class from the start, and only classes are compared.
Classes that share a band of coordinates meet in a bucket. A bucket of up to four classes compares
all its pairs. In a larger one every class is first compared with the three most central ones, those
that meet the most others over all buckets: copies of one text gather round it, so these few connect
most of them. Classes that are still apart from the largest component of their bucket are then
compared with all others there, in cells of bounded size, so no link that joins two groups is missed.

Ids are integers. Documents of fewer than five words have one shingle. Those without any word, and
rows with a null id, are in no group with others. Rows that share an id count as one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import new_run_folder

WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold shares some band with a probability of 1 - (1 - 0.8^7)^32 = 0.9995.
BANDS, ROWS = 32, 7
# Time slabs of the darts double in length; the first ends at 2^-16.
FIRST_SLAB = -16
# Classes of a bucket that all its others are compared with.
HUBS = 3
# Classes, and units of all their shingles, that one side of a cell holds on average.
CELL_CLASSES, CELL_UNITS = 1_000, 1_000_000
# Ids that may be broadcast, of 8 bytes each.
BROADCAST_IDS = 4_000_000

WORD = re.compile(r"[^\W_]+")
GOLD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_units(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of all texts, one for each unit of weight, and how many each text has.

    The second occurrence of a shingle in a text is another unit than the first, so the weighted
    similarity of two texts is the plain similarity of their sets of units.
    """
    words = [WORD.findall(text.lower()) for text in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    if not lengths.sum():
        return np.zeros(0, np.uint64), lengths
    coded = pa.array([word for own in words for word in own], pa.string()).dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64,
                         len(coded.dictionary))[coded.indices.to_numpy()]
    doc = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    shingles = np.zeros(len(hashes), np.uint64)
    for n in range(WORDS):  # a short text has one shingle, of all its words
        end = max(len(doc) - n, 0)
        word = np.full(len(doc), n, np.uint64)
        word[:end][doc[n:] == doc[:end]] = hashes[n:][doc[n:] == doc[:end]]
        shingles = shingles * GOLD + word
    counts = np.where(lengths > 0, np.maximum(lengths - WORDS + 1, 1), 0)
    chosen = place < counts[doc]
    shingles, doc = _mix(shingles[chosen]), doc[chosen]
    order = np.lexsort((shingles, doc))
    shingles = shingles[order]
    repeats = np.append(False, (shingles[1:] == shingles[:-1]) & (doc[1:] == doc[:-1]))
    first = np.maximum.accumulate(np.where(repeats, 0, np.arange(len(shingles))))
    return _mix(shingles + (np.arange(len(shingles)) - first).astype(np.uint64) * GOLD), counts


def dart_signatures(units: np.ndarray, counts: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart of each coordinate, for each text that has units; texts by coordinates."""
    texts = len(counts)
    doc = np.repeat(np.arange(texts), counts)
    darts = np.zeros(texts * size, np.uint64)
    filled = np.zeros((texts, size), bool)
    slab = 0
    while len(units):
        start = 0.0 if slab == 0 else 2.0 ** (FIRST_SLAB + slab - 1)
        rate = size * (2.0 ** (FIRST_SLAB + slab) - start)  # darts expected in a unit of weight
        seeds = _mix(units + np.array([slab + 1], np.uint64) * GOLD)
        numbers = np.searchsorted(_poisson(rate), (seeds >> np.uint64(11)) * 2.0 ** -53, side="right")
        hit = np.flatnonzero(numbers)
        thrown = np.repeat(hit, numbers[hit])
        number = np.arange(len(thrown)) - np.repeat(np.cumsum(numbers[hit]) - numbers[hit], numbers[hit])
        dart = _mix(seeds[thrown] + (number + 1).astype(np.uint64) * GOLD)
        at = doc[thrown] * size + (dart % np.uint64(size)).astype(np.int64)
        new = ~filled.ravel()[at]
        dart, at = dart[new], at[new]
        time = _mix(dart + GOLD)  # the order within a slab
        earliest = np.full(texts * size, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        darts[at[won]] = dart[won]
        filled.ravel()[at] = True
        going = ~filled.all(axis=1)[doc]  # later slabs cannot beat a dart of this one
        units, doc = units[going], doc[going]
        slab += 1
    return darts.reshape(texts, size)


def _poisson(rate: float) -> np.ndarray:
    """Cumulative probabilities of a Poisson count, as far as they differ from 1."""
    most = int(rate + 12 * rate ** 0.5 + 12)
    steps = np.log(rate) - np.log(np.arange(1, most + 1))
    return np.cumsum(np.exp(np.append(-rate, -rate + np.cumsum(steps))))


def _bands(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of coordinates."""
    rows = signatures.reshape(len(signatures), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
    for n in range(ROWS):
        keys = _mix(keys * GOLD + rows[:, :, n])
    return keys.view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[tuple[pa.Array, list[str]]]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            yield part.column(0), [text or "" for text in part.column(1).to_pylist()]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, class (a digest of all units; null without words) and band hashes of each text."""
    for ids, texts in _parts(batches):
        units, counts = shingle_units(texts)
        keys = _bands(dart_signatures(units, counts))
        ends = np.cumsum(counts)
        classes = [xxhash.xxh3_128_digest(np.sort(units[end - n:end]).tobytes()) if n else None
                   for end, n in zip(ends.tolist(), counts.tolist())]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * BANDS
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(classes, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
            ["doc_id", "class", "bands"])


def _list_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _parts(batches):
        units, counts = shingle_units(texts)
        offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [ids, pa.ListArray.from_arrays(offsets, pa.array(units.view(np.int64)))], ["doc_id", "units"])


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """One row per input row: id, group_id (the smallest id of its group) and kept (whether it is that one)."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_sign, "doc_id long, class binary, bands array<long>"), "signed")
    classes = signed.where("doc_id is not null and class is not null").groupBy("class").agg(
        F.min("doc_id").alias("node"), F.min("bands").alias("bands"))

    # Buckets of several classes, with how central each class is: how many it meets in all.
    met = stored(classes.select("node", F.explode("bands").alias("bucket")), "met")
    shared = met.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(met.join(shared, "bucket"), "members")
    central = members.groupBy("node").agg(F.sum("n").alias("meets"))
    first = Window.partitionBy("bucket").orderBy(F.desc("meets"), "node")
    hubs = members.join(central, "node").withColumn("place", F.row_number().over(first)).where(
        F.col("place") <= HUBS).select("bucket", F.col("node").alias("hub"))

    nodes = central.select(F.col("node").alias("doc_id"))
    if nodes.count() <= BROADCAST_IDS:
        nodes = F.broadcast(nodes)
    units = texts.join(nodes, "doc_id", "left_semi").mapInArrow(_list_units, "doc_id long, units array<long>")
    units = stored(units.withColumn("size", F.size("units")), "units")

    pairs = members.join(hubs, "bucket").where("node != hub").select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    one = units.select(F.col("doc_id").alias("a"), F.col("units").alias("units_a"))
    two = units.select(F.col("doc_id").alias("b"), F.col("units").alias("units_b"))
    both = F.size(F.array_intersect("units_a", "units_b"))
    links = pairs.join(one, "a").join(two, "b").where(
        both >= similarity * (F.size("units_a") + F.size("units_b") - both)).select("a", "b")
    labels = connected_components(stored(links, "links"))

    large = members.where(F.col("n") > HUBS + 1).select("bucket", "node").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    bridges = connected_components(stored(_bridges(large, units, similarity), "bridges")).select(
        F.col("node").alias("component"), F.col("component").alias("joined"))
    groups = classes.select("class", "node").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")).join(bridges, "component", "left")

    group = F.coalesce("joined", "component", "doc_id")
    return signed.select("doc_id", "class").join(groups, "class", "left").select(
        F.col("doc_id").alias(id_column), group.alias("group_id"),
        F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept"))


def _bridges(members: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between components that have similar classes in a bucket of members (bucket, node, component).

    The classes outside the largest component of a bucket ask all classes of it. Both sides are dealt
    over parts, and a cell compares one part of each, so a hot bucket spreads over many tasks.
    """
    sized = members.join(units.select(F.col("doc_id").alias("node"), "size"), "node")
    by_size = F.struct("classes", "component")
    buckets = sized.groupBy("bucket", "component").agg(F.count("*").alias("classes"), F.sum("size").alias("size")) \
        .groupBy("bucket").agg(
            F.max_by("component", by_size).alias("largest"), F.sum("classes").alias("n"), F.sum("size").alias("size"),
            (F.sum("classes") - F.max("classes")).alias("asking"),
            (F.sum("size") - F.max_by("size", by_size)).alias("asking_size")).where("asking > 0")
    parts = f"cast(ceil(greatest({{}} / {CELL_CLASSES}, {{}} / {CELL_UNITS})) as int)"
    buckets = buckets.select("bucket", "largest", F.expr(parts.format("asking", "asking_size")).alias("askers"),
                             F.expr(parts.format("n", "size")).alias("asked"))
    cells = F.expr("""concat(
        transform(sequence(0, askers - 1), i -> struct(i as row, pmod(hash(node), asked) as part, false as asks)),
        if(component = largest, array(),
           transform(sequence(0, asked - 1), i -> struct(pmod(hash(node), askers) as row, i as part, true as asks))))""")
    dealt = members.join(buckets, "bucket").select("bucket", "node", "component", F.explode(cells).alias("cell")).select(
        "bucket", "node", "component", "cell.*")

    def compare(cell: pa.Table) -> pa.Table:
        return _similar_components(cell, similarity)

    return dealt.join(units.select(F.col("doc_id").alias("node"), "units"), "node").groupBy(
        "bucket", "row", "part").applyInArrow(compare, "a long, b long").distinct()


def _similar_components(cell: pa.Table, similarity: float) -> pa.Table:
    """The pairs of components between which an asking class of the cell resembles an asked one."""
    asks = cell["asks"].to_numpy()
    component = cell["component"].to_numpy()
    lists = cell["units"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    vocabulary, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    held = np.zeros(len(vocabulary), np.int32)
    found = set()
    for asker in np.flatnonzero(asks):
        own = codes[starts[asker]:starts[asker] + sizes[asker]]
        least, most = np.minimum(sizes, len(own)), np.maximum(sizes, len(own))
        others = ~asks & (component != component[asker]) & (least >= similarity * most)
        if others.any():
            held[own] = 1
            both = np.add.reduceat(held[codes], starts)
            held[own] = 0
            alike = others & (both >= similarity * (sizes + len(own) - both))
            found.update((int(component[asker]), other) for other in component[alike].tolist())
    pairs = sorted({(min(pair), max(pair)) for pair in found})
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})


def connected_components(links: DataFrame) -> DataFrame:
    """Node and component (its smallest node) for every node of the links (a, b).

    Every round, nodes take the smallest label among their neighbours and then that label's own
    label, so chains shorten by doubling. Rounds are cut by checkpoints in the shared folder.
    """
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("component")).checkpoint()
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("least"))
        nearer = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "least").alias("component"))
        jumps = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = nearer.join(jumps, "component").select("node", "old", F.least("component", "further").alias("component")) \
            .checkpoint()
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels
