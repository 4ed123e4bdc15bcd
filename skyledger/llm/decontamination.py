"""Benchmark items inside documents, found with column expressions only.

Texts are compared by word shingles (five words in a row, lower case, without punctuation), each
weighted by how often it occurs. A document leaks an item if some window of it, as many words
long as the item, reaches the threshold; its similarity is the sum of the smaller weights over
the sum of the larger ones.

1. Such a window shares a shingle with the item, so windows are laid where the document holds a
   shingle of the benchmark, aligned as in the item it comes from.
2. Each window and each item gets a 64-bit SimHash. The hashes are cut into four blocks of 16 bits.
   Items are indexed under every value within 3 bits of their own in each block, and windows fetch
   the items of their length by their own blocks. Of at most 15 differing bits, at most 3 lie in
   some block, so no pair within that radius is missed; of unrelated pairs, about 4 % meet.
3. The pairs within the radius are compared shingle by shingle.

Null texts are empty. A text under five words has one shingle, of all its words, so a short item is
found where it is the whole document. Texts without words match nothing. Rows that share an id are
judged as one document, by the best window of any; rows with a null id are not judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import new_run_folder

SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 4, 16
NEAR_BITS = 3  # by which the values that an item is indexed under differ from its own
RADIUS = BLOCKS * (NEAR_BITS + 1) - 1
# Rows of two or three numbers that may be broadcast.
BROADCAST_ROWS = 1_000_000

SHINGLES = ("case when size(words) = 0 then array() when size(words) < 5 then array(xxhash64(words)) else "
            "transform(sequence(0, size(words) - 5), i -> "
            "xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])) end")
# The n-th occurrence of a shingle becomes a unit of its own, so units compare as plain sets.
UNITS = "transform(array_sort({0}), (h, i) -> xxhash64(h, i + 1 - array_position(array_sort({0}), h)))"
SIMHASH = ("aggregate(sequence(0, 63), 0L, (hash, bit) -> hash | if("
           "aggregate({0}, 0, (sum, h) -> sum + if(getbit(h, bit) = 1, 1, -1)) > 0, shiftleft(1L, bit), 0L))")


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(F.col(text).cast("string")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _shingled(texts: DataFrame) -> DataFrame:
    """The number of words and the hashed shingles of `text` in its place."""
    return texts.withColumn("words", _words("text")).withColumn("shingles", F.expr(SHINGLES)).withColumn(
        "words", F.size("words")).drop("text")


def _small(df: DataFrame) -> DataFrame:
    """Marked for broadcast if it has few enough rows; else the planner picks a join that shuffles."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text",
               similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and item it leaks: doc_id, item_id, similarity, first_word and n_words of the best window."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "decontamination")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    items = stored(_shingled(items).withColumn("simhash", F.expr(SIMHASH.format("shingles"))), "items").where(
        "size(shingles) > 0")

    # Windows: where a shingle of the benchmark stands, shifted by its place in the item.
    places = items.select(F.size("shingles").alias("n"), F.posexplode("shingles").alias("place", "shingle")).distinct()
    # Outer, since the planner would else repeat the shingling to filter out empty arrays.
    held = _shingled(texts).select("doc_id", F.posexplode_outer("shingles").alias("at", "shingle"))
    windows = held.join(_small(stored(places, "places")), "shingle").select(
        "doc_id", F.greatest(F.lit(0), F.col("at") - F.col("place")).alias("start"), "n").distinct()
    windows = stored(windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("windows")), "windows")

    # The few documents with windows are read again for the shingles inside them. Only their ids may be broadcast.
    within = F.expr("transform(filter(windows, w -> w.start < size(shingles)), w -> struct(w.start as start, w.n as n, "
                    "slice(shingles, w.start + 1, w.n) as shingles))")
    chosen = texts.join(_small(windows.select("doc_id")), "doc_id", "left_semi")
    cut = _shingled(chosen.join(windows, "doc_id")).select("doc_id", "words", F.explode_outer(within).alias("w")).select(
        "doc_id", "words", "w.*")
    cut = stored(cut.withColumn("simhash", F.expr(SIMHASH.format("shingles"))), "cut")

    def blocks(df: DataFrame, *columns: str) -> DataFrame:
        block = F.expr(f"transform(sequence(0, {BLOCKS - 1}), b -> struct(b as block, cast("
                       f"shiftrightunsigned(simhash, b * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1} as int) as bits))")
        return df.select(*columns, F.inline(block))

    one = blocks(cut.select("n", "simhash").distinct(), "n", "simhash")
    two = blocks(items.select(F.size("shingles").alias("n"), "item_id", "simhash"), "n", "item_id",
                 F.col("simhash").alias("item_hash"))
    flips = F.array(*[F.lit(bits) for bits in range(1 << BLOCK_BITS) if bits.bit_count() <= NEAR_BITS])
    two = two.withColumn("flip", F.explode(flips)).withColumn("bits", F.expr("bits ^ flip")).drop("flip")
    # Sorted and merged, since the index is many times larger than the items that the planner sees.
    near = one.join(two.hint("merge"), ["n", "block", "bits"]).where(f"bit_count(simhash ^ item_hash) <= {RADIUS}").select(
        "n", "simhash", "item_id").distinct()

    pairs = cut.join(near, ["n", "simhash"]).join(
        items.select("item_id", F.col("shingles").alias("item_shingles")), "item_id")
    units = pairs.withColumn("ours", F.expr(UNITS.format("shingles"))).withColumn(
        "theirs", F.expr(UNITS.format("item_shingles")))
    both = F.size(F.array_intersect("ours", "theirs"))
    alike = both / (F.size("ours") + F.size("theirs") - both)
    length = F.least(F.col("n") + 4, "words").alias("n_words")
    return units.select("doc_id", "item_id", "start", length, alike.alias("similarity")).where(
        F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n_words")).alias("best")).select(
        F.col("doc_id").alias(id_column), F.col("item_id").alias(item_column), "best.similarity",
        (-F.col("best.back")).alias("first_word"), "best.n_words")
