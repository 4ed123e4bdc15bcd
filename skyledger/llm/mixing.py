"""Mixing sources to target weights by systematic sampling.

The mix holds ``share`` times the words of all documents. Sources share it by weight, but none
gets more than ``most`` times its own words; what is left over is shared by weight among the others,
until none is above its limit.

Within a source, every document is expected as often as the source's target asks for: target
divided by size. The expected copies are summed up along the documents, beginning at a random offset,
and a document is taken once for every whole number that the sum passes at it. Documents stand in
order of size, so the words taken differ from the target by little more than the longest document.
The sums are exact decimals, and offsets and ties come from hashes of the seed, so reruns agree.

Sources are ordered by code point, null last, and take the weights in turn. Null texts are empty. Every
row counts, also repeated ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.numbering import number_rows
from skyledger.session import new_run_folder

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
# Decimal places of expected copies.
PLACES = 15
SPACES = " \t\n\x0b\x0c\r"


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST, seed: int = 0,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """One row per input row: id, size (words), source_size, target (words of its source), copies and taken (words)."""
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "mixing")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # Every word becomes one letter, and the spaces go.
    words = F.length(F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x"), SPACES, ""))
    # The prefix puts null last and keeps the order of the bytes.
    key = F.coalesce(F.concat(F.lit("0"), F.col(source_column).cast("string")), F.lit("1"))
    sized = docs.select(F.col(id_column).alias("id"), key.alias("key"), words.cast("long").alias("size"))
    placed = number_rows(sized.withColumn("tie", F.xxhash64("id", F.lit(seed))), "key", ["size", "tie"], f"{folder}/docs")

    totals = placed.groupBy("key").agg(F.sum("size").alias("source_size")).withColumn("all", F.lit(""))
    ranked = number_rows(totals, "all", ["key"], f"{folder}/sources")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = ranked.select("key", "source_size", weight.cast("long").alias("weight"))
    target = F.least(F.col("source_size") * most, F.col("weight") * fill_rate(sources, share, most)).cast("double")
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(10 ** PLACES)).cast(f"decimal({PLACES},0)")
    sources.select(
        "key", "source_size", target.alias("target"), (offset * F.lit(10 ** -PLACES).cast(f"decimal({PLACES},{PLACES})"))
        .cast(f"decimal({PLACES},{PLACES})").alias("offset"),
        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0).cast(
            f"decimal({PLACES + 2},{PLACES})").alias("expected")).write.parquet(f"{folder}/targets")

    passed = "floor(cast({} as decimal(19,0)) * expected + offset)"
    copies = F.expr(f"cast({passed.format('place + 1')} - {passed.format('place')} as long)")
    return placed.join(spark.read.parquet(f"{folder}/targets"), "key").withColumn("copies", copies).select(
        F.col("id").alias(id_column), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "copies")


def fill_rate(sources: DataFrame, share: float, most: int) -> float:
    """Words for each unit of weight, once no source (source_size, weight) is above its limit."""
    limit, full = F.col("source_size") * most, -1
    budget, rate = None, 0.0
    while True:
        above = limit <= F.col("weight") * rate
        held = sources.agg(F.sum("source_size").alias("size"), F.sum(F.when(above, limit)).alias("full_size"),
                           F.count_if(above).alias("full"), F.sum(F.when(~above, F.col("weight"))).alias("weight")).first()
        budget = budget or share * (held.size or 0)
        if held.full == full or not held.weight:
            return rate
        full, rate = held.full, (budget - (held.full_size or 0)) / held.weight
