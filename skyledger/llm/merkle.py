"""Merkle manifest of a dataset: one digest for all rows, and a proof for each that it belongs.

Every row is a leaf. The leaves of a group form a tree, and the groups' roots form one more tree
above them, whose root stands for the dataset. While several nodes remain, each run of ``fanout``
consecutive ones gets a parent, the SHA-256 of their digests; the last run may be shorter.

A parent's children are spread into one column for each slot, by conditional aggregates over the
run. All columns together give the parent's digest; all but a row's own are its siblings, which
its proof lists from the leaf to the root. A block of 2^10 or so leaves climbs inside one task, then the
blocks' nodes climb on in the same way, so no task holds a whole tree.

Digests are lower-case hex text and are hashed as such. Rows with a null group form the first group.
Rows of equal order values are placed by their digests, so equal rows are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.numbering import number_rows
from skyledger.session import new_run_folder

BLOCK_LEAVES = 1024


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of some values, each ``-`` if null, else its length in bytes, a colon and its text."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def add_proofs(leaves: DataFrame, group_column: str, order_column: str, leaf_column: str, fanout: int = 2) -> DataFrame:
    """The rows with subroot (of their group), root and proof, an array of siblings before and after each node."""
    spark, folder = leaves.sparkSession, new_run_folder(leaves.sparkSession, "merkle")
    names = leaves.columns
    inner = leaves.toDF(*[f"c{n}" for n in range(len(names))])  # names of any kind may clash
    group, order, leaf = (f"c{names.index(name)}" for name in (group_column, order_column, leaf_column))
    # A prefix keeps the order of the bytes and tells the null group, which comes first, from an empty name.
    inner = inner.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))

    placed = number_rows(inner, "tree", [order, leaf], f"{folder}/leaves").withColumn("node", F.col(leaf))
    climbed = _climb(placed, f"{folder}/groups", fanout)
    climbed.where("place = 0").select("tree", F.col("top").alias("node")).write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots").select(F.col("tree").alias("group"), "node", F.lit("").alias("tree"))
    above = _climb(number_rows(subroots, "tree", ["group"], f"{folder}/order"), f"{folder}/root", fanout)
    above.select(F.col("group").alias("tree"), F.col("top").alias("root"), F.col("steps").alias("last")).write.parquet(
        f"{folder}/roots")
    return climbed.join(spark.read.parquet(f"{folder}/roots"), "tree").select(
        *[F.col(f"c{n}").alias(name) for n, name in enumerate(names)], F.col("top").alias("subroot"), "root",
        F.concat("steps", "last").alias("proof"))


def _climb(nodes: DataFrame, folder: str, fanout: int) -> DataFrame:
    """Nodes (tree, place, group_size, node) with the top of their tree and the steps to it."""
    spark, span, levels = nodes.sparkSession, fanout, 1
    while span * fanout <= BLOCK_LEAVES:
        span, levels = span * fanout, levels + 1
    slots = [f"slot{n}" for n in range(fanout)]
    rising = nodes.withColumn("block", F.expr(f"place div {span}")).repartition("tree", "block").withColumns(
        {"up": F.col("node"), "at": F.col("place"), "left": F.col("group_size")})
    for level in range(levels):
        rising = rising.withColumns({"parent": F.expr(f"at div {fanout}"), "own": F.expr(f"at % {fanout}")})
        run = Window.partitionBy("tree", "block", "parent")
        rising = rising.withColumns({name: F.max(F.when(F.col("own") == n, F.col("up"))).over(run)
                                     for n, name in enumerate(slots)})
        # Null slots, of a short last run, vanish when joined.
        sides = [F.concat_ws("", *[F.when(condition(n), F.col(name)) for n, name in enumerate(slots)]).alias(side)
                 for side, condition in (("before", lambda n: F.col("own") > n), ("after", lambda n: F.col("own") < n))]
        several = F.col("left") > 1  # a single node is the top of its tree
        rising = rising.withColumns({
            f"step{level}": F.when(several, F.struct(*sides)),
            "up": F.when(several, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("up")),
            "at": F.col("parent"), "left": F.expr(f"(left + {fanout - 1}) div {fanout}")}).drop("parent", "own", *slots)
    steps = F.array_compact(F.array(*[f"step{level}" for level in range(levels)]))
    rising = rising.withColumn("steps", steps).drop(*[f"step{level}" for level in range(levels)], "at")

    rising.where(f"place % {span} = 0").select(
        "tree", F.col("block").alias("place"), F.col("left").alias("group_size"), F.col("up").alias("node")).write.parquet(
        f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    if blocks.where("group_size > 1").isEmpty():
        return rising.withColumnRenamed("up", "top").drop("block", "left", "node")
    _climb(blocks, f"{folder}/above", fanout).select(
        "tree", F.col("place").alias("block"), "top", F.col("steps").alias("further")).write.parquet(f"{folder}/tops")
    return rising.join(spark.read.parquet(f"{folder}/tops"), ["tree", "block"]).withColumn(
        "steps", F.concat("steps", "further")).drop("block", "left", "node", "up", "further")
