"""Merkle manifests, ranked search and source mixing against plain computations. All texts are made up."""

import hashlib
import math
import random
import re

import pytest

from skyledger.llm import lexical_search, merkle, mixing
from pyspark.sql import functions as F

sha = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs(nodes, fanout):
    """The root of a tree and the siblings of each leaf."""
    siblings, paths = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + fanout, len(nodes))) for at in range(0, len(nodes), fanout)]
        for run in runs:
            for n in run:
                for leaf in paths[n]:
                    siblings[leaf] += [nodes[k] for k in run if k != n]
        paths = [[leaf for n in run for leaf in paths[n]] for run in runs]
        nodes = [sha(*(nodes[n] for n in run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("fanout, block", [(2, 1024), (2, 4), (3, 9)])  # small blocks climb several times
def test_manifest_matches_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block)
    sizes = {None: 5, "": 1, "Z": 2, "de": 77, "é": 3}
    rows = [(n, lang, "x" if n % 3 else None, "tree") for lang, size in sizes.items() for n in random.Random(size).sample(range(999), size)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree string").repartition(5)
    leaves = docs.withColumn("leaf", merkle.row_digest("doc_id", "lang", "text"))
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = {lang: sorted((r[0], sha(*map(field, r[:3]))) for r in rows if r[1] == lang) for lang in sizes}
    trees = {lang: proofs([leaf for _, leaf in own], fanout) for lang, own in groups.items()}
    root, above = proofs([trees[lang][0] for lang in sizes], fanout)
    found = merkle.add_proofs(leaves, "lang", "doc_id", "leaf", fanout)
    assert found.columns == [*leaves.columns, "subroot", "root", "proof"]
    found = found.withColumn("digest", merkle.proof_digest(F.col("proof"))).withColumn(
        "folded", merkle.fold(F.col("leaf"), F.col("proof"))).withColumn("other", merkle.fold(F.lit("0"), F.col("proof")))
    rows_found = found.collect()
    assert len(rows_found) == len(rows)
    for row in rows_found:
        place = [n for n, _ in groups[row.lang]].index(row.doc_id)
        subroot, siblings = trees[row.lang]
        assert (row.leaf, row.subroot, row.root) == (groups[row.lang][place][1], subroot, root)
        assert row.digest == sha(*siblings[place], *above[list(sizes).index(row.lang)])
        assert row.folded == root != row.other


def test_manifest_of_few_and_of_repeated_rows(spark):
    schema = "doc_id long, lang string, leaf string"
    assert merkle.add_proofs(spark.createDataFrame([], schema), "lang", "doc_id", "leaf").count() == 0
    [row] = merkle.add_proofs(spark.createDataFrame([(1, None, "a")], schema), "lang", "doc_id", "leaf").collect()
    assert (row.subroot, row.root, row.proof) == ("a", "a", [])
    twice = merkle.add_proofs(spark.createDataFrame([(None, None, "a")] * 2, schema), "lang", "doc_id", "leaf").collect()
    assert [r.root for r in twice] == [sha("a", "a")] * 2


def ranked(docs, items, top=10):
    terms = lambda text: [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(doc, terms(text)) for doc, text in docs]
    n_docs, words = sum(bool(own) for _, own in held), sum(len(own) for _, own in held)
    for item, text in items:
        found = []
        for doc, own in held:
            length, score = 10 + 90 * len(own) * n_docs // max(words, 1), 0
            for term in set(terms(text)):
                count, holding = own.count(term), sum(term in other for _, other in held)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1))) * (
                    1_000_000_000 * count // (1000 * count + 8 * length))
            found += [(-score, doc)] * (score > 0 and doc is not None)
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:top], 1))


@pytest.mark.parametrize("bucket, block_bytes", [(1024, 1 << 20), (7, 300)])
def test_search_matches_scoring_everything(spark, monkeypatch, bucket, block_bytes):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 50)
    pick = random.Random(9)
    words = [f"w{n}" for n in range(200)] + ["É", "é", "Ab", "aB", "x_y", "漢字", " ", "a.b"]
    text = lambda most: " ".join(words[min(int(pick.expovariate(0.03)), len(words) - 1)] for _ in range(pick.randrange(most)))
    docs = [(n, text(80)) for n in range(300)] + [(300, None), (301, ""), (302, "..."), (None, text(50)), (7, "w1 w2 w3")]
    docs += [(400 + n, "copy of w5 w9") for n in range(15)]  # ties beyond the tenth place
    items = [(n, text(30)) for n in range(25)] + [(25, None), (26, "absent words"), (27, "copy w5 w5")]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items))


def test_search_without_documents_or_items(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_mix_comes_near_its_targets(spark):
    pick = random.Random(2)
    counts = {"a": 1500, "b": 40, "c": 300, "d": 5, None: 200, "": 30}
    docs = [(n * 10 + k, source, " ".join(["wörd\t"] * min(int(pick.paretovariate(0.8) * 10), 3000)) if n % 9 else None)
            for k, (source, count) in enumerate(counts.items()) for n in range(count)]
    df = spark.createDataFrame(docs, "doc_id long, source string, text string")
    found = mixing.mix_sources(df.repartition(4)).collect()
    assert len(found) == len(docs)
    texts = {doc: (source, len((text or "").encode().split())) for doc, source, text in docs}
    order = ["", "a", "b", "c", "d", None]
    sizes = {s: sum(size for source, size in texts.values() if source == s) for s in order}
    weights, budget, targets = dict(zip(order, (5, 2, 1, 5, 2, 1))), 1.5 * sum(sizes.values()), {}
    while True:  # share by weight; whoever is above the limit stops there and the rest is shared again
        open_weight = sum(w for s, w in weights.items() if s not in targets)
        left = budget - sum(targets.values())
        full = [s for s in order if s not in targets and left * weights[s] / open_weight > 2 * sizes[s]]
        if not full:
            break
        targets |= {s: 2 * sizes[s] for s in full}
    targets |= {s: left * weights[s] / open_weight for s in order if s not in targets}
    taken = dict.fromkeys(order, 0)
    for row in found:
        source, size = texts[row.doc_id]
        assert (row.size, row.source_size, row.taken) == (size, sizes[source], row.copies * size) and 0 <= row.copies <= 2
        assert row.target == pytest.approx(targets[source])
        taken[source] += row.taken
    for source in order:
        assert abs(taken[source] - targets[source]) <= 2 * max(size for own, size in texts.values() if own == source)
    again = mixing.mix_sources(df.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "a", " \n")], "doc_id long, source string, text string")
    assert [(r.size, r.target, r.taken) for r in mixing.mix_sources(docs).collect()] == [(0, 0.0, 0)] * 2
    assert mixing.mix_sources(docs.limit(0)).count() == 0
