"""What each stage of the corpus pipeline keeps. All texts are made up."""

import random

import corpus_pipeline

SOUNDS = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["str", "ung", "eit", "ach"]}


def prose(pick, lang, words=60):
    return " ".join("".join(pick.choices(SOUNDS[lang], k=4)) for _ in range(words))


def test_stages_drop_what_they_should_and_nothing_else(spark, scratch):
    pick = random.Random(6)
    clean = {n: prose(pick, ("aa", "bb")[n % 2]) for n in range(40)}
    item = prose(pick, "aa", 30)
    odd = {100: None, 101: "12 34", 102: clean[3].upper(), 103: clean[4] + " end", 104: f"{clean[5]} {item} {prose(pick, 'aa')}"}
    rows = [(n, text, ("aa", "bb")[n % 2], "x") for n, text in (clean | odd).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        kept = spark.read.parquet(f"{scratch}/{number}")
        assert kept.columns == docs.columns
        left.append({r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()})
        docs = kept
    assert left == [{100, 101}, {3}, {103}, {104}]
    coded = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in coded.collect()} == set(clean) - {3} | {102}


def test_an_empty_corpus_passes_through(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:2]):
        assert stage(spark, empty, scratch).count() == 0
