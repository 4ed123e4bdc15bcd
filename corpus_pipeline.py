"""From raw documents to token ids: the corpus operators applied one after another.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. All but the last return the columns
of the documents, without the rows that the stage drops. ``run`` writes each result as Parquet to the
session's shared folder, and the next stage reads it from there. Once that one is written in turn, its
input goes, so no more than two copies of the corpus exist at a time.

Null texts are empty texts. They hold no letter, so the first stage drops them. Of equal or similar
documents exactly one stays, whatever the ties; repeated rows of one document count as copies of
it. Extra columns are kept, whatever their names, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import decontamination, exact_dedup, language_id, near_dedup, sentencepiece_bpe
from skyledger.llm.frames import read_table
from skyledger.llm.queries import tokenizer_path
from skyledger.session import new_run_folder

# Below this, a text has next to no n-gram in common with any language learned.
LEAST_LANGUAGE_SCORE = 0.02


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that resemble no language of the labelled ones."""
    found, score = (_free_name(docs, name) for name in ("lang_pred", "score"))
    judged = language_id.identify_languages(docs, language_id.learn(docs), lang_name=found, score_name=score)
    return judged.where((F.col(found) != language_id.UNDETERMINED) & (F.col(score) >= LEAST_LANGUAGE_SCORE)).drop(
        found, score)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text (A-Z without case), the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id, and those with a null id."""
    return _without(docs, near_dedup.near_duplicate_groups(docs).where("not kept"))


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark, with all rows of the same id; rows with a null id stay."""
    return _without(docs, decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document left, with an end id, and the text they decode to."""
    return sentencepiece_bpe.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark", no_benchmark),
    ("tokens", token_ids),
]


def _free_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name += "_"
    return name


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among the dropped ones."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            past = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number - 1}")
            past.getFileSystem(spark._jsc.hadoopConfiguration()).delete(past, True)
    return docs
