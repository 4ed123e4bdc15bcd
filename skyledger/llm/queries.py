"""The operators of this package applied to stored tables.

Each function takes a session and a table folder and returns the result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (chat_format, decontamination, exact_dedup, language_id, lexical_search, merkle, mixing, near_dedup,
                           pii, sentencepiece_bpe, token_counts, url_filter, warc)
from skyledger.llm.frames import read_table
from skyledger.session import new_run_folder

# Longest site wins; word rules judge what no site rule fits.
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
              ("com/de/", "block"))
TOKEN_LIMIT = 512


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation with repaired roles, in chat markup."""
    return chat_format.format_conversations(read_table(spark, sf_dir, "conversations"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.learn(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs.drop("lang"), model).drop("text")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    coded = sentencepiece_bpe.encode_documents(read_table(spark, sf_dir, "documents"),
                                               tokenizer_path("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the document of it that stays."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte and token counts of every document, and whether it exceeds the token limit."""
    counts = token_counts.count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL may be used, by site and word rules."""
    rules = [url_filter.site_rule(*rule) for rule in SITE_RULES]
    rules += [url_filter.word_rule(words, "block") for words in url_filter.BLOCKED_WORDS]
    judged = url_filter.judge_urls(read_table(spark, sf_dir, "pages"), rules)
    return judged.select("page_id", "host", "path", F.when(F.col("rank") > 0, F.col("rule")).alias("rule"), "verdict",
                         F.when(F.col("rank") == 0, F.col("rule")).alias("words"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to web archives and read back by index."""
    folder = new_run_folder(spark, "archives")
    index = warc.write_archives(read_table(spark, sf_dir, "pages"), folder, date="2025-12-31T00:00:00Z")
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                   "refers_to", "url")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and in all, spans with scores, and a digest of the base kinds'."""
    found = pii.find_personal_data(read_table(spark, sf_dir, "documents"))
    text = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(spans, s -> s.kind in ('{}'))".format("', '".join(pii.BASE_KINDS))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in pii.DETECTORS]
    base_counts, added_counts = counts[:len(pii.BASE_KINDS)], counts[len(pii.BASE_KINDS):]
    return found.select("doc_id", *base_counts, F.sha2(F.expr(text.format(base)), 256).alias("base_sha256"),
                        F.expr(text.format("spans")).alias("spans"), *added_counts,
                        F.size("spans").cast("long").alias("n_spans"), F.col("spans.score").alias("scores"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one that stays."""
    return near_dedup.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the place and the similarity."""
    return decontamination.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A Merkle proof for every document, by language, and whether its present row still leads to the root.

    To show that changes are found, n_chars counts as one higher in about a seventh of the rows.
    """
    digest = lambda n_chars: merkle.row_digest("doc_id", "source", "lang", n_chars, "text")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = read_table(spark, sf_dir, "documents").select(
        "doc_id", "lang", digest("n_chars").alias("leaf"), F.when(tampered, digest(F.col("n_chars") + 1)).alias("present"))
    proven = merkle.add_proofs(leaves, "lang", "doc_id", "leaf")
    folded = merkle.fold(F.coalesce("present", "leaf"), F.col("proof"))
    return proven.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document a mix of all sources by weight takes."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))
