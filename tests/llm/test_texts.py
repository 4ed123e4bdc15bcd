"""Operators on texts against brute force, the tokenizer libraries and hand-made cases. All texts are made up."""

import hashlib
import os
import random
import re

import pytest

from skyledger.llm import decontamination, exact_dedup, language_id, near_dedup, pii, sentencepiece_bpe, token_counts

SCHEMA = "doc_id long, text string, kept string"  # a column whose name clashes with a result's
ODD = [None, "", " ", "a", "▁ ▁", "x" * 5000, "ab " * 3000, "\n\n\ttab", "漢字 and 😀", "<s> <|endoftext|> </s>"]


def rows(spark, texts):
    return spark.createDataFrame([(n, text, "x") for n, text in enumerate(texts)], SCHEMA)


def random_texts(seed, count):
    pick = random.Random(seed)
    parts = ["the ", "then", " ", "  ", "é", ".", ",", "\n", "'re", "12", "漢", "😀", "_", "▁", "\t", "<s>", "\x00", "　"]
    return ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(count)]


def test_sentencepiece_matches_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = ODD + random_texts(1, 600)
    for row in sentencepiece_bpe.encode_documents(rows(spark, texts), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert (row.ids, row.decoded) == (ids, library.decode(ids))


def test_token_counts_match_the_library_also_for_spliced_chunks(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ODD + random_texts(2, 600)
    for chunk, overlap in ((65_536, 256), (12, 3)):
        for row in token_counts.count_tokens(rows(spark, texts), path, chunk_chars=chunk, overlap_chars=overlap).collect():
            text = texts[row.doc_id] or ""
            assert row.n_tokens == len(library.encode(text, add_special_tokens=False)), repr(text)
            assert row.n_bytes == len(text.encode())


@pytest.mark.parametrize("table_bytes", [64 << 20, 1000])  # the small table spills again and again
def test_exact_duplicates(spark, table_bytes):
    texts = ODD + ["Same Text", "same text", "SAME TEXT", "É", "é"] + [f"copy {n % 7} " * 20 for n in range(200)]
    docs = rows(spark, texts).repartition(3)
    best = {}
    for n, text in enumerate(texts):
        best.setdefault((text or "").encode().lower(), []).append(n)
    found = {row.doc_id: row for row in exact_dedup.mark_exact_duplicates(docs, table_bytes=table_bytes).collect()}
    for content, own in best.items():
        for n in own:
            assert (found[n].keep_id, found[n].group_size, found[n].kept) == (max(own), len(own), n == max(own))
            assert found[n].text_sha256 == hashlib.sha256(content).hexdigest()
    left = exact_dedup.drop_exact_duplicates(docs, table_bytes=table_bytes)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(map(max, best.values()))


def test_one_of_identical_rows_stays(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (3, "b")], "doc_id long, text string")
    assert exact_dedup.mark_exact_duplicates(docs).where("kept").count() == 2
    assert exact_dedup.drop_exact_duplicates(docs).count() == 2


def edited(words, count, seed):
    pick, words = random.Random(seed), list(words)
    for _ in range(count):
        words[pick.randrange(len(words))] = f"new{pick.random()}"
    return " ".join(words)


@pytest.mark.parametrize("hubs, cell", [(3, 1000), (0, 4)])  # without central classes, small cells compare all
def test_near_duplicates_match_brute_force(spark, monkeypatch, hubs, cell):
    monkeypatch.setattr(near_dedup, "HUBS", hubs)
    monkeypatch.setattr(near_dedup, "CELL_CLASSES", cell)
    bases = [[f"w{b}x{n}" for n in range(200)] for b in range(8)]
    texts = ["", None, "!!!", "one two"] + [edited(b, n % 6, n) for b in bases for n in range(12)]

    def units(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[n:n + 5]) for n in range(max(len(words) - 4, 1))} if words else set()

    group = list(range(len(texts)))
    sets = list(map(units, texts))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.group_id, r.kept) for r in near_dedup.near_duplicate_groups(rows(spark, texts)).collect()}
    assert found == {n: (g, n == g) for n, g in enumerate(group)}


@pytest.mark.parametrize("text", ["", "hello", "hello there", "a b c", "a b c d", "a b c d e", "a b c d e f"])
def test_a_slice_may_hold_few_words_in_all(spark, text):
    [row] = near_dedup.near_duplicate_groups(rows(spark, [text])).collect()
    assert (row.doc_id, row.group_id, row.kept) == (0, 0, True)


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[n:n + 5]) for n in range(len(words) - 4)]


def test_leaks_near_the_threshold_match_brute_force(spark):
    pick = random.Random(7)
    items = [[f"i{b}w{n}" for n in range(pick.randrange(30, 120))] for b in range(90)]
    texts = [f"{edited(item, 1 + n % 4, n)} " + " ".join(f"f{b}n{n}x{k}" for k in range(20))
             for b, item in enumerate(items) for n in range(5)]
    alike = set()
    for doc, text in enumerate(texts):
        ours, item = shingles(text), set(shingles(" ".join(items[doc // 5])))
        for start in range(len(ours)):
            window = set(ours[start:start + len(item)])
            if len(window & item) >= 0.8 * len(window | item):
                alike.add((doc, doc // 5))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(rows(spark, texts), benchmark).collect()}
    assert found <= alike and len(found) >= 0.9 * len(alike) > 100


def test_rows_of_one_id_are_judged_together(spark):
    item = " ".join(f"i{n}" for n in range(40))
    docs = spark.createDataFrame([(1, f"{'word ' * 300}{item}"), (1, "only seven words stand in this row"), (1, item),
                                  (None, item), (2, "one two three")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (5, item), (6, "One, two: three!")], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {tuple(r) for r in found} == {(1, 5, 1.0, 0, 40), (2, 6, 1.0, 0, 3)}


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [" ".join(f"i{b}w{n}" for n in range(30 + b)) for b in range(4)] + ["two words", None]
    filler = " ".join(f"f{n}" for n in range(300))
    texts = [f"{filler} {items[0].upper()}! {filler}", items[1], f"{items[2][:60]} {filler}", filler, None, "",
             f"{items[3]}. {items[0]}", "two words"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(rows(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (6, 3), (6, 0), (7, 4)}
    assert next(r for r in found if r.doc_id == 0).first_word == 300


def test_languages_are_told_apart(spark):
    pick = random.Random(4)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "eit"], "cc": ["qué", "ñas", "ción"]}
    text = lambda lang: " ".join("".join(pick.choices(sounds[lang], k=3)) for _ in range(20))
    labelled = [(n, text(lang), lang) for n in range(90) for lang in [list(sounds)[n % 3]]]
    docs = spark.createDataFrame(labelled, "doc_id long, text string, lang string")
    model = language_id.learn(docs)
    asked = [text("aa"), text("bb"), text("cc"), None, "", "12 !?"]
    found = language_id.identify_languages(rows(spark, asked), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "cc", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.learn(docs.limit(0)) is None
    copies = docs.where("lang = 'aa'").limit(1).crossJoin(docs.sparkSession.range(3000)).drop("id")
    assert language_id.learn(docs.where("lang <> 'aa'").unionByName(copies)).languages == ["aa", "bb", "cc"]


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def confirmed(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if n % 2 == 0 else d * 2 - 9 * (d > 4) for n, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_matches_plain_search(spark):
    pick = random.Random(5)
    parts = ["a.b@c.de", "x@y", "@", ".com", "_", "1.2.3.4", "256.1.1.1", ".5.6.7.8", "4111 1111 1111 1111", "4111-1111",
             "+1 (017) 555-7713", "+", " ", "😀", "é", "12", "-", "\n"]
    texts = ODD + ["".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(1500)]
    for row in pii.find_personal_data(rows(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        expected = [(kind, m.start(), m.end()) for kind, pattern in BASE.items() for m in re.finditer(pattern, text)
                    if confirmed(kind, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in BASE] == expected, repr(text)


def test_added_kinds_need_their_checks(spark):
    texts = ["iban GB82 WEST 1234 5698 7654 32", "iban GB83 WEST 1234 5698 7654 32", "SSN: 123-45-6789", "x 123-45-6789"]
    found = pii.find_personal_data(rows(spark, texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.spans] for r in found] == [["iban"], [], ["ssn"], []]


@pytest.mark.parametrize("text, expected", [
    ("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", ["DE89 3704 0044 0532 0130 00"]),
    ("DE89370400440532013000 EUR 250", ["DE89370400440532013000"]),
    ("GB82 WEST 1234 5698 7654 32 1500.00", ["GB82 WEST 1234 5698 7654 32"]),
    ("é😀 GB82 WEST 1234 5698 7654 32 DE89 3704 0044 0532 0130 00 NO93 8601 1117 947 OK",
     ["GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]),
    ("AT12 DE89 3704 0044 0532 0130 00 BIC", ["DE89 3704 0044 0532 0130 00"]),  # AT12 looks like a start
    ("DE89 3704 0044 0532 0130 01 BIC", []),
])
def test_ibans_end_where_their_country_says(spark, text, expected):
    # The account numbers are made up for the test.
    [row] = pii.find_personal_data(rows(spark, [text])).collect()
    assert [text[s.start:s.end] for s in row.spans if s.kind == "iban"] == expected


NUMBERS = [f"{n}-45-6789" for n in range(123, 143)]  # made up for the test


@pytest.mark.parametrize("text, count", [
    ("SSN 123-45-6789, 234-56-7890", 2),
    ("123-45-6789 (SSN)", 1),
    ("SSNs: " + ", ".join(NUMBERS), 20),
    ("\n".join(NUMBERS) + " are social security numbers", 20),
    (", ".join(NUMBERS), 0),
    ("SSN 123-45-6789 " + "word " * 9 + "234-56-7890 " + "word " * 9 + "SSN", 1),
])
def test_words_beside_a_list_count_for_all_its_numbers(spark, text, count):
    [row] = pii.find_personal_data(rows(spark, [text])).collect()
    expected = [(m.start(), m.end()) for m in re.finditer(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", text)][:count]
    assert [(s.start, s.end) for s in row.spans if s.kind == "ssn"] == expected
