"""Language identification by a string kernel.

The blended-spectrum presence kernel of two texts counts the distinct character n-grams (1 to 4
bytes long, lower case) that both hold, divided by the geometric mean of how many each holds.
Landmark texts drawn from the labelled sample span the kernel's feature space (Nyström); one
ridge regression per language is fitted on it. Scoring a batch is two matrix products: n-gram
presence by the landmarks' n-grams gives the kernel values, and those by the weights the scores.

The model is fitted on a bounded sample of labelled texts, the same on every run: the
``per_language`` rows of each language with the smallest hash of the text, of texts up to
``sample_chars`` long. With many languages, each gets fewer, so that all samples together and all
landmarks stay within ``SAMPLE_TEXTS`` and ``LANDMARKS``, but no language goes without. Whole texts
are scored. Texts that are null or hold no letter are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNDETERMINED = "und"
SIZES = (1, 2, 3, 4)
# N-grams are told apart by a hash of so many bits.
HASH_BITS = 18
PER_LANGUAGE, SAMPLE_TEXTS = 400, 8_000
LANDMARKS_PER_LANGUAGE, LANDMARKS = 60, 1_200
SAMPLE_CHARS = 20_000
RIDGE = 1e-2


class KernelModel(NamedTuple):
    """What scoring needs; of a few MB, whatever the corpus."""

    languages: list[str]
    column: np.ndarray  # of each hash: its column in `landmarks`, or -1
    landmarks: np.ndarray  # normalised n-gram presence of the landmarks, n-grams by landmarks
    weights: np.ndarray  # landmarks by languages


def ngrams(text: str) -> np.ndarray:
    """The distinct hashed n-grams of a text. Runs of anything but letters count as one space."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    letter = (data >= 0x80) | ((data >= 0x61) & (data <= 0x7A))
    codes = np.where(letter, data, 0x20).astype(np.uint64)
    codes = codes[letter | np.append(True, letter[:-1])]
    present = np.zeros(1 << HASH_BITS, bool)
    packed = np.zeros(len(codes), np.uint64)
    for size in range(1, max(SIZES) + 1):
        packed = (packed[:len(codes) - size + 1] << np.uint64(8)) | codes[size - 1:]
        if size in SIZES:
            mixed = (packed + np.uint64(size << 40)) * np.uint64(0x9E3779B97F4A7C15)
            present[mixed >> np.uint64(64 - HASH_BITS)] = True
    return np.flatnonzero(present)


def _kernel(texts: list[str], column: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of texts and landmarks, by one matrix product."""
    presence = np.zeros((len(texts), landmarks.shape[0]), np.float32)
    for row, text in enumerate(texts):
        grams = ngrams(text)
        known = column[grams]
        presence[row, known[known >= 0]] = 1 / np.sqrt(len(grams))
    return presence @ landmarks


def _share(each: int, total: int, languages: int) -> int:
    """How many each language gets of a total."""
    return max(min(each, total // max(languages, 1)), 1)


def fit(texts: list[str], languages: list[str]) -> KernelModel:
    """Fit on labelled texts; the first of each language serve as landmarks."""
    names = sorted(set(languages))
    most = _share(LANDMARKS_PER_LANGUAGE, LANDMARKS, len(names))
    chosen = [n for name in names for n in [k for k, lang in enumerate(languages) if lang == name][:most]]
    grams = [ngrams(texts[n]) for n in chosen]
    held = np.unique(np.concatenate(grams))
    column = np.full(1 << HASH_BITS, -1, np.int32)
    column[held] = np.arange(len(held))
    landmarks = np.zeros((len(held), len(chosen)), np.float32)
    for k, own in enumerate(grams):
        landmarks[column[own], k] = 1 / np.sqrt(len(own))
    # Nyström: f(x) = k(x, landmarks) w, with w minimising |K w - y|^2 + ridge * w' K_mm w.
    kernel = np.concatenate([_kernel(texts[at:at + 200], column, landmarks)
                             for at in range(0, len(texts), 200)]).astype(np.float64)
    among = (landmarks.T @ landmarks).astype(np.float64)
    labels = np.array(languages)
    share = np.array([np.mean(labels == name) for name in languages])
    weighted = kernel / (share * len(names))[:, None]  # languages count alike
    targets = (labels[:, None] == np.array(names)[None, :]).astype(np.float64)
    system = weighted.T @ kernel + RIDGE * len(texts) * among / len(chosen) + 1e-6 * np.eye(len(chosen))
    weights = np.linalg.solve(system, weighted.T @ targets)
    return KernelModel(names, column, landmarks, weights.astype(np.float32))


def learn(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
          per_language: int = PER_LANGUAGE, sample_chars: int = SAMPLE_CHARS) -> KernelModel | None:
    """Fit on a bounded sample of the rows whose language is given; None if there are none."""
    rows = labelled.select(F.xxhash64(text_column).alias("order"), F.col(text_column).alias("text"),
                           F.col(lang_column).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= sample_chars))
    # Hashes are spread evenly, so a share of them that holds twice the rows needed has the smallest ones.
    # Only texts of that share are moved and ranked, however many rows a language has. The smallest
    # hash is always among them, even if a language has nothing but copies of one row.
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("size"), F.min("order").alias("least")).checkpoint()
    per_language = _share(per_language, SAMPLE_TEXTS, sizes.count())
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    sample = rows.join(F.broadcast(sizes), "lang").where(
        ((F.col("order") / 2.0 ** 64 + 0.5) * F.col("size") <= 2 * per_language)
        | (F.col("order") == F.col("least"))).withColumn("place", place).where(
        F.col("place") <= per_language).orderBy("lang", "place").collect()
    return fit([row.text for row in sample], [row.lang for row in sample]) if sample else None


def predict(model: KernelModel | None, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Language and score (0 to 1) of each text."""
    if model is None or not texts:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    scores = np.clip(_kernel(texts, model.column, model.landmarks) @ model.weights, 0, 1)
    best = scores.argmax(axis=1)
    lettered = np.array([any(map(str.isalpha, text)) for text in texts])
    return ([model.languages[k] if known else UNDETERMINED for k, known in zip(best, lettered)],
            np.where(lettered, scores[np.arange(len(texts)), best], 0).astype(np.float64))


def identify_languages(docs: DataFrame, model: KernelModel | None, text_column: str = "text",
                       lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """The input with two more columns: the language found and its score."""
    names = docs.columns
    inner = docs.toDF(*[f"c{n}" for n in range(len(names))])  # names of any kind may clash
    text_at = names.index(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 200) for at in range(0, len(batch), 200)):
                found, scores = predict(shared.value, [text or "" for text in part.column(text_at).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string()), pa.array(scores)],
                                                 [*part.schema.names, "found", "score"])

    schema = StructType([*inner.schema.fields]).add("found", "string").add("score", "double")
    return inner.mapInArrow(classify, schema).toDF(*names, lang_name, score_name)
