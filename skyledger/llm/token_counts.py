"""Token counts of whole texts with a byte-level BPE tokenizer (a ``tokenizers`` JSON file).

Ordinary texts are encoded in one go by tiktoken, which builds the same tokens from the file's
vocabulary; some texts of every batch are encoded by the tokenizers library too, and a
difference is an error. Huge texts are encoded by the tokenizers library in overlapping chunks
with offsets, and neighbouring chunks are spliced at a stable boundary where tokens of both end;
an overlap that holds none is widened.

The split pattern of these tokenizers looks only ahead and never joins white space to a
character before it. A position between another character and white space is therefore a stable
boundary: what follows is tokenized alike whatever stands before.

Null counts as the empty text; special strings inside texts become their special tokens, as is
the library's default.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unicode white space, as the split pattern's \s has it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STABLE = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
# How byte-level BPE splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

HUGE_CHARS = 65_536
OVERLAP_CHARS = 256
# One text in so many is compared with the library's own encoding.
CHECK_EVERY = 50


def _byte_of_char() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for: itself if printable, else 256 and up in turn."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [n for n in range(256) if n not in shown]
    return {chr(n): n for n in shown} | {chr(256 + k): n for k, n in enumerate(hidden)}


class TokenCounter:
    """Counts tokens as the library's whole-text encoding would."""

    def __init__(self, tokenizer_path: str, chunk_chars: int = HUGE_CHARS, overlap_chars: int = OVERLAP_CHARS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(self.tokenizer.to_str())
        splitter = described["pre_tokenizer"] or {}
        if described["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
            raise ValueError("the tokenizer must be byte-level BPE without a normaliser or an added space")
        merged = [described["model"]["vocab"]["".join(pair).replace(" ", "")] for pair in described["model"]["merges"]]
        if merged != sorted(merged):  # else merging by rank, as below, could give other tokens
            raise ValueError("merges must stand in the order of the vocabulary")
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        as_byte = _byte_of_char()
        ranks = {bytes(as_byte[c] for c in token): n for token, n in described["model"]["vocab"].items()
                 if token not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.chunk, self.overlap = chunk_chars, overlap_chars

    def count_batch(self, texts: list[str]) -> list[int]:
        counts = [self.count_huge(text) if len(text) > self.chunk
                  else len(self.fast.encode(text, allowed_special="all")) for text in texts]
        some = [n for n in range(0, len(texts), CHECK_EVERY) if len(texts[n]) <= self.chunk]
        for n, known in zip(some, self.tokenizer.encode_batch([texts[n] for n in some], add_special_tokens=False)):
            if counts[n] != len(known):
                raise ValueError(f"the library encodes row {n} of a batch otherwise")
        return counts

    def token_ends(self, text: str, start: int, end: int) -> np.ndarray:
        """Where the tokens of text[start:end] end, in characters of the whole text."""
        offsets = self.tokenizer.encode(text[start:end], add_special_tokens=False).offsets
        return np.fromiter((stop for _, stop in offsets), np.int64, len(offsets)) + start

    def count_huge(self, text: str) -> int:
        """Encode overlapping chunks and add up the tokens between splices."""
        total = done = 0  # tokens before the last splice, and its position
        end = min(self.chunk, len(text))
        left = self.token_ends(text, 0, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                start = max(done, end - overlap)
                stop = min(len(text), start + max(self.chunk, 2 * overlap))
                splice = None
                if STABLE.search(text, start + 1, end - 1):
                    right = self.token_ends(text, start, stop)
                    splice = self._common(text, left, right, start, end)
                if splice is not None:
                    break
                if start == done:  # nothing to splice at in the whole chunk: lengthen it
                    end = min(len(text), done + 2 * (end - done))
                    left = self.token_ends(text, done, end)
                    if end == len(text):
                        break
                    overlap = self.overlap
                else:
                    overlap *= 2
            if splice is None:
                break
            total += int(np.count_nonzero((left > done) & (left <= splice)))
            done, end, left = splice, stop, right
        return total + int(np.count_nonzero(left > done))

    @staticmethod
    def _common(text: str, left: np.ndarray, right: np.ndarray, start: int, end: int) -> int | None:
        """The last stable boundary inside the overlap where tokens of both chunks end."""
        shared = np.intersect1d(left, right)
        for at in shared[(shared > start) & (shared < end)][::-1].tolist():
            if STABLE.match(text, at):
                return at
        return None


@lru_cache(maxsize=2)
def counter(tokenizer_path: str, chunk_chars: int, overlap_chars: int) -> TokenCounter:
    """One counter per worker process."""
    return TokenCounter(tokenizer_path, chunk_chars, overlap_chars)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 chunk_chars: int = HUGE_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """One row per input row: id, n_bytes (UTF-8) and n_tokens.

    ``tokenizer_path`` must be readable on every executor.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer_path, chunk_chars, overlap_chars)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            counts = [n for at in range(0, len(texts), 500) for n in tokens.count_batch(texts[at:at + 500])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(text.encode()) for text in texts], pa.int64()),
                 pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    pairs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return pairs.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumnRenamed("doc_id", id_column)
