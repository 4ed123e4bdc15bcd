"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

A text is encoded by an agenda of adjacent symbol pairs: the pair whose joined piece scores
best merges first (the leftmost of equals), until no pair forms a piece; characters without
a piece become byte pieces. An Arrow batch of texts is cut where no piece of the vocabulary
spans, so each distinct chunk of the batch is merged once. Short chunks run their agendas in
lockstep as array operations, long or unusual ones one by one from a heap. In every batch,
some whole texts are encoded by the sentencepiece library too, and a difference is an error.

Null texts encode as the empty text. Vocabularies must use the identity normaliser, a leading
space mark and byte fallback, as the loader checks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
PUNCTUATION = "\n\t.,!?;:|*%$#()[]{}\"'"
LOCKSTEP_CHARS = 32
# One text in so many is compared with the library's own encoding.
CHECK_EVERY = 50


class MergeVocabulary:
    """Pieces and scores of a model file, with the encoder and decoder built on them."""

    def __init__(self, model_path: str):
        self.library = SentencePieceProcessor(model_file=model_path)
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(n) for n in ids]
        byte_values = {n: int(pieces[n][1:-1], 16) for n in ids if self.library.is_byte(n)}
        sample = "  A ﬁ \n"
        if len(byte_values) != 256 or self.library.decode(self.library.encode(sample)) != sample:
            raise ValueError("the vocabulary needs byte fallback and the identity normaliser")
        self.byte_ids = {value: n for n, value in byte_values.items()}
        self.ids = {pieces[n]: n for n in ids if n not in byte_values and not self.library.is_control(n)
                    and not self.library.is_unknown(n) and not self.library.is_unused(n)}
        self.costs = {p: -self.library.get_score(n) for p, n in self.ids.items()}
        # What each id decodes to; control ids decode to nothing.
        self.surfaces = pa.array([bytes([byte_values[n]]) if n in byte_values
                                  else pieces[n].replace(SPACE, " ").encode() if pieces[n] in self.ids else b""
                                  for n in ids], pa.binary())
        self._index_pairs(len(pieces))
        self._find_marks()

    def _index_pairs(self, size: int) -> None:
        """Arrays for the lockstep agenda: the id of each character, and the joined piece of each pair of pieces."""
        if {c for p in self.ids for c in p} - set(self.ids):
            raise ValueError("every character of a piece must be a piece itself")
        self.char_ids = np.full(0x110000, -1, np.int64)
        for piece, n in self.ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = n
        self.char_ids[ord(" ")] = self.char_ids[ord(SPACE)]
        self.size = size
        pairs = sorted((self.ids[p[:at]] * size + self.ids[p[at:]], n, self.costs[p]) for p, n in self.ids.items()
                       for at in range(1, len(p)) if p[:at] in self.ids and p[at:] in self.ids)
        self.pair_keys = np.array([key for key, _, _ in pairs], np.int64)
        self.pair_ids = np.array([n for _, n, _ in pairs], np.int64)
        self.pair_costs = np.array([cost for _, _, cost in pairs], np.float64)

    def _find_marks(self) -> None:
        """Bytes before which a chunk may end: no piece has one of them after a letter or digit."""
        self.is_word = np.array([chr(n).isalnum() or n > 127 for n in range(256)])
        follows = {b for p in self.ids for a, b in pairwise(p) if (a.isalnum() or ord(a) > 127) and a != SPACE}
        if SPACE in {b for p in self.ids for a, b in pairwise(p) if a != SPACE}:
            raise ValueError("pieces must not hold a space mark after another character")
        self.is_mark = np.zeros(256, bool)
        self.is_mark[[ord(c) for c in PUNCTUATION if c not in follows]] = True
        self.is_alone = np.zeros(256, bool)  # in no longer piece at all
        self.is_alone[[ord(c) for c in PUNCTUATION if not any(c in p for p in self.ids if len(p) > 1)]] = True

    # -- one chunk from a heap --------------------------------------------------------
    def merge(self, text: str) -> list[int]:
        """Ids of a text, without adding a leading space."""
        symbols = list(text.replace(" ", SPACE))
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, str]] = []

        def propose(left: int, right: int) -> None:
            piece = symbols[left] + symbols[right]
            if piece in self.costs:
                heapq.heappush(agenda, (self.costs[piece], left, piece))

        for left in range(len(symbols) - 1):
            propose(left, left + 1)
        while agenda:
            _, left, piece = heapq.heappop(agenda)
            right = after[left]
            if right >= len(symbols) or not symbols[left] or symbols[left] + symbols[right] != piece:
                continue  # one of the two has merged meanwhile
            symbols[left], symbols[right] = piece, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        return [n for s in symbols if s
                for n in ([self.ids[s]] if s in self.ids else [self.byte_ids[b] for b in s.encode()])]

    # -- many short chunks at once ----------------------------------------------------
    def _join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The joined piece and its cost for each pair of ids; the cost is infinite where there is none."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return self.pair_ids[at], np.where(self.pair_keys[at] == keys, self.pair_costs[at], np.inf)

    def merge_lockstep(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge rows of character ids; yields (row numbers, their final ids) as rows finish."""
        rows = np.arange(len(symbols))
        symbols = np.pad(symbols, ((0, 0), (1, 1)), constant_values=-1)
        joined, cost = self._join(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            at = cost.argmin(axis=1)
            going = np.isfinite(cost[np.arange(len(rows)), at])
            if not going.all():
                yield rows[~going], symbols[~going, 1:-1]
                rows, symbols, joined, cost, at = rows[going], symbols[going], joined[going], cost[going], at[going]
            if not len(rows):
                break
            each = np.arange(len(rows))
            symbols[each, at] = joined[each, at]
            symbols = _without(symbols, at + 1)
            joined, cost = _without(joined, at), _without(cost, at)
            for pair in (at - 1, at):  # the pairs on both sides of the new symbol
                joined[each, pair], cost[each, pair] = self._join(symbols[each, pair], symbols[each, pair + 1])

    def merge_all(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in one array, and how many each has."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        counts = np.zeros(len(chunks), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        single = list(np.flatnonzero(lengths > LOCKSTEP_CHARS))
        for length in range(1, LOCKSTEP_CHARS + 1):
            own = np.flatnonzero(lengths == length)
            if not len(own):
                continue
            text = "".join([chunks[n] for n in own.tolist()])
            symbols = self.char_ids[np.frombuffer(text.encode("utf-32-le"), np.uint32)].reshape(-1, length)
            known = (symbols >= 0).all(axis=1)
            single.extend(own[~known])
            parts += [(own[known][rows], ids) for rows, ids in self.merge_lockstep(symbols[known])]
        parts += [(np.array([n]), np.array([self.merge(chunks[n])])) for n in single]
        for rows, ids in parts:
            counts[rows] = ids.shape[1]
        starts = np.cumsum(counts) - counts
        flat = np.empty(counts.sum(), np.int32)
        for rows, ids in parts:
            flat[starts[rows][:, None] + np.arange(ids.shape[1])] = ids
        return flat, counts

    # -- Arrow batches ----------------------------------------------------------------
    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of each text."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        if offsets[-1] == offsets[0]:
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        starts = self._chunk_starts(data, offsets)
        chunks = pa.Array.from_buffers(pa.string(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        flat, counts = self.merge_all(chunks.dictionary.to_pylist())
        merged = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(flat))
        found = merged.take(chunks.indices)
        upto = found.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(pa.array(upto - upto[0], pa.int32()), found.flatten())

    def _chunk_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        space, mark, alone = data == 0x20, self.is_mark[data], self.is_alone[data]
        start = np.zeros(len(data), bool)
        start[1:] = (space[1:] & ~space[:-1]) | (mark[1:] & self.is_word[data[:-1]]) | alone[1:] | alone[:-1]
        start[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(start)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids, without the space that encoding puts in front."""
        surfaces = self.surfaces.take(ids.flatten())
        ends = np.frombuffer(surfaces.buffers()[1], np.int32)[:len(surfaces) + 1]
        offsets = ids.offsets.to_numpy()
        data = surfaces.buffers()[2] or pa.py_buffer(b"")
        joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends[offsets - offsets[0]].copy()), data])
        joined = pc.if_else(pc.starts_with(joined, b" "), pc.binary_replace_slice(joined, 0, 1, b""), joined)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:  # byte pieces that are no UTF-8
            return pa.array(self.library.decode(ids.to_pylist()), pa.string())

    def check(self, texts: pa.StringArray, ids: pa.ListArray) -> None:
        """Compare some whole texts with the library's encoding."""
        some = list(range(0, len(texts), CHECK_EVERY))
        for n, known in zip(some, self.library.encode([texts[n].as_py() or "" for n in some], num_threads=1)):
            if ids[n].as_py() != known:
                raise ValueError(f"the library encodes row {n} of a batch otherwise")


def _without(array: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Each row without the element at its own column."""
    keep = np.ones(array.shape, bool)
    keep[np.arange(len(array)), column] = False
    return array[keep].reshape(len(array), -1)


@lru_cache(maxsize=2)
def vocabulary(model_path: str) -> MergeVocabulary:
    """The vocabulary of a model file, loaded once per worker process."""
    return MergeVocabulary(model_path)


def encode_documents(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text",
                     end_id: bool = True) -> DataFrame:
    """One row per input row: id, token ids (with the end id last) and the text they decode to.

    ``model_path`` must be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = vocabulary(model_path)
        for batch in batches:
            for part in (batch.slice(at, 2000) for at in range(0, len(batch), 2000)):
                texts = part.column(1)
                ids = model.encode(texts)
                model.check(texts, ids)
                if end_id:
                    upto = ids.offsets.to_numpy()
                    values = np.insert(ids.values.to_numpy(), upto[1:], model.library.eos_id())
                    ids = pa.ListArray.from_arrays(pa.array(upto + np.arange(len(upto)), pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, model.decode(ids)], ["doc_id", "ids", "decoded"])

    pairs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return pairs.mapInArrow(encode, "doc_id long, ids array<int>, decoded string").withColumnRenamed("doc_id", id_column)
