"""SentencePiece encoding and decoding with a unigram model.

Of all ways to cut a text into pieces, encoding takes the one with the highest
sum of piece scores.  White space is part of the pieces (a space reads ``▁``), and
characters without a piece are spelled in byte pieces, so decoding gives back
the text exactly.

No piece crosses from other characters into white space, so the best cut of a text
is the best cut of each word.  A batch's distinct words are cut together, one
array operation per trie step.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table, text_bytes, text_function, text_slices

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: An unknown character scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
_LONG_WORD = 48
_WORDS_AT_ONCE = 1 << 14


class DoubleArrayTrie:
    """Byte strings to ids.  From state ``s``, byte ``c`` leads to ``base[s] + c`` if ``check`` agrees."""

    def __init__(self, entries: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        ids = {0: -1}
        for key, value in entries.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    ids[len(children)] = -1
                    children.append({})
                node = children[node][byte]
            ids[node] = value
        size = 2 * len(children) + 1024
        used = np.zeros(size, bool)
        used[:256] = True
        base = np.zeros(len(children), np.int64)
        parents = [node for node in range(len(children)) if children[node]]
        # Nodes with many children are placed first; single children fill the gaps.
        parents.sort(key=lambda node: -len(children[node]))
        single = next((i for i, node in enumerate(parents) if len(children[node]) == 1), len(parents))
        for node in parents[:single]:
            steps = np.sort(np.fromiter(children[node], np.int64))
            gaps, place = np.flatnonzero(~used), 0
            while True:
                tried = gaps[place:place + 4096] - steps[0]
                tried = tried[tried + 256 < size]
                fits = np.flatnonzero(~used[tried[:, None] + steps].any(axis=1))
                if len(fits):
                    break
                place += 4096
            base[node] = tried[fits[0]]
            used[base[node] + steps] = True
        gaps = np.flatnonzero(~used)
        for node, gap in zip(parents[single:], gaps.tolist()):
            base[node] = gap - next(iter(children[node]))
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.value = np.full(size, -1, np.int64)
        todo = [(0, 0)]
        while todo:
            node, slot = todo.pop()
            self.value[slot], self.base[slot] = ids[node], base[node]
            for byte, child in children[node].items():
                self.check[base[node] + byte] = slot
                todo.append((child, int(base[node]) + byte))


class PieceModel:
    """Pieces and log scores of a SentencePiece file, ready to encode and decode."""

    def __init__(self, path: str):
        file = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(file.get_piece_size())
        self.byte_ids = np.zeros(256, np.int64)
        pieces: dict[bytes, int] = {}
        self.spelled: list[bytes] = []
        for i in ids:
            piece = file.id_to_piece(i)
            self.spelled.append(b"")
            if file.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.spelled[i] = bytes([int(piece[3:5], 16)])
            elif not (file.is_control(i) or file.is_unknown(i)):
                if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                    raise ValueError(f"piece {piece!r} crosses a word boundary")
                self.spelled[i] = piece.replace(SPACE, " ").encode()
                pieces[self.spelled[i]] = i
        self.score = self._log_scores(file, np.array(list(pieces.values())))
        self.unknown = self.score[list(pieces.values())].min() - UNKNOWN_PENALTY
        self.longest = max(map(len, pieces))
        self.trie = DoubleArrayTrie(pieces)

    @staticmethod
    def _log_scores(file: sentencepiece.SentencePieceProcessor, pieces: np.ndarray) -> np.ndarray:
        """A unigram file holds log probabilities.  A merge file holds ranks 0, -1, -2 and so
        on instead; their log probabilities follow from the rank by Zipf's law."""
        score = np.array([file.get_score(i) for i in range(file.get_piece_size())], np.float64)
        if (score == np.round(score)).all():
            ranked = pieces[np.argsort(-score[pieces], kind="stable")]
            share = 1 / np.arange(2, len(ranked) + 2)
            score[ranked] = np.log(share / share.sum())
        return score

    def encode_words(self, data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in a row, and where each word's ids start (plus the end).

        Words are given as bytes in a row and where each starts (plus the end).
        """
        lengths = np.diff(places)
        order = np.argsort(lengths, kind="stable")
        counts, chunks = np.zeros(len(lengths), np.int64), []
        cuts = np.searchsorted(lengths[order], np.arange(1, _LONG_WORD + 1, 4))
        cuts = np.unique(np.concatenate((cuts, np.arange(cuts[-1], len(lengths) + 1),
                                         np.arange(0, len(lengths), _WORDS_AT_ONCE))))
        for low, high in zip(cuts[:-1], cuts[1:]):
            rows = order[low:high]
            at = places[rows] + np.arange(lengths[rows[-1]])[:, None]
            text = data[np.minimum(at, len(data) - 1)].astype(np.int64)
            found, n = self._best_cuts(text, lengths[rows])
            counts[rows] = n
            chunks.append(found)
        starts = np.concatenate(([0], np.cumsum(counts)))
        ids = np.empty(starts[-1], np.int32)
        if len(lengths):
            ids[spread(starts[order], counts[order])] = np.concatenate(chunks)
        return ids, starts

    def _best_cuts(self, text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi over words of similar length, a column of bytes each.

        Of cuts with equal scores the one with the longer last piece stays.
        """
        width, n = text.shape
        best = np.full((width + 1, n), -np.inf)
        best[0] = 0
        came, piece = np.zeros((width + 1, n), np.int32), np.full((width + 1, n), -1, np.int32)
        trie, first = self.trie, (text & 0xC0) != 0x80
        size = 1 + (text >= 0xC0) + (text >= 0xE0) + (text >= 0xF0)
        for start in range(width):
            rows = np.flatnonzero((lengths > start) & first[start])
            single = np.zeros(n, bool)
            state, alive = np.zeros(len(rows), np.int64), rows
            end_of = np.zeros(n, np.int64)
            end_of[rows] = np.minimum(start + size[start, rows], width)
            for end in range(start + 1, min(start + self.longest, width) + 1):
                following = trie.base[state] + text[end - 1, alive]
                real = (trie.check[following] == state) & (lengths[alive] >= end)
                alive, state = alive[real], following[real]
                if not len(alive):
                    break
                value = trie.value[state]
                done = value >= 0
                hit, ids = alive[done], value[done]
                single[hit[end_of[hit] == end]] = True
                self._better(best, came, piece, start, end, hit, ids, self.score[ids])
            rows = rows[~single[rows]]
            for end in np.unique(end_of[rows]).tolist():
                hit = rows[end_of[rows] == end]
                self._better(best, came, piece, start, end, hit, -1, self.unknown)
        return self._read_back(text, came, piece, lengths)

    @staticmethod
    def _better(best, came, piece, start, end, rows, ids, scores) -> None:
        total = best[start, rows] + scores
        better = total > best[end, rows]
        rows = rows[better]
        best[end, rows] = total[better]
        came[end, rows] = start
        piece[end, rows] = ids[better] if isinstance(ids, np.ndarray) else ids

    def _read_back(self, text, came, piece, lengths) -> tuple[np.ndarray, np.ndarray]:
        """Follow the best cuts from the end; an unknown character becomes its bytes."""
        n, steps = len(lengths), []
        at, rows = lengths.copy(), np.arange(n)
        while len(rows):
            start, ids = came[at[rows], rows].astype(np.int64), piece[at[rows], rows]
            known = ids >= 0
            steps.append((rows[known], at[rows][known], ids[known]))
            left, end, start_of = rows[~known], at[rows][~known], start[~known]
            for back in range(4):
                there = end - back > start_of
                steps.append((left[there], (end - back)[there],
                              self.byte_ids[text[(end - back - 1)[there], left[there]]]))
            at[rows] = start
            rows = rows[start > 0]
        row, place, ids = (np.concatenate(c) for c in zip(*steps))
        order = np.lexsort((place, row))
        return ids[order], np.bincount(row, minlength=n)

    def decode(self, ids: list[int]) -> str:
        """Bytes that are no valid UTF-8 become replacement characters."""
        return b"".join([self.spelled[i] for i in ids])[1:].decode("utf-8", "replace")


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + count`` of every run, in a row."""
    ends = np.cumsum(counts)
    return np.repeat(starts[:len(counts)] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


@lru_cache(maxsize=4)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def _word_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where words begin: at spaces after other characters, and around line ends and ``▁``."""
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    lines = np.flatnonzero(data == 10)
    marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
    for places in (starts, lines, lines + 1, marks, marks + 3):
        begins[places] = True
    return np.flatnonzero(begins)


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Piece ids of each text.  An original ``▁`` is spelled in bytes, so it stays apart from a space."""
    parts = []
    for part in text_slices(texts):
        data, starts = text_bytes(part)
        filled = np.diff(starts) > 0
        data = np.insert(data, starts[:-1][filled], 32)
        starts[1:] += np.cumsum(filled)
        if not len(data):
            parts.append(pa.array([[]] * len(part), pa.list_(pa.int32())))
            continue
        begins = _word_starts(data, starts)
        coded = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(begins) - 1,
            [None, pa.py_buffer(begins), pa.py_buffer(data)]).dictionary_encode()
        ids, places = model.encode_words(*text_bytes(coded.dictionary))
        code = coded.indices.to_numpy(zero_copy_only=False)
        counts = np.diff(places)[code]
        ends = np.concatenate(([0], np.cumsum(counts)))
        parts.append(pa.ListArray.from_arrays(
            pa.array(ends[np.searchsorted(begins, starts)], pa.int32()),
            pa.array(ids[spread(places[code], counts)], pa.int32())))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def decode_texts(model: PieceModel, lists: pa.Array) -> pa.Array:
    """The text of each list of piece ids."""
    lists = lists.fill_null([])
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, model.spelled), np.int64)
    places = np.concatenate(([0], np.cumsum(lengths)))
    counts = lengths[ids]
    data = np.frombuffer(b"".join(model.spelled), np.uint8)[spread(places[ids], counts)]
    per_list = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], np.cumsum(per_list)))]
    filled = np.diff(ends) > 0
    data = np.delete(data, ends[:-1][filled])  # the space that encoding puts first
    ends[1:] -= np.cumsum(filled)
    text = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    try:
        return text.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([model.decode(x.as_py()) for x in lists], pa.string())


def model_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(text: Column, path: str | None = None) -> Column:
    """Piece ids of a text column; null and empty texts have none.

    Every machine reads the model from ``path``, by default from the folder that
    ``TOKENIZER_DIR`` names.
    """
    @text_function("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return encode_texts(load_model(model_path(path)), texts)
    return encoded(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The text of an array of piece ids; a null or empty array gives an empty text."""
    @text_function("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return decode_texts(load_model(model_path(path)), lists)
    return decoded(ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``pieces`` (ids) and ``n_pieces`` to every row; other columns pass unchanged."""
    others = [c for c in docs.columns if c not in ("pieces", "n_pieces")]
    return (docs.select(*others, encode(F.col("text"), path).alias("pieces"))
            .withColumn("n_pieces", F.size("pieces").cast("long")))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives back its text."""
    encoded = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", "n_pieces", "pieces",
                          (decode(F.col("pieces")) == F.coalesce("text", F.lit(""))).alias("round_trip"))
