"""Texts as runs of distinct chunks, so that tokenizers see each chunk once.

A chunk is a word with the single space before it.  Merge tokenizers don't join
characters across such a space, so the tokens of a text are those of its chunks in a row.
White space of any other kind stays inside a chunk.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chargeflow.llm.tables import text_bytes, text_slices

#: A worker remembers the first chunks it meets, up to this many; frequent ones are among them.
REMEMBERED = 300_000

_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES | 32, np.arange(ord("a"), ord("z") + 1)) & (_BYTES < 128)
_MARK = np.isin(_BYTES, list(b",.;:!?"))


def chunk_texts(texts: pa.Array, marks_apart: bool = False) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """For each slice of texts: its distinct chunks, the chunks of its texts as places in
    that list, and where each text begins among them (plus the end).

    Every text gets a space in front; null and empty texts have no chunk.  With ``marks_apart``
    a comma, full stop or the like right after an ASCII letter begins a chunk, for tokenizers that
    never join the two.
    """
    for part in text_slices(texts):
        data, starts = text_bytes(part)
        filled = np.diff(starts) > 0
        data = np.insert(data, starts[:-1][filled], 32)
        starts = starts.copy()
        starts[1:] += np.cumsum(filled)
        if not len(data):
            yield [], np.zeros(0, np.int64), np.zeros(len(part) + 1, np.int64)
            continue
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-2] = (data[1:-1] == 32) & (data[:-2] > 32) & (data[2:] > 32)
        if marks_apart:
            begins[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        begins[starts] = True
        begins = np.flatnonzero(begins)
        coded = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(begins) - 1,
            [None, pa.py_buffer(begins), pa.py_buffer(data)]).dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        yield coded.dictionary.to_pylist(), codes, np.searchsorted(begins, starts)


class ChunkMemory:
    """What ``learn`` finds out about chunks (never None), kept for the life of a worker."""

    def __init__(self, learn: Callable[[list[str]], list]):
        self.learn = learn
        self.known: dict[bytes, object] = {}

    def look_up(self, chunks: list[bytes]) -> list:
        found = [self.known.get(c) for c in chunks]
        new = [n for n, value in enumerate(found) if value is None]
        for n, value in zip(new, self.learn([chunks[n].decode() for n in new])):
            found[n] = value
            if len(self.known) < REMEMBERED:
                self.known[chunks[n]] = value
        return found


def ragged(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """Lists of numbers as one array, and where each list starts (plus the end)."""
    starts = np.zeros(len(lists) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)), out=starts[1:])
    flat = np.fromiter((x for one in lists for x in one), np.int64, starts[-1])
    return flat, starts


def joined(lists: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``ragged``, of 32-bit numbers given as bytes."""
    starts = np.zeros(len(lists) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)) // 4, out=starts[1:])
    return np.frombuffer(b"".join(lists), np.uint32), starts


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable Latin-1
    characters for themselves, the others by code points from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*own}))}


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that stays on the core of its task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


def gather(flat: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``rows`` of a ragged array in a row, and where each starts (plus the end)."""
    counts = np.diff(starts)[rows]
    ends = np.zeros(len(rows) + 1, np.int64)
    np.cumsum(counts, out=ends[1:])
    return flat[np.repeat(starts[rows] - ends[:-1], counts) + np.arange(ends[-1])], ends
