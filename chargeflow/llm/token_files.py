"""Token ids of a corpus in packed binary files that can be read from any id on.

Documents are ordered by id and their ids stored as one long row of numbers, in blocks of
128.  A block keeps its smallest id and the differences from it, packed at the width that
90 % of them need; the rest are exceptions, whose upper bits stand in a list behind the
block ("patched frame of reference").

A file is a row of segments and a footer, each followed by a line end; numbers are
little-endian.

    segment  "SEG1", documents u32, blocks u32, ids u64, payload bytes u64,
             document ids i64[], document has an id u8[], ids per document i64[],
             byte at which each block starts in the payload u64[], payload
    block    smallest id u32, width u8, exceptions u8, packed differences (16 x width bytes),
             places of exceptions u8[], their upper bits u32[]
    footer   byte at which each segment starts u64[], ids before each segment u64[],
             number of segments u32, "END1"

Spark writes and reads the files, so they can lie wherever its other tables do, and a task
that is run again leaves no second copy.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow.llm.chunks import ChunkMemory, byte_alphabet, chunk_texts, gather, joined, load_tokenizer
from chargeflow.llm.tables import bound_batches, read_table, text_key, work_path, written

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 2
BLOCK = 128
#: Share of a block's differences that fit its width.
FITTING = 0.9
#: Text bytes that go into one file.
FILE_BYTES = 32 << 20

_SEGMENT, _FOOTER = "<4sIIQQ", "<I4s"
_SEGMENT_HEAD, _BLOCK_HEAD, _FOOTER_END = 28, 6, 8


def bit_widths(values: np.ndarray) -> np.ndarray:
    """Bits that each unsigned number needs; none for zero."""
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.int64)


def pack_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Ids as packed blocks, and the byte at which each block starts."""
    n = -(-len(ids) // BLOCK)
    if not n:
        return b"", np.zeros(0, np.uint64)
    rows = np.full(n * BLOCK, ids[-1], np.uint32)
    rows[:len(ids)] = ids
    rows = rows.reshape(n, BLOCK)
    smallest = rows.min(axis=1)
    rows = rows - smallest[:, None]
    fitting = int(np.ceil(FITTING * BLOCK)) - 1
    width = bit_widths(np.partition(rows, fitting, axis=1)[:, fitting])
    upper = rows.astype(np.uint64) >> width[:, None].astype(np.uint64)
    where, place = np.nonzero(upper)
    exceptions = np.bincount(where, minlength=n)
    packed = BLOCK // 8 * width
    starts = np.zeros(n + 1, np.int64)
    np.cumsum(_BLOCK_HEAD + packed + 5 * exceptions, out=starts[1:])
    out, begin = np.zeros(starts[-1], np.uint8), starts[:-1]
    out[begin[:, None] + np.arange(4)] = smallest.astype("<u4").view(np.uint8).reshape(n, 4)
    out[begin + 4], out[begin + 5] = width, exceptions
    for w in np.unique(width[width > 0]).tolist():
        of_width = np.flatnonzero(width == w)
        bits = (rows[of_width, :, None] >> np.arange(w, dtype=np.uint32)) & np.uint32(1)
        out[(begin[of_width] + _BLOCK_HEAD)[:, None] + np.arange(BLOCK // 8 * w)] = np.packbits(
            bits.astype(np.uint8).reshape(len(of_width), -1), axis=1, bitorder="little")
    nth = np.arange(len(where)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    listed = (begin + _BLOCK_HEAD + packed)[where]
    out[listed + nth] = place
    out[(listed + exceptions[where] + 4 * nth)[:, None] + np.arange(4)] = (
        upper[where, place].astype("<u4").view(np.uint8).reshape(-1, 4))
    return out.tobytes(), begin.astype(np.uint64)


def unpack_blocks(payload: np.ndarray, starts: np.ndarray, first: int = 0,
                  last: int | None = None) -> np.ndarray:
    """The ids of the blocks from ``first`` up to ``last``; only their bytes are read."""
    begin = starts[first:last].astype(np.int64)
    n = len(begin)
    width, exceptions = payload[begin + 4].astype(np.int64), payload[begin + 5].astype(np.int64)
    rows = np.zeros((n, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        of_width = np.flatnonzero(width == w)
        packed = payload[(begin[of_width] + _BLOCK_HEAD)[:, None] + np.arange(BLOCK // 8 * w)]
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(of_width), BLOCK, w)
        whole = np.zeros((len(of_width), BLOCK), np.uint32)
        for bit in range(w):
            whole |= bits[:, :, bit].astype(np.uint32) << np.uint32(bit)
        rows[of_width] = whole
    where = np.repeat(np.arange(n), exceptions)
    nth = np.arange(len(where)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    listed = (begin + _BLOCK_HEAD + BLOCK // 8 * width)[where]
    upper = payload[(listed + exceptions[where] + 4 * nth)[:, None] + np.arange(4)]
    rows[where, payload[listed + nth]] |= (upper.reshape(-1, 4).copy().view("<u4")[:, 0]
                                           << width[where].astype(np.uint32))
    smallest = payload[begin[:, None] + np.arange(4)].copy().view("<u4")
    return (rows + smallest).reshape(-1)


def pack_segment(doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> bytes:
    payload, starts = pack_blocks(ids)
    head = struct.pack(_SEGMENT, b"SEG1", len(doc_ids), len(starts), len(ids), len(payload))
    known = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    return b"".join((head, doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
                     known.astype(np.uint8).tobytes(), counts.astype("<i8").tobytes(),
                     starts.astype("<u8").tobytes(), payload))


def segment_starts(file: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a file's segments start, and how many ids stand before each, by its footer."""
    n, mark = struct.unpack(_FOOTER, file[-_FOOTER_END - 1:-1].tobytes())
    if mark != b"END1":
        raise ValueError("no token file, or one that was cut off")
    listed = file[-_FOOTER_END - 1 - 16 * n:-_FOOTER_END - 1].tobytes()
    return np.frombuffer(listed, "<u8", n).astype(np.int64), np.frombuffer(listed, "<u8", n, 8 * n).astype(np.int64)


def read_segment(file: np.ndarray, start: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Document ids, ids per document, and all ids of the segment at byte ``start``."""
    mark, docs, blocks, n, size = struct.unpack(_SEGMENT, file[start:start + _SEGMENT_HEAD].tobytes())
    at = start + _SEGMENT_HEAD
    parts = []
    for kind, count in (("<i8", docs), ("u1", docs), ("<i8", docs), ("<u8", blocks), ("u1", size)):
        end = at + count * np.dtype(kind).itemsize
        parts.append(np.frombuffer(file[at:end].tobytes(), kind))
        at = end
    doc_ids, known, counts, starts, payload = parts
    return pa.array(doc_ids, pa.int64(), mask=known == 0), counts, unpack_blocks(payload, starts)[:n]


class WordTokenizer:
    """Token ids of chunks.  Plain words, most of all chunks, go straight to the merge model, as
    splitting and normalising leaves them as they are."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_alphabet().items()}

    def learn(self, chunks: list[str]) -> list[bytes]:
        found, others = [b""] * len(chunks), []
        for n, chunk in enumerate(chunks):
            word = chunk[1:]
            if chunk[0] == " " and word.isalpha() and (
                    word.isascii() or (word == word.lower() and unicodedata.is_normalized("NFC", word))):
                spelled = word.lower().encode().decode("latin-1").translate(self.letters)
                found[n] = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
            else:
                others.append(n)
        coded = self.tokenizer.encode_batch_fast([chunks[n] for n in others], add_special_tokens=False)
        for n, encoding in zip(others, coded):
            found[n] = array("I", encoding.ids).tobytes()
        return found


@lru_cache(maxsize=4)
def token_memory(path: str) -> ChunkMemory:
    return ChunkMemory(WordTokenizer(path).learn)


def token_ids(texts: pa.Array, path: str, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts: the ids of all its texts, each ended by ``end_id``, and their counts."""
    for chunks, codes, first in chunk_texts(texts, marks_apart=True):
        ids, ends = gather(*joined(token_memory(path).look_up(chunks)), codes)
        places = ends[first]
        yield np.insert(ids, places[1:], end_id), np.diff(places) + 1


def tokenizer_path(path: str | None, file: str) -> str:
    """``path``, or the ``file`` in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], file)


def write_token_files(docs: DataFrame, folder: str, path: str | None = None,
                      end_id: int = END_OF_TEXT, file_bytes: int = FILE_BYTES) -> None:
    """Write the token ids of every row of ``docs`` (``doc_id``, ``text``) to files in ``folder``.

    Files and the documents in them are in ascending order of ``doc_id``; a null comes first.
    Null and empty texts have the end id only.  Repeated rows are written as often as they
    stand there.  ``path`` names a tokenizer file that every machine can read.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = ids_before = 0
        starts, before = [], []
        for batch in batches:
            done = 0
            for ids, counts in token_ids(batch.column("text"), tokenizer_path(path, TOKENIZER_FILE), end_id):
                segment = pack_segment(batch.column("doc_id").slice(done, len(counts)), ids, counts)
                starts.append(at)
                before.append(ids_before)
                done, at, ids_before = done + len(counts), at + len(segment) + 1, ids_before + len(ids)
                yield pa.record_batch([pa.array([segment], pa.binary())], ["value"])
        if starts:
            footer = np.array(starts + before, "<u8").tobytes() + struct.pack(_FOOTER, len(starts), b"END1")
            yield pa.record_batch([pa.array([footer], pa.binary())], ["value"])

    bound_batches(docs.sparkSession)
    order = [F.col("doc_id"), F.col("text_key")]
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("text_key"))
            .repartitionByRange(max(1, -(-size // file_bytes)), *order).sortWithinPartitions(*order))
    (rows.select("doc_id", "text").mapInArrow(packed, "value binary")
     .select(F.col("value").cast("string")).write.option("compression", "none").text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file, place, doc_id, n_tokens, ids`` per document: the number of its file, its ids as little-endian unsigned
    32-bit integers, and how many ids stand before it in its file."""
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                file = np.frombuffer(content.as_buffer(), np.uint8)
                for start, before in zip(*segment_starts(file)):
                    doc_ids, counts, ids = read_segment(file, start)
                    ends = np.concatenate(([0], np.cumsum(counts)))
                    raw = pa.BinaryArray.from_buffers(pa.binary(), len(counts), [
                        None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                    yield pa.record_batch(
                        [pa.array([number] * len(counts), pa.int64()), pa.array(before + ends[:-1]), doc_ids,
                         pa.array(counts.astype(np.int64)), raw], ["file", "place", "doc_id", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").load(folder).filter("length > 0")
    return files.select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long").alias("file"), "content").mapInArrow(
        unpacked, "file bigint, place bigint, doc_id bigint, n_tokens bigint, ids binary")


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``: how many ids stand before each document in all files.

    The running total goes over the files, a row each, and not over documents.
    """
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(files, "file").withColumn("start", F.col("before") + F.col("place")).drop("before")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and return what the files hold of each document:
    where its ids start, how many they are, and their checksum."""
    folder = work_path(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), folder)
    read = read_token_files(spark, folder).select("file", "place", "doc_id", "n_tokens",
                                                  F.crc32("ids").alias("ids_crc32"))
    return with_starts(written(read, "tokens")).select("doc_id", "start", "n_tokens", "ids_crc32")
