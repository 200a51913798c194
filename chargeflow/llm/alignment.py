"""How the tokens of two tokenizers line up in a corpus.

Both cut a text into byte ranges.  Two tokens are linked where their ranges overlap, and
where both end together a group of tokens ends.  A pair of ids counts the documents that
hold it linked.  The pairs of a corpus don't fit one machine, nor do all documents of a
frequent pair, so they are counted outside memory:

1. Documents form runs of bounded size.  A run's pair-document records stay with it,
   compressed; its distinct pairs, each with its number of documents, are dealt into slots
   by the id of the first tokenizer.  So a pair that every document holds is one row a run.
2. A slot merges the sorted pairs of all runs with a heap.  The first tokenizer's id leads the
   order, so its highest count is known as soon as its pairs are merged, and each run gets
   the counts of its pairs back in their own order.
3. Each run adds the counts up for its documents.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.chunks import ChunkMemory, byte_alphabet, chunk_texts, gather, load_tokenizer, ragged
from chargeflow.llm.pieces import MODEL_FILE, SPACE
from chargeflow.llm.tables import bound_batches, read_table, written
from chargeflow.llm.token_files import tokenizer_path

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
#: Text bytes of a run.
RUN_BYTES = 16 << 20
#: Text bytes of the corpus for each slot, and the fewest slots.
SLOT_BYTES, LEAST_SLOTS = 1 << 30, 64

_DOC = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                  ("n_links", pa.int64()), ("groups_sha256", pa.string())])
_RUN = pa.schema([("run", pa.int64()), ("slot", pa.int32()), ("records", pa.binary()), ("docs", pa.list_(_DOC))])
_RUN_TYPES = ("run bigint, slot int, records binary, docs array<struct<doc_id:bigint,n_a:bigint,n_b:bigint,"
              "n_groups:bigint,n_links:bigint,groups_sha256:string>>")


class TokenPair:
    """Two tokenizers, the bytes of their tokens, and what they make of chunks of text."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a = load_tokenizer(byte_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        alphabet, size = byte_alphabet(), self.a.get_vocab_size()
        self.bytes_a = [bytes(alphabet.get(c, 0) for c in self.a.id_to_token(i)) for i in range(size)]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.len_a = np.fromiter(map(len, self.bytes_a), np.int64)
        self.len_b = np.fromiter(map(len, self.bytes_b), np.int64)
        self.memory = ChunkMemory(self.align)

    def align(self, chunks: list[str]) -> list[tuple[int, int, int, bytes, bytes] | tuple[()]]:
        """Of each chunk (a space and some text): tokens of both kinds, groups, linked pairs as
        ``a * size of b's vocabulary + b``, and the groups as text.  Empty if the tokens of
        either kind don't spell the chunk."""
        both = list(zip([e.ids for e in self.a.encode_batch_fast(chunks, add_special_tokens=False)],
                        self.b.encode([c[1:] for c in chunks], num_threads=1)))
        raw = [c.encode() for c in chunks]
        spelled = [b"".join([self.bytes_a[i] for i in a]) == c and b"".join([self.bytes_b[i] for i in b]) == c
                   for c, (a, b) in zip(raw, both)]
        a, a_at = ragged([ids for (ids, _), good in zip(both, spelled) if good])
        b, b_at = ragged([ids for (_, ids), good in zip(both, spelled) if good])
        a_end, b_end = np.cumsum(self.len_a[a]), np.cumsum(self.len_b[b])
        first = np.searchsorted(b_end, a_end - self.len_a[a], "right")
        n = np.searchsorted(b_end - self.len_b[b], a_end) - first
        link_at = np.concatenate(([0], np.cumsum(n)))
        pairs = (np.repeat(a * len(self.bytes_b), n)
                 + b[np.repeat(first - link_at[:-1], n) + np.arange(link_at[-1])])
        _, last_a, last_b = np.intersect1d(a_end, b_end, assume_unique=True, return_indices=True)
        cuts_a, cuts_b = [0, *(last_a + 1).tolist()], [0, *(last_b + 1).tolist()]
        group_at = np.searchsorted(cuts_a, a_at).tolist()
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        found, k = [], 0
        for good in spelled:
            if not good:
                found.append(())
                continue
            groups = range(group_at[k], group_at[k + 1])
            text = ";".join([",".join(a_text[cuts_a[g]:cuts_a[g + 1]]) + "|" + ",".join(b_text[cuts_b[g]:cuts_b[g + 1]])
                             for g in groups])
            found.append((int(a_at[k + 1] - a_at[k]), int(b_at[k + 1] - b_at[k]), len(groups),
                          pairs[link_at[a_at[k]]:link_at[a_at[k + 1]]].tobytes(), text.encode()))
            k += 1
        return found


@lru_cache(maxsize=2)
def token_pair(byte_path: str, piece_path: str) -> TokenPair:
    return TokenPair(byte_path, piece_path)


def aligned_texts(pair: TokenPair, texts: pa.Array) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of texts: facts of each text as in ``docs``, and its distinct linked pairs
    as place of the text, pair, and number of links."""
    nothing = (0, 0, 0, b"", b"")
    for chunks, codes, first in chunk_texts(texts):
        known = pair.memory.look_up(chunks)
        bad = np.array([not k for k in known], bool)
        known = [k or nothing for k in known]
        parts, lines = [k[3] for k in known], [k[4] for k in known]
        counts = np.array([k[:3] + (len(k[3]) // 8,) for k in known], np.int64).reshape(-1, 4)
        # A text with a chunk that the tokens don't spell has none at all.
        spoilt = np.diff(np.concatenate(([0], np.cumsum(bad[codes])))[first]) > 0
        kept = np.repeat(~spoilt, np.diff(first))
        sums = np.zeros((len(codes) + 1, 4), np.int64)
        np.cumsum(counts[codes] * kept[:, None], axis=0, out=sums[1:])
        facts, ends = np.diff(sums[first], axis=0).tolist(), first.tolist()
        shown = codes.tolist()
        docs = [(*numbers, hashlib.sha256(b";".join([lines[c] for c in shown[start:end]])).hexdigest()
                 if numbers[0] else "") for numbers, start, end in zip(facts, ends, ends[1:])]
        starts = np.concatenate(([0], np.cumsum(counts[:, 3])))
        links, _ = gather(np.frombuffer(b"".join(parts), np.int64), starts, codes[kept])
        size = len(pair.bytes_a) * len(pair.bytes_b)
        text_of = np.repeat(np.arange(len(docs)), [f[3] for f in facts])
        held, times = np.unique(text_of * size + links, return_counts=True)
        yield docs, held // size, held % size, times


def pack(*columns: np.ndarray) -> bytes:
    """Columns of integers of equal length, compressed; sorted ones shrink by their differences."""
    return zstandard.ZstdCompressor(level=1).compress(
        b"".join([np.diff(c, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns]))


def unpack(data: bytes, columns: int) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(columns, 8, -1)
    return [np.cumsum(np.ascontiguousarray(c.T).view("<i8")[:, 0]) for c in raw]


def pack_run(run: int, parts: list[tuple], second_size: int, slots: int) -> pa.RecordBatch:
    """A run's own row (without a slot) and a row for each slot that its pairs go to."""
    docs = [doc for part in parts for doc in part[0]]
    before = np.cumsum([0, *[len(part[0]) for part in parts]])
    text_of = np.concatenate([part[1] + at for part, at in zip(parts, before)])
    pairs, place, holders = np.unique(np.concatenate([part[2] for part in parts]), return_inverse=True,
                                      return_counts=True)
    slot = pairs // second_size % slots
    order = np.argsort(slot, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    rows = [(run, None, pack(text_of, rank[place], np.concatenate([part[3] for part in parts])), docs)]
    cuts = np.flatnonzero(np.diff(slot[order], prepend=-1)).tolist()
    for start, end in zip(cuts, [*cuts[1:], len(order)]):
        of_slot = order[start:end]
        rows.append((run, int(slot[of_slot[0]]), pack(pairs[of_slot], holders[of_slot]), None))
    keys = [field.name for field in _DOC]
    return pa.RecordBatch.from_pylist(
        [{"run": r, "slot": s, "records": data, "docs": d and [dict(zip(keys, doc)) for doc in d]}
         for r, s, data, d in rows], schema=_RUN)


def merge_slot(runs: list[bytes], second_size: int) -> Iterator[tuple[int, bytes]]:
    """Merge the sorted pairs of many runs.  Each run, when its pairs are through, gets for each
    of them twice the number of documents in all runs, plus one if no pair of the same first id
    has more."""
    parts = []
    for data in runs:
        pairs, holders = unpack(data, 2)
        first = pairs // second_size
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        parts.append((pairs, holders, first[starts].tolist(), [*starts.tolist(), len(pairs)], np.empty_like(pairs)))
    heap = [(part[2][0], k, 0) for k, part in enumerate(parts)]
    heapq.heapify(heap)
    while heap:
        leading, taken = heap[0][0], []
        while heap and heap[0][0] == leading:
            _, k, nth = heap[0]
            taken.append((k, nth))
            if nth + 1 < len(parts[k][2]):
                heapq.heapreplace(heap, (parts[k][2][nth + 1], k, nth + 1))
            else:
                heapq.heappop(heap)
        spans = [slice(parts[k][3][nth], parts[k][3][nth + 1]) for k, nth in taken]
        pairs, place = np.unique(np.concatenate([parts[k][0][s] for (k, _), s in zip(taken, spans)]),
                                 return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, np.concatenate([parts[k][1][s] for (k, _), s in zip(taken, spans)]))
        answer, at = (2 * total + (total == total.max()))[place], 0
        for (k, nth), s in zip(taken, spans):
            parts[k][4][s] = answer[at:at + s.stop - s.start]
            at += s.stop - s.start
            if nth + 1 == len(parts[k][2]):
                yield k, pack(parts[k][4])
                parts[k] = None


def align_tokenizers(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None,
                     run_bytes: int = RUN_BYTES) -> DataFrame:
    """Tokens, groups and links of every row of ``docs`` (``doc_id``, ``text``), and how common its
    links are in the corpus.

    ``n_best`` counts the links that no other link of the same first id outdoes, and
    ``count_sum`` adds up the counts of all links.  ``groups_sha256`` is the hash of the groups as
    ``a1,a2|b1;a3|b2,b3``.  Both tokenizers see the text with a space in front.  Texts that are null
    or empty, or that the tokens don't spell, have zeros and an empty hash.  Repeated rows are
    documents of their own.
    """
    def paths() -> tuple[str, str]:
        return tokenizer_path(byte_path, BYTE_TOKENIZER_FILE), tokenizer_path(piece_path, MODEL_FILE)

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = max(LEAST_SLOTS, size // SLOT_BYTES)

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(*paths())
        run, parts, filled = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            done = 0
            ids = batch.column("doc_id").to_pylist()
            for docs_of, *records in aligned_texts(pair, batch.column("text")):
                named = [(i, *d) for i, d in zip(ids[done:], docs_of)]
                done += len(docs_of)
                parts.append((named, *records))
            filled += batch.column("text").nbytes
            if filled >= run_bytes:
                yield pack_run(run, parts, len(pair.bytes_b), slots)
                run, parts, filled = run + 1, [], 0
        if parts:
            yield pack_run(run, parts, len(pair.bytes_b), slots)

    def merged(slot: tuple, table: pa.Table) -> pa.Table:
        runs = table.column("run").to_pylist()
        answers = list(merge_slot(table.column("records").to_pylist(), len(token_pair(*paths()).bytes_b)))
        return pa.table({"run": pa.array([runs[k] for k, _ in answers], pa.int64()),
                         "slot": pa.array([slot[0].as_py()] * len(answers), pa.int32()),
                         "answers": pa.array([a for _, a in answers], pa.binary())})

    def summed(own: pa.Table, answers: pa.Table) -> pa.Table:
        facts = own.column("docs").combine_chunks().flatten()
        out = {facts.type.field(i).name: facts.field(i) for i in range(facts.type.num_fields)}
        text_of, rank, times = unpack(own.column("records")[0].as_py(), 3)
        by_slot = answers.sort_by("slot").column("answers").to_pylist()
        answer = np.concatenate([unpack(a, 1)[0] for a in by_slot] or [np.zeros(0, np.int64)])[rank]
        at = np.searchsorted(text_of, np.arange(len(facts) + 1))
        for name, value in (("n_best", times * (answer & 1)), ("count_sum", times * (answer >> 1))):
            out[name] = pa.array(np.diff(np.concatenate(([0], np.cumsum(value)))[at]), pa.int64())
        return pa.table(out)

    bound_batches(docs.sparkSession)
    runs = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(to_runs, _RUN_TYPES),
                   "aligned_runs")
    answers = (runs.filter("slot is not null").select("run", "slot", "records")
               .groupBy("slot").applyInArrow(merged, "run bigint, slot int, answers binary"))
    own = runs.filter("slot is null").select("run", "records", "docs")
    return own.groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(
        summed, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
                "n_best bigint, count_sum bigint")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer line up in every document."""
    return align_tokenizers(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
