"""Removing long byte strings that occur elsewhere in the corpus.

Every byte inside a string of ``length`` bytes that also starts at another place goes.
Strings are compared through prefix hashes, which give the hash of any string of
a text in one step, and the extent of a match is found by bisection on them:

1. Each string is tied to the smallest short hash inside it, so equal strings are tied to the
   same place in them.  Neighbouring strings tied to one place form a block.
2. If the part that all strings of a block share occurs once, none of them repeats.
   If the stretch that they cover together repeats, all of them do.
3. Only where neither holds, at the ends of a match, are the strings compared one by one.

Every match rests on two independent 64-bit hashes, of the shared part and of the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table, text_function, text_key, written

LENGTH = 400
ANCHOR = 32
BLOCK = 128
SEGMENT = 1 << 20
_POSITION = np.uint64(SEGMENT - 1)
_BASE = 0x9E3779B97F4A7C15
_BLOCKS = "array<struct<core:bigint,cover:bigint,first:int,last:int>>"


def _powers(base: int) -> np.ndarray:
    powers = np.full(SEGMENT + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class PrefixHashes:
    """Polynomial hashes of every prefix of a segment; any string's hash follows from two of them."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _UP[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _DOWN[start])


def _smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of every ``reach`` neighbouring values."""
    n = len(values) - reach + 1
    padded = np.full(-(-len(values) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[reach - 1:reach - 1 + n])


def string_blocks(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Blocks of a segment: hash of the shared part, hash of the cover, first and last start."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    hashes = PrefixHashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    marks = (hashes.sums[ANCHOR:] - hashes.sums[:-ANCHOR]) * _DOWN[:len(places)]
    marks = (_mixed(marks) & ~_POSITION) | places.astype(np.uint64)
    anchor = (_smallest_in_reach(marks, length - ANCHOR + 1) & _POSITION).astype(np.int64)
    # The last start of the block that a string belongs to; anchors a block apart may share one.
    latest = anchor - (anchor - np.arange(len(anchor))) // BLOCK * BLOCK
    cuts = np.flatnonzero(np.diff(latest))
    first, last = np.concatenate(([0], cuts + 1)), np.concatenate((cuts, [len(anchor) - 1]))
    latest, run = np.unique(latest[first], return_inverse=True)
    order = np.argsort(run, kind="stable")
    groups = np.searchsorted(run[order], np.arange(len(latest)))
    first, last = first[order][groups], np.maximum.reduceat(last[order], groups)
    earliest = latest - BLOCK + 1
    core = hashes.of(latest, earliest + length)
    start, end = np.maximum(earliest, 0), np.minimum(latest + length, len(data))
    clipped = ((start - earliest) * 4096 + latest + length - end).astype(np.uint64)
    return core, _mixed(hashes.of(start, end) + clipped), first, last


def _segments(size: int, length: int) -> Iterator[tuple[int, int]]:
    """Segments of a text such that every string of ``length`` bytes starts in exactly one."""
    for start in range(0, max(size - length + 1, 0), SEGMENT - length + 1):
        yield start, min(start + SEGMENT, size)


def _pack(text: bytes) -> bytes:
    return len(text).to_bytes(8, "little") + pa.compress(text, codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64))


def _lists(columns: list[list[np.ndarray]], names: list[str], sizes: list[int]) -> pa.Array:
    """One list of structs per text."""
    flat = [np.concatenate([np.zeros(0, np.int64)] + [x.view(np.int64) for x in c]) for c in columns]
    types = [pa.int64() if name in ("core", "cover", "string") else pa.int32() for name in names]
    rows = pa.StructArray.from_arrays([pa.array(x).cast(t) for x, t in zip(flat, types)], names=names)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), rows)


def kept_bytes(text: bytes, runs: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], bytes]:
    """Maximal removed runs and the remaining bytes, from the runs of bytes to remove in any order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    edges = [0, *(edge for run in merged for edge in run), len(text)]
    return merged, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, runs, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``runs`` are the removed runs of bytes (``start, end``), ``kept`` the bytes that remain.
    A null text counts as empty; texts shorter than ``length`` stay whole; equal rows are each
    other's copies.
    """
    @text_function(_BLOCKS)
    def blocks(texts: pa.Array) -> pa.Array:
        columns, sizes = [[], [], [], []], []
        for text in texts:
            data, size = np.frombuffer((text.as_py() or "").encode(), np.uint8), 0
            for start, end in _segments(len(data), length):
                core, cover, first, last = string_blocks(data[start:end], length)
                for column, x in zip(columns, (core, cover, first + start, last + start)):
                    column.append(x)
                size += len(core)
            sizes.append(size)
        return _lists(columns, ["core", "cover", "first", "last"], sizes)

    @text_function("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([_pack((text.as_py() or "").encode()) for text in texts], pa.binary())

    @text_function("array<struct<core:bigint,string:bigint,at:int>>")
    def strings(texts: pa.Array, chosen: pa.Array) -> pa.Array:
        columns, sizes = [[], [], []], []
        for text, spans in zip(texts, chosen):
            data, size = np.frombuffer(_unpack(text.as_py()), np.uint8), 0
            for span in spans.as_py():
                near = PrefixHashes(data[span["first"]:span["last"] + length])
                at = np.arange(span["last"] - span["first"] + 1)
                for column, x in zip(columns, (np.full(len(at), span["core"], np.int64),
                                               near.of(at, at + length), at + span["first"])):
                    column.append(x)
                size += len(at)
            sizes.append(size)
        return _lists(columns, ["core", "string", "at"], sizes)

    @text_function("struct<n_bytes:bigint,runs:array<struct<start:int,end:int>>,kept:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans):
            data = _unpack(text.as_py())
            runs, kept = kept_bytes(data, [(s["first"], s["last"] + length) for s in found.as_py() or ()])
            rows.append({"n_bytes": len(data), "runs": [{"start": a, "end": b} for a, b in runs],
                         "kept": kept})
        run = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("runs", pa.list_(run)),
                                         ("kept", pa.binary())]))

    key = F.struct("doc_id", text_key().alias("text_key")).alias("id")
    found = (docs.select(key, blocks(F.col("text")).alias("b")).select("id", F.explode("b").alias("b"))
             .select("id", "b.*"))
    alike, sharing = Window.partitionBy("core", "cover"), Window.partitionBy("core")
    found = (found.repartition("core")
             .withColumn("copies", F.count("*").over(alike))
             .withColumn("place", F.row_number().over(alike.orderBy("id", "first")))
             .withColumn("sharing", F.count("*").over(sharing)).filter("sharing > 1"))
    # One block per cover stands for all equal ones in the comparison string by string.
    span = F.struct("core", "first", "last")
    listed = (found.filter("copies > 1 or sharing > copies").groupBy("id").agg(
        F.collect_list(F.when(F.col("copies") > 1, F.struct("first", "last"))).alias("whole"),
        F.collect_list(F.when((F.col("place") == 1) & (F.col("sharing") > F.col("copies")), span))
        .alias("chosen")))
    listed = written(listed, "repeated_blocks")
    texts = docs.select(key, "doc_id", packed(F.col("text")).alias("packed"))

    def with_text(spans: DataFrame, how: str) -> DataFrame:
        spans = spans.withColumnRenamed("id", "span_id").hint("shuffle_hash")
        return texts.join(spans, F.col("id").eqNullSafe(F.col("span_id")), how)

    chosen = listed.filter(F.size("chosen") > 0).select("id", "chosen").dropDuplicates(["id"])
    single = (with_text(chosen, "inner").dropDuplicates(["id"])
              .select("id", F.explode(strings("packed", "chosen")).alias("s")).select("id", "s.*")
              .withColumn("copies", F.count("*").over(Window.partitionBy("core", "string")))
              .filter("copies > 1").groupBy("id")
              .agg(F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last")))
                   .alias("whole")))
    repeated = (listed.select("id", "whole").union(single).groupBy("id")
                .agg(F.flatten(F.collect_list("whole")).alias("spans")))
    return with_text(repeated, "left").select("doc_id", cut("packed", "spans").alias("c")).select(
        "doc_id", "c.*")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest of the remaining bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rest = drop_repeated_bytes(docs)
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"),
                       F.size("runs").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
