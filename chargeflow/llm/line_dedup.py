"""Removing runs of lines that an earlier document already has.

A run of lines counts if it has ``min_words`` words.  The shortest runs of that
size, from every line on and up to every line, are the windows.  Each window's line with
the smallest hash is its fingerprint, so two copies of a window always share one.
Fingerprints that occur once in the corpus rule their windows out; of the others,
windows equal in all their lines are matched, and longer repeats are found in both
directions through the windows that follow and precede.  Every window but the first
of its kind is deleted.

Only whole lines are compared.  The least size is well below that of a passage worth
removing, so one that starts or ends inside a line still loses the whole lines between.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table, text_function, text_key, written

MIN_WORDS = 8
_WINDOWS = "array<struct<mark:bigint,is_new:boolean,content:bigint,first:int,last:int>>"


def line_windows(text: str, min_words: int = MIN_WORDS) -> list[tuple[int, bool, bytes, int, int]]:
    """All windows of a text: fingerprint, whether it is the first with it, content, first and last line.

    Lines are numbered without blank ones and compared without white space around them.
    """
    lines = [words for words in map(bytes.split, text.encode().split(b"\n")) if words]
    total = np.concatenate(([0], np.cumsum([len(words) for words in lines], dtype=np.int64)))
    if total[-1] < min_words:
        return []
    n = len(lines)
    lasts = np.searchsorted(total, total[:-1] + min_words) - 1
    firsts = np.searchsorted(total, total[1:] - min_words, "right") - 1
    spans = {(i, e) for i, e in enumerate(lasts.tolist()) if e < n}
    spans |= {(b, i) for i, b in enumerate(firsts.tolist()) if b >= 0}
    hashes = [xxhash.xxh64_digest(b" ".join(words)) for words in lines]
    found, seen = [], set()
    for first, last in sorted(spans):
        mark, place = min((hashes[i], i) for i in range(first, last + 1))
        content = hashes[first] if first == last else xxhash.xxh64_digest(b"".join(hashes[first:last + 1]))
        found.append((mark, place not in seen, content, first, last))
        seen.add(place)
    return found


def _windows(text: Column, min_words: int) -> Column:
    @text_function(_WINDOWS)
    def windows(texts: pa.Array) -> pa.Array:
        rows, ends = [], [0]
        for text in texts:
            rows.extend(line_windows(text.as_py() or "", min_words))
            ends.append(len(rows))
        marks, new, contents, firsts, lasts = zip(*rows) if rows else ((),) * 5
        number = lambda digests: pa.array(np.frombuffer(b"".join(digests), np.int64))
        flat = pa.StructArray.from_arrays(
            [number(marks), pa.array(new, pa.bool_()), number(contents), pa.array(firsts, pa.int32()),
             pa.array(lasts, pa.int32())], names=["mark", "is_new", "content", "first", "last"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
    return windows(text)


def without_lines(text: str, spans: list[dict]) -> str:
    """A text without the given runs of lines and the blank lines inside them."""
    kept, number = [], -1
    drop = np.zeros(1 + max(span["last"] for span in spans), bool)
    inner = drop.copy()
    for span in spans:
        drop[span["first"]:span["last"] + 1] = True
        inner[span["first"]:span["last"]] = True
    for line in text.split("\n"):
        if line.encode().split():
            number += 1
            gone = number < len(drop) and drop[number]
        else:
            gone = 0 <= number < len(inner) and inner[number]
        if not gone:
            kept.append(line)
    return "\n".join(kept)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text_key, runs``: the runs of lines to delete from each document that has any.

    The copy that stays is the one in the document with the smallest id (null last), and
    within a document the first.  Rows equal in id and text are one document: they lose the
    same lines.
    """
    marked = written(docs.select("doc_id", text_key().alias("text_key"),
                                 _windows(F.col("text"), min_words).alias("windows"))
                     .filter(F.size("windows") > 0), "line_windows")
    windows = marked.select("doc_id", "text_key", F.explode("windows").alias("w")).select(
        "doc_id", "text_key", "w.*")
    shared = windows.filter("is_new").groupBy("mark").count().filter("count > 1").select("mark")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "first")
    matched = windows.join(shared, "mark").select("content", place.alias("place"), "last")
    origin = (matched.groupBy("content").agg(F.min("place").alias("origin"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    later = matched.join(origin, "content").filter("place <> origin")
    return (later.groupBy(F.col("place.doc_id").alias("doc_id"), F.col("place.text_key").alias("text_key"))
            .agg(F.collect_set(F.struct("place.first", "last")).alias("runs")))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, text: str = "text",
                        runs: str = "removed_runs") -> DataFrame:
    """Every row with its text without repeated runs, and the runs removed (null: none).

    Null texts stay null; other columns pass unchanged.  A text may end up empty.
    """
    found = repeated_runs(docs, min_words).select(
        F.struct("doc_id", "text_key").alias("found_id"), F.col("runs").alias("found"))

    @text_function("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([None if s.as_py() is None else without_lines(t.as_py(), s.as_py())
                         for t, s in zip(texts, spans)], pa.string())

    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", text_key().alias("text_key")).alias("id"))
    joined = rows.join(found.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("found_id")), "left")
    joined = joined.select("row", "found", cut(F.when(F.col("found").isNotNull(), F.col(f"row.{text}")),
                                               F.col("found")).alias("shorter"))
    columns = [F.coalesce("shorter", f"row.{c}").alias(c) if c == text else F.col(f"row.`{c}`").alias(c)
               for c in docs.columns if c != runs]
    return joined.select(*columns, F.col("found").alias(runs))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "text", F.coalesce(F.size("removed_runs"), F.lit(0)).cast("long").alias("n_runs"))
