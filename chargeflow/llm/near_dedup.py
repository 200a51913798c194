"""SimHash near-duplicates found with BK-trees.

A document's fingerprint is the bitwise majority of its shingles' hashes.  Two
fingerprints that differ in at most ``radius`` of their 64 bits are linked, and
linked documents form groups.

Fingerprints are cut into ``radius + 2`` blocks of bits.  Two within the radius
agree in two blocks at least, so a tree per pair of blocks and value (a shard)
misses no link.  A shard's tree stays in the task that owns the shard: trees over
all documents have no size bound, so none is sent to every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.components import connected_components
from chargeflow.llm.tables import read_table, text_function, text_key, written

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
_AT_ONCE = 1 << 14


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; zero if it has no word.

    A-Z are lower-cased, words end at ASCII white space, and every shingle
    counts as often as it occurs.  A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - span + 1].tolist(), ends[span - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _AT_ONCE):
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in
                           zip(starts[i:i + _AT_ONCE], ends[i:i + _AT_ONCE])], np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a column (bigint with the same bits)."""
    @text_function("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in texts),
                            np.uint64, len(texts))
        return pa.array(found.view(np.int64))
    return simhash(text)


class BKTree:
    """Values in a tree whose edges carry the Hamming distance to the parent.

    Values can be taken out again; searches skip branches that hold none.
    """

    def __init__(self, values: list[int]):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        self.parent = [-1] * len(values)
        self.present = [True] * len(values)
        self.below = [1] * len(values)
        for node in range(1, len(values)):
            at, value = 0, values[node]
            while True:
                self.below[at] += 1
                step = self.children[at].setdefault((values[at] ^ value).bit_count(), node)
                if step == node:
                    break
                at = step
            self.parent[node] = at

    def take(self, node: int) -> None:
        self.present[node] = False
        while node >= 0:
            self.below[node] -= 1
            node = self.parent[node]

    def near(self, value: int, radius: int) -> list[int]:
        """Nodes still present within ``radius`` of ``value``."""
        found, todo = [], [0] if self.below[0] else []
        while todo:
            node = todo.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius and self.present[node]:
                found.append(node)
            for edge, child in self.children[node].items():
                if -radius <= edge - distance <= radius and self.below[child]:
                    todo.append(child)
        return found


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the groups of one shard: one per value beyond the first of its group.

    Each value found is taken out of the tree, so a large group of close
    values costs about one search per value, not one step per pair.
    """
    tree = BKTree(values)
    for start in range(len(values)):
        if not tree.present[start]:
            continue
        tree.take(start)
        todo = [start]
        while todo:
            value = values[todo.pop()]
            for node in tree.near(value, radius):
                tree.take(node)
                todo.append(node)
                yield values[start], values[node]


def _links_of_shards(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Batches sorted by shard to links; a shard may run over several batches."""
    rest_shard, rest = None, []

    def done(links: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())],
                                          names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        shards = batch.column(0).to_numpy(zero_copy_only=False)
        values = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(shards)) + 1, [len(shards)]))
        links: list[tuple[int, int]] = []
        if shards[0] == rest_shard:
            rest.extend(values[:cuts[1]].tolist())
            cuts = cuts[1:]
        if len(cuts) > 1:
            if len(rest) > 1:
                links.extend(shard_links(rest, radius))
            for k in np.flatnonzero(np.diff(cuts[:-1]) > 1):
                links.extend(shard_links(values[cuts[k]:cuts[k + 1]].tolist(), radius))
            rest_shard, rest = shards[-1], values[cuts[-2]:].tolist()
        if links:
            yield done(links)
    if len(rest) > 1:
        yield done(list(shard_links(rest, radius)))


def _shards(fingerprints: DataFrame, radius: int) -> DataFrame:
    blocks = radius + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = []
    for pair in combinations(range(blocks), 2):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in pair)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(mask).cast("long")))
                     for i, mask in enumerate(masks)])
    return fingerprints.select(F.explode(keys).alias("shard"), "fp")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = RADIUS) -> DataFrame:
    """``doc_id, text_key, fp, component, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component`` is a fingerprint of the group and tells groups apart whatever their ids.

    ``component_id`` is the smallest document id that links lead to, the
    document itself included.  Texts without words have fingerprint zero and are
    linked like others.  Equal fingerprints collapse before trees are built, so
    exact copies cost nothing there.  A null id is never a group's name unless
    all ids in the group are null.
    """
    marked = written(docs.select("doc_id", text_key().alias("text_key"),
                                 fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("smallest"))
    sharded = _shards(distinct.select("fp"), radius)
    links = (sharded.repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(lambda batches: _links_of_shards(batches, radius), "a bigint, b bigint"))
    groups = connected_components(links, "near_groups")
    named = (distinct.join(groups, F.col("fp") == F.col("node"), "left")
             .select("fp", "smallest", F.coalesce("component", "fp").alias("component")))
    names = (groups.join(distinct, F.col("fp") == F.col("node"))
             .groupBy(F.col("component").alias("group")).agg(F.min("smallest").alias("name")))
    named = (named.join(names, F.col("component") == F.col("group"), "left")
             .select("fp", "component", F.coalesce("name", "smallest").alias("component_id")))
    return marked.join(named, "fp").select("doc_id", "text_key", "fp", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         radius: int = RADIUS) -> DataFrame:
    """Keep one document of each group: the one with the smallest id (null last).

    Among rows of the group that share this id, the one with the smallest text hash
    stays.  Different groups may share an id or have none; each keeps its own document.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                     F.col("text_key").alias("key"))
    best = groups.groupBy("component").agg(F.min(place).alias("best")).select("best.id", "best.key")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"),
                       text_key().alias("row_key"))
    kept = rows.join(best, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("key")),
                     "left_semi")
    return kept.dropDuplicates(["row_id", "row_key"]).select("row.*")


def document_near_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")
