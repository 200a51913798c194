"""The prefix trie of a set of conversations.

Conversations that open with the same turns share a path from the root, so a model that
caches what it has read needs each node's last turn only once.

A burst trie: conversations hang as suffixes in containers below the heads of the trie.
A container with too many turns bursts: its next turn becomes a head, and the suffixes go
into a container for each turn that follows.  Whether a container bursts depends on its size
alone, so a round tests several depths at once.  The other containers are dealt over shards;
there, suffixes are sorted and swept once with a stack, which gives all of a container's
nodes.  Heads, which may hold any share of all conversations, are summed by Spark.

A prefix is known by two 64-bit hashes of its turns and their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.llm.tables import written

#: A container bursts if more turns than this follow from its members' turns (a suffix of n
#: turns counts n + (n - 1) + ... + 1).
CONTAINER_SIZE = 20_000
#: Conversation ids in one piece of text while they are joined.
IDS_AT_ONCE = 50_000

NODE, PARENT = ["node_a", "node_b"], ["parent_a", "parent_b"]
_SWEPT = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("parent_a", pa.int64()),
                    ("parent_b", pa.int64())])


def turn_nodes(turns: DataFrame) -> DataFrame:
    """The node of every turn, its parent, the bytes of its text and what follows it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = turns.filter("depth > 0").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        *[F.xxhash64(F.lit(seed), "depth", role, text).alias(f"turn_{x}") for seed, x in ((1, "a"), (2, "b"))])
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    placed = own.select("*", *[F.bit_xor(f"turn_{x}").over(so_far).alias(f"node_{x}") for x in "ab"],
                        F.max("depth").over(Window.partitionBy("conv_id")).alias("length"))
    return placed.select("conv_id", "depth", "length", "n_bytes", *NODE, *[
        F.col(f"node_{x}").bitwiseXOR(F.col(f"turn_{x}")).alias(f"parent_{x}") for x in "ab"])


def burst_heads(nodes: DataFrame, container_size: int) -> DataFrame:
    """The nodes whose containers burst.

    The first round tests the first turns, the next one twice as many depths, only for
    conversations whose container still was too large.
    """
    heads, above, width = [], 0, 1
    while True:
        depths = F.col("depth").between(above + 1, above + width)
        sizes = nodes.filter(depths).groupBy(*NODE, "depth").agg(F.sum(F.col("length") - F.col("depth") + 1).alias("size"))
        burst = written(sizes.filter(F.col("size") > container_size), f"heads_{above}")
        heads.append(burst.select(*NODE))
        last = burst.filter(F.col("depth") == above + width)
        if last.isEmpty():
            break
        nodes = nodes.join(nodes.join(last.select(*NODE), NODE, "leftsemi").select("conv_id"), "conv_id", "leftsemi")
        above, width = above + width, 2 * width
    found = heads[0]
    for more in heads[1:]:
        found = found.union(more)
    return found


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted suffixes.

    The stack holds the path to the last suffix.  A node is complete when a suffix leaves it;
    it then passes its sums to its parent, which names itself to its children once it is
    complete too.
    """
    stack: list[dict] = []
    rows: list[tuple] = []

    def close(down_to: int) -> None:
        while len(stack) > down_to:
            node = stack.pop()
            rows.extend((conv, depth, node["conv"], *rest, None, None) for conv, depth, *rest in node["below"])
            leaves, saved = node["leaves"] or 1, node["saved"] + (node["n"] - 1) * node["bytes"]
            done = (node["conv"], node["depth"], node["n"], len(node["below"]), leaves, saved, node["ends"].hexdigest())
            if stack:
                parent = stack[-1]
                parent["below"].append(done)
                parent["leaves"] += leaves
                parent["saved"] += saved
            else:
                rows.append((*done[:2], None, *done[2:], *node["above"]))

    def finished() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(_SWEPT)
        rows.clear()
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SWEPT)], schema=_SWEPT)

    for batch in batches:
        paths = batch.column("path")
        ends, turns = paths.offsets.to_pylist(), paths.values
        depths, sizes = turns.field("depth").to_pylist(), turns.field("n_bytes").to_pylist()
        keys = list(zip(turns.field("node_a").to_pylist(), turns.field("node_b").to_pylist()))
        above = list(zip(batch.column("parent_a").to_pylist(), batch.column("parent_b").to_pylist()))
        for row, conv in enumerate(batch.column("conv_id").to_pylist()):
            start, end = ends[row], ends[row + 1]
            shared = 0
            while shared < min(len(stack), end - start) and stack[shared]["key"] == keys[start + shared]:
                shared += 1
            close(shared)
            for at in range(start + shared, end):
                stack.append({"key": keys[at], "depth": depths[at], "bytes": sizes[at], "above": above[row], "conv": conv,
                              "n": 0, "leaves": 0, "saved": 0, "below": [], "ends": hashlib.sha256(), "ended": False})
            for node in stack:
                node["n"] += 1
                node["conv"] = min(node["conv"], conv)
            last = stack[-1]
            last["ends"].update(f"{',' if last['ended'] else ''}{conv}".encode())
            last["ended"] = True
        if len(rows) > 10_000:
            yield finished()
    close(0)
    yield finished()


def joined_ids_sha256(ids: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id``, ascending and comma-joined.

    Ids are joined to pieces of text where they stand after a sort over all nodes, so what one
    task has to hash of a node with very many ids is a few long rows.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, conv = (batch.column(c).to_pylist() for c in (*NODE, "conv_id"))
            cuts = [0, *[i for i in range(1, len(a)) if (a[i], b[i]) != (a[i - 1], b[i - 1])], len(a)]
            spans = [(s, min(s + IDS_AT_ONCE, end)) for start, end in zip(cuts, cuts[1:])
                     for s in range(start, end, IDS_AT_ONCE)]
            yield pa.record_batch([pa.array([x[s] for s, _ in spans], pa.int64()) for x in (a, b, conv)]
                                  + [pa.array([",".join(map(str, conv[s:e])) for s, e in spans], pa.string())],
                                  [*NODE, "first", "ids"])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
                if node == key:
                    state.update(b",")
                else:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], d)) for d in done], schema=found)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], (*key, state.hexdigest())))], schema=found)

    found = pa.schema([("node_a", pa.int64()), ("node_b", pa.int64()), ("ends_sha256", pa.string())])
    order = [*NODE, "conv_id"]
    texts = (ids.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(pieces, "node_a bigint, node_b bigint, first bigint, ids string"))
    return (texts.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(hashes, "node_a bigint, node_b bigint, ends_sha256 string"))


def head_nodes(members: DataFrame, tops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The heads with their sums, and each head's smallest conversation.

    ``members`` has a row for every conversation and head on its path, ``tops`` the uppermost
    node of every container.  What a node adds to the heads above it is entered at one
    conversation, its smallest, at the depth of the lowest of these heads.  A head's sum is
    then that of its members' entries from its own depth on.
    """
    heads = written(members.groupBy(*NODE).agg(
        F.min("conv_id").alias("head_conv"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.max("n_bytes").alias("n_bytes"), *[F.min(p).alias(p) for p in PARENT]), "head_sums")
    below = heads.filter("depth > 0").select(*PARENT).union(tops.select(*PARENT))
    children = below.groupBy(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE)]).agg(F.count("*").alias("n_children"))
    heads = heads.join(children, NODE, "left").fillna(0, ["n_children"])
    entries = heads.select(F.col("head_conv").alias("conv_id"), "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                           ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    entries = entries.union(tops.select("conv_id", F.col("depth") - 1, "n_leaves", "saved_tokens"))
    entries = entries.groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    entered = members.join(entries, ["conv_id", "depth"], "left").select(
        *NODE, *[F.sum(c).over(from_here).alias(c) for c in ("leaves", "saved")])
    sums = entered.groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = joined_ids_sha256(members.filter(F.col("depth") == F.col("length")))
    named = heads.select(*[F.col(n).alias(p) for n, p in zip(NODE, PARENT)], F.col("head_conv").alias("parent_conv_id"))
    full = (heads.join(sums, NODE).join(ends, NODE, "left").join(named, PARENT, "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
            .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
            .withColumnRenamed("head_conv", "conv_id"))
    return full, named


def prefix_trie(turns: DataFrame, container_size: int = CONTAINER_SIZE) -> DataFrame:
    """One row per node of the trie of conversations.

    ``turns`` has ``conv_id`` (not null), ``depth`` (1, 2 and so on in each conversation), ``role``
    and ``text``; null roles and texts count as empty.  A row of depth 0 names a conversation
    without turns.  Other columns are ignored.  Without rows there is no node, not even a root.

    A node stands for the conversations that open with its ``depth`` turns: the smallest of them
    (``conv_id``), their number, that of its parent, children and leaves, the bytes saved in its
    subtree if each repeated turn is read once, and a hash of the conversations that end there.
    """
    lengths = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.max("depth").cast("long").alias("length"))
    nodes = written(turn_nodes(turns), "turn_nodes")
    is_head = burst_heads(nodes, container_size).withColumn("is_head", F.lit(True))
    marked = nodes.join(is_head, NODE, "left").withColumn(
        "heads", F.count("is_head").over(Window.partitionBy("conv_id")))
    marked = written(marked, "marked_turns")
    suffixes = marked.filter("depth > heads").groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("depth", *NODE, "n_bytes"))).alias("path"),
        *[F.min_by(p, "depth").alias(p) for p in PARENT])
    top = [F.col("path")[0][n] for n in NODE]
    swept = written(suffixes.repartition(*top).sortWithinPartitions(*top, "path", "conv_id").mapInArrow(
        sweep, "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
               "n_leaves bigint, saved_tokens bigint, ends_sha256 string, parent_a bigint, parent_b bigint"), "swept")
    root = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), "length", F.lit(0).cast("long").alias("n_bytes"),
                          *[F.lit(0).cast("long").alias(c) for c in (*NODE, *PARENT)])
    members = root.union(marked.filter("is_head").select(*root.columns))
    tops = swept.filter("parent_a is not null")
    heads, named = head_nodes(members, tops)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return (heads.select(*columns)
            .union(tops.drop("parent_conv_id").join(named, PARENT).select(*columns))
            .union(swept.filter("parent_a is null").select(*columns)))
