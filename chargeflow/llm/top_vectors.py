"""Exact top-k search by inner product with an impact-ordered index.

Components are whole numbers.  A block of vectors is indexed by impact: the
highest bit of a component's size.  Scores are added up one impact level after
the other, from the highest.  What the remaining levels can still add is bounded by
the length of the vectors' remaining parts, so the search stops once few vectors can
be among the best, and scores those exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table, written

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
#: Vectors per query worth scoring one by one instead of adding another level.
FEW = 40


def whole_components(vector: Column) -> Column:
    """``floor(256 * x)`` of each component; null unless all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
                      & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(256 * x.cast("double")).cast("long")))


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


def possible_members(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """A mask (queries x vectors) that holds every member of each query's best ``k``."""
    level = np.frexp(np.abs(vectors).astype(np.float64))[1]
    queries, left = queries.astype(np.float64), vectors.astype(np.float64)
    reach = np.sqrt((queries ** 2).sum(axis=1))[:, None]
    score = np.zeros((len(queries), len(vectors)))
    possible = np.ones(score.shape, bool)
    for impact in range(int(level.max(initial=0)), 0, -1):
        segment = np.where(level == impact, left, 0)
        if not segment.any():
            continue
        score += queries @ segment.T
        left -= segment
        slack = reach * np.sqrt((left ** 2).sum(axis=1))
        slack += 1e-9 * (np.abs(score) + slack) + 1e-6
        if len(vectors) > k:
            sure = np.partition(score - slack, len(vectors) - k, axis=1)[:, len(vectors) - k]
            possible = score + slack >= sure[:, None]
        if possible.sum() <= FEW * len(queries):
            break
    return possible


def _search_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    names = ("query_id", "vec_id", "score")
    if not len(vectors) or not len(queries):
        return pa.table([pa.array([], pa.int64())] * 3, names=names)
    width = max(max(t["v"].combine_chunks().value_lengths().to_pylist()) for t in (vectors, queries))
    ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    v, q = _matrix(vectors["v"], width), _matrix(queries["v"], width)
    # One more than asked for: the query itself may be in the block.
    own = int(np.unique(ids, return_counts=True)[1].max())
    row, column = np.nonzero(possible_members(q, v, k + own))
    row, column = (x[query_ids[row] != ids[column]] for x in (row, column))
    score = np.concatenate([np.zeros(0, np.int64)] + [
        (q[row[i:i + 65536]] * v[column[i:i + 65536]]).sum(axis=1) for i in range(0, len(row), 65536)])
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pa.table([query_ids[row[best]], ids[column[best]], score[best]], names=names)


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    Both inputs have ``vec_id`` and ``v`` (whole numbers).  Ties go to the smaller
    id.  Rows with a query's own id are no candidates for it.  Rows without id or
    vector take no part; a shorter vector counts as filled up with zeros; repeated
    rows of a table each count.  Fewer than ``k`` candidates give fewer rows.

    Vectors and queries are cut into blocks of bounded size, and every pair of
    blocks is a task's work, so neither side is held whole anywhere.
    """
    usable = F.col("vec_id").isNotNull() & F.col("v").isNotNull()
    vectors = vectors.filter(usable).select("vec_id", "v")
    queries = queries.filter(usable).select("vec_id", "v")
    n_vectors = -(-vectors.count() // BLOCK_VECTORS) or 1
    n_queries = -(-queries.count() // BLOCK_QUERIES) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("*", block(n_vectors).alias("block"), every(n_queries).alias("query_block"))
    right = queries.select("*", every(n_vectors).alias("block"), block(n_queries).alias("query_block"))
    keys = ("block", "query_block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda v, q: _search_block(v, q, k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    table = read_table(spark, data_dir, "embeddings")
    vectors = written(table.select("vec_id", whole_components(F.col("embedding")).alias("v")), "vectors")
    return top_vectors(vectors, vectors.filter("vec_id % 50 = 0"))
