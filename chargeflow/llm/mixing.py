"""Mixing sources to target weights by systematic sampling.

Each source is due a share of the mix.  Within a source every document expects
the same number of copies; the expected copies are summed up along the source,
one random offset is added, and a document is taken once for each whole number
its stretch of the sum crosses.  Documents are lined up by size, so that the
words taken stay close to the words due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table, text_key, written

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   most_copies: int = 3) -> DataFrame:
    """Words due from each source: ``source, source_size, target``.

    ``sizes`` has one row per source.  Sources in code point order, null last,
    weigh ``weights`` in turn.  No target exceeds ``most_copies`` times the
    source's size; what is cut off goes to the others by weight.

    A source is cut exactly if its size per weight is too small, so one pass
    over the sources in that order finds the cut.  The windows below hold one
    row per source, never documents.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    limit = F.col("source_size") * F.lit(float(most_copies))
    before = (Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), F.col("source"))
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("limit", limit)
              .withColumn("all_words", F.sum("source_size").over(everything))
              .withColumn("all_weight", F.sum("weight").over(everything))
              .withColumn("cut_words", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("cut_weight", F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # Words per unit of weight, if exactly the sources before this one are cut.
    rate = (F.col("all_words") - F.col("cut_words")) / (F.col("all_weight") - F.col("cut_weight"))
    uncut = F.when(rate * F.col("weight") <= F.col("limit"), rate)
    return (ranked.withColumn("rate", uncut)
            .withColumn("rate", F.max("rate").over(everything))
            .select("source", "source_size",
                    F.least(F.col("limit"), F.coalesce(F.col("rate") * F.col("weight"),
                                                       F.col("limit"))).alias("target")))


def _sum_before(column: str, window) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0).cast("long"))


def copies_to_take(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3,
                   seed: int = 17, blocks: int = 64) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Returns one row per input
    row: ``doc_id, text_key, source, size, source_size, target, copies``.

    A document's size is its number of words; null and empty texts have size 0
    and are never taken.  Null is a source of its own.  Equal rows get equal
    copies, and every run gives the same ones.

    A large source is lined up in blocks (a size class and a hash of the id), so
    no task holds a whole source: block totals are summed first, and each block
    then counts on from the total before it.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", text_key().alias("text_key"), size.alias("size"))
    sized = written(sized.select(
        "*", F.floor(4 * F.log2(F.col("size") + 1)).cast("int").alias("size_class"),
        F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(blocks)).cast("int").alias("block")), "sizes")
    totals = (sized.groupBy("source", "size_class", "block")
              .agg(F.sum(F.signum("size").cast("long")).alias("n"), F.sum("size").alias("words")))
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, most_copies)
    along = Window.partitionBy("source").orderBy("size_class", "block")
    starts = totals.select("source", "size_class", "block", _sum_before("n", along).alias("ahead"))
    starts = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))) \
        .select("s.source", "size_class", "block", "ahead", "source_size", "target")

    inside = (Window.partitionBy("source", "size_class", "block")
              .orderBy("size", "doc_id", "text_key"))
    lined = sized.withColumn("place", F.dense_rank().over(inside).cast("long"))
    joined = lined.alias("d").join(
        starts.alias("s"),
        F.col("d.source").eqNullSafe(F.col("s.source"))
        & (F.col("d.size_class") == F.col("s.size_class")) & (F.col("d.block") == F.col("s.block")))
    expected = F.try_divide(F.col("target"), F.col("source_size"))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("d.source")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = F.col("ahead") + F.col("place")
    copies = F.floor(place * expected + offset) - F.floor((place - 1) * expected + offset)
    return joined.select(
        "doc_id", "text_key", F.col("d.source").alias("source"), "size", "source_size", "target",
        F.when(F.col("size") > 0, copies).otherwise(0).cast("long").alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3,
                seed: int = 17) -> DataFrame:
    """The mixed corpus: each document repeated as often as the mix takes it.

    Columns stay as they are, extra ones included.
    """
    taken = (copies_to_take(docs, weights, most_copies, seed).filter("copies > 0")
             .select(F.struct("doc_id", "text_key", "source").alias("id"), F.col("copies").cast("int"))
             .dropDuplicates(["id"]))
    rows = docs.select(F.struct("*").alias("row"),
                       F.struct("doc_id", text_key().alias("text_key"), "source").alias("id"))
    return (rows.join(taken, rows["id"].eqNullSafe(taken["id"]))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, targets and words taken for every document."""
    return copies_to_take(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
