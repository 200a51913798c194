"""The corpus pipeline: raw documents to a deduplicated, mixed and tokenised corpus.

Each stage takes what the one before it kept, and its result is written before the next
one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm import line_dedup, mixing, near_dedup, pieces, quality
from chargeflow.llm.tables import read_table, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the policy."""
    return quality.rule_ledger(docs).filter(quality.passes("v2")).select(*docs.columns)


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has; drop documents without a word left."""
    shorter = line_dedup.drop_repeated_lines(docs)
    changed = F.col("removed_runs").isNotNull()
    return (shorter.withColumn("n_chars", F.when(changed, F.length("text").cast("long"))
                               .otherwise(F.col("n_chars")))
            .filter(F.rlike("text", F.lit(r"[^\x20\x09-\x0D]"))).select(*docs.columns))


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs, near_dedup.SHINGLE_WORDS, near_dedup.RADIUS)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the corpus."""
    return mixing.mix_sources(docs)


def tokenising(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text in pieces and check that they decode to the same text."""
    encoded = pieces.encode_documents(docs)
    return encoded.withColumn("round_trip", pieces.decode(F.col("pieces")) == F.coalesce("text", F.lit("")))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_deduplication", line_deduplication),
    ("near_deduplication", near_deduplication),
    ("source_mixing", source_mixing),
    ("tokenising", tokenising),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
