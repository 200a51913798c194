"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a policy is only a bit mask: choosing another
policy, or asking what a single rule removes, never reads the texts again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table, text_bytes, text_function, text_slices

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
MEASURE_TYPE = pa.struct([(name, pa.int64()) for name in MEASURES])


def _repeated_words(codes: np.ndarray, docs: np.ndarray, n_docs: int) -> np.ndarray:
    """Per document, the words inside three-word windows that occur twice or more in it."""
    covered = np.zeros(len(codes), bool)
    inside = np.flatnonzero(docs[:-2] == docs[2:])
    if len(inside):
        width = int(codes.max()) + 1
        first = (docs[inside] * width + codes[inside]) * width + codes[inside + 1]
        _, pair = np.unique(first, return_inverse=True)
        _, window, count = np.unique(pair * width + codes[inside + 2],
                                     return_inverse=True, return_counts=True)
        repeated = inside[count[window] > 1]
        for shift in range(3):
            covered[repeated + shift] = True
    return np.bincount(docs[covered], minlength=n_docs)


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """All measurements of each text; a null text measures as an empty one."""
    parts = []
    for part in text_slices(texts):
        n = len(part)
        split = pc.ascii_split_whitespace(part)
        words, docs = split.flatten(), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
        real = pc.greater(pc.binary_length(words), 0)
        words, docs = words.filter(real), docs[real.to_numpy(zero_copy_only=False)]
        codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        chars = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        data, starts = text_bytes(part)
        symbols = np.searchsorted(np.flatnonzero(_SYMBOLS[data]), starts)
        split = pc.split_pattern(part, "\n")
        lines, owner = split.flatten(), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
        real = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
        lines, owner = lines.filter(real), owner[real.to_numpy(zero_copy_only=False)]
        line = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        width = (int(line.max()) if len(line) else 0) + 1
        n_lines = np.bincount(owner, minlength=n)
        distinct = np.bincount(np.unique(owner * width + line) // width, minlength=n)
        parts.append([np.bincount(docs, minlength=n),
                      np.bincount(docs, weights=chars, minlength=n).astype(np.int64),
                      np.diff(symbols), n_lines - distinct,
                      _repeated_words(codes, docs, n), n_lines])
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 6
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(MEASURE_TYPE))


_MEASURE_DDL = "struct<" + ",".join(f"{name}: bigint" for name in MEASURES) + ">"


def _measure(text: Column) -> Column:
    @text_function(_MEASURE_DDL)
    def measure(texts: pa.Array) -> pa.Array:
        return measure_texts(texts)
    return measure(text)


def _rules() -> dict[str, Column]:
    """Rule name to failure condition.  A rule's position is its bit; append, never reorder."""
    words = F.col("m.n_words")
    return {
        "few_words": words < 50,
        "repeated_windows": 100 * F.col("m.n_repeat_words") > 50 * words,
        "symbols": 10 * F.col("m.n_symbols") > words,
        "short_words": F.col("m.word_chars") < 2 * words,
        "long_words": F.col("m.word_chars") > 15 * words,
        "repeated_lines": 2 * F.col("m.n_dup_lines") > F.col("m.n_lines"),
    }


RULES = ("few_words", "repeated_windows", "symbols", "short_words", "long_words", "repeated_lines")
BASE_RULES = ("few_words", "repeated_windows")
#: Policy version to the rules it enforces.  Published versions stay as they are.
POLICIES = {
    "base": BASE_RULES,
    "v1": (*BASE_RULES, "symbols"),
    "v2": RULES,
}


def policy_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << RULES.index(rule) for rule in rules)


def rule_ledger(docs: DataFrame, text: str = "text", measures: str = "quality_measures",
                failures: str = "quality_failures") -> DataFrame:
    """Add the measurements (a struct) and the failure bits of all rules to every row.

    Null and empty texts have no words and fail ``few_words``.  Rows are
    neither dropped nor merged; other columns pass unchanged.  The two added
    columns replace columns of the same name.
    """
    conditions = _rules()
    bits = sum((F.when(conditions[rule], F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
                for i, rule in enumerate(RULES)), F.lit(0).cast("long"))
    others = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in (measures, failures)]
    return (docs.select(F.struct("*").alias("row"), _measure(F.col(f"`{text}`")).alias("m"))
            .select(*others, F.col("m").alias(measures), bits.alias(failures)))


def passes(policy: str, failures: str = "quality_failures") -> Column:
    """Whether a document passes a policy, from its failure bits alone."""
    return F.col(failures).bitwiseAND(policy_mask(POLICIES[policy])) == 0


def policy_ablation(ledger: DataFrame, policy: str, failures: str = "quality_failures") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes."""
    mask = policy_mask(POLICIES[policy])
    failed = F.col(failures).bitwiseAND(mask)
    counts = ledger.groupBy(failed.alias("bits")).count()
    rows = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES.index(r)).alias("bit"))
                               for r in POLICIES[policy]]))
    return (counts.select("bits", "count", rows.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))
                       .otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))
                       .otherwise(0)).alias("failed_alone")))


def document_quality(spark: SparkSession, data_dir: str, policy: str = "v2") -> DataFrame:
    """Measurements and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return rule_ledger(docs).select(
        "doc_id", *[f"quality_measures.{m}" for m in MEASURES[:5]],
        (~passes("base")).alias("base_failed"), passes(policy).alias("kept"),
        F.col("quality_failures").alias("failures"))
