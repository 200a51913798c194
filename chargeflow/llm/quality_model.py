"""A quality classifier trained by co-training.

One classifier reads the text, the other only the metadata.  In every round each one
labels all unlabelled documents, and the other learns from a fresh draw of those it is sure of.
Both are then calibrated on labelled documents kept apart, and their calibrated
odds are combined to score all documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table, text_bytes, text_function, text_slices, written

TEXT_BINS = 512
META_BINS = 256
ROUNDS = 4
SURE = 0.95


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of hashed three-byte sequences in each text, as square roots; zeros if too short."""
    parts = [np.zeros((0, TEXT_BINS), np.float32)]
    for part in text_slices(texts):
        data, starts = text_bytes(part)
        n, b = len(part), data.astype(np.uint32)
        owner = np.repeat(np.arange(n), np.diff(starts))
        code = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) >> np.uint32(23)
        inside = owner[:-2] == owner[2:]
        counts = np.bincount(owner[:-2][inside] * TEXT_BINS + code[inside], minlength=n * TEXT_BINS)
        counts = counts.reshape(n, TEXT_BINS)
        parts.append(np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32))
    return np.concatenate(parts)


def _meta_features(bins: pa.Array) -> np.ndarray:
    """One column per hashed metadata value; ``bins`` lists each row's columns."""
    x = np.zeros((len(bins), META_BINS), np.float32)
    x[np.repeat(np.arange(len(bins)), bins.value_lengths().to_numpy(zero_copy_only=False)),
      bins.flatten().to_numpy(zero_copy_only=False)] = 1
    return x


def _meta_bins(columns: tuple[str, ...]):
    """Hashed values of the metadata columns, and size classes of the text and of its lines."""
    size = F.length(F.coalesce("text", F.lit("")))
    lines = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("\n")) + 1
    values = [*map(F.col, columns), F.floor(2 * F.log2(size + 1)), F.floor(2 * F.log2(size / lines + 1))]
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), v.cast("string")), F.lit(META_BINS)).cast("int")
                     for i, v in enumerate(values)])


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.02, steps: int = 12) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = _chance(x @ weights)
        slope = x.T @ (chance - y) + penalty * weights
        spread = np.maximum(chance * (1 - chance), 1e-6)[:, None]
        step = np.linalg.solve((x * spread).T @ x + np.diag(penalty), slope)
        weights = weights - step * min(1, 20 / max(np.abs(x @ step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views, their calibration (scale, shift) and the log odds of good quality."""

    text: np.ndarray
    meta: np.ndarray
    scales: tuple[tuple[float, float], tuple[float, float]]
    prior: float

    def score(self, text: np.ndarray, meta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by text, by metadata and by both."""
        a, b = (scale * (x @ w[:-1] + w[-1]) + shift for x, w, (scale, shift)
                in zip((text, meta), (self.text, self.meta), self.scales))
        return _chance(a), _chance(b), _chance(a + b - self.prior)


def sure_labels(x: np.ndarray, weights: np.ndarray, sure: float = SURE) -> np.ndarray:
    """What a view makes of each row: 0 or 1, or -1 if it is not sure."""
    chance = _chance(x @ weights[:-1] + weights[-1])
    return np.where(chance >= sure, 1, np.where(chance <= 1 - sure, 0, -1))


def co_train(text: np.ndarray, meta: np.ndarray, labels: np.ndarray,
             draw: Callable[[list[np.ndarray], int], tuple[np.ndarray, ...]], rounds: int = ROUNDS) -> QualityModel:
    """Train on rows labelled 0 or 1 and on unlabelled ones.

    ``draw(weights, round)`` gives features of unlabelled rows in both views and the labels that
    each view, with these weights, is sure of (else -1).  A quarter of the labelled rows is kept
    apart for calibration.  If the labels name one class only, or none, every document gets the
    share of good ones (smoothed) as its score.
    """
    good = labels.sum()
    prior = float(np.log((good + 1) / (len(labels) - good + 1)))
    views = (text, meta)
    held = np.arange(len(labels)) % 4 == 0
    if len(np.unique(labels[~held])) < 2 or len(np.unique(labels[held])) < 2:
        none = ((0.0, prior), (0.0, prior))
        return QualityModel(np.zeros(text.shape[1] + 1), np.zeros(meta.shape[1] + 1), none, prior)
    weights = [_fit(x[~held], labels[~held]) for x in views]
    for n in range(rounds):
        *new, by_text, by_meta = draw(weights, n)
        weights = [_fit(np.concatenate([x[~held], more[told >= 0]]), np.concatenate([labels[~held], told[told >= 0]]))
                   for x, more, told in zip(views, new, (by_meta, by_text))]
    scales = []
    for x, w in zip(views, weights):
        fitted = _fit((x[held] @ w[:-1] + w[-1])[:, None], labels[held].astype(np.float64))
        scales.append((float(max(fitted[0], 0)), float(fitted[1] if fitted[0] > 0 else prior)))
    return QualityModel(*weights, tuple(scales), prior)


def _fetched(rows: DataFrame, *columns: str) -> tuple[np.ndarray, ...]:
    """Features of a bounded number of rows (``doc_id, text, bins``) in both views, and ``columns``."""
    @text_function("binary")
    def packed_features(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in text_features(texts)], pa.binary())

    found = (rows.select("doc_id", packed_features(F.col("text")).alias("text"), "bins", *columns)
             .orderBy("doc_id").toArrow())
    text = np.frombuffer(b"".join(found["text"].to_pylist()), np.float32).reshape(-1, TEXT_BINS)
    meta = _meta_features(found["bins"].combine_chunks()) if len(found) else np.zeros((0, META_BINS), np.float32)
    return text, meta, *[found[c].to_numpy().astype(np.int64) for c in columns]


def train_quality_model(docs: DataFrame, labels: DataFrame, meta: tuple[str, ...] = ("lang", "source"),
                        labelled_rows: int = 4000, drawn_rows: int = 1000) -> QualityModel:
    """Train on at most ``labelled_rows`` labelled documents and on all unlabelled ones.

    In every round both views label every unlabelled document.  Of those a view is sure of, the
    other learns from about ``drawn_rows`` of each class, drawn anew by a hash of the id.  Rows without
    id or label, and documents with contradicting labels, are left out.
    """
    clear = (labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
             .filter("label = other").select("doc_id", "label"))
    chosen = clear.orderBy(F.xxhash64(F.lit("pick"), "doc_id"), "doc_id").limit(labelled_rows)
    rows = docs.filter("doc_id is not null").select("doc_id", "text", _meta_bins(meta).alias("bins"))
    # At most labelled_rows ids, so they fit on every machine.
    labelled = rows.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])

    def draw(weights: list[np.ndarray], n: int) -> tuple[np.ndarray, ...]:
        @text_function("struct<by_text: int, by_meta: int>")
        def told(texts: pa.Array, bins: pa.Array) -> pa.Array:
            by_text = [sure_labels(text_features(part), weights[0]) for part in text_slices(texts, 1 << 20)]
            by_meta = sure_labels(_meta_features(bins), weights[1])
            return pa.StructArray.from_arrays([pa.array(np.concatenate([*by_text, by_meta[:0]]), pa.int32()),
                                               pa.array(by_meta, pa.int32())], names=["by_text", "by_meta"])

        sure = written(rows.select("doc_id", told("text", "bins").alias("told")).select("doc_id", "told.*")
                       .filter("by_text >= 0 or by_meta >= 0"), "sure_labels")
        # Labelled documents go only here, so that the join moves ids and no texts.
        sure = sure.join(labels.select("doc_id"), "doc_id", "left_anti")
        kinds = [(view, label) for view in ("by_text", "by_meta") for label in (0, 1)]
        counts = sure.agg(*[F.count_if(F.col(view) == label) for view, label in kinds]).first()
        place = F.pmod(F.xxhash64(F.lit(n), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
        taken = {view: F.lit(-1) for view in ("by_text", "by_meta")}
        for (view, label), count in zip(kinds, counts):
            taken[view] = F.when((F.col(view) == label) & (place * count < drawn_rows), label).otherwise(taken[view])
        drawn = sure.select("doc_id", *[x.alias(view) for view, x in taken.items()]).filter("by_text >= 0 or by_meta >= 0")
        # About 4 * drawn_rows ids at most.
        return _fetched(rows.join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]), "by_text", "by_meta")

    return co_train(*_fetched(labelled, "label"), draw)


def score_quality(docs: DataFrame, model: QualityModel, meta: tuple[str, ...] = ("lang", "source"),
                  column: str = "quality_score") -> DataFrame:
    """Add a struct of probabilities (``by_text, by_metadata, score``) to every row.

    Null and empty texts have no text features and null metadata is a value of its own,
    so every row gets a score.
    """
    @text_function("struct<by_text: double, by_metadata: double, score: double>")
    def scored(texts: pa.Array, bins: pa.Array) -> pa.Array:
        found = [[], [], []]
        start = 0
        for part in text_slices(texts, 1 << 20):
            for kept, new in zip(found, model.score(text_features(part),
                                                    _meta_features(bins.slice(start, len(part))))):
                kept.append(new)
            start += len(part)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x or [np.zeros(0)])) for x in found],
                                          names=["by_text", "by_metadata", "score"])
    return docs.withColumn(column, scored(F.col("text"), _meta_bins(meta)))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return (score_quality(docs, model).select("doc_id", "quality_score.*")
            .withColumn("kept", F.col("score") >= 0.5))
