"""Text quality classifier: logistic regression over hashed word n-grams.

Words and runs of punctuation are the tokens; single tokens and pairs of neighbours are
hashed into a fixed number of weights. A pair of equal neighbours counts as one shared
"repeated" feature, so stuttering text is recognised whatever the word. Training follows
the regularised leader (FTRL-proximal), one document at a time. A score is a sparse dot
product, so scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.columns import quoted, unused_name
from marketlens.sources.tables import read_table

BITS = 18
BIAS, REPEATED = 0, 1  # feature numbers with a meaning of their own
TOKEN = re.compile(r"\w+|[^\w\s]+")
MAX_KNOWN_WORDS = 30_000
TRAINING_ROWS = 6_000
ACCEPT = 0.7


class TokenHashes(dict):
    """Hashes of the tokens met so far; emptied when it grows past its bound."""

    def __missing__(self, token: str) -> int:
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        value = self[token] = zlib.crc32(token.encode()) * 0x9E3779B1 + len(token)
        return value


def features(text: str | None, hashes: TokenHashes) -> np.ndarray:
    """The feature number of every token and of every pair of neighbours."""
    tokens = TOKEN.findall(text or "")
    one = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    two = one[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + one[1:]
    both = np.concatenate([one, two]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
    both = np.maximum(both, 2).astype(np.int64)
    both[len(one) :][one[:-1] == one[1:]] = REPEATED
    return both


class FollowTheLeader:
    """FTRL-proximal logistic regression with a learning rate for each weight."""

    def __init__(self, rate: float = 0.5, l1: float = 0.02, l2: float = 0.05):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
        grown = self.n[at] + slope**2
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.rate * w
        self.n[at] = grown


def scale(tokens: int) -> float:
    """What one feature occurrence weighs in a text with that many features."""
    return 20.0 / (tokens + 20.0)


def fit(batches: Iterator[pa.RecordBatch], passes: int = 2) -> Iterator[pa.RecordBatch]:
    """Train on (text, label) rows, in their order, and give the weights as one row."""
    hashes, rows = TokenHashes(), []
    for batch in batches:
        for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            at, count = np.unique(features(text, hashes), return_counts=True)
            rows.append((np.append(at, BIAS), np.append(count * scale(count.sum()), 1.0), label))
    model = FollowTheLeader()
    for _ in range(passes):
        for row in rows:
            model.learn(*row)
    yield pa.RecordBatch.from_arrays([pa.array([model.weights(slice(None)).astype(np.float32).tobytes()], pa.binary())], ["weights"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from ``labels`` (doc_id, label 0 or 1) and the texts of ``docs``.

    At most ``max_rows`` labelled documents, chosen by a hash of their id, are read:
    they fit one task at any corpus size. Without labelled text all weights are zero.
    """
    chosen = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by max_rows
    ordered = texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text").select("text", "label")
    model = ordered.mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(model[0]["weights"], np.float32) if model else np.zeros(1 << BITS, np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The probability that a text is good; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        hashes, out = TokenHashes(), []
        for text in texts.to_pylist():
            at = features(text, hashes)
            out.append(1 / (1 + np.exp(-np.clip(weights[BIAS] + weights[at].sum(dtype=np.float64) * scale(len(at)), -30, 30))))
        return pa.array(out, pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure accuracy on: one in four."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fold_weights(spark: SparkSession, docs: DataFrame, folder: str) -> np.ndarray:
    """Weights learnt from the quality labels outside the held-out quarter."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every row of the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), fold_weights(spark, docs, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns."""
    score = unused_name(docs, "quality_score")
    scored = docs.withColumn(score, quality_score(F.col("text"), fold_weights(spark, docs, folder)))
    return scored.where(quoted(score) >= ACCEPT).drop(score)
