"""Toxic documents, and the sentences that make them so, by multiple-instance learning.

Labels say only whether a document is toxic. The model scores sentences, and a
document is toxic if any of its sentences is (a noisy-or over the sentences), so
training on documents teaches it which sentences offend.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.texts import (
    ALPHANUMERIC, LOWER, Hasher, Slice, Words, annotate, segment_sums, slices, split_words,
)
from tableworks.llm.training import fold, labelled_sample
from tableworks.sources.parquet import scan_table, table_path

BUCKET_BITS = 20
SENTENCE_BYTES = np.array([chr(b) not in ".!?\n" for b in range(256)])
START_BIAS = -5.0
PREFIX_BYTES = (4, 5, 6, 7, 8)
TRAINING_BYTES = 64 << 10


def sentence_features(part: Slice) -> tuple[Words, np.ndarray, np.ndarray]:
    """Sentences; their features; and where each sentence's features begin.

    Features are hashed lower-case words and their beginnings, which stand for a word's other forms.
    """
    sentences = split_words(part, SENTENCE_BYTES)
    lower = LOWER[part.data]
    words = split_words(Slice(lower, part.bounds), ALPHANUMERIC)
    hasher = Hasher(lower)
    hashes = np.zeros((len(words.start), len(PREFIX_BYTES) + 1), np.uint64)
    hashes[:, 0] = hasher.spans(words.start, words.end)
    for k, n in enumerate(PREFIX_BYTES, 1):
        # A shorter word repeats itself here.
        hashes[:, k] = hasher.spans(words.start, np.minimum(words.start + n, words.end)) + np.uint64(n << 44)
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64).reshape(-1)
    return sentences, buckets, np.searchsorted(words.start, np.append(sentences.start, len(part.data))) * hashes.shape[1]


class SentenceModel:
    """Feature weights and a bias that give each sentence's log-odds of being toxic."""

    def __init__(self):
        self.weights = np.zeros(1 << BUCKET_BITS, np.float32)
        self.bias = START_BIAS

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 6, rate: float = 0.3, sparsity: float = 0.003) -> SentenceModel:
        """``sparsity`` pulls every weight to zero, so features of few documents keep none."""
        docs = []
        for part in slices(pa.array(texts, pa.large_string())):
            sentences, buckets, first = sentence_features(part)
            buckets = buckets.astype(np.int32)  # documents are views of it
            docs += [(buckets, first[a : b + 1]) for a, b in zip(sentences.first[:-1], sentences.first[1:])]
        squares = np.ones_like(self.weights)
        rng = np.random.default_rng(3)
        for _ in range(epochs):
            for i in rng.permutation(len(docs)):
                buckets, at = docs[i]
                count = len(at) - 1
                if not count:
                    continue
                buckets, owner = buckets[at[0] : at[-1]], np.repeat(np.arange(count), np.diff(at))
                odds = self.bias + np.bincount(owner, self.weights[buckets], count)
                toxic = np.exp(-np.logaddexp(0, -odds))
                clean = np.exp(-np.logaddexp(0, odds).sum())
                push = toxic * clean / max(1 - clean, 1e-12) if labels[i] else -toxic
                own, place = np.unique(buckets, return_inverse=True)
                gradient = np.bincount(place, push[owner], len(own))
                squares[own] += gradient**2
                step = rate / np.sqrt(squares[own])
                weights = self.weights[own] + step * gradient
                self.weights[own] = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
                self.bias += 0.02 * np.clip(push.sum(), -1, 1)
        return self


def _score(model, texts: pa.Array) -> list[pa.Array]:
    weights, bias = model.value
    scores, offending = [], []
    for part in slices(texts):
        sentences, buckets, first = sentence_features(part)
        odds = bias + segment_sums(weights[buckets], first)
        scores.append(-np.expm1(-segment_sums(np.logaddexp(0, odds), sentences.first)))
        found: list[list[dict]] = [[] for _ in part.bounds[1:]]
        for i in np.flatnonzero(odds >= 0):
            text = part.data[sentences.start[i] : sentences.end[i]].tobytes().decode()
            found[np.searchsorted(sentences.first, i, "right") - 1].append(
                {"sentence": text.strip(), "score": float(1 / (1 + np.exp(-odds[i])))}
            )
        offending += found
    kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
    return [pa.array(np.concatenate(scores), pa.float64()), pa.array(offending, kind)]


def score_toxicity(docs: DataFrame, model: SentenceModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic, and ``offending``: the sentences likelier toxic than not.

    A text without words, or null, has no sentences and scores 0.
    """
    weights = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    return annotate(docs, "score double, offending array<struct<sentence: string, score: double>>", partial(_score, weights), keep=keep)


def train_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> SentenceModel:
    """Fit on at most ``per_label`` documents of each label in ``labels (doc_id, label)``.

    They are learned whole, as the offending sentence may be the last. Those above :data:`TRAINING_BYTES` are left out.
    """
    sample = labelled_sample(docs.where(F.octet_length("text") <= TRAINING_BYTES), labels, per_label, TRAINING_BYTES)
    return SentenceModel().fit(sample["text"].tolist(), sample["label"].to_numpy(dtype=int))


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity labels of the documents that are not held out."""
    labels = scan_table(spark, table_path(source_dir, "labels"))
    return labels.where(fold("doc_id", 5) != 0).select("doc_id", F.col("toxic").alias("label"))


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = scan_table(spark, table_path(source_dir, "documents"))
    model = train_toxicity(docs, training_labels(spark, source_dir))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
