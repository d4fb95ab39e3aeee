"""A text quality classifier on supervised subword embeddings.

Every word and every piece of a word has a learned vector, found by hashing. A
document is the average of its vectors, and a softmax layer turns that into
class probabilities. Both are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.texts import NON_SPACE, Hasher, Slice, annotate, grams, segment_sums, slices, split_words
from tableworks.llm.training import fold, labelled_sample
from tableworks.sources.parquet import scan_table, table_path

BUCKET_BITS = 18
DIMENSIONS = 8
GRAMS = (3, 4)


def subwords(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, character n-grams and repeats of all texts: the buckets, and where each text's begin.

    Every word that equals the one before it adds the same bucket, so stuttering text is told
    by that, whatever the word.
    """
    words = split_words(part, NON_SPACE)
    hasher = Hasher(part.data)
    hashes = hasher.spans(words.start, words.end)
    repeats = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    repeats = repeats[~np.isin(repeats, words.first)]
    found, owners = [hashes, np.zeros(len(repeats), np.uint64)], [np.arange(len(hashes)), repeats]
    for n in GRAMS:
        start, owner = grams(words.start, words.end, n)
        found.append(hasher.spans(start, start + n) + np.uint64(n))
        owners.append(owner)
    doc = np.searchsorted(words.first, np.concatenate(owners), "right") - 1
    order = np.argsort(doc, kind="stable")
    buckets = (np.concatenate(found) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return buckets[order], np.searchsorted(doc[order], np.arange(len(part.bounds)))


class SubwordClassifier:
    """``fit`` learns from texts with labels 0 or 1; ``scores`` then weighs every bucket for label 1."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
        self.output = np.zeros((DIMENSIONS, 2))
        self.bias = np.zeros(2)
        self.rng = rng

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 8, rate: float = 0.5) -> SubwordClassifier:
        docs = []
        for part in slices(pa.array(texts, pa.large_string())):
            buckets, first = subwords(part)
            buckets = buckets.astype(np.int32)
            docs += [np.unique(buckets[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
        steps = epochs * len(docs)
        for step in range(steps):
            if step % len(docs) == 0:
                order = self.rng.permutation(len(docs))
            i = order[step % len(docs)]
            buckets, counts = docs[i]
            share = (counts / max(1, counts.sum()))[:, None]
            mean = (self.vectors[buckets] * share).sum(axis=0)
            logits = mean @ self.output + self.bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            now = rate * (1 - step / steps)
            back = self.output @ error
            self.output -= now * np.outer(mean, error)
            self.bias -= now * 0.1 * error
            # A bucket's vector moves by its share of the document, made up for by a larger rate.
            self.vectors[buckets] -= now * 100 * share * back
        return self

    def scores(self) -> tuple[np.ndarray, float]:
        """The log-odds of label 1 are the mean score of a document's buckets plus a constant."""
        weights = self.output[:, 1] - self.output[:, 0]
        return self.vectors @ weights, float(self.bias[1] - self.bias[0])


def _score(model, texts: pa.Array) -> list[pa.Array]:
    weights, bias = model.value
    out = []
    for part in slices(texts):
        buckets, first = subwords(part)
        out.append(segment_sums(weights[buckets], first) / np.maximum(np.diff(first), 1) + bias)
    return [pa.array(1 / (1 + np.exp(-np.concatenate(out))), pa.float64())]


def score_quality(docs: DataFrame, model: SubwordClassifier, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality; all of a text counts.

    A text without words, or null, scores what the model holds likely before reading anything.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.scores())
    return annotate(docs, "score double", partial(_score, weights), keep=keep)


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> SubwordClassifier:
    """Fit on at most ``per_label`` documents of each label in ``labels (doc_id, label)``."""
    sample = labelled_sample(docs, labels, per_label)
    return SubwordClassifier().fit(sample["text"].tolist(), sample["label"].to_numpy(dtype=int))


def run_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = scan_table(spark, table_path(source_dir, "documents"))
    labels = scan_table(spark, table_path(source_dir, "labels"))
    labels = labels.where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, train_quality(docs, labels), keep=["doc_id"])
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
