"""Language of every word, and so of every text, by a linear-chain conditional random field.

Words are scored for each language by their beginnings and endings, letter
n-grams and the word itself, and neighbouring words support each other through
learned transitions. Texts that switch between languages are thus labelled word by
word; the language of most of a text is the text's.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.texts import ALPHANUMERIC, LOWER, Hasher, Slice, annotate, grams, segment_sums, slices, split_words
from tableworks.llm.training import fold, labelled_sample
from tableworks.sources.parquet import scan_table, table_path

BUCKET_BITS = 18
AFFIX_BYTES = (1, 2, 3, 4)
GRAM_BYTES = (2, 3)
CHAIN_WORDS = 128
SWITCH_WORDS = 40


def word_features(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all texts: where each text's words begin; each word's number among the distinct ones;
    the distinct words' features, and where each one's begin."""
    lower = LOWER[part.data]
    words = split_words(Slice(lower, part.bounds), ALPHANUMERIC)
    hasher = Hasher(lower)
    _, one, number = np.unique(hasher.spans(words.start, words.end), return_index=True, return_inverse=True)
    start, end = words.start[one], words.end[one]
    every = np.arange(len(one))
    found, owners = [hasher.spans(start, end)], [every]
    for n in AFFIX_BYTES:
        found += [hasher.spans(start, np.minimum(start + n, end)) ^ np.uint64(n << 50),
                  hasher.spans(np.maximum(end - n, start), end) ^ np.uint64(n << 54)]
        owners += [every, every]
    for n in GRAM_BYTES:
        at, owner = grams(start, end, n)
        found.append(hasher.spans(at, at + n))
        owners.append(owner)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    buckets = (np.concatenate(found) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return words.first, number, buckets[order], np.searchsorted(owner[order], np.arange(len(one) + 1))


def chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's words into chains: the words of each, longest chain first, and the chains' lengths."""
    counts = np.diff(first)
    pieces = -(-counts // CHAIN_WORDS)
    text = np.repeat(np.arange(len(counts)), pieces)
    piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = first[text] + piece * CHAIN_WORDS
    length = np.minimum(first[text + 1] - start, CHAIN_WORDS)
    order = np.argsort(-length, kind="stable")
    return start[order], length[order]


def forward_backward(
    emission: np.ndarray, transition: np.ndarray, start: np.ndarray, length: np.ndarray, count_pairs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of each label and, if asked for, the expected counts of label pairs.

    All chains advance together, one word a step; those that have ended are at the back.
    """
    potential = np.exp(np.maximum(emission - emission.max(axis=1, keepdims=True), -60))
    move = np.exp(transition)
    active = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left")
    ahead, back = potential.copy(), np.ones_like(potential)
    for step in range(1, len(active)):
        at = start[: active[step]] + step
        message = ahead[at - 1] @ move * potential[at]
        ahead[at] = message / message.sum(axis=1, keepdims=True) if step % 4 == 0 or count_pairs else message
    pairs = np.zeros_like(move)
    for step in range(len(active) - 1, 0, -1):
        at = start[: active[step]] + step
        onward = potential[at] * back[at]
        if count_pairs:
            joint = (ahead[at - 1] @ move * onward).sum(axis=1, keepdims=True)
            pairs += move * (ahead[at - 1].T @ (onward / joint))
        message = onward @ move.T
        back[at - 1] = message / message.sum(axis=1, keepdims=True) if step % 4 == 0 or count_pairs else message
    marginal = ahead * back
    return marginal / marginal.sum(axis=1, keepdims=True), pairs


class LanguageField:
    """Feature weights and transitions for a set of languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((1 << BUCKET_BITS, len(languages)))
        self.transition = np.zeros((len(languages), len(languages)))

    def emissions(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        return segment_sums(self.weights[buckets], first)

    def fit(self, texts: list[str], labels: list[str], steps: int = 25, rate: float = 0.3) -> LanguageField:
        """Learn from texts of one language each, cut and shuffled into text that switches languages."""
        if not texts or not self.languages:
            return self
        part = next(slices(pa.array(texts, pa.large_string()), limit=1 << 62))
        first, number, buckets, begins = word_features(part)
        tags = np.repeat([self.languages.index(x) for x in labels], np.diff(first))
        rng = np.random.default_rng(9)
        runs = np.array_split(np.arange(len(number)), max(1, len(number) // SWITCH_WORDS))
        order = np.concatenate([runs[i] for i in rng.permutation(len(runs))])
        number, tags = number[order], tags[order]
        start, length = chains(np.array([0, len(number)]))
        seen = np.zeros_like(self.transition)
        inner = np.ones(len(tags), bool)
        inner[start] = False
        np.add.at(seen, (tags[np.flatnonzero(inner) - 1], tags[inner]), 1)

        owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        wanted = np.eye(len(self.languages))[tags]
        squares, pair_squares = np.full_like(self.weights, 1e-2), np.full_like(self.transition, 1e-2)
        for _ in range(steps):
            marginal, pairs = forward_backward(self.emissions(buckets, begins)[number], self.transition, start, length, True)
            for label, error in enumerate((wanted - marginal).T):
                by_word = np.bincount(number, error, len(begins) - 1)
                gradient = np.bincount(buckets, by_word[owner], len(self.weights)) - 0.01 * self.weights[:, label]
                squares[:, label] += gradient**2
                self.weights[:, label] += rate * gradient / np.sqrt(squares[:, label])
            gradient = seen - pairs
            pair_squares += gradient**2
            self.transition += rate * gradient / np.sqrt(pair_squares)
        return self


def _has_letter(text: pa.Scalar) -> bool:
    return any(c.isalpha() for c in text.as_py() or "")


def _label(model, texts: pa.Array) -> list[pa.Array]:
    field: LanguageField = model.value
    names, scores, words = [], [], []
    if not field.languages:  # nothing was learned
        names, scores, words = ["und"] * len(texts), [0.0] * len(texts), [[]] * len(texts)
    for part in slices(texts) if field.languages else ():
        first, number, buckets, begins = word_features(part)
        start, length = chains(first)
        marginal, _ = forward_backward(field.emissions(buckets, begins)[number], field.transition, start, length)
        shares = segment_sums(marginal, first) / np.maximum(np.diff(first), 1)[:, None]
        counts = segment_sums(np.eye(len(field.languages), dtype=int)[marginal.argmax(axis=1)], first)
        for share, count in zip(shares, counts):
            text = texts[len(names)]
            known = share.any() and _has_letter(text)
            names.append(field.languages[share.argmax()] if known else "und")
            scores.append(min(1.0, float(share.max())) if known else 0.0)
            words.append([(x, int(n)) for x, n in zip(field.languages, count) if n] if known else [])
    return [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(words, pa.map_(pa.string(), pa.int64()))]


def identify_languages(docs: DataFrame, model: LanguageField, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, its share ``score`` of the text, and ``lang_words``: words of each language.

    Texts that are null or have no letter are ``und``, with score 0, and so are all if ``model`` has no language. Chains end after
    ``CHAIN_WORDS`` words; every word of a text is labelled.
    """
    field = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, "lang_pred string, score double, lang_words map<string, bigint>", partial(_label, field), keep=keep)


def train_languages(docs: DataFrame, labels: DataFrame, per_label: int = 80) -> LanguageField:
    """Fit on at most ``per_label`` documents of every language in ``labels (doc_id, label)``."""
    sample = labelled_sample(docs, labels, per_label, most_bytes=16 << 10)
    return LanguageField(sorted(sample["label"].unique())).fit(sample["text"].tolist(), sample["label"].tolist())


def run_language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = scan_table(spark, table_path(source_dir, "documents"))
    labels = docs.where(fold("doc_id", 4) != 2).select("doc_id", F.col("lang").alias("label"))
    labelled = identify_languages(docs, train_languages(docs, labels), keep=["doc_id"])
    return labelled.select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
