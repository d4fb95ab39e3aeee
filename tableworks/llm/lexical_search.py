"""The documents that match a set of queries best, by the words they share (BM25 in whole numbers).

The search runs in reverse. The queries are few, so they are indexed: for each term, the queries that hold
it. The documents then stream past this index once, and each one's term counts give its score for every
query. A task keeps only the best documents of each query in a small heap, and the heaps of all tasks are
merged at the end. No document is indexed, stored or moved.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.llm.texts import ALPHANUMERIC, LOWER, Hasher, Slice, slices, split_words
from tableworks.sources.parquet import scan_table, table_path

INDEX_BYTES = 4 << 20  # text of the queries that are indexed and sent to the tasks at once
_SCORES = 1 << 20  # scores held at once, documents times queries


class TermCounts(NamedTuple):
    """``times[i]`` occurrences of the vocabulary's ``term[i]`` in text ``text[i]``; ``sizes`` counts each text's terms."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray
    sizes: np.ndarray


def _terms(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, only A-Z lower-cased, and where each text's begin."""
    lower = LOWER[part.data]
    words = split_words(Slice(lower, part.bounds), ALPHANUMERIC)
    return Hasher(lower).spans(words.start, words.end), words.first


def count_terms(part: Slice, vocabulary: np.ndarray) -> TermCounts:
    hashes, first = _terms(part)
    sizes = np.diff(first)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == hashes)
    text = np.repeat(np.arange(len(sizes)), sizes)[known]
    pairs, times = np.unique(text * len(vocabulary) + at[known], return_counts=True)
    return TermCounts(pairs // len(vocabulary), pairs % len(vocabulary), times, sizes)


class QueryIndex:
    """For term ``t`` of ``vocabulary``, queries ``query[first[t]:first[t + 1]]`` hold it ``times`` times."""

    def __init__(self, texts: list[str]):
        parts = [_terms(part) for part in slices(pa.array(texts, pa.large_string()))]
        hashes = np.concatenate([h for h, _ in parts]) if parts else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(texts)), np.concatenate([np.diff(f) for _, f in parts]) if parts else [])
        self.vocabulary, term = np.unique(hashes, return_inverse=True)
        pairs, self.times = np.unique(term * max(1, len(texts)) + owner.astype(np.int64), return_counts=True)
        self.query = pairs % max(1, len(texts))
        self.first = np.searchsorted(pairs // max(1, len(texts)), np.arange(len(self.vocabulary) + 1))
        self.size = len(texts)

    def scores(self, text: np.ndarray, term: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
        """Sums of ``value`` over the terms that each of ``texts`` documents shares with each query."""
        length = (self.first[1:] - self.first[:-1])[term]
        place = np.arange(length.sum()) + np.repeat(self.first[term] - np.cumsum(length) + length, length)
        out = np.zeros((texts, self.size), np.int64)
        np.add.at(out.reshape(-1), np.repeat(text, length) * self.size + self.query[place], np.repeat(value, length) * self.times[place])
        return out


class Corpus(NamedTuple):
    """Documents that hold a term, terms in all of them, and the weight of each indexed term."""

    documents: int
    terms: int
    weights: np.ndarray


def corpus_statistics(docs: DataFrame, index, text_column: str) -> Corpus:
    """Counts over all documents; each task returns at most one row per indexed term."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = index.value.vocabulary
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in parts:
            for part in slices(batch.column(0)):
                found = count_terms(part, vocabulary)
                totals[:-2] += np.bincount(found.term, minlength=len(vocabulary))
                totals[-2:] += np.count_nonzero(found.sizes), found.sizes.sum()
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(totals[some], pa.int64())], ["number", "total"])

    rows = docs.select(text_column).mapInArrow(count, "number bigint, total bigint").groupBy("number").agg(F.sum("total"))
    totals = [0] * (len(index.value.vocabulary) + 2)
    for number, total in rows.collect():
        totals[number] = total
    documents, terms = totals[-2:]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in totals[:-2]]
    return Corpus(documents, terms, np.array(weights, np.int64))


def _best_of_task(parts: Iterator[pa.RecordBatch], index: QueryIndex, corpus: Corpus, k: int) -> list[list[tuple]]:
    """Per query, the ``k`` best of this task's documents as ``(score, has an id, -id)``."""
    heaps: list[list[tuple]] = [[] for _ in range(index.size)]
    least = np.ones(index.size, np.int64)  # a score must reach this to enter a query's heap
    step = max(1, _SCORES // max(1, index.size))
    for batch in parts:
        ids, done = batch.column(0).to_pylist(), 0
        for part in slices(batch.column(1)):
            found = count_terms(part, index.vocabulary)
            # Length against the average, in per cent; Python's integers, as the product can pass 64 bits.
            norm = np.array([75 + 25 * int(n) * corpus.documents // max(1, corpus.terms) for n in found.sizes], np.int64)
            value = corpus.weights[found.term] * (1_000_000_000 * found.times // (1000 * found.times + 12 * norm[found.text]))
            for a in range(0, len(found.sizes), step):
                b = min(a + step, len(found.sizes))
                own = slice(*np.searchsorted(found.text, (a, b)))
                scores = index.scores(found.text[own] - a, found.term[own], value[own], b - a)
                for text, query in zip(*(x.tolist() for x in np.nonzero(scores >= least))):
                    name = ids[done + a + text]
                    entry = (int(scores[text, query]), name is not None, -(name or 0))
                    heap = heaps[query]
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == k:
                        least[query] = heap[0][0]
            done += len(found.sizes)
    return heaps


def _search_block(docs: DataFrame, queries: list[tuple[str | None, str]], k: int, id_column: str, text_column: str) -> DataFrame:
    context = docs.sparkSession.sparkContext
    index = context.broadcast(QueryIndex([text for _, text in queries]))
    corpus = corpus_statistics(docs, index, text_column) if len(index.value.vocabulary) else Corpus(0, 0, np.zeros(0, np.int64))
    names = context.broadcast([name for name, _ in queries])

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = _best_of_task(parts, index.value, corpus, k) if len(index.value.vocabulary) else []
        rows = [(q, names.value[q], -i if known else None, s) for q, heap in enumerate(heaps) for s, known, i in heap]
        columns = list(zip(*rows)) or [(), (), (), ()]
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["query", "item_id", "doc_id", "score"])

    best = docs.select(F.col(id_column).cast("bigint"), text_column).mapInArrow(
        search, "query bigint, item_id string, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The ``k`` best documents for each of ``queries (item_id, text)``: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Terms are runs of ASCII letters and digits and of all non-ASCII characters; A-Z count as a-z. Rare terms weigh
    more, and a repeated term counts less in a long document. Documents that share no weighing term with
    a query are not returned for it; equal scores go by ascending id, unknown ids last.

    Statistics and scores cover every document and whole texts. Null and empty texts match nothing. Repeated
    documents are ranked one by one; a query repeated with its id is answered once. ``docs`` may have any other
    columns. Queries are indexed ``INDEX_BYTES`` of text at a time, and all documents are read twice for each block.
    """
    asked = queries.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")).where(
        "text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / INDEX_BYTES))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for number in range(blocks):
        part = _search_block(docs, [tuple(r) for r in asked.where(block == number).collect()], k, id_column, text_column)
        found = part if found is None else found.unionByName(part)
    return found.withColumn("item_id", F.col("item_id").cast(queries.schema["item_id"].dataType))


def run_lexical_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(scan_table(spark, table_path(source_dir, "documents")),
                          scan_table(spark, table_path(source_dir, "benchmark")))
