"""Documents that contain passages of a benchmark.

One Aho-Corasick automaton holds every window of consecutive benchmark words
and finds all of them in one scan of a text. Texts are normalised to one symbol
per word, so matches are word positions, which lead back to the places in the
original text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.texts import ALPHANUMERIC, LOWER, Hasher, Slice, Words, annotate, slices, split_words
from tableworks.sources.parquet import scan_table, table_path

AUTOMATON_BYTES = 4 << 20

FIELDS = (
    "n_words bigint, n_hit bigint, items array<string>, "
    "hits array<struct<first_word: bigint, last_word: bigint, begin: bigint, end: bigint>>"
)


class PassageFinder:
    """Finds benchmark windows in texts. ``items`` are ``(item_id, text)`` pairs.

    To the automaton a benchmark word is its number, in digits to base 64, so that no state has
    many branches. Digits of different places are different characters; other words are spaces.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.automaton = ahocorasick.Automaton()
        self.vocabulary, self.digits = np.zeros(0, np.uint64), 1
        hashed = [_word_hashes(part) for part in slices(pa.array([t for _, t in items], pa.large_string()))]
        self.vocabulary = np.unique(np.concatenate([h for _, h in hashed])) if hashed else self.vocabulary
        while 64**self.digits < len(self.vocabulary):
            self.digits += 1
        texts = (text for words, hashes in hashed for text in self._coded(words, hashes))
        for (item, _), text in zip(items, texts):
            size = len(text) // self.digits
            for i in range(max(1, size - window + 1) if size else 0):
                key = text[i * self.digits : (i + window) * self.digits]
                self.automaton.add_word(key, (len(key) // self.digits, self.automaton.get(key, (0, frozenset()))[1] | {item}))
        if len(self.automaton):
            self.automaton.make_automaton()

    def _coded(self, words: Words, hashes: np.ndarray) -> Iterator[str]:
        at = np.searchsorted(self.vocabulary, hashes)
        known = self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == hashes
        place = np.arange(self.digits)
        codes = np.where(known[:, None], 0x100 + 64 * place + (at[:, None] >> 6 * place & 63), 0x20).astype("<u4")
        for a, b in zip(words.first[:-1], words.first[1:]):
            yield codes[a:b].tobytes().decode("utf-32-le")

    def find(self, part: Slice) -> Iterator[tuple[Words, int, list[tuple[int, int]], set[str]]]:
        """For each text: all words, the number of its own, matched runs of them (first and last) and the items found."""
        words, hashes = _word_hashes(part)
        if not len(self.automaton):
            yield from ((words, int(n), [], set()) for n in np.diff(words.first))
            return
        for text in self._coded(words, hashes):
            runs, items = [], set()
            for last, (length, found) in self.automaton.iter(text):
                items |= found
                runs.append((last // self.digits - length + 1, last // self.digits))
            yield words, len(text) // self.digits, runs, items


def _word_hashes(part: Slice) -> tuple[Words, np.ndarray]:
    lower = LOWER[part.data]
    words = split_words(Slice(lower, part.bounds), ALPHANUMERIC)
    return words, Hasher(lower).spans(words.start, words.end)


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as runs in order that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            first, last = out[-1][0], max(last, out.pop()[1])
        out.append((first, last))
    return out


def places(part: Slice, text: int, words: Words, runs: list[tuple[int, int]]) -> list[dict]:
    """Character offsets of runs of words in the original text number ``text`` of ``part``."""
    out = []
    for first, last in runs:
        begin, end = (
            int(np.count_nonzero(part.data[part.bounds[text] : at] & 0xC0 != 0x80))  # bytes that begin a character
            for at in (words.start[words.first[text] + first], words.end[words.first[text] + last])
        )
        out.append({"first_word": first, "last_word": last, "begin": begin, "end": end})
    return out


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with the benchmark passages that each text contains.

    A passage is ``window`` consecutive words of an item ``(item_id, text)``, or all words of a
    shorter one. Adds ``n_words``, ``n_hit`` (words inside any passage), ``items`` (ids found, as
    strings) and ``hits``: runs of hit words with their offsets in the original text.

    Benchmarks are small beside a corpus: up to ``AUTOMATON_BYTES`` of item text is held by one
    automaton. A larger one is dealt over several, and each scans all texts after the other.

    A null or empty text has no words and no hits. Items without words are never found; items
    without an id hit words but are not listed; repeated items count once.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / AUTOMATON_BYTES))
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    found = docs
    for k in range(parts):
        chosen = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in items.where(part == k).collect()])
        found = _scan(found, chosen, window, text_column, keep if k == parts - 1 else None, again=k > 0)
    return found


def _scan(docs: DataFrame, items, window: int, text_column: str, keep: list[str] | None, again: bool) -> DataFrame:
    """One pass over all texts; with ``again``, earlier passes' items and hits are added to."""
    finder: list[PassageFinder] = []
    place = pa.struct([(k, pa.int64()) for k in ("first_word", "last_word", "begin", "end")])

    def read(texts: pa.Array, *earlier: pa.Array) -> list[pa.Array]:
        if not finder:
            finder.append(PassageFinder(items.value, window))
        counts, hit, names, hits = [], [], [], []
        for part in slices(texts):
            for i, (words, n, runs, found) in enumerate(finder[0].find(part)):
                if earlier:
                    found |= set(earlier[0][len(counts)].as_py())
                    runs += [(h["first_word"], h["last_word"]) for h in earlier[1][len(counts)].as_py()]
                runs = merged(runs)
                counts.append(n)
                hit.append(sum(last - first + 1 for first, last in runs))
                names.append(sorted(item for item in found if item is not None))
                hits.append(places(part, i, words, runs))
        return [pa.array(counts, pa.int64()), pa.array(hit, pa.int64()),
                pa.array(names, pa.list_(pa.string())), pa.array(hits, pa.list_(place))]

    return annotate(docs, FIELDS, read, text_column, keep, ("items", "hits") if again else ())


def run_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and a digest of the items they come from."""
    docs = scan_table(spark, table_path(source_dir, "documents"))
    benchmark = scan_table(spark, table_path(source_dir, "benchmark"))
    found = find_passages(docs.select("doc_id", "text"), benchmark, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
