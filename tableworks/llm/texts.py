"""Reading whole texts in Arrow batches: words, hashes and per-document annotations.

Texts are handled as one run of UTF-8 bytes per slice, so that splitting and
hashing words are array operations and no Python code runs per word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1


def _byte_table(pattern: bytes) -> np.ndarray:
    return np.array([re.fullmatch(pattern, bytes([b])) is not None for b in range(256)])


# Bytes that belong to words. NON_SPACE splits at ASCII white space only; ALPHANUMERIC keeps
# ASCII letters and digits and every byte of a non-ASCII character.
NON_SPACE = _byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_table(rb"[0-9A-Za-z\x80-\xFF]")
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class Slice(NamedTuple):
    """Consecutive texts: ``bounds[i]`` to ``bounds[i + 1]`` are the bytes of text ``i``."""

    data: np.ndarray
    bounds: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """All texts in order, about ``limit`` bytes at a time; a longer text is a slice of its own.

    A null text reads as an empty one.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield Slice(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


class Words(NamedTuple):
    """Word ``i`` covers the bytes ``start[i]`` to ``end[i]``; those of text ``d`` are ``first[d]`` to ``first[d + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def split_words(part: Slice, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` within each text."""
    inside = np.zeros(len(part.data) + 2, bool)
    inside[1:-1] = word_bytes[part.data]
    cut = np.zeros(len(part.data) + 1, bool)
    cut[part.bounds] = True
    before, after = inside[:-1], inside[1:]
    start = np.flatnonzero(after & (~before | cut))
    end = np.flatnonzero(before & (~after | cut))
    return Words(start, end, np.searchsorted(start, part.bounds))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Hasher:
    """64-bit hashes of any byte spans of a run of bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        size = max(SLICE_BYTES, 1 << len(data).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def grams(start: np.ndarray, end: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``n``-byte pieces of each span begin, and the span that each belongs to."""
    counts = np.maximum(end - start - n + 1, 0)
    owner = np.repeat(np.arange(len(start)), counts)
    return np.arange(len(owner)) + (start - np.cumsum(counts) + counts)[owner], owner


def segment_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[i]:first[i + 1]]``; 0 where that is empty."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.result_type(values, np.int64))
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def annotate(
    docs: DataFrame,
    fields: str,
    read: Callable[..., list[pa.Array]],
    text_column: str = "text",
    keep: list[str] | None = None,
    beside: tuple[str, ...] = (),
) -> DataFrame:
    """``docs`` with new columns that ``read`` derives from a batch of texts.

    ``fields`` declares the new columns, as DDL. ``keep`` names the input columns
    to return (default: all). ``beside`` names input columns that ``read`` takes after the texts.
    An input column named like a new one gives way to it.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    source = docs.select(*(F.col(f"`{c}`") for c in [*kept, *(c for c in (text_column, *beside) if c not in kept)]))
    inputs = [source.columns.index(c) for c in (text_column, *beside)]
    out = StructType([source.schema[c] for c in kept] + new.fields)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                columns = part.columns[: len(kept)] + read(*(part.column(i) for i in inputs))
                yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return source.mapInArrow(batches, out)
