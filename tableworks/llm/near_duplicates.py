"""Near-duplicate documents by min-max hashing.

A document's set of word shingles is hashed by several random permutations, and
both the smallest and the largest value under each are kept: two signature
entries for one evaluation. Documents that agree in a whole band of entries are
candidates. Small sets, whose few shingles decide too much, are also candidates if they are
equal once one or two shingles are taken out. The groups that candidates form are then compared on their full
sets, so every link in the result is exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.components import connected_components
from tableworks.llm.texts import LOWER, NON_SPACE, Hasher, Slice, annotate, mix, slices, split_words
from tableworks.session import new_run_dir
from tableworks.sources.parquet import scan_table, table_path, write_table

# 80 bands of 8 entries: a pair of similarity 0.8 shares no band once in two million times.
BANDS, ROWS = 80, 8
SMALL = 14  # of sets up to this size, similar ones differ by two shingles each at most, if similar means 0.8
BLOCK_SHINGLES = 1_000_000


def shingle_sets(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text: all values, and where each text's begin.

    A text of fewer than ``width`` words, but not none, has its whole word sequence as one shingle.
    """
    part = Slice(LOWER[part.data], part.bounds)
    words = split_words(part, NON_SPACE)
    hashes = Hasher(part.data).spans(words.start, words.end)
    counts = np.diff(words.first)
    size = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    doc = np.repeat(np.arange(len(counts)), size)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(size) - size, size) + words.first[doc]
    shingles = np.zeros(len(doc), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        inside = at + k < words.first[doc + 1]
        shingles = np.where(inside, mix(shingles + padded[at + k] + np.uint64(k + 1)), shingles)
    order = np.lexsort((shingles, doc))
    doc, shingles = doc[order], shingles[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(doc[new], np.arange(len(counts) + 1))


def set_digests(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """128-bit digest of each set, as rows of two numbers."""
    both = np.stack([mix(values), mix(values + np.uint64(0x632BE59BD9B4E019))], axis=1)
    total = np.zeros((len(values) + 1, 2), np.uint64)
    np.cumsum(both, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def min_max_bands(values: np.ndarray, first: np.ndarray, seed: int) -> np.ndarray:
    """One 64-bit key per band for each non-empty set."""
    rng = np.random.default_rng(seed)
    entries = BANDS * ROWS
    factors = rng.integers(0, 1 << 31, entries // 2, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    x = (values >> np.uint64(32)).astype(np.uint32)
    begins = first[:-1]
    signature = np.empty((entries, len(begins)), np.uint32)
    for k, factor in enumerate(factors):
        permuted = x * factor
        np.minimum.reduceat(permuted, begins, out=signature[2 * k])
        np.maximum.reduceat(permuted, begins, out=signature[2 * k + 1])
    weights = rng.integers(0, 1 << 63, (BANDS, ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = (mix(signature.reshape(BANDS, ROWS, -1).astype(np.uint64) + np.uint64(1)) * weights).sum(axis=1)
    return mix(keys + np.arange(BANDS, dtype=np.uint64)[:, None]).T


def reduced_keys(values: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of small sets less every choice of up to two shingles, and the set that each key belongs to.

    What two sets share is either one less the rest, so similar small sets always have a common key.
    """
    sizes, keys, owners = np.diff(first), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for size in range(1, min(SMALL, 299 // max(1, 100 - percent)) + 1):
        owner = np.flatnonzero(sizes == size)
        shingles = mix(values[first[owner][:, None] + np.arange(size)])
        whole = shingles.sum(axis=1, keepdims=True)
        out = [whole]
        less = size * (100 - percent) // 100
        if less >= 1:
            out.append(whole - shingles)
        if less >= 2:
            one, other = np.triu_indices(size, 1)
            out.append(whole - shingles[:, one] - shingles[:, other])
        found = np.concatenate(out, axis=1)
        keys.append(mix(found + np.uint64(BANDS)).reshape(-1))
        owners.append(np.repeat(owner, found.shape[1]))
    return np.concatenate(keys), np.concatenate(owners)


def _sketch(width: int, percent: int, seed: int, texts: pa.Array) -> list[pa.Array]:
    sizes, digests, bands, counts = [], [], [], []
    for part in slices(texts):
        values, first = shingle_sets(part, width)
        size = np.diff(first)
        full = size > 0
        sizes.append(size)
        digests += [d.tobytes() if f else None for d, f in zip(set_digests(values, first), full)]
        keys, owner = reduced_keys(values, first, percent)
        if full.any():
            banded = min_max_bands(values, np.append(first[:-1][full], len(values)), seed)
            keys = np.concatenate([keys, banded.reshape(-1)])
            owner = np.concatenate([owner, np.repeat(np.flatnonzero(full), BANDS)])
        bands.append(keys[np.argsort(owner, kind="stable")].view(np.int64))
        counts.append(np.bincount(owner, minlength=len(size)))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
    return [
        pa.array(np.concatenate(sizes), pa.int64()),
        pa.array(digests, pa.binary()),
        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(bands), pa.int64())),
    ]


def _confirmed_links(width: int, percent: int, group: pd.DataFrame) -> pd.DataFrame:
    """Links between the texts of one group that join its similar texts, as few as possible."""
    sets, nodes = [], []
    texts = pa.array(group["text"], pa.large_string())
    digests, at = group["digest"].to_numpy(), 0
    for part in slices(texts):
        values, first = shingle_sets(part, width)
        for i, digest in enumerate(set_digests(values, first)):
            if digest.tobytes() == bytes(digests[at]):
                sets.append(values[first[i] : first[i + 1]])
                nodes.append(group["node"].iat[at])
            at += 1
    sizes = np.array([len(s) for s in sets])
    begins = np.cumsum(sizes) - sizes
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True) if sets else ([], np.zeros(0, int))
    label, links = np.arange(len(sets)), []
    present = np.zeros(len(vocabulary), np.int64)
    for i in range(len(sets)):
        # Texts already in the same component need no comparison.
        others = np.flatnonzero(label != label[i])
        others = others[others > i]
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
        if not len(others):
            continue
        present[codes[begins[i] : begins[i] + sizes[i]]] = 1
        spans = sizes[others]
        starts = np.cumsum(spans) - spans
        picked = np.arange(spans.sum()) + np.repeat(begins[others] - starts, spans)
        common = np.add.reduceat(present[codes[picked]], starts)
        present[codes[begins[i] : begins[i] + sizes[i]]] = 0
        for j in others[100 * common >= percent * (sizes[i] + spans - common)]:
            if label[j] != label[i]:
                links.append((nodes[i], nodes[j]))
                label[label == label[j]] = label[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicate_groups(
    docs: DataFrame,
    folder: str,
    width: int = 5,
    percent: int = 80,
    seed: int = 11,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked if their sets of distinct ``width``-word shingles share at least
    ``percent`` per cent of their union; a component is all that links connect, named by its
    smallest id, and ``kept`` marks that document. Intermediate tables go to ``folder``.

    A document without words (or text) is linked with nothing and is its own component. A row
    without an id cannot be named: its component is null and it is kept. Rows that repeat an id
    and text get the same result.
    """
    name = docs.schema[id_column].name
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = write_table(
        annotate(docs, "n_shingles bigint, digest binary, bands array<bigint>", partial(_sketch, width, percent, seed), keep=["id"]),
        f"{folder}/sketches",
    )

    # Equal sets are one node, so copies cost nothing from here on.
    sets = (
        sketches.where("id is not null and digest is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    )
    sets = write_table(sets.withColumn("node", F.monotonically_increasing_id()), f"{folder}/sets")
    banded = sets.select("node", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    candidates = banded.join(leaders, "band").where("node > a").select("a", F.col("node").alias("b"))
    groups = connected_components(candidates, f"{folder}/candidates")

    # Each candidate's text joins its group once. Groups of many shingles are compared block by block.
    members = groups.join(sets.drop("bands"), "node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = (
        members.join(blocks, "root")
        .join(docs.withColumnRenamed("id", "first_id"), "first_id")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "node", "digest", "text")
    )

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        return _confirmed_links(width, percent, group)

    links = paired.groupBy("root", "low", "high").applyInPandas(confirm, "a bigint, b bigint")
    linked = connected_components(links, f"{folder}/links")

    named = sets.select("digest", "node", "first_id").join(linked, "node", "left")
    named = named.select("digest", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component"))
    components = named.join(smallest, "root").select("digest", "component")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        sketches.select("id", "n_shingles", "digest")
        .join(components, "digest", "left")
        .select(F.col("id").alias(name), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(name) == F.col("component_id"), F.lit(True)))
    )


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    docs = scan_table(spark, table_path(source_dir, "documents"))
    return near_duplicate_groups(docs, new_run_dir(spark, "near-duplicates"), width=2)
