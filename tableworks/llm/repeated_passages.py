"""Byte strings that occur more than once in a corpus, found exactly and removed wherever they stand.

A string of ``width`` bytes is *repeated* if it also starts anywhere else, in the same text or another.

1. Every start of such a string is given an anchor: of the short grams in the string, the one with the least
   hash. Equal strings have equal anchors at equal distance, so they can only meet among texts cut at the
   same anchor. Neighbouring starts mostly share theirs and form one *piece* of text.
2. Equal pieces are counted, not compared: whatever occurs twice repeats as a whole. Different pieces with one
   anchor may still share part of their strings. Their texts, aligned at the anchor, are compared by columns
   from right to left. Each round puts one more symbol before every text and updates the order of
   what has been read of them (the order of a Burrows-Wheeler transform), and how many symbols neighbours
   have in common. A start whose neighbour shares ``width`` symbols is a repeat.
3. The repeats go back to their rows, and the bytes they cover are taken out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.texts import Hasher, Slice, annotate, slices
from tableworks.operators.changes import with_row_identity
from tableworks.session import new_run_dir
from tableworks.sources.parquet import scan_table, table_path, write_table

_PLACE_BITS = 20  # a text is cut in stretches of this many bytes, as a place stands beside each hash
_MOST_FORMS = 1_000  # different pieces with one anchor that are compared by columns in one task
_BATCH_BYTES = 8 << 20  # text compared at once

_FORM = ["anchor", "back", "starts", "digest"]  # what tells pieces apart: anchor, its distance, starts, hash of the text
_PIECES = "pieces array<struct<first: bigint, anchor: bigint, back: int, starts: int, digest: bigint>>"
_TEXTS = "forms array<struct<anchor: bigint, back: int, starts: int, digest: bigint, text: binary, windows: array<bigint>>>"


def _gram(width: int) -> int:
    return max(1, width // 12)


def _sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` neighbouring values."""
    blocks = np.full(-(-len(values) // n) * n, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, n)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[: len(values) - n + 1], from_start[n - 1 : len(values)])


def cut_pieces(part: Slice, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The text that each piece belongs to, and per piece: first start, anchor, distance to it, starts and digest."""
    gram, stretch, found = _gram(width), 1 << _PLACE_BITS, []
    for begin in range(0, len(part.data) - width + 1, stretch - width + 1):
        data = part.data[begin : begin + stretch]
        hasher, place = Hasher(data), np.arange(len(data) - gram + 1)
        grams = hasher.spans(place, place + gram)
        mask = np.uint64(stretch - 1)
        least = (_sliding_min(grams & ~mask | place.astype(np.uint64), width - gram + 1) & mask).astype(np.int64)
        start = np.arange(len(least))
        text = np.searchsorted(part.bounds, start + begin, "right") - 1
        whole = start + begin + width <= part.bounds[text + 1]  # strings don't cross texts
        start, text, least = start[whole], text[whole], least[whole]
        new = np.flatnonzero(np.diff(least, prepend=-1) | (np.diff(start, prepend=-1) != 1))
        last = np.append(new[1:], len(start))[: len(new)] - 1
        first, at = start[new], least[new]
        found.append((text[new], first + begin - part.bounds[text[new]], grams[at].view(np.int64), at - first,
                      last - new + 1, hasher.spans(first, start[last] + width).view(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 6
    return columns[0], columns[1:]


def _lists(counts: np.ndarray, fields: dict[str, pa.Array]) -> pa.Array:
    """Lists of structs, ``counts[i]`` of them in list ``i``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def _read_pieces(width: int, texts: pa.Array) -> list[pa.Array]:
    counts, columns = [], []
    for part in slices(texts):
        text, piece = cut_pieces(part, width)
        counts.append(np.bincount(text, minlength=len(part.bounds) - 1))
        columns.append(piece)
    names = {"first": pa.int64(), "anchor": pa.int64(), "back": pa.int32(), "starts": pa.int32(), "digest": pa.int64()}
    joined = [np.concatenate(c) for c in zip(*columns)]
    return [_lists(np.concatenate(counts), {n: pa.array(c).cast(t) for (n, t), c in zip(names.items(), joined)})]


def _read_forms(width: int, texts: pa.Array, wanted: pa.Array) -> list[pa.Array]:
    """The text of each wanted piece or, where its anchor is crowded, the hash of each of its strings."""
    rows = wanted.flatten()
    field = {n: rows.field(n).to_numpy(zero_copy_only=False) for n in ("first", "starts", "crowded")}
    counts = wanted.value_lengths().to_numpy(zero_copy_only=False)
    out, windows, row, at = [], [], 0, 0
    for part in slices(texts):
        hasher = None
        for begin in part.bounds[:-1]:
            for _ in range(counts[row]):
                first = begin + field["first"][at]
                if field["crowded"][at]:
                    hasher = hasher or Hasher(part.data)
                    start = first + np.arange(field["starts"][at])
                    windows.append(hasher.spans(start, start + width).view(np.int64))
                    out.append(None)
                else:
                    windows.append(None)
                    out.append(part.data[first : first + field["starts"][at] + width - 1].tobytes())
                at += 1
            row += 1
    same = {n: rows.field(n) for n in _FORM}
    return [_lists(counts, {**same, "text": pa.array(out, pa.binary()), "windows": pa.array(windows, pa.list_(pa.int64()))})]


def repeated_starts(group: np.ndarray, back: np.ndarray, starts: np.ndarray, texts: list[bytes], width: int) -> np.ndarray:
    """Which starts of each text (a row per text) begin a string that another text of its group has in the same place.

    ``group`` must be in order. Texts are aligned at their anchors. The loop takes one column per round, from the right:
    ``order`` holds the texts sorted by group and by what they have read so far, ``common`` the number of symbols each
    shares with the one before it.
    """
    n, reach = len(texts), width - _gram(width)
    left = reach - back  # column in which each text begins
    table = np.zeros((reach + width, n), np.uint16)  # symbols 1 to 256; 0 where a text has none
    for i, text in enumerate(texts):
        table[left[i] : left[i] + len(text), i] = np.frombuffer(text, np.uint8)
    for i, text in enumerate(texts):
        table[left[i] : left[i] + len(text), i] += 1
    levels = int(np.bincount(group).max()).bit_length()
    order, common = np.arange(n), np.zeros(n, np.int16)
    found = np.zeros((n, int(starts.max())), bool)
    for column in range(reach + width - 1, -1, -1):
        symbol = table[column][order]
        key = group[order] * 257 + symbol
        place = np.argsort(key, kind="stable")
        # Texts that begin alike share one symbol more than all between them did before; ``least[k]`` is the
        # least of 2^k neighbours.
        least = [common]
        for k in range(levels - 1):
            shifted = np.zeros_like(common)
            shifted[: n - (1 << k)] = least[-1][1 << k :] if n > 1 << k else 0
            least.append(np.minimum(least[-1], shifted))
        before, after = place[:-1], place[1:]
        alike = np.flatnonzero((key[before] == key[after]) & (symbol[after] > 0))
        a, b = before[alike] + 1, after[alike]
        level = np.frexp(b - a + 1)[1] - 1
        least = np.stack(least)
        order, common = order[place], np.zeros(n, np.int16)
        common[alike + 1] = np.minimum(np.minimum(least[level, a], least[level, b - (1 << level) + 1]) + 1, width)
        same = np.flatnonzero(common == width)
        if len(same):
            for text in (order[same], order[same - 1]):
                found[text, column - left[text]] = True
    return found


def _compare(width: int, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among different pieces with one anchor; rows come in order of their anchors."""
    held: list[pa.RecordBatch] = []
    names = [*_FORM, "text"]

    def results(rows: pa.Table) -> pa.RecordBatch:
        anchor, back, starts = (rows[c].to_numpy() for c in ("anchor", "back", "starts"))
        group = np.cumsum(np.diff(anchor, prepend=anchor[:1]) != 0)
        found = repeated_starts(group, back, starts, rows["text"].to_pylist(), width)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        piece, begin = np.nonzero(edges == 1)
        _, end = np.nonzero(edges == -1)
        columns = [rows[c].combine_chunks().take(pa.array(piece)) for c in _FORM]
        return pa.RecordBatch.from_arrays([*columns, pa.array(begin, pa.int32()), pa.array(end, pa.int32())], [*_FORM, "begin", "end"])

    for part in parts:
        held.append(part.select(names))
        rows = pa.Table.from_batches(held)
        if rows.nbytes > _BATCH_BYTES:
            anchor = rows["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor's pieces may go on
            if whole:
                yield results(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if held and (rows := pa.Table.from_batches(held)).num_rows:
        yield results(rows)


def _read_rest(width: int, texts: pa.Array, repeats: pa.Array) -> list[pa.Array]:
    """The size of each text, the runs of bytes that repeats cover, and the bytes left."""
    spans, kept, sizes = [], [], []
    for part in slices(texts):
        for begin, end in zip(part.bounds, part.bounds[1:]):
            text, runs = part.data[begin:end], []
            for first, last in sorted((r["begin"], r["end"] + width - 1) for r in repeats[len(sizes)].as_py() or []):
                if runs and first <= runs[-1]["end"]:
                    runs[-1]["end"] = max(last, runs[-1]["end"])
                else:
                    runs.append({"begin": first, "end": last})
            edges = [0, *(e for r in runs for e in (r["begin"], r["end"])), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            spans.append(runs)
            sizes.append(len(text))
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
    return [pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.large_binary()).cast(pa.binary())]


def remove_repeats(docs: DataFrame, folder: str, width: int = 400, text_column: str = "text",
                   keep: list[str] | None = None, most_forms: int = _MOST_FORMS) -> DataFrame:
    """``docs`` less every byte covered by a string of ``width`` bytes that also starts anywhere else.

    Adds ``n_bytes``, ``spans`` (runs of removed bytes, as ``begin`` and ``end`` in the UTF-8 text) and ``kept`` (the
    other bytes, which may begin or end inside a character). All strings are judged on the texts as given,
    so of a passage no copy stays. ``keep`` names the input columns to return (default: all). Columns
    of ``docs`` named like a new one give way to it.

    Null and short texts lose nothing. Repeated rows count each. Results and intermediate tables don't depend on
    how rows are spread. If more than ``most_forms`` different pieces share an anchor, such as the lines before
    a notice that most texts contain, no task compares them: hashes of their single strings are counted instead.
    """
    kept = [c for c in (keep or docs.columns) if c.lower() not in ("n_bytes", "spans", "kept")]
    source = docs.select(*dict.fromkeys([*kept, text_column]))
    rows, ids = with_row_identity(source)
    if len(ids) == 1:  # not read from files: store the rows, so that each keeps its identity
        rows, ids = with_row_identity(write_table(source, f"{folder}/rows"))
    named = rows.withColumn("_file", F.xxhash64(ids[0])).withColumnRenamed(ids[1], "_row").drop(ids[0])
    row = ["_file", "_row"]

    cut = annotate(named.select(*row, text_column), _PIECES, partial(_read_pieces, width), text_column, row)
    pieces = write_table(cut.select(*row, F.inline("pieces")), f"{folder}/pieces")
    forms = pieces.groupBy(*_FORM).agg(F.count("*").alias("n"), F.min(F.struct(*row, "first")).alias("one"))
    forms = write_table(forms, f"{folder}/forms")
    anchors = forms.groupBy("anchor").agg(F.count("*").alias("forms")).where("forms > 1")

    wanted = forms.join(anchors, "anchor").groupBy("one._file", "one._row").agg(F.collect_list(F.struct(
        F.col("one.first").alias("first"), *_FORM, (F.col("forms") > most_forms).alias("crowded"))).alias("wanted"))
    texts = annotate(named.select(*row, text_column).join(wanted, row), _TEXTS, partial(_read_forms, width), text_column,
                     [], ("wanted",))
    texts = write_table(texts.select(F.inline("forms")), f"{folder}/texts")

    compared = texts.where("text is not null").drop("windows").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        partial(_compare, width), "anchor bigint, back int, starts int, digest bigint, begin int, end int")
    windows = texts.where("text is null").select(*_FORM, F.posexplode("windows").alias("begin", "window"))
    string = ["anchor", "distance", "window"]
    windows = windows.withColumn("distance", F.col("back") - F.col("begin"))
    twice = windows.groupBy(*string).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    counted = windows.join(twice, string, "left_semi").select(*_FORM, "begin", (F.col("begin") + 1).alias("end"))
    copied = forms.where("n > 1").select(*_FORM, F.lit(0).alias("begin"), F.col("starts").alias("end"))
    repeats = copied.unionByName(compared).unionByName(counted)

    spans = pieces.join(repeats, _FORM).groupBy(*row).agg(F.collect_list(F.struct(
        (F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end")).alias("end"))).alias("_repeats"))
    return annotate(named.join(spans, row, "left"),
                    "n_bytes bigint, spans array<struct<begin: bigint, end: bigint>>, kept binary",
                    partial(_read_rest, width), text_column, kept, ("_repeats",))


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere, as counts and a digest."""
    docs = scan_table(spark, table_path(source_dir, "documents"))
    found = remove_repeats(docs, new_run_dir(spark, "repeated-passages"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
