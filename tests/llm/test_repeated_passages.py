"""Removed repeats against a plain count of every string, on texts made up here."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tableworks.llm.repeated_passages import remove_repeats


def brute_force(texts, width):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - width + 1):
            if count[d[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts():
    rng = random.Random(8)
    words = ["ka", "lo ", "né", "tu", " ", "x", "𝔸", "sa. "]

    def prose(n):
        return "".join(rng.choices(words, k=n))

    shared = [prose(40) for _ in range(5)]
    texts = [prose(rng.randint(0, 60)) + rng.choice(shared)[rng.randint(0, 9):rng.randint(10, 60)] + prose(rng.randint(0, 30))
             for _ in range(120)]
    texts += [prose(3) + shared[0] + prose(3) for _ in range(60)]
    texts += [None, "", "short", "a" * 300, "ab" * 100, "a" * 26, shared[1] + shared[1], *["copied text " * 5] * 4]
    return texts


@pytest.mark.parametrize("width, most_forms", [(24, 5000), (24, 1), (24, 8), (60, 5000)])
def test_exactly_the_repeated_strings_are_removed(spark, tmp_path, width, most_forms):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, Kept string")
    out = remove_repeats(docs.repartition(7), str(tmp_path), width, most_forms=most_forms)
    got = {r["doc_id"]: (r["n_bytes"], len(r["spans"]), bytes(r["kept"])) for r in out.collect()}
    assert got == dict(enumerate(brute_force(texts, width)))
    for row in out.where("doc_id < 5").collect():
        removed = sum(s["end"] - s["begin"] for s in row["spans"])
        assert removed == row["n_bytes"] - len(row["kept"]) and row["text"] == texts[row["doc_id"]]


def test_texts_longer_than_a_stretch_and_rows_without_ids(spark, tmp_path):
    rng = random.Random(1)
    long = "".join(rng.choices("abcdefgh ", k=1_300_000))
    passage = long[1_048_300:1_048_900]  # lies across the end of the first stretch
    docs = spark.createDataFrame([(None, long), (None, "x" + passage + "y"), (None, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "docs"))
    out = remove_repeats(spark.read.parquet(str(tmp_path / "docs")), str(tmp_path / "work"), keep=["doc_id"]).collect()
    assert sorted((r["n_bytes"], len(r["kept"]), len(r["spans"])) for r in out) == [(0, 0, 0), (602, 2, 1), (1_300_000, 1_299_400, 1)]
    empty = docs.limit(0)
    assert remove_repeats(empty, str(tmp_path / "none")).count() == 0
