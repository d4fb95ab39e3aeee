"""Stages of the corpus pipeline on small tables made up here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_near_duplicates
from corpus_rows import DOCUMENTS


def prose(rnd, n):
    return " ".join("".join(rnd.choices(["ka", "ro", "mi", "ta", "lu"], k=rnd.randint(2, 4))) for _ in range(n))


def test_copies_are_dropped_by_row(spark):
    one, two, three = ("one text of seven words in all", "another text that has eight words in all", "alone")
    rows = [(7, one), (7, one), (None, one), (3, two), (9, two), (9, three), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, text, None, "s") for i, text in rows], DOCUMENTS)
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(7, one), (3, two), (9, three), (None, None), (None, None)], key=str)


def test_every_stage_keeps_clean_documents_and_their_columns(spark, tmp_path):
    """Made-up texts: some offend, one repeats a benchmark item, two are copies. Further columns have the names of added ones."""
    rnd = random.Random(5)
    clean = [prose(rnd, 60) + "." for _ in range(300)]
    texts = [f"{t} You grobnik flurpin!" if i % 5 == 1 else t for i, t in enumerate(clean)]
    item = prose(rnd, 12)
    texts += [f"{prose(rnd, 20)} {item} {prose(rnd, 20)}", clean[0], None, ""]
    names = ["score", "row_id", "n_hit", "items", "size", "number", "key", "col", "cell", "begin"]
    docs = spark.createDataFrame([(i, t, None, f"s{i % 3}") for i, t in enumerate(texts)], DOCUMENTS)
    docs = docs.select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 300 and i % 5 == 1)) for i in range(len(texts))], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    want = set(range(len(texts)))
    gone = [{i for i in range(300) if i % 5 == 1}, {301}, {300}]
    for number, (_, stage) in enumerate(STAGES):
        result = f"{tmp_path}/stage-{number}"
        stage(spark, docs, str(tmp_path)).write.parquet(result)
        before, docs = docs, spark.read.parquet(result)
        rows = docs.collect()
        assert docs.columns[: len(before.columns)] == before.columns
        assert all(r[n] == f"{n}{r['doc_id']}" and r["text"] == texts[r["doc_id"]] for r in rows for n in names)
        if number < 3:
            want -= gone[number]
            assert sorted(r["doc_id"] for r in rows) == sorted(want)
        else:
            assert {r["doc_id"] for r in rows} <= want and len(rows) > len(want)
