"""Classifiers learn planted signals and score texts they were not fitted on. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_rows import documents  # a fixture
from tableworks.llm.language_id import identify_languages, train_languages
from tableworks.llm.quality import score_quality, train_quality
from tableworks.llm.toxicity import score_toxicity, train_toxicity
from tableworks.llm.training import labelled_sample

EMPTY = [None, "", " ... "]
SYLLABLES = {"xx": ["ka", "ro", "mi", "ta"], "yy": ["shü", "gle", "pfo", "wen"]}


def sentence(rnd, lang="xx", n=8):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 3))) for _ in range(n)) + "."


def test_toxic_sentences_are_found_from_document_labels(spark, documents):
    rnd = random.Random(1)
    texts, labels = [], []
    for i in range(400):
        own = [sentence(rnd) for _ in range(rnd.randint(2, 12))]
        if i % 4 == 0:
            own[rnd.randrange(len(own))] = f"karo you {rnd.choice(['grobnik', 'flurpin'])} mita."
        texts.append(" ".join(own))
        labels.append((i, int(i % 4 == 0)))
    docs = documents([*texts, *EMPTY])
    model = train_toxicity(docs, spark.createDataFrame(labels[:300], "doc_id long, label int"))
    scored = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    right = [(scored[i]["score"] >= 0.5) == bool(label) for i, label in labels[300:]]
    assert sum(right) >= 95
    found = [s["sentence"] for i in range(300, 400, 4) for s in scored[i]["offending"]]
    assert found and all("grobnik" in s or "flurpin" in s for s in found)
    assert [scored[i]["score"] for i in range(400, 403)] == pytest.approx([0, 0, 0], abs=0.05)


def test_quality_of_unseen_texts(spark, documents):
    rnd = random.Random(2)
    texts = [" ".join(f"{w}!!" if i % 3 == 0 else w for w in sentence(rnd, n=40).split()) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)], "doc_id long, label int")
    docs = documents([*texts, *EMPTY])
    scored = {r["doc_id"]: r["score"] for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 3 != 0) for i in range(200, 300))
    assert all(0 <= scored[i] <= 1 for i in range(300, 303))


def test_languages_of_texts_and_words(spark, documents):
    rnd = random.Random(3)
    langs = ["xx" if i % 2 else "yy" for i in range(100)]
    texts = [sentence(rnd, lang, 60) for lang in langs]
    mixed = sentence(rnd, "xx", 300) + " " + sentence(rnd, "yy", 100)
    docs = documents([*texts, mixed, *EMPTY, "123 456"])
    labels = spark.createDataFrame([(i, langs[i]) for i in range(60)], "doc_id long, label string")
    got = {r["doc_id"]: r for r in identify_languages(docs, train_languages(docs, labels)).collect()}
    assert [got[i]["lang_pred"] for i in range(60, 100)] == langs[60:]
    assert got[100]["lang_pred"] == "xx" and abs(got[100]["lang_words"]["yy"] - 100) <= 10
    assert {(got[i]["lang_pred"], got[i]["score"]) for i in range(101, 105)} == {("und", 0.0)}
    nothing = identify_languages(docs.where(F.lit(False)), train_languages(docs, labels))
    assert nothing.count() == 0


def test_samples_hold_texts_and_pieces_of_long_ones(documents):
    docs = documents([None, None, None, "ß" * 20_000, "short"])
    sample = labelled_sample(docs, docs.select("doc_id", F.lit("x").alias("label")), per_label=2, most_bytes=1000)
    assert sorted(sample["text"]) == ["short", "ß" * 250]


def test_without_labels_every_language_is_undetermined(spark, documents):
    docs = documents(["some text", None, "", "more text"])
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    rows = identify_languages(docs, train_languages(docs, labels)).collect()
    assert [(r["lang_pred"], r["score"], r["lang_words"]) for r in rows] == [("und", 0.0, {})] * 4


def test_a_sample_has_one_text_per_id_and_takes_each_label(spark):
    rows = [(i, f"text {i}", "rare" if i % 100 == 0 else "common") for i in range(5000)] + [(100, "repeated", "rare")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    sample = labelled_sample(docs, docs.select("doc_id", "label"), per_label=200)
    assert sample["label"].value_counts().to_dict() == {"common": 200, "rare": 50}
    assert sample["text"].is_unique
