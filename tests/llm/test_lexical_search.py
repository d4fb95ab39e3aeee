"""Ranked search against a plain Python version that scores every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tableworks.llm import lexical_search
from tableworks.llm.lexical_search import best_documents


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in found]


def brute_force(docs, queries, k):
    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    held = [c for _, c, n in counted if n]
    n_docs, n_terms = len(held), sum(n for _, _, n in counted)
    out = []
    for item, text in set(queries):
        scores = []
        for i, counts, n in counted:
            score = 0
            for t in terms(text):
                if tf := counts[t]:
                    m = 100 - 25 + 25 * n * n_docs // n_terms
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in held) + 1)))
                    score += w * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return sorted(out, key=str)


def test_every_query_gets_its_best_documents(spark, monkeypatch):
    rng = random.Random(2)
    words = ["a", "B", "b", "é", "É", "x1", "don't", "𝔸", "über", "tail"] + [f"w{i}" for i in range(15)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "..."), (None, "a w1 w2"), (None, "a w1 w2"), (203, "tail " * 5000), (7, docs[7][1])]
    queries = [(f"q{i}", " ".join(rng.choices(words, k=rng.randint(1, 6)))) for i in range(12)]
    queries += [("none", "unheard of!"), ("empty", ""), ("null", None), (None, "w1 w1 w2"), queries[0]]
    rows = spark.createDataFrame([(t, i, "q") for i, t in docs], "text string, doc_id long, query string").repartition(5)
    asked = spark.createDataFrame(queries, "item_id string, text string")
    want = brute_force(docs, [q for q in queries if q[1] is not None], 6)
    assert sorted(map(tuple, best_documents(rows, asked, 6).collect()), key=str) == want
    monkeypatch.setattr(lexical_search, "INDEX_BYTES", 60)  # several blocks of queries
    assert sorted(map(tuple, best_documents(rows, asked, 6).collect()), key=str) == want
    assert best_documents(rows, asked.limit(0)).count() == 0 and best_documents(rows.limit(0), asked).count() == 0
