"""Operations on whole corpora, on small texts made up here: brute force, round trips and odd rows."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import struct
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import zstandard
from pyspark.sql import functions as F

from corpus_rows import documents  # a fixture
from tableworks.llm import license_texts
from tableworks.llm.components import connected_components
from tableworks.llm.contamination import find_passages
from tableworks.llm.licenses import find_licenses, template_words
from tableworks.llm.mixing import mix_sources
from tableworks.llm.near_duplicates import min_max_bands, near_duplicate_groups, reduced_keys
from tableworks.llm.shards import shuffle_into_shards, write_shards
from tableworks.llm.vector_search import nearest_vectors
from tableworks.llm.web_archives import ArchiveError, read_archive, read_archives, write_archives

WORDS = [a + b for a in ("ka", "lo", "mi", "né", "tu", "sa") for b in ("ra", "n", "vo", "s", "te")]
ODD = [None, "", "  \n", "a", "a b", "...", "x" * 50_000, "same text", "same text"]


def prose(rnd, n):
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def test_shards_hold_every_row_once_in_equal_numbers(spark, documents, tmp_path):
    docs = documents([*ODD, *(prose(random.Random(i), 30) for i in range(100))]).withColumn("Slot", F.lit("old"))
    out = shuffle_into_shards(docs, shards=7, bucket_bytes=20_000)
    rows = out.collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(109)) and out.columns.count("slot") == 1
    sizes = Counter(r["shard"] for r in rows)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert sorted(rows, key=str) == sorted(shuffle_into_shards(docs, shards=7, bucket_bytes=20_000).collect(), key=str)
    assert [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))] != list(range(109))
    write_shards(out, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 109
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_components_of_long_paths(spark, tmp_path):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (7, 7), (102, 100)]
    roots = connected_components(spark.createDataFrame(edges, "a long, b long"), str(tmp_path))
    assert dict(map(tuple, roots.collect())) == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_brute_force(spark, documents, tmp_path, width):
    rnd = random.Random(width)
    texts = list(ODD)
    for _ in range(15):
        words = prose(rnd, rnd.randint(1, 120)).split()
        for _ in range(6):
            copy = [rnd.choice(WORDS) if rnd.random() < 0.02 else w for w in words]
            texts.append(" ".join(copy).upper() if rnd.random() < 0.2 else "\n".join(copy))

    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = near_duplicate_groups(documents(texts), str(tmp_path), width=width).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)
    }


def test_near_duplicates_without_ids_or_rows(spark, documents, tmp_path):
    docs = documents(["a b c", "a b c", "a b c"]).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.lit(5)).cast("bigint"))
    got = near_duplicate_groups(docs, f"{tmp_path}/a").collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [(0, 0, True), (5, 5, True), (5, 5, True)]
    assert near_duplicate_groups(docs.limit(0), f"{tmp_path}/b").count() == 0


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_passages_and_their_places(spark, documents, monkeypatch, automaton_bytes):
    monkeypatch.setattr("tableworks.llm.contamination.AUTOMATON_BYTES", automaton_bytes)
    rnd = random.Random(4)
    items = {i: prose(rnd, n) for i, n in enumerate([25, 12, 10, 3, 30])}
    benchmark = spark.createDataFrame([*items.items(), (3, items[3]), (9, None), (None, "none such words")], "item_id long, text string")
    texts = [*ODD, f"É, {items[0].upper().replace('É', 'é')}!", items[1][:20], "-".join(items[4].split()[5:16]), f"{items[3]} {items[2]}", items[3]]
    for row in find_passages(documents(texts), benchmark).collect():
        words = (row["text"] or "").lower().replace("-", " ").replace("!", " ").replace(",", " ").replace(".", " ").split()
        hit, found = set(), set()
        for item, text in items.items():
            passage = text.split()
            for k in range(max(1, len(passage) - 9)):
                window = passage[k : k + 10]
                for at in range(len(words)):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(found))
        for h in row["hits"]:
            part = row["text"][h["begin"] : h["end"]].lower().replace("-", " ")
            assert part.split() == words[h["first_word"] : h["last_word"] + 1]


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 300
    pages = [(1, "http://a", long), (2, None, None), (3, "http://c\n", "short"), (4, "x", "short"), (8, "http://d", long), (5, "e", long)]
    pages += [(i, "http://many", f"<html>{i} {'word ' * i}</html>") for i in range(10, 60)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w")
    got = {r["record_id"]: r for r in read_archives(spark, f"{tmp_path}/w").collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        r, payload = got[f"urn:page_id:{page}"], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page in (1, 5)
        assert r["record_type"] == ("revisit" if revisit else "response")
        assert r["refers_to"] == ("urn:page_id:8" if revisit else None)
        assert r["payload"] == (None if revisit else payload)
    archives = (f for f in (tmp_path / "w").iterdir() if f.name.startswith("part-"))
    content = max((f.read_bytes() for f in archives), key=len)
    assert content[:4] == b"\x5d\x2a\x4d\x18"  # the dictionary comes first
    middle = len(content) * 3 // 4
    for broken in (content[:-20], content[:middle] + b"damaged" + content[middle + 7 :]):
        with pytest.raises(ArchiveError):
            list(read_archive(broken))


def test_archives_of_other_crawlers_are_read():
    """A made-up response as crawlers store it: HTTP headers, a digest in base 32, and a compressed dictionary."""
    body = b"<html>Hello</html>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body

    def record(digest):
        head = ["WARC/1.0", "WARC-Type: response", "WARC-Record-ID: <urn:uuid:1>", "Content-Type: application/http; msgtype=response",
                f"WARC-Payload-Digest: {digest}", f"Content-Length: {len(block)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    words = zstandard.train_dictionary(2048, [record(f"sha1:{i}") + prose(random.Random(i), 50).encode() for i in range(200)])
    packed = zstandard.ZstdCompressor().compress(words.as_bytes())
    writer = zstandard.ZstdCompressor(dict_data=words)
    base32 = base64.b32encode(hashlib.sha1(body).digest()).decode()

    def archive(digest):
        return struct.pack("<II", 0x184D2A5D, len(packed)) + packed + writer.compress(record(digest))

    for digest, want in ((f"sha1:{base32}", hashlib.sha1(body).hexdigest()), ("md5:unchecked", "md5:unchecked")):
        (found,) = read_archive(archive(digest))
        assert (found["payload"], found["payload_digest"], found["payload_bytes"]) == (body, want, len(body))
    for wrong in (f"sha1:{base32[::-1]}", "sha1:" + "1" * 32):
        with pytest.raises(ArchiveError):
            list(read_archive(archive(wrong)))


@pytest.mark.parametrize("common, one, other", [(4, 1, 0), (8, 1, 1), (8, 0, 2), (12, 0, 3), (12, 1, 2), (16, 2, 2), (40, 5, 5)])
def test_sets_at_the_limit_of_similarity_share_a_key(common, one, other):
    """Sets of random shingles, built so that exactly 80 per cent of their union is common."""
    pairs, rng = 20_000, np.random.default_rng(common + other)
    shingles = rng.integers(0, 1 << 63, (pairs, common + one + other), dtype=np.uint64)

    def keys(sets):
        values, first = sets.reshape(-1), np.arange(pairs + 1) * sets.shape[1]
        reduced, owner = reduced_keys(values, first, 80)
        bands = min_max_bands(values, first, 11)
        return pd.DataFrame({"set": np.concatenate([owner, np.repeat(np.arange(pairs), bands.shape[1])]),
                             "key": np.concatenate([reduced, bands.reshape(-1)])})

    shared = keys(shingles[:, : common + one]).merge(keys(np.delete(shingles, np.s_[common : common + one], axis=1)))
    assert shared["set"].nunique() == pairs


def test_mix_reaches_its_targets_without_overusing_any_document(spark, documents, tmp_path):
    rnd = random.Random(6)
    texts = [*ODD, *(prose(rnd, rnd.randint(1, 200)) for _ in range(600))]
    docs = documents(texts, [None if i % 7 == 0 else "big" if i % 3 else f"s{i % 5}" for i in range(len(texts))])
    rows = mix_sources(docs.withColumn("taken", F.lit(-1)), f"{tmp_path}/a").collect()
    assert len(rows) == len(texts)
    assert all(r["size"] == len((r["text"] or "").split()) and 0 <= r["taken"] <= 2 * r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for source, target in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert target <= 2 * sum(r["size"] for r in own) + 1e-6
        assert sum(r["taken"] for r in own) == pytest.approx(target, rel=0.03)
    assert mix_sources(docs.limit(0), f"{tmp_path}/b").count() == 0


def test_small_sources_of_a_mix_get_their_words_and_places(spark, documents, tmp_path):
    rnd = random.Random(7)
    texts = [prose(rnd, 100) for _ in range(1500)] + [prose(rnd, 5) for _ in range(120)]
    docs = documents(texts, ["big" if i % 3 else "large" for i in range(1500)] + [f"s{i % 40}" for i in range(120)])
    rows = mix_sources(docs, str(tmp_path)).collect()
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
        assert len(r["places"]) == -(-r["taken"] // r["size"]) and all(0 <= p <= 1 for p in r["places"])
    assert len(by_source) == 42
    for own in by_source.values():
        assert sum(r["taken"] for r in own) == math.ceil(own[0]["target"])
    for source in ("big", "large"):  # every stretch has its part
        places = [p for r in by_source[source] for p in r["places"]]
        for end in (0.1, 0.35, 0.8):
            assert sum(p < end for p in places) == pytest.approx(end * len(places), abs=5)


def test_mix_takes_the_blocks_that_its_schedule_names(spark, documents, tmp_path):
    """Against a plain walk over the slots, with every source's words as one list."""
    rnd = random.Random(9)
    texts = [prose(rnd, rnd.randint(0, 40)) for _ in range(300)] + [None, "same words", "same words", prose(rnd, 3000)]
    docs = documents(texts, ["big" if i % 3 else None if i % 2 else f"s{i % 5}" for i in range(len(texts))])
    rows = mix_sources(docs, str(tmp_path)).withColumn("key", F.xxhash64(F.lit(23), "doc_id", "text")).collect()
    block = round(sum({r["source"]: r["target"] for r in rows}.values()) ** (1 / 3))
    blocks = {}
    for source in sorted({r["source"] for r in rows}, key=lambda s: (s is None, s)):
        own = sorted((r for r in rows if r["source"] == source), key=lambda r: r["key"])
        words = [(r["doc_id"], at) for r in own for at in range(r["size"])]
        words = (words * 2)[: math.ceil(own[0]["target"])]
        blocks[source] = [words[at : at + block] for at in range(0, len(words), block)]
    line = [source for source, own in blocks.items() for _ in own]
    order, bits = [], 16
    for slot in range(1 << bits):
        point = int(f"{slot:0{bits}b}"[::-1], 2)
        if point < len(line):
            order.append(blocks[line[point]].pop(0))
    taken = Counter(doc for words in order for doc, _ in words)
    assert {r["doc_id"]: r["taken"] for r in rows} == {r["doc_id"]: taken[r["doc_id"]] for r in rows}
    places = {}
    for number, words in enumerate(order):
        for doc, at in words:
            if at == 0:
                places.setdefault(doc, []).append(number)
    found = sorted({p for r in rows for p in r["places"]})
    held = sorted({n for numbers in places.values() for n in numbers})
    assert {r["doc_id"]: [held[found.index(p)] for p in r["places"]] for r in rows if r["places"]} == places


def test_nearest_vectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[50:80] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors(table, table.where("vec_id % 50 = 0"), f"{tmp_path}/a", top=10).collect()
    exact, found = vectors.astype(float), 0
    for query in range(0, 3000, 50):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        want = np.lexsort((np.arange(3000), -scores.round(9)))[:10]
        own = sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])
        assert np.allclose([r["score"] for r in own], scores[[r["vec_id"] for r in own]])
        found += len({r["vec_id"] for r in own} & set(want.tolist()))
    assert found >= 0.9 * 600
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == 0] == list(range(50, 60))
    assert nearest_vectors(table.limit(0), table, f"{tmp_path}/b").count() == 0


def test_licenses(documents):
    texts = [*ODD, "Released under the MIT\nLicense. under the mit license", "the license of MIT, under", "GNU General Public License",
             "CC BY-NC 4.0", "Apache Software License, Version 2", "limit apachelicense"]
    got = {r["doc_id"]: r for r in find_licenses(documents(texts)).collect()}
    places = {i: [tuple(p) for p in r["places"]] for i, r in got.items() if r["places"]}
    assert places == {9: [("mit", 1), ("mit", 5)], 12: [("cc-by-nc", 0)]}
    labels = {i: [m["label"] for m in r["matches"]] for i, r in got.items() if r["matches"]}
    assert labels == {9: ["mit"], 10: ["mit"], 11: ["gpl"], 12: ["cc-by-nc"], 13: ["apache-2"]}
    assert got[0]["n_words"] == 0 and got[6]["n_words"] == 1


def test_licenses_by_notice_other_names_and_own_templates(documents):
    rnd = random.Random(8)
    notice = template_words(license_texts.MIT)
    changed = " ".join("xx" if i % 12 == 5 else w for i, w in enumerate(notice))
    apart = f" {prose(rnd, 300)} ".join(" ".join(notice[i : i + 20]) for i in range(0, len(notice), 20))
    texts = [f"{prose(rnd, 500)}\n{license_texts.MIT}\n{prose(rnd, 500)}", changed, apart, "# MIT License", "Apache-2.0 license",
             license_texts.MIT_GRANT, license_texts.BSD, "To be shared by members of the club only"]
    found = {r["doc_id"]: {m["label"]: m["containment"] for m in r["matches"]} for r in find_licenses(documents(texts)).collect()}
    assert [sorted(found[i]) for i in range(8)] == [["mit"], ["mit"], [], ["mit"], ["apache-2"], ["mit"], ["bsd"], []]
    assert found[0] == {"mit": 1.0} and 0.8 <= found[1]["mit"] < 1
    club = find_licenses(documents(texts), {"club": ["Shared by members of this club only."]}).collect()
    assert {r["doc_id"]: [tuple(m) for m in r["matches"]] for r in club if r["matches"]} == {7: [("club", 6 / 7)]}


def test_license_words_match_brute_force(documents):
    rnd = random.Random(3)
    template = "a b c d e f g a b a".split()
    texts = [" ".join(rnd.choice("abcdefgxy") for _ in range(rnd.randint(0, 40))) for _ in range(200)]
    got = {r["doc_id"]: r["matches"] for r in find_licenses(documents(texts), {"t": [" ".join(template)]}).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        most = max((len(set(words[k : k + 13]) & set(template)) for k in range(len(words))), default=0)
        assert [m["containment"] for m in got[i]] == ([most / 7] if most >= 6 else [])


def test_license_blocks_match_brute_force(documents):
    rnd = random.Random(4)
    template, reach, least = "a b c d e f".split(), 8, 5
    texts = [" ".join(rnd.choice("abcdefxyz") for _ in range(rnd.randint(0, 60))) for _ in range(200)]
    got = {r["doc_id"]: r["blocks"] for r in find_licenses(documents(texts), {"t": [" ".join(template)]}).collect()}
    for i, text in enumerate(texts):
        words, expected = text.split(), []
        for begin in range(1 - reach, len(words)):
            block = range(max(begin, 0), min(begin + reach, len(words)))
            inside = [k for k in block if words[k] in template and words[k] not in words[block[0] : k]]
            held = len(inside)
            if held < least:
                continue
            if expected and inside[0] <= expected[-1][1]:
                expected[-1] = expected[-1][0], max(expected[-1][1], inside[-1]), max(expected[-1][2], held)
            else:
                expected.append((inside[0], inside[-1], held))
        assert [(b["first_word"], b["last_word"], round(b["containment"] * 6)) for b in got[i]] == expected


def test_more_specific_licenses_win(documents):
    names = {
        "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
        "Creative Commons Attribution 4.0 International": ["cc-by"],
        "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
        "the GNU Lesser General Public License": ["lgpl"],
        "the GNU General Public License": ["gpl"],
        license_texts.GPL: ["gpl"],
        license_texts.LGPL: ["lgpl"],
        license_texts.AGPL: ["agpl"],
        license_texts.CC_BY: ["cc-by"],
        license_texts.CC_BY_NC: ["cc-by-nc"],
        "GNU General Public License, and for the library " + "x " * 20 + "GNU Lesser General Public License": ["gpl", "lgpl"],
    }
    found = {r["doc_id"]: sorted(m["label"] for m in r["matches"]) for r in find_licenses(documents(list(names))).collect()}
    assert [found[i] for i in range(len(names))] == list(names.values())
