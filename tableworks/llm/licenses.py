"""Licence notices in texts: every block of words that contains most words of a template.

An exact set-similarity search. All known words are ordered from the globally
rarest to the most frequent. A block that contains enough of a template's words
must contain one of its first few (the prefix), and the text must know enough
words from there on (the position). Only such texts are searched for blocks,
which are no longer than the template allows (the length). Everything is a
column expression on the row, so nothing is shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.license_texts import TEMPLATES
from tableworks.sources.parquet import scan_table, table_path

# Phrases whose places are reported, recognised word by word.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
CONTAINMENT = 0.8
BLOCK = "struct<first:int,last:int,found:int>"

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWERED = str.maketrans(UPPER, LOWER)


def template_words(text: str) -> list[str]:
    """The words of a template, split and lowered as those of the texts are."""
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", text.translate(LOWERED))


def word_frequencies(docs: DataFrame, words: list[str], text_column: str = "text") -> dict[str, int]:
    """How often each of ``words`` occurs in all texts."""
    every = docs.select(F.explode(F.regexp_extract_all(text_column, F.lit(WORD), F.lit(0))).alias("word"))
    counts = every.select(F.lower("word").alias("word")).where(_is_in(F.col("word"), words)).groupBy("word").count()
    return dict.fromkeys(words, 0) | {r["word"]: r["count"] for r in counts.collect()}  # one row per given word


def _is_in(word: Column, words: list[str]) -> Column:
    return word.isin(*words)


def _template_table(split: list[tuple[str, list[str]]], rank: dict[str, int]) -> Column:
    """The templates as an array, each with what its search needs.

    ``wider`` holds the templates of other labels that have all of its words and more.
    """
    sets = [set(words) for _, words in split]
    rows = []
    for number, (label, words) in enumerate(split):
        ordered = sorted(sets[number], key=rank.__getitem__)
        least = math.ceil(CONTAINMENT * len(ordered))
        wider = [k for k, (other, _) in enumerate(split) if other != label and sets[number] < sets[k]]
        fields = {
            "number": number,
            "label": label,
            "words": ordered,
            "prefix": ordered[: len(ordered) - least + 1],
            "least": least,
            "reach": math.ceil(len(words) / CONTAINMENT),  # longer blocks hold too many other words
        }
        wider_column = F.array(*map(F.lit, wider)).cast("array<int>").alias("wider")
        rows.append(F.struct(*(F.lit(value).alias(name) for name, value in fields.items()), wider_column))
    return F.array(*rows)


def _may_match(template: Column) -> Column:
    """Whether ``held``, the text's known words from rarest to most frequent, can hold enough of the template."""
    rarest = F.get(F.array_intersect(template["prefix"], F.col("held")), F.lit(0))
    after = F.size("held") - F.array_position("held", rarest) + 1
    enough = F.size(F.array_intersect(template["words"], F.col("held"))) >= template["least"]
    return F.coalesce(after >= template["least"], F.lit(False)) & enough


def _blocks(template: Column) -> Column:
    """Every stretch of the text made of blocks that hold enough distinct words of the template.

    A word at ``at`` is in all blocks that begin less than a block's length before it. Counted only
    for those that begin after the same word's place before, it counts once a block. Going through
    the beginnings in order, words enter and leave, and those now inside are the block's.
    """

    def steps(own: Column) -> Column:
        def of_hit(hit: Column, i: Column) -> Column:
            before = F.get(own, i - 1)
            first = hit["at"] - template["reach"] + 1
            first = F.when(before["word"] == hit["word"], F.greatest(first, before["at"] + 1)).otherwise(first)
            return F.array(_step(first, 1, hit["at"]), _step(hit["at"] + 1, -1, hit["at"]))

        return F.sort_array(F.flatten(F.transform(own, of_hit)))

    def add(state: Column, step: Column) -> Column:
        # A block is complete when a word leaves after others have entered.
        complete = (step["change"] < 0) & state["grown"] & (state["inside"] >= template["least"])
        open_block = state["block"]
        apart = open_block.isNull() | (step["hit"] > open_block["last"])
        block = _block(
            F.when(apart, step["hit"]).otherwise(open_block["first"]),
            state["last"],
            F.when(apart, state["inside"]).otherwise(F.greatest(open_block["found"], state["inside"])),
        )
        return F.struct(
            (state["inside"] + step["change"]).alias("inside"),
            (step["change"] > 0).alias("grown"),
            F.greatest(state["last"], step["hit"]).alias("last"),
            F.when(complete, block).otherwise(open_block).alias("block"),
            F.when(complete & apart, F.concat(state["done"], F.array(open_block))).otherwise(state["done"]).alias("done"),
        )

    none = F.lit(None).cast(BLOCK)
    zero = F.struct(
        F.lit(0).alias("inside"), F.lit(False).alias("grown"), F.lit(-1).alias("last"), none.alias("block"),
        F.array().cast(f"array<{BLOCK}>").alias("done"),
    )

    def found(own: Column) -> Column:
        return F.aggregate(steps(own), zero, add, lambda s: F.array_compact(F.concat(s["done"], F.array(s["block"]))))

    def named(block: Column) -> Column:
        share = block["found"] / F.size(template["words"])
        return F.struct(template.alias("template"), block.alias("block"), share.alias("containment"))

    own = F.sort_array(F.filter("hits", lambda h: F.array_contains(template["words"], h["word"])))
    # An array of one element evaluates the sorted hits once for all uses.
    return F.transform(F.flatten(F.transform(F.array(own), found)), named)


def _block(first: Column, last: Column, found: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"), found.alias("found"))


def _step(at: Column, change: int, hit: Column) -> Column:
    return F.struct(at.alias("at"), F.lit(change).alias("change"), hit.alias("hit"))


def _most_specific(found: Column) -> Column:
    """``found`` without blocks that a template of another label explains better.

    Of two templates at one place, one having all words of the other and more, the wider one
    stands if any of its further words are there, and else the narrower one.
    """

    def stands(match: Column) -> Column:
        def better(other: Column) -> Column:
            block, its = match["block"], other["block"]
            meet = (its["first"] <= block["last"]) & (block["first"] <= its["last"])
            wider = F.array_contains(match["template"]["wider"], other["template"]["number"])
            narrower = F.array_contains(other["template"]["wider"], match["template"]["number"])
            return meet & ((wider & (its["found"] > block["found"])) | (narrower & (its["found"] >= block["found"])))

        return ~F.exists(found, better)

    return F.filter(found, stands)


def _literals(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _places(label: str, phrase: list[str], rarest: str) -> Column:
    """``label`` and first word, from 0, of every place where the words of ``phrase`` stand one after the other."""
    starts = F.transform(F.filter("hits", lambda h: h["word"] == rarest), lambda h: h["at"] - phrase.index(rarest))
    whole = F.array(*map(F.lit, phrase))
    exact = F.filter(starts, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(phrase)) == whole))
    return F.transform(exact, lambda s: F.struct(F.lit(label).alias("label"), s.cast("bigint").alias("word")))


def find_licenses(
    docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, text_column: str = "text"
) -> DataFrame:
    """``docs`` with the licence notices of each text.

    ``templates`` has, for every label, the texts that stand for it: whole notices or names.
    Adds ``n_words``; ``places`` (``label`` and first word of every phrase in :data:`PHRASES`);
    ``blocks`` (``label``, ``first_word``, ``last_word`` and ``containment`` of every block that holds at
    least :data:`CONTAINMENT` of a template's words, in any order); and ``matches`` (``label`` and highest
    ``containment`` of every label with a block). Words are numbered from 0 and compared with ASCII
    letters in lower case. A block begins at its first template word and ends where the last of its
    different ones first stands; overlapping blocks of one template are one. Where one template has all words of another and more, as the Lesser GPL has those
    of the GPL, only the better one counts.

    A null or empty text has no words, places, blocks or matches. Input columns named like the added
    ones, or ``words``, ``held``, ``hits`` and ``found``, are replaced.
    """
    phrases = {label: template_words(text) for label, text in PHRASES.items()}
    split = [(label, words) for label, texts in templates.items() for words in map(template_words, texts) if words]
    known = sorted({w for words in [*phrases.values(), *(words for _, words in split)] for w in words})
    frequency = word_frequencies(docs, known, text_column)

    known.sort(key=lambda w: (frequency[w], w))
    rank = {word: at for at, word in enumerate(known)}
    none = F.array().cast("array<struct<label:string,first_word:bigint,last_word:bigint,containment:double>>")
    found = blocks = none
    if split:
        found = F.flatten(F.transform(F.filter(_template_table(split, rank), _may_match), _blocks))
        blocks = F.transform(_most_specific(F.col("found")), lambda m: F.struct(
            m["template"]["label"].alias("label"), m["block"]["first"].cast("bigint").alias("first_word"),
            m["block"]["last"].cast("bigint").alias("last_word"), m["containment"].alias("containment"),
        ))

    def best(label: Column) -> Column:
        own = F.filter("blocks", lambda b: b["label"] == label)
        return F.struct(label.alias("label"), F.array_max(F.transform(own, lambda b: b["containment"])).alias("containment"))

    labels = F.array(*map(F.lit, dict(split))).cast("array<string>")
    own = ("n_words", "places", "blocks", "matches", "words", "held", "hits", "found")
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    located = F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at")))
    places = [_places(k, words, min(words, key=rank.__getitem__)) for k, words in phrases.items()]
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in own]
    return (
        docs.select(*columns, words.alias("words"))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn("held", F.array_intersect(_literals(known), F.col("words")))
        .withColumn("hits", F.filter(located, lambda h: _is_in(h["word"], known)))
        .withColumn("places", F.concat(*places))
        .withColumn("found", found)
        .withColumn("blocks", blocks)
        .withColumn("matches", F.filter(F.transform(labels, best), lambda m: m["containment"].isNotNull()))
        .drop("words", "held", "hits", "found")
    )


def run_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document: places of the exact phrases, and all labels found."""
    docs = scan_table(spark, table_path(source_dir, "documents")).select("doc_id", "text")
    starts = F.transform("places", lambda p: p["word"])
    exact = F.transform("places", lambda p: p["label"])
    similar = F.transform("matches", lambda m: m["label"])

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return find_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(F.concat(exact, similar)).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )
