"""Mixing the sources of a corpus to target weights.

A schedule of slots decides which source gives the next block of words. Slot i stands at point i of the
van der Corput sequence, and the point falls into the part of the line that one source holds, as wide as its
target. Neighbouring points lie far apart, so every stretch of the mix, not only the whole, has the wanted
proportions. The slots of each source are ranked, and slot r takes block r of the source's shuffled words. All
blocks have the same number of words, but for the last of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.operators.changes import with_row_identity
from tableworks.session import new_run_dir
from tableworks.sources.parquet import scan_table, table_path, write_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
CELL_ROWS = 50_000
ROW = ("_file", "_row")  # tell rows apart
STRETCH_BITS = 16  # slots are numbered within stretches of 2^16


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from every source ``(source, source_size, rows)``.

    Sources, ordered by name with null last, weigh ``weights`` in turn and share ``share`` times
    all words. A target ends at ``most`` times its source's size; the rest goes to the others by
    weight. With sources ordered by size for weight, those that end early come first, so the
    level that all others reach follows from running sums.
    """
    by_name, by_room = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("room", "number")
    number = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    sources = (
        sources.withColumn("number", number)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("filled", F.sum("cap").over(by_room) - F.col("cap"))
        .withColumn("others", F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * share - F.col("filled")) / F.col("others"))
    )
    unfilled = F.when(F.col("level") <= F.col("room"), F.struct("room", "number"))
    level = F.min_by("level", unfilled).over(everything)
    target = F.least("cap", F.coalesce(level * F.col("weight"), "cap"))
    return sources.withColumn("target", target).select("number", "source", "source_size", "rows", "target")


def _bits_reversed(number: Column, bits: int) -> Column:
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("bigint")


def block_schedule(sources: DataFrame, most_blocks: int) -> DataFrame:
    """``(number, block, place)``: where in the mix, from 0 to 1, each block of each source stands.

    ``sources`` has ``number`` and ``blocks``, of which there are ``most_blocks`` at most. Whole numbers with their bits
    reversed are the points of the van der Corput sequence, and reversing a point again gives its slot. So
    every source looks up the slots of its own points.
    """
    bits = max(1, most_blocks.bit_length())
    held = sources.where("blocks > 0").select(
        "number", (F.sum("blocks").over(Window.orderBy("number")) - F.col("blocks")).alias("low"), "blocks")
    stretch = 1 << STRETCH_BITS
    starts = F.sequence(F.col("low"), F.col("low") + F.col("blocks") - 1, F.lit(stretch).cast("bigint"))
    parts = held.select("number", (F.col("low") + F.col("blocks")).alias("end"), F.explode(starts).alias("start"))
    points = F.explode(F.sequence("start", F.least(F.col("start") + stretch, "end") - 1))
    slots = (
        parts.repartition(1 + most_blocks // (16 * stretch), "start")
        .select("number", points.alias("point"))
        .select("number", _bits_reversed(F.col("point"), bits).alias("slot"))
        .withColumn("stretch", F.shiftright("slot", STRETCH_BITS))
    )
    counts = slots.groupBy("number", "stretch").agg(F.count("*").alias("slots"))
    before = F.sum("slots").over(Window.partitionBy("number").orderBy("stretch")) - F.col("slots")
    rank = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot")) - 1
    return (
        slots.withColumn("rank", rank)
        .join(counts.select("number", "stretch", before.alias("before")), ["number", "stretch"])
        .select("number", (F.col("before") + F.col("rank")).alias("block"), (F.col("slot") / (1 << bits)).alias("place"))
    )


def _placed(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Every document's place ``begin`` in the shuffled words of its source.

    The order is that of ``cell``, then ``key``. Running sums are taken within cells of bounded
    row counts, which are then set one after the other, so no source is one task's work.
    """
    cells = F.floor(F.col("rows") / CELL_ROWS) + 1
    sources = sources.withColumnRenamed("source", "of")
    dealt = sizes.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn("cell", F.pmod("key", cells))
    offsets = dealt.groupBy("number", "cell").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("number").orderBy("cell")) - F.col("words")
    ahead = Window.partitionBy("number", "cell").orderBy("key", "size", *ROW).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
        .join(offsets.select("number", "cell", before.alias("offset")), ["number", "cell"])
        .withColumn("begin", F.col("offset") + F.col("ahead"))
    )


def mix_sources(
    docs: DataFrame,
    folder: str,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    most: int = 2,
    seed: int = 23,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with the number of words that a weighted mix of their sources takes from each.

    Adds ``size`` (words of the text), ``source_size``, ``target`` (see :func:`source_targets`),
    ``taken`` (words in the blocks of the mix, repeats counted; never above ``most`` times the size) and ``places``
    (for every time the document is taken, where in the mix, from 0 to 1, the block with its first
    word stands; in ascending order). What a source gives adds up to its target, rounded up to whole words. Its words
    are taken in an order that ids, texts and ``seed`` decide, from the start again once all are
    taken. A block has about the cube root of all words. Tables of sizes are written to ``folder``, and
    so are ``docs`` if they don't come from files.

    A null text has no words, and of a text without words nothing is taken. Null is a source like
    any other. Rows that agree in all columns each count. An empty table gives an empty result.
    Input columns named like the added ones are replaced.
    """
    added = ["size", "source_size", "target", "taken", "places"]
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in added]
    docs = docs.select(*kept)
    rows, ids = with_row_identity(docs)
    if len(ids) == 1:  # not read from files: store the rows, so that each keeps its identity
        rows, ids = with_row_identity(write_table(docs, f"{folder}/rows"))
    file, row = ROW
    rows = rows.withColumn(file, F.xxhash64(ids[0])).withColumnRenamed(ids[1], row)

    sizes = rows.select(
        *ROW,
        F.col(source_column).alias("source"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("key"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    )
    sizes = write_table(sizes, f"{folder}/sizes")
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = write_table(source_targets(by_source, weights, share, most), f"{folder}/sources")
    total, count = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0)), F.count("*")).first()
    block = max(1, round(total ** (1 / 3)))
    sources = sources.withColumn("wanted", F.ceil("target")).withColumn("blocks", F.ceil(F.col("wanted") / block))
    slots = block_schedule(sources, int(total / block) + 2 * count)

    # A document's words, every time they are taken, lie in one block or in several that follow each other.
    # One of which nothing is taken gets a block that is in no slot.
    times = F.when((F.col("size") > 0) & (F.col("begin") < F.col("wanted")),
                   F.expr("sequence(0L, (wanted - 1 - begin) div source_size)"))
    no_block = F.array(-1 - F.pmod(F.xxhash64(*ROW), F.lit(1 << 40)))
    first, last = F.expr(f"start div {block}"), F.expr(f"(end - 1) div {block}")
    low, high = F.greatest("start", F.col("block") * block), F.least("end", (F.col("block") + 1) * block)
    pieces = (
        _placed(sizes, sources)
        .select("*", F.explode_outer(times).alias("time"))
        .withColumn("start", F.col("begin") + F.col("time") * F.col("source_size"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), "wanted"))
        .select("*", F.explode(F.when(F.col("time").isNotNull(), F.sequence(first, last)).otherwise(no_block)).alias("block"))
        .select(*ROW, "number", "block", "size", "source_size", "target", (high - low).alias("words"), (F.col("block") == first).alias("begins"))
    )
    mixed = pieces.join(slots, ["number", "block"], "left").groupBy(*ROW).agg(
        *(F.first(c).alias(c) for c in ("size", "source_size", "target")),
        F.coalesce(F.sum(F.when(F.col("place").isNotNull(), F.col("words"))), F.lit(0)).alias("taken"),
        F.sort_array(F.collect_list(F.when(F.col("begins"), F.col("place")))).alias("places"),
    )
    return rows.join(mixed, list(ROW)).select(*kept, *added)


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with the size and target of its source."""
    docs = scan_table(spark, table_path(source_dir, "documents"))
    mixed = mix_sources(docs.select("doc_id", "source", "text"), new_run_dir(spark, "source-mix"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
