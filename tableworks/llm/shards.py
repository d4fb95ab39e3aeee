"""Shuffling a corpus into training shards.

Two passes, as for data larger than memory: every record goes to a bucket that
a seeded hash picks, each bucket being small enough for one task's memory; then
each bucket is shuffled by itself. One bucket after the other is a uniformly
random order of the whole corpus, which is cut into shards of equal row counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.sources.parquet import scan_table, table_path

BUCKET_BYTES = 32 << 20
ROW_BYTES = 256


def shuffle_into_shards(
    docs: DataFrame,
    shards: int = 40,
    seed: int = 17,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` in random order, as ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Shards differ by one row at most. The order depends on the ids, texts and ``seed`` alone,
    so a repeated run or a recomputed task gives the same shards. Choose ``bucket_bytes`` so
    that four times as much fits into a task's memory.

    Null ids and texts are values like any other. Rows that agree in id and text are
    interchangeable and share a bucket. An empty table gives an empty result. Input columns
    named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")))
    rows, text_bytes = docs.agg(F.count("*"), F.sum(F.octet_length(text_column))).first()
    buckets = max(1, math.ceil(((text_bytes or 0) + ROW_BYTES * rows) / bucket_bytes))

    key = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    bucket = F.pmod(key, F.lit(buckets)).cast("int").alias("bucket")
    scattered = (
        docs.select(bucket, key.alias("key"), F.struct("*").alias("record"))
        .repartitionById(buckets, "bucket")
        .sortWithinPartitions("key")
    )
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(F.collect_list("record"), seed).alias("records"))

    # One small row per bucket: where it begins in the order of the whole corpus.
    sizes = docs.select(bucket).groupBy("bucket").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("bucket")) - F.col("size")

    # Shard k holds the places from ceil(k * rows / shards) on.
    return (
        shuffled.join(F.broadcast(sizes.select("bucket", before.alias("begin"))), "bucket")
        .select("begin", F.posexplode("records").alias("at", "record"))
        .withColumn("place", F.col("begin") + F.col("at"))
        .withColumn("shard", F.expr(f"place * {shards} div {max(1, rows)}").cast("int"))
        .withColumn("slot", F.expr(f"place - (shard * {rows}L + {shards - 1}) div {shards}"))
        .select("record.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=k`` per shard; a file holds consecutive slots in order."""
    sharded.write.partitionBy("shard").parquet(path)


def run_sharding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document in 40 shards of equal row counts, with its size and checksum.

    A null text has no bytes: size 16 and checksum 0.
    """
    docs = scan_table(spark, table_path(source_dir, "documents")).select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(docs).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
