"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.sources.parquet import write_table


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; ``root`` is the component's smallest node.

    Each step hangs every node's neighbours below the smallest of them, first
    the larger neighbours and then the smaller ones, until nothing moves. The
    number of steps grows with the logarithm of the longest path. Every step's
    edges are written under ``folder``, so a lost executor costs one step.
    """
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root")
    down = write_table(down.distinct(), f"{folder}/links-0")
    state = _fingerprint(down)
    for step in count(1):
        moved = write_table(_small_star(_large_star(down)).distinct(), f"{folder}/links-{step}")
        before, state = state, _fingerprint(moved)
        if state == before:
            break
        down = moved
    roots = down.select(F.col("root").alias("node"), "root").distinct()
    return down.unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours move below its smallest neighbour, itself included."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    # The larger neighbours of ``root`` are the nodes that hang below it.
    return (
        links.join(least.withColumnRenamed("node", "root"), "root", "left")
        .select("node", F.coalesce("least", "root").alias("root"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours move below the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    smaller = links.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return smaller.unionByName(least.withColumnRenamed("least", "root"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
