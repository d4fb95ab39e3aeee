"""Pairs that belong together: companies entered twice under similar names, and products ordered together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.plans.output import save_result
from tableworks.session import new_run_dir
from tableworks.sources.parquet import read_tables, write_table


# ---------------------------------------------------------------- similar_company_names

def _without(text: Column, place: Column) -> Column:
    """``text`` less the character at ``place``, from 1; all of it for place 0."""
    return F.when(place == 0, text).otherwise(
        F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.char_length(text))))


def _at(place: Column) -> Column:
    """The character of ``text`` at ``place``, from 1; empty beyond its end."""
    return F.substring("text", place, F.lit(1))


def similar_names(names: DataFrame, name: str, folder: str) -> DataFrame:
    """Pairs of different values of ``name`` that one or two inserted, deleted or replaced characters turn into
    each other, as ``name_a`` (the lesser), ``name_b`` and ``distance``.

    Two such names become equal once up to two characters are deleted from each, so names meet in a join
    on what deletions leave of them, and only those that meet are measured. Each name has about half its length squared
    such keys, made one deletion at a time. Values of ``name`` must differ; they are numbered and kept in ``folder``.
    """
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = write_table(names.select(F.monotonically_increasing_id().alias("id"), F.col(name).alias("name")), folder)
    # Often several deletions leave the same text. Just one of them takes no character equal to the next one that stays,
    # and only that one is made, so a name's keys differ without being compared.
    cut, then = F.col("cut"), F.col("then")
    places = F.sequence(F.lit(1), F.char_length("text"))
    texts = numbered.repartition(tasks).select("id", F.col("name").alias("text")).withColumn(
        "ends", F.filter(places, lambda place: _at(place) != _at(place + 1)))
    once = texts.withColumn("cut", F.explode(F.sequence(F.lit(0), F.char_length("text")))).select(
        "id", "cut", "ends", ((cut == 0) | (_at(cut) != _at(cut + 1))).alias("apart"), (_at(cut) != _at(cut + 2)).alias("joined"),
        _without(F.col("text"), cut).alias("text"))
    # A second deletion lies after the first, so each pair of places is tried once.
    later = F.filter("ends", lambda place: (cut > 0) & (place > cut))
    twice = once.withColumn("then", F.explode(F.concat(F.array(F.lit(0)), later))).where(
        F.when(then == cut + 1, F.col("joined")).otherwise(F.col("apart")))
    keys = twice.select("id", F.xxhash64(_without(F.col("text"), F.greatest(then - 1, F.lit(0)))).alias("key"))
    # Most keys have one name only and go before the join. Joined by their number of names too, the others move once more,
    # and both sides of the join read that.
    shared = keys.withColumn("names", F.count("*").over(Window.partitionBy("key"))).where("names > 1")
    # Keys are hundreds of times the names that Spark judges their size by, so a broadcast of them is ruled out.
    met = shared.alias("a").join(shared.alias("b").hint("merge"), (F.col("a.key") == F.col("b.key"))
                                 & (F.col("a.names") == F.col("b.names")) & (F.col("a.id") < F.col("b.id")))
    pairs = met.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct()
    named = pairs.join(numbered.select(F.col("id").alias("id_a"), F.col("name").alias("a")), "id_a").join(
        numbered.select(F.col("id").alias("id_b"), F.col("name").alias("b")), "id_b")
    distance = F.levenshtein("a", "b", 2)  # -1 beyond 2
    return named.select(F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b"),
                        distance.alias("distance")).where("distance > 0")


def run_similar_company_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies probably entered twice, with the number of customers under each name; case and outer spaces don't count."""
    (customers,) = read_tables(spark, source_dir, "customers")
    root = new_run_dir(spark, "similar_company_names")
    names = write_table(customers.groupBy(F.upper(F.trim("company_name")).alias("name")).agg(F.count("*").alias("customers"))
                        .where("name <> ''"), f"{root}/names")
    counts = [names.select(F.col("name").alias(f"name_{x}"), F.col("customers").alias(f"customers_{x}")) for x in "ab"]
    found = similar_names(names, "name", f"{root}/numbered").join(counts[0], "name_a").join(counts[1], "name_b")
    return save_result(spark, "similar_company_names",
                       found.select("name_a", "name_b", "distance", "customers_a", "customers_b"))


# ---------------------------------------------------------------- products_bought_together

def products_bought_together(lines: DataFrame) -> DataFrame:
    """Orders that hold both products of a pair, and how much more often than by chance (``lift``, 1 being chance)."""
    held = lines.select("order_id", "product_id").distinct()
    products = held.groupBy("product_id").agg(F.count("*").alias("n"))
    n_orders = held.agg(F.count_distinct("order_id")).scalar()
    together = (
        held.select("order_id", F.col("product_id").alias("product_a"))
        .join(held.select("order_id", F.col("product_id").alias("product_b")), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    )
    return (
        together.join(products.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(products.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
        .select("product_a", "product_b", "orders_together",
                (F.col("orders_together").cast("double") * n_orders / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
    )


def run_products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    (lines,) = read_tables(spark, source_dir, "order_details")
    return save_result(spark, "products_bought_together", products_bought_together(lines))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
     p AS (SELECT product_id, COUNT(*) AS n FROM h GROUP BY 1),
     t AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
           FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT t.*, orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM h) / (a.n::DOUBLE * b.n) AS lift
FROM t JOIN p a ON a.product_id = product_a JOIN p b ON b.product_id = product_b
"""
