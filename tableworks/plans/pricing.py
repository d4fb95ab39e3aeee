"""Prices and discounts: a price list with one price per day, and discounts shared out in whole cents."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.operators.changes import assign_identity
from tableworks.operators.differences import repeat_rows
from tableworks.operators.periods import one_value_per_day
from tableworks.plans.output import save_result
from tableworks.session import new_run_dir
from tableworks.sources.parquet import read_tables, write_table
from tableworks.spec import PRICELIST


# ---------------------------------------------------------------- pricelist_without_overlaps

def run_pricelist_without_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the price list so that every product has at most one price on any day.

    Of several prices valid on a day the one that started last counts, then the highest ``price_id``.
    New ids follow product and date.
    """
    (prices,) = read_tables(spark, source_dir, "pricelist")
    periods = one_value_per_day(prices, ["product_id"], "price", "date_from", "date_to", ["date_from", "price_id"])
    placed = write_table(periods.orderBy("product_id", "date_from").withColumn("place", F.monotonically_increasing_id()),
                         f"{new_run_dir(spark, 'pricelist_without_overlaps')}/periods")
    numbered = assign_identity(placed, "price_id", 0, place="place")
    return save_result(spark, "pricelist_without_overlaps", numbered.select(*PRICELIST.column_names))


PRICELIST_WITHOUT_OVERLAPS_SQL = """
WITH v AS (SELECT *, COALESCE(date_to + 1, DATE '9999-12-31') AS after FROM pricelist
           WHERE price IS NOT NULL AND product_id IS NOT NULL AND date_from IS NOT NULL
             AND (date_to IS NULL OR date_to >= date_from)),
     d AS (SELECT product_id, date_from AS day FROM v UNION SELECT product_id, after FROM v),
     w AS (SELECT d.product_id, d.day, max({'f': v.date_from, 'i': v.price_id, 'p': v.price}).p AS price
           FROM d LEFT JOIN v ON v.product_id = d.product_id AND v.date_from <= d.day AND d.day < v.after GROUP BY ALL),
     c AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY day) AS before FROM w),
     e AS (SELECT product_id, price, day AS date_from, lead(day) OVER (PARTITION BY product_id ORDER BY day) AS next
           FROM c WHERE price IS DISTINCT FROM before)
SELECT row_number() OVER (ORDER BY product_id, date_from) AS price_id, product_id, price, date_from,
       CASE WHEN next < DATE '9999-12-31' THEN next - 1 END AS date_to
FROM e WHERE price IS NOT NULL
"""


# ---------------------------------------------------------------- spread_order_discount

def spread_discount(lines: DataFrame, discount: Decimal = Decimal("10.00")) -> DataFrame:
    """Share ``discount`` per order over its lines by value, in whole cents that add up exactly.

    A line's value is price times quantity, NULL or negative ones counting as 0; an order worth less than the
    discount gets its value, truncated to cents. Shares are truncated, and the cents still missing go to the lines
    that lost most, one each; among equals to the lower product, price and quantity.

    Identical lines are counted before they move, not told apart. All that an order's lines must know of each other
    comes from windows over the order, so its lines meet once. A line without a product gets no missing cent.
    """
    line = ["order_id", "product_id", "unit_price", "quantity"]
    most = int(discount * 100)
    # Moved to their order before anything is computed, as Spark would move what the windows sum as well.
    counted = lines.where("order_id IS NOT NULL").groupBy(*line).agg(F.count("*").alias("n")).repartition("order_id")
    in_order = Window.partitionBy("order_id")
    worth = F.greatest(F.coalesce(F.col("unit_price") * F.col("quantity"), F.lit(0)), F.lit(0)).cast("decimal(25,4)")
    valued = counted.withColumn("total", F.sum(worth * F.col("n")).over(in_order).cast("decimal(32,4)")).withColumn(
        "cents", F.least(F.floor(F.col("total") * 100), F.lit(most)).cast("int"))
    # Divided as whole numbers of 0.0001, so nothing is rounded.
    total, worth = [(c * 10000).cast("decimal(38,0)") for c in (F.col("total"), worth)]
    due = valued.select(*line, "n", "cents", total.alias("total"), (F.col("cents") * worth).cast("decimal(38,0)").alias("due"))
    shares = due.select(*line, "n", "cents", F.when(F.col("total") > 0, F.expr("due div total")).otherwise(0).alias("share"),
                        F.when(F.col("total") > 0, F.col("due") % F.col("total")).otherwise(0).alias("lost"))
    ranked = in_order.orderBy(F.col("lost").desc(), "product_id", "unit_price", "quantity")
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    missing = F.col("cents") - F.sum(F.col("share") * F.col("n")).over(whole)
    before = F.coalesce(F.sum("n").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    raised = shares.select(*line, "n", "share", F.when(F.col("product_id").isNotNull(), missing - before).alias("raised"))
    copies = repeat_rows(raised, F.col("n"), "copy")
    cents = F.col("share") + F.when(F.col("copy") <= F.col("raised"), 1).otherwise(0)
    return copies.select(*line, (cents / 100).cast("decimal(10,2)").alias("discount"))


def run_spread_order_discount(spark: SparkSession, source_dir: str, discount: Decimal = Decimal("10.00")) -> DataFrame:
    (lines,) = read_tables(spark, source_dir, "order_details")
    return save_result(spark, "spread_order_discount", spread_discount(lines, discount))


SPREAD_ORDER_DISCOUNT_SQL = """
WITH v AS (SELECT *, greatest(COALESCE(CAST(unit_price * 10000 AS HUGEINT) * quantity, 0), 0) AS worth FROM order_details),
     t AS (SELECT *, SUM(worth) OVER (PARTITION BY order_id) AS total FROM v),
     c AS (SELECT *, CAST(least(total // 100, 1000) AS HUGEINT) AS cents FROM t),
     s AS (SELECT *, CASE WHEN total > 0 THEN cents * worth // total ELSE 0 END AS share,
                  CASE WHEN total > 0 THEN cents * worth % total ELSE 0 END AS lost FROM c),
     r AS (SELECT *, cents - SUM(share) OVER (PARTITION BY order_id) AS missing, row_number() OVER (
                  PARTITION BY order_id ORDER BY lost DESC, product_id, unit_price, quantity) AS place FROM s)
SELECT order_id, product_id, unit_price, quantity,
       CAST((share + CASE WHEN place <= missing THEN 1 ELSE 0 END) / 100.0 AS DECIMAL(10, 2)) AS discount
FROM r
"""
