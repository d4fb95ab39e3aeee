"""How many different customers a country had over any period, from stored monthly summaries.

Distinct counts do not add up: a customer of May and June is one customer. Each month and country therefore
keeps a sketch of its customers (HyperLogLog), a few kilobytes whatever their number, and sketches can be merged.
The orders are read once, when their month is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.plans.output import save_result
from tableworks.session import new_run_dir
from tableworks.sources.parquet import read_tables, write_table

SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8 per cent


def monthly_customers(orders: DataFrame) -> DataFrame:
    """One sketch of the different customers per ship country and month; countries ignore case and outer spaces."""
    known = orders.dropna(subset=["order_date", "ship_country", "customer_id"])
    return known.groupBy(
        F.upper(F.trim("ship_country")).alias("ship_country"),
        (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month"),
    ).agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def active_customers(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Estimated different customers in each month with orders and the ``months - 1`` before it."""
    reached = summaries.withColumn("served", F.explode(F.sequence("month", F.col("month") + months - 1)))
    merged = reached.groupBy("ship_country", "served").agg(F.hll_union_agg("customers").alias("customers"))
    shown = summaries.select("ship_country", F.col("month").alias("served"))
    return merged.join(shown, ["ship_country", "served"], "left_semi").select(
        "ship_country", F.expr("served div 12").cast("int").alias("sales_year"),
        (F.col("served") % 12 + 1).cast("int").alias("sales_month"),
        F.hll_sketch_estimate("customers").cast("double").alias("active_customers"))


def run_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    (orders,) = read_tables(spark, source_dir, "sales_orders")
    summaries = write_table(monthly_customers(orders), f"{new_run_dir(spark, 'active_customers')}/summaries")
    return save_result(spark, "active_customers", active_customers(summaries))


# Exact numbers; the estimates lie within a few per cent of them.
EXACT_ACTIVE_CUSTOMERS_SQL = """
WITH o AS (SELECT DISTINCT upper(trim(ship_country, ' ')) AS ship_country, customer_id,
             year(order_date) * 12 + month(order_date) - 1 AS m FROM sales_orders
           WHERE order_date IS NOT NULL AND ship_country IS NOT NULL AND customer_id IS NOT NULL)
SELECT s.ship_country, CAST(s.m // 12 AS INTEGER) AS sales_year, CAST(s.m % 12 + 1 AS INTEGER) AS sales_month,
       COUNT(DISTINCT o.customer_id) AS customers
FROM (SELECT DISTINCT ship_country, m FROM o) s JOIN o ON o.ship_country = s.ship_country AND o.m BETWEEN s.m - 11 AND s.m
GROUP BY ALL
"""
