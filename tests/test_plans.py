"""Plan shapes that keep the jobs parallel at scale."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from tableworks.operators.changes import assign_identity
from tableworks.operators.relational import global_moving_sum, not_in_split
from tableworks.plans import reports
from tableworks.sources.parquet import read_tables


def executed_plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def test_not_in_uses_no_null_aware_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        customers, orders = read_tables(spark, data_dir("sf0.001"), "customers", "sales_orders")
        _, remaining = not_in_split(customers, "customer_id", orders, "customer_id")
        plan = remaining._jdf.queryExecution().executedPlan().toString()
        remaining.count()
        assert "BroadcastNestedLoopJoin" not in plan
        assert "isNullAwareAntiJoin=true" not in plan and "BroadcastHashJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_moving_sum_single_partition_step_sees_only_bucket_tails(spark):
    (lines,) = read_tables(spark, data_dir("sf0.001"), "order_details")
    out = reports.moving_sales(lines)
    plan = out._jdf.queryExecution().executedPlan().toString()
    single = plan.split("Exchange SinglePartition")[1]
    # Below the one single-partition exchange there is a map-side top-k per bucket.
    assert "WindowGroupLimit" in single.split("Exchange hashpartitioning")[0] or "WindowGroupLimit" in single
    assert plan.count("Exchange SinglePartition") == 1


def test_identity_offsets_come_from_per_partition_counts(spark):
    rows = spark.range(0, 500, numPartitions=5)
    keyed = assign_identity(rows, "k", 0)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange SinglePartition" in plan  # the small table of counts, one row per partition
    assert "monotonically_increasing_id" in plan


def test_flagship_date_range_reaches_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # print pushed filters in full
    try:
        tables = read_tables(spark, data_dir("sf0.001"), "employees", "sales_orders", "customers", "order_details")
        plan = executed_plan(reports.employee_customer_volume(*tables))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(order_date,1997-01-01T00:00)" in plan
    assert "LessThan(order_date,1998-01-01T00:00)" in plan


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 3), st.one_of(st.none(), st.integers(-9, 9))),
             min_size=0, max_size=40),
    st.integers(1, 6),
    st.integers(1, 5),
)
def test_moving_sum_does_not_depend_on_partitioning(spark, rows, parts, rows_per_bucket):
    df = spark.createDataFrame(rows, "o long, p long, v long").repartition(parts)
    got = global_moving_sum(df, "v", ["o", "p", "v"], 2, "m", rows_per_piece=rows_per_bucket)
    want = df.withColumn("m", F.sum("v").over(Window.orderBy("o", "p", "v").rowsBetween(-2, 0)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=12),
    st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=8),
)
def test_not_in_split_partitions_the_input(spark, parents, children):
    p = spark.createDataFrame([(x,) for x in parents], "id long").repartition(random.randint(1, 4))
    c = spark.createDataFrame([(x,) for x in children], "ref long")
    true_rows, other = not_in_split(p, "id", c, "ref")
    got_true = sorted((r[0] for r in true_rows.collect()), key=str)
    got_other = sorted((r[0] for r in other.collect()), key=str)
    if not children:
        want_true = parents
    elif any(x is None for x in children):
        want_true = []
    else:
        want_true = [x for x in parents if x is not None and x not in children]
    want_other = list(parents)
    for x in want_true:
        want_other.remove(x)
    assert got_true == sorted(want_true, key=str)
    assert got_other == sorted(want_other, key=str)
