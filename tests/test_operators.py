"""Operators on small rows built here, odd rows included (NULLs, ties, repeats)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tableworks.functions.expressions import gross_from_net, in_calendar_period, integer_average
from tableworks.operators.changes import (
    assign_identity,
    delete,
    delete_first_n,
    delete_one_max,
    insert,
    update,
    update_from,
)
from tableworks.operators.integrity import duplicate_rows, key_violations, null_counts, orphans, validate
from tableworks.operators.relational import global_moving_sum, not_in_split, rows_at_max
from tableworks.plans.reports import employee_customer_volume, employees_by_ship_country
from tableworks.sources.text import labelled_lines, template_lines
from tableworks.spec import INVOICE, SALES_ORDERS


def ids(df, col="id"):
    return sorted(r[col] for r in df.select(col).collect())


# ---------------------------------------------------------------- global moving sum

def _plain_moving_sum(df, k):
    w = Window.orderBy("o", "p").rowsBetween(-k, 0)
    return df.withColumn("m", F.sum("v").over(w))


def test_moving_sum_one_row_per_bucket(spark):
    df = spark.createDataFrame([(1, 1, 10), (2, 1, 20), (3, 1, 30), (4, 1, 40)], "o long, p long, v long")
    out = global_moving_sum(df, "v", ["o", "p"], 2, "m", rows_per_piece=1)
    assert [r["m"] for r in out.orderBy("o").collect()] == [10, 30, 60, 90]


@pytest.mark.parametrize("rows_per_bucket", [1, 3, 7, 1000])
def test_moving_sum_matches_single_window(spark, rows_per_bucket):
    rnd = random.Random(rows_per_bucket)
    rows = []
    for o in rnd.sample(range(1, 400), 60):  # gaps between keys leave empty buckets
        for p in range(rnd.randint(1, 4)):
            v = None if rnd.random() < 0.15 else rnd.randint(-50, 50)
            rows.append((o, p, v))
    rows.append(rows[0])  # an identical repeated row
    df = spark.createDataFrame(rows, "o long, p long, v long").repartition(5)
    got = global_moving_sum(df, "v", ["o", "p"], 2, "m", rows_per_piece=rows_per_bucket)
    want = _plain_moving_sum(df, 2)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("o", "p", "v", "m").collect()))


def test_moving_sum_all_null_frame_is_null(spark):
    df = spark.createDataFrame([(1, 1, None), (2, 1, None), (3, 1, 5)], "o long, p long, v long")
    out = global_moving_sum(df, "v", ["o", "p"], 2, "m", rows_per_piece=1)
    assert [r["m"] for r in out.orderBy("o").collect()] == [None, None, 5]


def test_moving_sum_with_an_all_null_leading_column(spark):
    df = spark.createDataFrame([(None, p, p) for p in range(50)], "o long, p long, v long")
    out = global_moving_sum(df, "v", ["o", "p"], 2, "m", rows_per_piece=10)
    assert [r["m"] for r in out.orderBy("p").collect()] == [0, 1] + [3 * p - 3 for p in range(2, 50)]


def test_moving_sum_empty_input(spark):
    df = spark.createDataFrame([], "o long, p long, v long")
    assert global_moving_sum(df, "v", ["o"], 2, "m").count() == 0


# ---------------------------------------------------------------- NOT IN under three-valued logic

PARENTS = [(1,), (2,), (None,)]


@pytest.mark.parametrize(
    "children, deleted",
    [
        ([(1,)], [2]),            # a plain anti join
        ([(1,), (None,)], []),    # one NULL in the list: nothing qualifies
        ([], [1, 2, None]),       # empty list: every row qualifies, NULL key too
    ],
)
def test_not_in_null_semantics(spark, children, deleted):
    parents = spark.createDataFrame(PARENTS, "id long")
    kids = spark.createDataFrame(children, "ref long")
    true_rows, other = not_in_split(parents, "id", kids, "ref")
    got = [r["id"] for r in true_rows.collect()]
    assert sorted(got, key=lambda x: (x is None, x)) == sorted(deleted, key=lambda x: (x is None, x))
    assert true_rows.count() + other.count() == parents.count()


def test_orphans_ignore_null_references(spark):
    child = spark.createDataFrame([(1, "a"), (2, None), (3, "zz"), (4, "A")], "id long, ref string")
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    assert ids(orphans(child, ["ref"], parent, ["k"])) == [3, 4]  # case variants are orphans


# ---------------------------------------------------------------- top-n and max deletes

def test_delete_first_n_exact_count_with_repeats(spark):
    rows = [(1, 3), (1, 3), (2, 1), (3, 4), (4, 9), (5, None), (6, 2), (7, 0), (8, 1)]
    df = spark.createDataFrame(rows, "id long, q int")
    out = delete_first_n(df, 5, F.col("q") < 5, ["id", "q"])
    assert out.count() == len(rows) - 5
    # candidates in order: (1,3) (1,3) (2,1) (3,4) (6,2) (7,0) (8,1) -> first five go
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(4, 9), (5, None), (7, 0), (8, 1)], key=str)


def test_delete_first_n_fewer_matches(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 9)], "id long, q int")
    assert ids(delete_first_n(df, 5, F.col("q") < 5, ["id"])) == [3]


@pytest.mark.parametrize("rows, left", [([], []), ([(1, None), (2, None)], [1, 2]),
                                        ([(1, 5), (2, 7), (3, 7)], [1, 3])])
def test_delete_one_max(spark, rows, left):
    df = spark.createDataFrame(rows, "id long, v int")
    assert ids(delete_one_max(df, "v", "id")) == left


def test_rows_at_max_keeps_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, 7), (4, None)], "id long, v int")
    assert ids(rows_at_max(df, "v")) == [2, 3]
    empty = spark.createDataFrame([(1, None)], "id long, v int")
    assert rows_at_max(empty, "v").count() == 0


# ---------------------------------------------------------------- updates and deletes under NULL

def test_delete_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([(1, 4), (2, 5), (3, None)], "id long, q int")
    assert ids(delete(df, F.col("q") < 5)) == [2, 3]


def test_update_reads_old_row_and_keeps_count(spark):
    df = spark.createDataFrame([(1, "John", "Doe"), (2, "Jane", None)], "id long, first string, last string")
    out = update(df, {"first": F.lit("X"), "last": F.concat(F.col("first"), F.lit("!"))}, F.col("first") == "John")
    assert sorted(map(tuple, out.collect())) == [(1, "X", "John!"), (2, "Jane", None)]


def test_update_from_keeps_unmatched_and_overwrites_with_null(spark):
    target = spark.createDataFrame([("a", 7), ("b", 1), ("c", None)], "k string, n int")
    source = spark.createDataFrame([("b", None), ("c", 3)], "k string, v long")
    out = update_from(target, source, ["k"], {"n": "v"})
    assert sorted(map(tuple, out.collect())) == [("a", 7), ("b", None), ("c", 3)]


def test_scaled_quantities_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (7,)], "q short")
    out = update(df, {"q": F.round(F.col("q") * F.lit(Decimal("0.8")), 0)})
    assert [r["q"] for r in out.collect()] == [1, 2, 2, 6]


# ---------------------------------------------------------------- identity keys and inserts

def test_assign_identity_dense_across_partitions(spark):
    rows = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "payload")
    keyed = assign_identity(rows, "k", 41)
    got = sorted(r["k"] for r in keyed.collect())
    assert got == list(range(42, 1042))


def test_insert_fills_identity_default_and_null(spark):
    orders = spark.createDataFrame([], SALES_ORDERS.schema)
    row = spark.createDataFrame([("C1", None)], "customer_id string, ship_city string")
    out = insert(orders, row, SALES_ORDERS, last_key=9).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["order_id"], r["customer_id"], r["ship_city"], r["is_cancelled"], r["order_date"]) == (
        10, "C1", None, 0, None)


# ---------------------------------------------------------------- integrity checks

def test_key_violations_and_duplicates(spark):
    rows = [(1, 1, 5), (1, 1, 5), (1, 2, 5), (None, 3, 1), (2, 2, None), (2, 2, None)]
    df = spark.createDataFrame(rows, "o long, p long, q int")
    kv = sorted(map(tuple, key_violations(df, ["o", "p"]).collect()), key=str)
    assert kv == sorted([(1, 1, 2), (None, 3, 1), (2, 2, 2)], key=str)
    dups = sorted(map(tuple, duplicate_rows(df).collect()), key=str)
    assert dups == sorted([(1, 1, 5, 2), (2, 2, None, 2)], key=str)


def test_null_counts_lists_every_column(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a int, b string")
    assert sorted(map(tuple, null_counts(df, ["a", "b"]).collect())) == [("a", 1), ("b", 2)]


def test_validate_names_every_broken_rule(spark):
    long_text = "x" * 256  # made-up description one character over the limit
    rows = [
        (1, None, "ok", 1, 1, Decimal("0.20")),
        (2, None, long_text, 1, 1, Decimal("0.20")),
        (3, None, "dup", 1, 1, Decimal("0.20")),
        (3, None, "dup", 1, 1, Decimal("0.20")),
        (None, None, "nokey", 1, 1, Decimal("0.20")),
    ]
    raw = spark.createDataFrame(rows, INVOICE.schema)
    checked = {(r["invoice_key"], r["description_txt"]): r["reasons"] for r in validate(raw, INVOICE).collect()}
    assert checked[(1, "ok")] == []
    assert checked[(2, long_text)] == ["description_txt longer than 255"]
    assert checked[(3, "dup")] == ["key repeated"]
    assert "key is null" in checked[(None, "nokey")]


# ---------------------------------------------------------------- expressions

def test_integer_average_truncates(spark):
    df = spark.createDataFrame([(19,), (20,)], "q int")
    assert df.agg(integer_average("q").alias("a")).first()["a"] == 19
    nulls = spark.createDataFrame([(None,)], "q int")
    assert nulls.agg(integer_average("q").alias("a")).first()["a"] is None


def test_gross_from_net_is_exact(spark):
    df = spark.createDataFrame([(100, Decimal("0.05")), (100, Decimal("0.20")), (-7, Decimal("0.23"))],
                               "n int, t decimal(5,2)")
    assert [r["g"] for r in df.select(gross_from_net("n", "t").alias("g")).collect()] == [105, 120, -8]


def test_calendar_period_is_half_open(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(1996, 7, 1)), (2, dt.datetime(1996, 7, 31, 23, 59)), (3, dt.datetime(1996, 8, 1)),
         (4, None)],
        "id long, d timestamp_ntz",
    )
    assert ids(df.where(in_calendar_period("d", 1996, 7))) == [1, 2]
    assert ids(df.where(in_calendar_period("d", 1996))) == [1, 2, 3]


def test_calendar_period_is_pushed_to_the_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, dt.datetime(1997, 3, 1))], "id long, d timestamp_ntz").write.parquet(path)
    plan = spark.read.parquet(path).where(in_calendar_period("d", 1997))._jdf.queryExecution().executedPlan()
    assert "GreaterThanOrEqual(d," in plan.toString()


# ---------------------------------------------------------------- rendering

def test_labelled_and_template_lines(spark):
    df = spark.createDataFrame([(1, dt.date(1997, 1, 2), Decimal("0.20"), " a ", None)],
                               "k long, d date, t decimal(5,2), s string, n int")
    assert labelled_lines(df).first()["line"] == "k: 1 | d: 1997-01-02 | t: 0.20 | s:  a  | n: null"
    lines = template_lines(df, "K %s / %s", ["k", "n"])
    assert lines.first()["line"] == "K 1 / null"


# ---------------------------------------------------------------- flagship report details

def test_employee_customer_volume_merges_namesakes_and_keeps_strictly_above(spark):
    employees = spark.createDataFrame([(1, "Ann", "Lee", None), (2, "Ann", "Lee", None), (3, "Bo", None, None)],
                                      "employee_id long, first_name string, last_name string, title string")
    customers = spark.createDataFrame([("C1", "Acme", None), ("C2", "Beta", None)],
                                      "customer_id string, company_name string, total_order_count int")
    t = dt.datetime(1997, 5, 1, 12)
    orders = spark.createDataFrame(
        [(10, "C1", 1, t), (11, "C1", 2, t), (12, "C2", 1, t), (13, "C2", 3, t), (14, "c1", 1, t),
         (15, "C1", 1, dt.datetime(1996, 5, 1))],
        "order_id long, customer_id string, employee_id long, order_date timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(10, 60), (11, 60), (12, 100), (13, 200), (14, 500), (15, 500), (12, None)],
        "order_id long, quantity short",
    )
    out = employee_customer_volume(employees, orders, customers, lines, 1997, 100)
    got = sorted(map(tuple, out.collect()), key=str)
    # Ann Lee (two employees) merges to 120 for Acme; 100 for Beta is not over 100;
    # Bo has no last name, so the full name is NULL; c1 matches no customer.
    assert got == sorted([("Ann Lee", "Acme", 120), (None, "Beta", 200)], key=str)


def test_moving_sum_splits_a_hot_lead_value(spark):
    from tableworks.operators.relational import moving_sum_pieces

    rnd = random.Random(3)
    rows = [(7, p, rnd.randint(1, 9)) for p in range(600)]  # one order holds most rows
    rows += [(o, 0, rnd.randint(1, 9)) for o in range(8, 308)]
    rows += [(7, 5, rows[5][2])] * 3  # repeats inside the hot order
    df = spark.createDataFrame(rows, "o long, p long, v long").repartition(4)
    buckets = moving_sum_pieces(df, ["o", "p"], rows_per_piece=100)
    hot = buckets.where(F.col("o") == 7).groupBy("_mv_b").count().collect()
    assert len(hot) > 3 and max(r["count"] for r in hot) < 300
    got = global_moving_sum(df, "v", ["o", "p"], 2, "m", rows_per_piece=100)
    want = _plain_moving_sum(df, 2)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("o", "p", "v", "m").collect()))


def test_validate_flags_values_that_do_not_fit_the_declared_type(spark):
    raw = spark.createDataFrame(
        [(1, None, "a", 5, 6, Decimal("0.20")), (2, None, "b", 3_000_000_000, 6, Decimal("0.20"))],
        "invoice_key long, invoice_date date, description_txt string, net_amt long, gross_amt int, "
        "tax_pct decimal(5,2)",
    )
    reasons = {r["invoice_key"]: r["reasons"] for r in validate(raw, INVOICE).collect()}
    assert reasons == {1: [], 2: ["net_amt does not fit int"]}


def test_text_comparison_is_exact_unless_relaxed(spark):
    from tableworks.functions.expressions import text_equals

    df = spark.createDataFrame([(1, "France"), (2, "FRANCE "), (3, "france"), (4, None)], "id long, c string")
    assert ids(df.where(text_equals("c", "France"))) == [1]
    assert ids(df.where(text_equals("c", "France", relaxed=True))) == [1, 2, 3]


def test_relaxed_country_match_in_the_employee_report(spark):
    employees = spark.createDataFrame([(1, "A", "B", None), (2, "C", "D", None)],
                                      "employee_id long, first_name string, last_name string, title string")
    orders = spark.createDataFrame([(10, 1, "FRANCE "), (11, 2, "Spain")],
                                   "order_id long, employee_id long, ship_country string")
    assert employees_by_ship_country(spark, employees, orders, "France").count() == 0
    relaxed = employees_by_ship_country(spark, employees, orders, "France", relaxed=True)
    assert [r["employee_id"] for r in relaxed.collect()] == [1]


def test_archive_stamp_is_the_same_on_every_action(spark, tmp_path):
    from tableworks.plans.workflows import archived_order_rows

    orders = spark.createDataFrame([(1, "C", 1, dt.datetime(1996, 3, 1))],
                                   "order_id long, customer_id string, employee_id long, order_date timestamp_ntz")
    stamped = archived_order_rows(orders, 1996, dt.datetime(2024, 1, 2, 3, 4, 5))
    first = stamped.collect()[0]["archive_date"]
    second = stamped.collect()[0]["archive_date"]
    assert first == second == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_delete_first_n_on_a_stored_table_uses_file_row_ids(spark, tmp_path):
    from tableworks.operators.changes import with_row_identity

    path = str(tmp_path / "t")
    spark.createDataFrame([(1, 3), (1, 3), (1, 3), (2, 9)], "id long, q int").repartition(2).write.parquet(path)
    stored = spark.read.parquet(path)
    _, ids = with_row_identity(stored)
    assert ids == ["_rid_file", "_rid_row"]
    out = delete_first_n(stored, 2, F.col("q") < 5, ["id", "q"])
    assert sorted(map(tuple, out.collect())) == [(1, 3), (2, 9)]


def test_moving_sum_splits_a_run_of_identical_stored_rows(spark, tmp_path):
    from tableworks.operators.relational import moving_sum_pieces

    path = str(tmp_path / "copies")
    rows = [(7, 1, 5)] * 600 + [(o, 0, o % 9) for o in range(8, 308)]  # one line copied 600 times
    spark.createDataFrame(rows, "o long, p long, v long").repartition(3).write.parquet(path)
    stored = spark.read.parquet(path)
    buckets = moving_sum_pieces(stored, ["o", "p"], rows_per_piece=100)
    hot = buckets.where(F.col("o") == 7).groupBy("_mv_b").count().collect()
    assert len(hot) > 3 and max(r["count"] for r in hot) < 300
    got = global_moving_sum(stored, "v", ["o", "p"], 2, "m", rows_per_piece=100)
    want = _plain_moving_sum(stored, 2)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("o", "p", "v", "m").collect()))
