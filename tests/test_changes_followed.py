"""Differences between table states, the report that follows them, and deletes along references."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from conftest import rows_of
from tableworks.operators.differences import apply_differences, repeat_rows, signed, table_differences
from tableworks.plans import cascades, reports
from tableworks.plans.batches import TableStore
from tableworks.plans.volume_upkeep import VolumeReport
from tableworks.sources.parquet import write_table
from tableworks.spec import CUSTOMERS, EMPLOYEES, ORDER_DETAILS, SALES_ORDERS, ColumnSpec, ForeignKey, TableSpec


def bag(spark, rows):
    return spark.createDataFrame(rows, "k long, v string")


@pytest.mark.parametrize("old, new", [
    ([(1, "a"), (1, "a"), (None, None), (2, None)], [(1, "a"), (None, None), (None, None), (3, "c")]),
    ([], [(1, "a"), (1, "a")]),
    ([(None, "x")], []),
    ([(1, "a")], [(1, "a")]),
])
def test_differences_lead_from_one_state_to_the_other_and_back(spark, old, new):
    before, after = bag(spark, old), bag(spark, new)
    there, back = table_differences(before, after), table_differences(after, before)
    want = Counter(new)
    want.subtract(Counter(old))
    assert {r[:2]: r[2] for r in map(tuple, there.collect())} == {k: n for k, n in want.items() if n}
    assert {r[:2]: -r[2] for r in map(tuple, back.collect())} == {r[:2]: r[2] for r in map(tuple, there.collect())}
    assert rows_of(apply_differences(before, there)) == Counter(new)
    assert rows_of(apply_differences(after, back)) == Counter(old)


@pytest.mark.parametrize("threshold, joins", [("10m", 2), ("-1", 0)])
def test_rows_stay_in_place_only_while_differences_are_broadcast(spark, tmp_path, capsys, threshold, joins):
    old = [(1, "a"), (1, "a"), (None, None), (None, None), (2, None), (5, "e")]
    new = [(1, "a"), (None, None), (2, None), (2, None), (3, "c"), (5, "e")]
    before = write_table(bag(spark, old), str(tmp_path / "before"))
    there = write_table(table_differences(before, bag(spark, new)), str(tmp_path / "there"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        followed = apply_differences(before, there)
        followed.explain()
        plan = capsys.readouterr().out
        assert plan.count("BroadcastHashJoin") == joins and "SortMergeJoin" not in plan
        assert rows_of(followed) == Counter(new)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_removing_more_copies_than_there_are_fails(spark):
    with pytest.raises(Exception, match="more copies of a row than the table holds"):
        apply_differences(bag(spark, [(1, "a")]), signed(bag(spark, [(1, "a"), (1, "a")]), -1)).collect()


def test_rows_repeat_beyond_one_block(spark):
    df = spark.createDataFrame([(1, 70_000), (2, 0), (3, -1), (4, 1)], "k long, n long")
    out = repeat_rows(df, df["n"], "copy").groupBy("k").agg({"copy": "max", "*": "count"}).collect()
    assert {tuple(r) for r in out} == {(1, 70_000, 70_000), (4, 1, 1)}


# ---------------------------------------------------------------- the report that follows change lists

def changed(rng, rows, make):
    """A next state: some rows gone, some repeated, some new."""
    kept = [r for r in rows if rng.random() > 0.3]
    return kept + rng.sample(kept, min(2, len(kept))) + [make(rng) for _ in range(rng.randint(0, 4))]


MAKERS = {  # few values each, so that rows meet, repeat and dangle; some are null
    "employees": lambda r: (r.randint(1, 4), r.choice(["Ann", "Bo"]), r.choice(["Lee", None]), None),
    "customers": lambda r: (r.choice("ABC"), r.choice(["Acme", "Brio", None]), None),
    "sales_orders": lambda r: (r.randint(1, 9), r.choice(["A", "B", "C", None]), r.choice([1, 2, 3, None]),
                               r.choice([dt.datetime(1997, 5, 1), dt.datetime(1996, 5, 1), None]), None, None, None),
    "order_details": lambda r: (r.randint(1, 9), 1, Decimal(1), r.choice([10, 60, None])),
}
SPECS = {"employees": EMPLOYEES, "customers": CUSTOMERS, "sales_orders": SALES_ORDERS, "order_details": ORDER_DETAILS}


def test_the_report_equals_a_fresh_one_after_any_mix_of_changes(spark, tmp_path):
    rng = random.Random(5)
    state = {name: [make(rng) for _ in range(12)] for name, make in MAKERS.items()}

    def frames(rows):
        return {name: spark.createDataFrame(rows[name], SPECS[name].schema) for name in rows}

    report = VolumeReport.create(spark, str(tmp_path / "report"), frames(state))
    for touched in (["order_details"], ["sales_orders", "customers"], ["employees"], list(MAKERS)):
        after = {**state, **{name: changed(rng, state[name], MAKERS[name]) for name in touched}}
        old, new = frames(state), frames(after)
        report.apply({name: table_differences(old[name], new[name]) for name in touched}, most_folders=3)
        fresh = reports.employee_customer_volume(new["employees"], new["sales_orders"], new["customers"], new["order_details"])
        assert rows_of(report.rows()) == rows_of(fresh)
        state = after
    assert rows_of(VolumeReport.open(spark, str(tmp_path / "report")).rows()) == rows_of(report.rows())


# ---------------------------------------------------------------- deletes along references

def table(name, *columns, **references):
    """Declaration of a table of bigint columns, keyed by the first."""
    return TableSpec(name, tuple(ColumnSpec(c, T.LongType()) for c in columns), key=columns[:1],
                     foreign_keys=tuple(ForeignKey((c,), parent, ("id",)) for c, parent in references.items()))


def store_of(spark, tmp_path, tables):
    store = TableStore(spark, str(tmp_path / "store"), {})
    store.create_all([(spec, spark.createDataFrame(rows, spec.schema)) for spec, rows in tables])
    return store


def test_deletes_reach_every_level_and_follow_a_table_that_refers_to_itself(spark, tmp_path):
    node = table("node", "id", "up", up="node")
    leaf = table("leaf", "id", "node_id", "other", node_id="node")
    mark = table("mark", "no", "leaf_id", leaf_id="leaf")
    store = store_of(spark, tmp_path, [
        (node, [(1, None), (2, 1), (3, 2), (4, 3), (5, None), (6, 99), (7, 7)]),  # 7 refers to itself, 6 to nothing
        (leaf, [(10, 4, 0), (11, 5, 0), (12, None, 0), (11, 1, 0)]),  # key 11 is held twice
        (mark, [(1, 10), (1, 10), (2, 11), (3, 12), (4, None)]),
    ])
    out = cascades.delete_from_store(store, {"node": [2, 7, 1234]})
    assert {tuple(r) for r in out.collect()} == {("node", 4, 3), ("leaf", 1, 3), ("mark", 2, 3)}
    out = cascades.delete_from_store(store, {"node": [1]})
    # Of the two rows with key 11 only one refers to node 1, but marks that name key 11 refer to it too.
    assert {tuple(r) for r in out.collect()} == {("node", 1, 2), ("leaf", 1, 2), ("mark", 1, 2)}
    assert {tuple(r) for r in store.table("leaf").collect()} == {(11, 5, 0), (12, None, 0)}


def test_tables_that_refer_to_each_other_in_a_circle_are_refused(spark, tmp_path):
    a, b = table("a", "id", "b", b="b"), table("b", "id", "a", a="a")
    store = store_of(spark, tmp_path, [(a, [(1, 1)]), (b, [(1, 1)])])
    with pytest.raises(RuntimeError, match="in a circle"):
        cascades.delete_from_store(store, {"a": [1]})
    assert store.table("a").count() == 1
