"""Prices per day, shared discounts, key gaps, sessions, sketches and pairs against plain Python on small rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag, data_dir, duck, duck_rows, rows_of
from tableworks.operators.periods import one_value_per_day
from tableworks.plans import audience, checks, pairs, pricing, workflows
from tableworks.spec import INVOICE, ORDER_DETAILS, PRICELIST
from tableworks.streaming import sessions

DAY = dt.date(1998, 1, 1)


def test_every_day_has_the_price_of_the_row_that_started_last(spark):
    rng = random.Random(3)
    rows = []
    for i in range(120):
        start = DAY + dt.timedelta(rng.randint(-40, 40))
        end = rng.choice([None, start + dt.timedelta(rng.randint(-3, 30))])
        rows.append((i, rng.randint(1, 12), rng.choice([Decimal(1), Decimal(2), None]), start, end))
    rows.append((500, 99, Decimal(3), dt.date(1, 1, 1), dt.date(9999, 12, 31)))

    def price(product, day, of):
        valid = [r for r in of if r[1] == product and r[2] is not None and r[3] <= day and (r[4] is None or day <= r[4])]
        return max(valid, key=lambda r: (r[3], r[0]))[2] if valid else None

    raw = spark.createDataFrame(rows, PRICELIST.schema)
    out = one_value_per_day(raw, ["product_id"], "price", "date_from", "date_to", ["date_from", "price_id"])
    periods = [(0, *r) for r in map(tuple, out.collect())]
    for product in {r[1] for r in rows}:
        for day in (DAY + dt.timedelta(d) for d in range(-45, 90)):
            assert sum(p[1] == product and p[3] <= day and (p[4] is None or day <= p[4]) for p in periods) <= 1
            assert price(product, day, periods) == price(product, day, rows)
    for a, b in combinations(sorted((p for p in periods), key=lambda p: (p[1], p[3])), 2):
        touch = a[1] == b[1] and a[4] and a[4] + dt.timedelta(1) == b[3]
        assert not (touch and a[2] == b[2])  # neighbours with one price are one period
    again = one_value_per_day(out, ["product_id"], "price", "date_from", "date_to", ["date_from"])
    assert rows_of(again) == rows_of(out)


def test_shares_of_a_discount_add_up_also_in_an_order_with_thousands_of_lines(spark):
    equal = [(1, p, Decimal("5.0000"), 1) for p in (1, 2, 3)]
    long = [(2, p, Decimal("0.3300"), 1 + p % 7) for p in range(2500)] + [(2, 9999, Decimal("0.3300"), 3)] * 40
    poor = [(3, 1, Decimal("0.0550"), 1), (3, 2, Decimal("1.0000"), 2), (3, 3, Decimal("-4.0000"), 1), (3, 4, Decimal("1.0000"), None)]
    nothing = [(4, 1, Decimal("0.0000"), 5)]
    rows = spark.createDataFrame(equal + long + poor + nothing, ORDER_DETAILS.schema)
    out = pricing.spread_discount(rows)
    assert rows_of(out.drop("discount")) == rows_of(rows)
    totals = {r[0]: r[1] for r in out.groupBy("order_id").agg(F.sum("discount")).collect()}
    assert totals == {1: Decimal("10.00"), 2: Decimal("10.00"), 3: Decimal("2.05"), 4: Decimal("0.00")}
    assert {r["product_id"]: r["discount"] for r in out.where("order_id = 1").collect()} == {
        1: Decimal("3.34"), 2: Decimal("3.33"), 3: Decimal("3.33")}


LINE = "order_id long, product_id long, unit_price decimal(19,4), quantity short"


def test_a_discount_leaves_out_lines_without_order_and_gives_lines_without_product_no_missing_cent(spark):
    five = Decimal("5.0000")
    rows = [(1, None, five, 1), (1, 2, five, 1), (1, 3, five, 1), (1, 4, None, 1), (1, 4, None, 1), (None, 5, five, 1)]
    out = pricing.spread_discount(spark.createDataFrame(rows, LINE)).collect()
    shares = {None: Decimal("3.33"), 2: Decimal("3.33"), 3: Decimal("3.33"), 4: Decimal("0.00")}
    assert Counter(map(tuple, out)) == Counter((*r, shares[r[1]]) for r in rows[:5])
    assert pricing.spread_discount(spark.createDataFrame([], LINE)).count() == 0


def test_lines_move_only_twice_to_share_a_discount(spark, capsys):
    pricing.spread_discount(spark.createDataFrame([(1, 1, Decimal("5.0000"), 1)], LINE)).explain()
    assert capsys.readouterr().out.count("Exchange ") == 2  # once to count identical lines, once to their order


@pytest.mark.parametrize("keys", [
    [], [1], [3], [0, -5, 2, 2, 4, 9], [5, 2**21 - 1, 2**21, 2**22 + 7, 2**43 + 1, 2**62 + 3],
])
def test_gaps_and_keys_cover_the_numbers_up_to_the_largest_key(spark, keys):
    df = spark.createDataFrame([(k, None, None, None, None, None) for k in keys], INVOICE.schema)
    gaps = sorted(map(tuple, checks.missing_key_ranges(df, "invoice_key").collect()))
    want, last = [], 0
    for k in sorted({k for k in keys if k > 0}):
        if k > last + 1:
            want.append((last + 1, k - 1))
        last = k
    assert gaps == want


def test_sessions_do_not_depend_on_arrival_stops_or_late_events(spark, tmp_path):
    start = dt.datetime(2024, 1, 1, 9, 0)
    minutes = {1: [0, 30, 61, 61, 100, 400], 2: [5, 50, 80]}
    events = [(start + dt.timedelta(minutes=m), u) for u, ms in minutes.items() for m in ms] + [(None, 1), (start, None)]
    random.Random(1).shuffle(events)
    source, state = tmp_path / "events", str(tmp_path / "state")
    for i in range(0, len(events), 3):  # several files, each read by a run of its own; late events bridge sessions
        spark.createDataFrame(events[i:i + 3], sessions.EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(str(source))
        out = sessions.update_sessions(spark, str(source), state, compact_every=2)
    got = {(r["user_id"], (r["session_start"] - start).seconds // 60, (r["session_end"] - start).seconds // 60, r["event_count"])
           for r in out.collect()}
    assert got == {(1, 0, 30, 2), (1, 61, 61, 2), (1, 100, 100, 1), (1, 400, 400, 1), (2, 5, 5, 1), (2, 50, 80, 2)}
    assert rows_of(sessions.update_sessions(spark, str(source), state)) == rows_of(out)  # nothing new


def test_estimates_of_active_customers_are_close(spark):
    folder = data_dir("sf0.01")
    exact = {r[:3]: r[3] for r in duck_rows(folder, audience.EXACT_ACTIVE_CUSTOMERS_SQL)}
    found = {tuple(r)[:3]: r[3] for r in audience.run_active_customers(spark, folder).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] / exact[k] - 1) < 0.05 for k in exact)
    many = spark.range(300_000).select(  # 200,000 customers, half of them in both months
        F.when(F.col("id") < 150_000, F.lit("1997-01-05")).otherwise("1997-02-05").cast("timestamp_ntz").alias("order_date"),
        F.lit(" France").alias("ship_country"), (F.col("id") % 200_000).cast("string").alias("customer_id"))
    january, february = audience.active_customers(audience.monthly_customers(many)).orderBy("sales_month").collect()
    assert abs(january[3] / 150_000 - 1) < 0.05 and abs(february[3] / 200_000 - 1) < 0.05


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_are_found_wherever_they_differ(spark, tmp_path):
    rng = random.Random(11)
    names = {"A", "B", "AB", "Ł", "Łódź", "𝔸cme", "x" * 90, "x" * 89, "x" * 92}
    for _ in range(40):
        name = "".join(rng.choice("ABÖ ") for _ in range(rng.randint(3, 9)))
        names |= {name, name[1:], name[:-2], name[:2] + rng.choice("XY") + name[3:], name + "Q"}
    names = sorted(names - {""})
    want = {(a, b, d) for a, b in combinations(names, 2) if (d := edit_distance(a, b)) <= 2}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    out = pairs.similar_names(df, "name", str(tmp_path / "names")).collect()
    assert len(out) == len(want) and {tuple(r) for r in out} == want


def test_keys_of_similar_names_are_never_sent_to_every_worker(spark, tmp_path, capsys):
    df = spark.createDataFrame([("x" * 90,), ("x" * 89,), ("Acme",)], "name string")
    pairs.similar_names(df, "name", str(tmp_path / "names")).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [key#" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]


def test_keys_of_similar_names_move_once_and_only_shared_ones_are_joined(spark, tmp_path, capsys):
    df = spark.createDataFrame([("x" * 90,), ("x" * 89,), ("Acme",)], "name string")
    pairs.similar_names(df, "name", str(tmp_path / "names")).explain()
    lines = capsys.readouterr().out.splitlines()
    assert not [line for line in lines if "hashpartitioning(id#" in line]  # a name's keys differ as they are made
    assert [line for line in lines if "Filter" in line and "> 1)" in line]


def test_similar_names_may_be_empty_missing_or_repeated(spark, tmp_path):
    df = spark.createDataFrame([(n,) for n in (None, "", "A", "A", "AB", "ABC", None)], "name string")
    out = pairs.similar_names(df, "name", str(tmp_path / "names")).collect()
    assert Counter(map(tuple, out)) == {
        ("", "A", 1): 2, ("", "AB", 2): 1, ("A", "AB", 1): 2, ("A", "ABC", 2): 2, ("AB", "ABC", 1): 1}
    assert pairs.similar_names(df.limit(0), "name", str(tmp_path / "none")).count() == 0


def test_similar_company_names_count_customers_ignoring_case_and_outer_spaces(spark):
    folder = data_dir("odd")
    stored = duck(folder).execute("SELECT company_name FROM customers WHERE company_name IS NOT NULL").fetchall()
    count = Counter(n.strip(" ").upper() for (n,) in stored)
    out = pairs.run_similar_company_names(spark, folder).collect()
    assert out and all(r["customers_a"] == count[r["name_a"]] and r["customers_b"] == count[r["name_b"]] for r in out)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_open_orders_are_invoiced_once(spark, data):
    folder = data_dir(data)
    store = workflows.open_store(spark, folder, ["sales_orders", "order_details", "invoice"], "t_open_orders")
    last = store.table("invoice").agg(F.max("invoice_key")).first()[0]
    added = workflows.invoice_open_orders(store)
    assert_same_bag(added.drop("invoice_key"), folder, workflows.INVOICE_OPEN_ORDERS_SQL)
    keys = sorted(r[0] for r in added.select("invoice_key").collect())
    assert keys == list(range(last + 1, last + 1 + len(keys)))
    assert workflows.invoice_open_orders(store).count() == 0


def test_an_invoice_too_large_for_its_column_adds_none(spark, tmp_path):
    from test_workflows import write_source
    from tableworks.spec import SALES_ORDERS

    write_source(spark, tmp_path, SALES_ORDERS, [(k, "A", 1, dt.datetime(1998, 2, 1), None, None, None) for k in (1, 2)])
    write_source(spark, tmp_path, ORDER_DETAILS, [(1, 1, Decimal(5), 1), (2, 1, Decimal(2_000_000_000), 1)])
    write_source(spark, tmp_path, INVOICE, [])
    store = workflows.open_store(spark, str(tmp_path), ["sales_orders", "order_details", "invoice"], "t_too_large")
    with pytest.warns(UserWarning, match="does not fit column gross_amt"):
        assert workflows.invoice_open_orders(store).count() == 0
    assert store.table("invoice").count() == 0
