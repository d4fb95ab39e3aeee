"""Batch workflows on small tables written here: golden scenarios, failed batches,
restarts and the streaming counts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag, data_dir
from tableworks.plans import checks, incremental, maintenance, workflows
from tableworks.plans.batches import TableStore
from tableworks.sources.parquet import read_declared, table_path
from tableworks.spec import (
    ASSIGNMENTS,
    CUSTOMERS,
    DEVELOPERS,
    EMPLOYEES,
    INVOICE,
    LIBRARY_LOAN,
    ORDER_DETAILS,
    PRODUCTS,
    SALES_ORDERS,
    ColumnSpec,
)
from tableworks.streaming.order_counts import update_counts

AS_OF = dt.date(2024, 3, 1)


def write_source(spark, folder, spec, rows):
    spark.createDataFrame(rows, spec.schema).coalesce(1).write.parquet(table_path(str(folder), spec.name))


def invoice_rows(store_or_df):
    df = store_or_df.table("invoice") if isinstance(store_or_df, TableStore) else store_or_df
    return sorted((r["invoice_key"], r["description_txt"], r["net_amt"], r["gross_amt"], r["tax_pct"])
                  for r in df.collect())


# ---------------------------------------------------------------- invoices

def test_invoice_maintenance_from_empty_and_rerun(spark, tmp_path):
    write_source(spark, tmp_path, INVOICE, [])
    store = workflows.open_store(spark, str(tmp_path), ["invoice"], "t_invoice")
    run = [store.run(n, s, export=True) for n, s in workflows.invoice_batches(spark, AS_OF)]
    assert [o.committed for o in run] == [True, True, True]
    assert invoice_rows(store) == [
        (1, "Auto-generated invoice 1", 100, 240, Decimal("0.20")),
        (2, "Auto-generated invoice 2", 200, 480, Decimal("0.20")),
        (3, "Auto-generated invoice 3", 300, 720, Decimal("0.20")),
        (4, "Zero Tax Promo", 1000, 1000, Decimal("0.00")),
    ]
    # A second run deletes key 4 and never reuses it.
    for n, s in workflows.invoice_batches(spark, AS_OF):
        store.run(n, s)
    got = invoice_rows(store)
    assert [k for k, *_ in got] == [1, 2, 3, 5, 6, 7, 8]
    assert [g for _, _, _, g, _ in got] == [480, 960, 1440, 240, 480, 720, 1000]
    exported = spark.read.option("recursiveFileLookup", "true").text(f"{store.root}/exports").count()
    assert exported > 0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflowing_batch_changes_nothing_and_next_batch_runs(spark, tmp_path, ansi):
    write_source(spark, tmp_path, INVOICE, [(1, None, "big", 1, 2_000_000_000, Decimal("0.20"))])
    store = workflows.open_store(spark, str(tmp_path), ["invoice"], "t_overflow")
    _delete, _add, double_then_promo = workflows.invoice_batches(spark, AS_OF)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        failed = store.run(*double_then_promo)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert not failed.committed and "does not fit column gross_amt" in failed.error
    assert invoice_rows(store) == [(1, "big", 1, 2_000_000_000, Decimal("0.20"))]
    ok = store.run("halve", lambda b: b.update("invoice", {"gross_amt": F.col("gross_amt") / 2}))
    assert ok.committed and invoice_rows(store)[0][3] == 1_000_000_000


def test_identity_continues_after_deleted_key(spark, tmp_path):
    write_source(spark, tmp_path, INVOICE, [(k, None, f"i{k}", 1, 1, None) for k in (1, 2, 3)])
    store = workflows.open_store(spark, str(tmp_path), ["invoice"], "t_identity")
    store.run("delete", lambda b: b.delete("invoice", F.col("invoice_key") == 3))
    rows = spark.createDataFrame([("new",)], "description_txt string")
    store.run("insert", lambda b: b.insert("invoice", rows))
    assert [k for k, *_ in invoice_rows(store)] == [1, 2, 4]
    reopened = TableStore.open(spark, store.root)
    assert reopened.versions["invoice"].last_key == 4


def test_identity_keys_batch(spark):
    folder = data_dir("odd")
    out = checks.run_identity_keys(spark, folder)
    invoice = read_declared(spark, folder, INVOICE)
    last = invoice.agg(F.max("invoice_key")).first()[0]
    batch = invoice.where(F.col("invoice_date").isNull())
    keys = sorted(r[0] for r in out.select("invoice_key").collect())
    assert keys == list(range(last + 1, last + 1 + batch.count()))
    cols = [c for c in INVOICE.column_names if c != "invoice_key"]
    assert out.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(out.select(*cols)).count() == 0


# ---------------------------------------------------------------- loans

def test_loan_maintenance_golden(spark, tmp_path):
    write_source(spark, tmp_path, LIBRARY_LOAN, [])
    store = workflows.open_store(spark, str(tmp_path), ["library_loan"], "t_loans")
    names = {}
    for n, s in workflows.loan_batches(spark, AS_OF):
        assert store.run(n, s).committed
        names[n] = sorted((r["loan_id"], r["student_index"], r["overdue_fee"])
                          for r in store.table("library_loan").collect())
    assert names["add_loans"] == [(1, 0, Decimal("0.0000")), (2, 1013, Decimal("0.0000")),
                                  (3, 2026, Decimal("0.0000"))]
    assert names["charge_even"] == [(1, 0, Decimal("15.5000")), (2, 1013, Decimal("0.0000")),
                                    (3, 2026, Decimal("15.5000"))]
    assert names["delete_top_fee"] == [(2, 1013, Decimal("0.0000")), (3, 2026, Decimal("15.5000"))]


def test_negative_even_student_is_charged(spark, tmp_path):
    write_source(spark, tmp_path, LIBRARY_LOAN,
                 [(1, -4, "a", AS_OF, Decimal("1")), (2, -3, "b", AS_OF, Decimal("1")),
                  (3, 8, "c", AS_OF, None)])
    store = workflows.open_store(spark, str(tmp_path), ["library_loan"], "t_loans_neg")
    _add, charge, _delete = workflows.loan_batches(spark, AS_OF)
    store.run(*charge)
    fees = {r["loan_id"]: r["overdue_fee"] for r in store.table("library_loan").collect()}
    assert fees == {1: Decimal("16.5000"), 2: Decimal("1.0000"), 3: None}


# ---------------------------------------------------------------- employees and orders

def test_purge_and_reload_rerun(spark, tmp_path):
    write_source(spark, tmp_path, EMPLOYEES, [(1, "Ola", "Nowak", None), (2, "John", "X", None)])
    write_source(spark, tmp_path, SALES_ORDERS, [(5, "ALFKI", 1, None, None, "Warsaw", 0),
                                                 (6, "ALFKI", 1, None, None, "Oslo", 0)])
    store = workflows.open_store(spark, str(tmp_path), ["employees", "sales_orders"], "t_reload")
    first = {r[0]: tuple(r[1:]) for r in workflows.purge_and_reload(store).collect()}
    assert first == {"employees": (1, 2, 3), "sales_orders": (1, 10, 11)}
    names = sorted((r["first_name"], r["last_name"]) for r in store.table("employees").collect())
    assert names == [("Jane", "Smith"), ("John", "Doe-Johnson"), ("Ola", "Nowak")]
    second = {r[0]: tuple(r[1:]) for r in workflows.purge_and_reload(store).collect()}
    assert second == {"employees": (2, 2, 3), "sales_orders": (10, 10, 11)}
    keys = sorted(r["employee_id"] for r in store.table("employees").collect())
    assert keys == [1, 5, 6]  # new keys, never reused


def test_assignment_lifecycle_golden(spark, tmp_path):
    write_source(spark, tmp_path, DEVELOPERS, [(7, "Bob")])
    write_source(spark, tmp_path, ASSIGNMENTS, [(1, 7, "Other", "Done")])
    store = workflows.open_store(spark, str(tmp_path), ["developers", "assignments"], "t_life")
    rows, outcomes = workflows.assignment_lifecycle(store)
    assert [o.committed for o in outcomes] == [True, True, True]
    assert [tuple(r) for r in rows.collect()] == [("Optimize Backend", "In Progress")]
    assert store.table("assignments").count() == 1 and store.table("developers").count() == 1


def test_assignment_batch_rejected_on_duplicate_key(spark, tmp_path):
    write_source(spark, tmp_path, DEVELOPERS, [(101, "Taken")])
    write_source(spark, tmp_path, ASSIGNMENTS, [])
    store = workflows.open_store(spark, str(tmp_path), ["developers", "assignments"], "t_dup")
    rows, outcomes = workflows.assignment_lifecycle(store)
    assert [o.committed for o in outcomes] == [False, True, True]
    assert rows.count() == 0
    assert store.table("assignments").count() == 0


def test_deleting_referenced_parent_is_rejected(spark, tmp_path):
    write_source(spark, tmp_path, DEVELOPERS, [(1, "A"), (2, "B")])
    write_source(spark, tmp_path, ASSIGNMENTS, [(10, 1, "t", "Pending"), (11, 99, "orphan", None)])
    store = workflows.open_store(spark, str(tmp_path), ["developers", "assignments"], "t_restrict")
    rejected = store.run("drop dev 1", lambda b: b.delete_restricted(
        "developers", F.col("dev_id") == 1, ["dev_id"], [("assignments", ["dev_id"])]))
    assert not rejected.committed
    assert store.table("developers").count() == 2
    allowed = store.run("drop dev 2", lambda b: b.delete_restricted(
        "developers", F.col("dev_id") == 2, ["dev_id"], [("assignments", ["dev_id"])]))
    assert allowed.committed and store.table("developers").count() == 1


# ---------------------------------------------------------------- schema changes

def test_alter_company_name_refuses_when_a_row_does_not_fit(spark, tmp_path):
    long_name = "N" * 101  # made-up company name one character too long
    write_source(spark, tmp_path, CUSTOMERS, [("A", long_name, None), ("B", None, None), ("C", "ok", 1)])
    out = sorted(map(tuple, maintenance.run_alter_company_name(spark, str(tmp_path)).collect()))
    assert out == [("A", "too_long"), ("B", "null")]


def test_discount_lookup_with_two_products_fails(spark, tmp_path):
    write_source(spark, tmp_path, ORDER_DETAILS, [(1, 1, Decimal("1.0000"), 5)])
    write_source(spark, tmp_path, PRODUCTS, [(1, "Twin"), (2, "Twin")])
    write_source(spark, tmp_path, SALES_ORDERS, [(1, None, None, dt.datetime(1998, 1, 1), None, None, None)])
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS|more than one row"):
        maintenance.run_discount_product_lines(spark, str(tmp_path), "Twin")
    unchanged = maintenance.run_discount_product_lines(spark, str(tmp_path), "Nothing")
    assert [r["quantity"] for r in unchanged.collect()] == [5]


def test_insert_order_now(spark):
    folder = data_dir("sf0.001")
    as_of = dt.datetime(2024, 5, 6, 7, 8, 9)
    out = maintenance.run_insert_order_now(spark, folder, as_of)
    orders = read_declared(spark, folder, SALES_ORDERS)
    top = orders.agg(F.max("order_id")).first()[0]
    new = out.where(F.col("order_id") == top + 1).collect()
    assert len(new) == 1 and out.count() == orders.count() + 1
    r = new[0]
    assert (r["customer_id"], r["employee_id"], r["order_date"], r["ship_country"], r["ship_city"],
            r["is_cancelled"]) == ("VALKO00000", 4, as_of, "Poland", None, 0)


# ---------------------------------------------------------------- archives

def test_archive_year_appends_and_refuses_second_line_archive(spark, tmp_path):
    folder = data_dir("sf0.001")
    as_of = dt.datetime(2024, 1, 2, 3, 4, 5)
    out = workflows.run_archive_year(spark, folder, 1996, as_of, archive_dir=str(tmp_path / "a"))
    orders = read_declared(spark, folder, SALES_ORDERS)
    n_orders = orders.where(F.year("order_date") == 1996).count()
    counts = dict(out.groupBy("table_name").count().collect())
    assert counts["archived_orders"] == n_orders
    assert out.where(F.col("archive_date") != F.lit(as_of)).where(F.col("table_name") == "archived_orders").count() == 0
    with pytest.raises(Exception):
        workflows.run_archive_year(spark, folder, 1996, as_of, archive_dir=str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a" / "archived_orders")).count() == 2 * n_orders


def test_incremental_archive_survives_stops(spark, tmp_path):
    folder = data_dir("odd")
    orders = read_declared(spark, folder, SALES_ORDERS)
    target = str(tmp_path / "inc")
    incremental.archive_in_increments(spark, orders, target, 1996, dt.datetime(2024, 1, 1), stop_after=3)
    incremental.archive_in_increments(spark, orders, target, 1996, dt.datetime(2024, 1, 2), stop_after=4)
    final = incremental.archive_in_increments(spark, orders, target, 1996, dt.datetime(2024, 1, 3))
    again = incremental.archive_in_increments(spark, orders, target, 1996, dt.datetime(2024, 1, 4))
    want = orders.where(F.year("order_date") == 1996).select("order_id")
    for got in (final, again):
        assert got.count() == want.count()
        assert got.select("order_id").distinct().count() == want.count()
    stamps = {r[0] for r in final.select("archive_date").distinct().collect()}
    assert stamps == {dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)}


# ---------------------------------------------------------------- streaming

def test_streaming_counts_survive_restart(spark, tmp_path):
    orders = read_declared(spark, data_dir("odd"), SALES_ORDERS)
    src = tmp_path / "orders"
    parts = orders.randomSplit([1.0, 1.0, 1.0], seed=7)
    state = str(tmp_path / "state")
    parts[0].write.parquet(str(src / "a"))
    spark.read.parquet(str(src / "a")).write.mode("append").parquet(str(src / "all"))
    update_counts(spark, str(src / "all"), state)
    for name, part in (("b", parts[1]), ("c", parts[2])):
        part.write.mode("append").parquet(str(src / "all"))
    got = update_counts(spark, str(src / "all"), state, files_per_trigger=1, compact_every=2)
    assert spark.read.parquet(f"{state}/finished_snapshots").count() > 0
    again = update_counts(spark, str(src / "all"), state)  # a restart with nothing new
    want = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"))
    for df in (got, again):
        assert df.exceptAll(want).count() == 0 and want.exceptAll(df).count() == 0


def folders(store, name):
    """Folders that hold the rows of the table's current version."""
    return store.versions[name].folders


def test_an_insert_adds_a_folder_and_other_changes_write_the_next_state(spark, tmp_path):
    write_source(spark, tmp_path / "src", INVOICE, [(k, None, f"i{k}", k, 2 * k, None) for k in range(1, 41)])
    store = TableStore.adopt(spark, str(tmp_path / "store with space"),
                             {"invoice": (table_path(str(tmp_path / "src"), "invoice"), INVOICE)})
    source = folders(store, "invoice")
    assert store.run("add", lambda b: b.insert("invoice", spark.range(2).select(F.lit("n").alias("description_txt")))).committed
    assert folders(store, "invoice")[:1] == source and len(folders(store, "invoice")) == 2
    one = store.run("one", lambda b: b.delete("invoice", F.col("invoice_key") == 7))
    assert one.committed and one.counts == {"invoice": {"deleted": 1}}
    after = folders(store, "invoice")
    assert len(after) == 1 and after != source
    none = store.run("none", lambda b: b.delete("invoice", F.col("invoice_key") == 999))
    assert none.committed and folders(store, "invoice") == after
    reopened = TableStore.open(spark, store.root)
    assert sorted(r[0] for r in reopened.table("invoice").select("invoice_key").collect()) == [
        k for k in range(1, 43) if k != 7]


def test_later_steps_of_a_batch_read_earlier_ones_and_counts_add_up(spark, tmp_path):
    write_source(spark, tmp_path, INVOICE, [(k, None, "a", k, k, None) for k in (1, 2, 3)])
    store = workflows.open_store(spark, str(tmp_path), ["invoice"], "t_steps")

    def steps(b):
        b.update("invoice", {"net_amt": F.lit(9)}, F.col("invoice_key") > 1)
        b.delete("invoice", (F.col("net_amt") == 9) & (F.col("invoice_key") == 2))
        b.insert("invoice", b.table("invoice").select("net_amt"), order="net_amt")

    want = {"invoice": {"updated": 2, "deleted": 1, "inserted": 2}}
    assert store.dry_run(steps) == want and store.table("invoice").count() == 3
    assert store.run("all", steps).counts == want
    assert sorted((r["invoice_key"], r["net_amt"]) for r in store.table("invoice").collect()) == [
        (1, 1), (3, 9), (4, 1), (5, 9)]


def test_a_table_partitioned_by_a_declared_column_keeps_it(spark, tmp_path):
    rows = [(k, "A", 1, None, c, None, None) for k, c in enumerate(["Norway", "Chile", "Chile", None], 1)]
    spark.createDataFrame(rows, SALES_ORDERS.schema).write.partitionBy("ship_country").parquet(
        table_path(str(tmp_path), "sales_orders"))
    store = workflows.open_store(spark, str(tmp_path), ["sales_orders"], "t_partitioned")
    outcome = store.run("flag", lambda b: b.update("sales_orders", {"is_cancelled": F.lit(1)}, F.col("order_id") == 2))
    assert outcome.counts == {"sales_orders": {"updated": 1}}
    found = {r["order_id"]: (r["ship_country"], r["is_cancelled"]) for r in store.table("sales_orders").collect()}
    assert found == {1: ("Norway", None), 2: ("Chile", 1), 3: ("Chile", None), 4: (None, None)}


def test_batch_discount_and_refresh_match_sql(spark):
    folder = data_dir("odd")
    store = workflows.open_store(spark, folder, ["sales_orders", "order_details", "customers", "products"],
                                 "t_script")
    steps = dict(workflows.script_batches(spark))
    assert store.run("discount", steps["discount_product_lines"]).committed
    assert store.run("refresh", steps["refresh_customer_order_counts"]).committed
    assert_same_bag(store.table("order_details"), folder, maintenance.DISCOUNT_PRODUCT_LINES_SQL)
    assert_same_bag(store.table("customers"), folder, maintenance.REFRESH_CUSTOMER_ORDER_COUNTS_SQL)


def test_declared_rules_refuse_new_violations_only(spark, tmp_path):
    write_source(spark, tmp_path, LIBRARY_LOAN, [(1, 1, None, None, None), (2, 2, "ok", AS_OF, Decimal("0.0000"))])
    store = workflows.open_store(spark, str(tmp_path), ["library_loan"], "t_rules")
    loan = "student_index int, book_title string, loan_date date"
    rows = spark.createDataFrame([(3, None, AS_OF), (4, "x" * 101, AS_OF), (5, "fine", AS_OF)], loan)
    refused = store.run("insert", lambda b: b.insert("library_loan", rows))
    assert not refused.committed and refused.violations == 2
    assert "book_title is null" in refused.error and "book_title longer than 100" in refused.error
    refused = store.run("clear", lambda b: b.update("library_loan", {"overdue_fee": F.lit(None).cast("decimal(19,4)")}))
    assert not refused.committed and refused.violations == 1  # loan 1 had no fee before
    stays = store.run("touch", lambda b: b.update("library_loan", {"overdue_fee": F.col("overdue_fee") + 1}))
    assert stays.committed and stays.counts == {"library_loan": {"updated": 2}}
    assert store.run("insert", lambda b: b.insert("library_loan", rows.where("student_index = 5"))).committed
    assert sorted(r["loan_id"] for r in store.table("library_loan").collect()) == [1, 2, 3]


def test_dry_run_writes_nothing(spark, tmp_path):
    write_source(spark, tmp_path / "src", CUSTOMERS, [("A", "a", None), ("B", "b", None)])
    found = TableStore.versions_of(spark, {"customers": (table_path(str(tmp_path / "src"), "customers"), CUSTOMERS)})
    store = TableStore(spark, str(tmp_path / "store"), found)
    keys = spark.createDataFrame([("A",)], "customer_id string")
    assert store.dry_run(lambda b: b.delete_matching("customers", keys, ["customer_id"])) == {"customers": {"deleted": 1}}
    assert not (tmp_path / "store").exists() and store.table("customers").count() == 2


def test_keys_of_deleted_rows_are_not_issued_again(spark, tmp_path):
    write_source(spark, tmp_path, INVOICE, [(k, None, "a", 1, 1, None) for k in (1, 9)])
    store = workflows.open_store(spark, str(tmp_path), ["invoice"], "t_keys")
    store.run("delete", lambda b: b.delete("invoice", F.col("invoice_key") == 9))
    store.run("touch", lambda b: b.update("invoice", {"net_amt": F.lit(2)}))
    store.run("insert", lambda b: b.insert("invoice", spark.createDataFrame([("b",)], "description_txt string")))
    assert sorted(r["invoice_key"] for r in store.table("invoice").collect()) == [1, 10]


def test_daily_increments_cover_the_year_without_overlap():
    days = incremental._increments(1996, "day")
    assert len(days) == 366 and days[0][1] == dt.date(1996, 1, 1) and days[-1][2] == dt.date(1997, 1, 1)
    assert all(a[2] == b[1] for a, b in zip(days, days[1:]))
    months = incremental._increments(1997, "month")
    assert [m[0] for m in months][:2] == ["1997-01", "1997-02"] and months[-1][2] == dt.date(1998, 1, 1)
    with pytest.raises(ValueError):
        incremental._increments(1997, "week")


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from tableworks.__main__ import JOBS, main

    assert "employee_customer_volume" in JOBS and "moving_sales" in JOBS
    assert main(["--list"]) == 0
    assert "monthly_orders" in capsys.readouterr().out
    assert main(["monthly_orders", data_dir("sf0.001"), "--show", "2"]) == 0
    assert "short_id" in capsys.readouterr().out


def test_batch_top_n_delete_counts_repeats(spark, tmp_path):
    source = tmp_path / "src"
    rows = [(1, 1, Decimal("1.0000"), 3)] * 3 + [(k, 2, Decimal("2.0000"), 9) for k in range(2, 40)]
    spark.createDataFrame(rows, ORDER_DETAILS.schema).repartition(4, "order_id").write.parquet(
        table_path(str(source), "order_details"))
    store = TableStore.adopt(spark, str(tmp_path / "store"),
                             {"order_details": (table_path(str(source), "order_details"), ORDER_DETAILS)})
    outcome = store.run("top", lambda b: b.delete_first_n(
        "order_details", 2, F.col("quantity") < 5, ["order_id", "product_id", "unit_price", "quantity"]))
    assert outcome.committed and outcome.counts["order_details"]["deleted"] == 2
    left = store.table("order_details")
    assert left.count() == len(rows) - 2 and left.where(F.col("quantity") == 3).count() == 1


@pytest.mark.parametrize("order_customers, left", [
    (["A", "A", "c"], ["A"]),          # B and C are unreferenced ('c' is another id)
    (["A", None], ["A", "B", "C"]),    # a NULL among the ids: NOT IN is never true
    ([], []),                          # no orders: every customer goes
])
def test_batch_not_in_delete(spark, tmp_path, order_customers, left):
    write_source(spark, tmp_path, CUSTOMERS, [("A", "a", None), ("B", "b", None), ("C", "c", None)])
    orders = spark.createDataFrame([(i, c) for i, c in enumerate(order_customers)], "order_id long, customer_id string")
    store = workflows.open_store(spark, str(tmp_path), ["customers"], "t_not_in")
    outcome = store.run("purge", lambda b: b.delete_not_in("customers", "customer_id", orders, "customer_id"))
    assert outcome.committed and outcome.counts["customers"]["deleted"] == 3 - len(left)
    assert sorted(r[0] for r in store.table("customers").collect()) == left


def test_store_add_column_rewrites_nothing_and_defaults_later_inserts(spark, tmp_path):
    write_source(spark, tmp_path, INVOICE, [(1, None, "a", 1, 1, None)])
    store = workflows.open_store(spark, str(tmp_path), ["invoice"], "t_add_column")
    files = folders(store, "invoice")
    store.add_column("invoice", ColumnSpec("is_cancelled", SALES_ORDERS.column("is_cancelled").dtype, default=0))
    assert folders(store, "invoice") == files
    assert [r["is_cancelled"] for r in store.table("invoice").collect()] == [None]
    rows = spark.createDataFrame([("b",)], "description_txt string")
    assert store.run("insert", lambda b: b.insert("invoice", rows)).committed
    flags = {r["invoice_key"]: r["is_cancelled"] for r in store.table("invoice").collect()}
    assert flags == {1: None, 2: 0}
    reopened = TableStore.open(spark, store.root)
    assert "is_cancelled" in reopened.table("invoice").columns


def test_tighten_column_records_the_rule_without_rewriting(spark, tmp_path):
    write_source(spark, tmp_path, CUSTOMERS, [("A", "ok", None)])
    out = maintenance.run_alter_company_name(spark, str(tmp_path))
    assert out.count() == 0
    store = workflows.open_store(spark, str(tmp_path), ["customers"], "t_tighten")
    files = folders(store, "customers")
    store.tighten_column("customers", CUSTOMERS.column("company_name").with_(nullable=False, max_length=100))
    reopened = TableStore.open(spark, store.root)
    spec = reopened.versions["customers"].spec.column("company_name")
    assert (spec.nullable, spec.max_length) == (False, 100) and folders(reopened, "customers") == files
