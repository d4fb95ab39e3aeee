"""Maintenance workflows built from change batches.

Archiving a year, purging a customer's orders with their lines, reloading
test employees and orders, the invoice and loan maintenance runs, the
developer/assignment lifecycle, and applying a caller's list of batches.
Every multi-table change goes through :class:`~tableworks.plans.batches.TableStore`,
so it is all-or-nothing; the stored input tables are only read.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.functions.expressions import gross_from_net, in_calendar_period, stamp_literal, strictly_after_day
from tableworks.operators.changes import keep_matching
from tableworks.plans.batches import Batch, BatchOutcome, TableStore, outcomes_frame, write_report
from tableworks.plans.loads import load_into_store
from tableworks.plans.output import save_result
from tableworks.session import new_run_dir, run_timestamp
from tableworks.sources.literal import literal_rows
from tableworks.sources.parquet import read_tables, table_path, write_table
from tableworks.spec import (
    ALL_TABLES,
    ARCHIVED_ORDER_DETAILS,
    ARCHIVED_ORDERS,
    PRICELIST,
)


# Values the maintenance runs write, as the original programs define them.
TEST_ORDER_CITY = "Warsaw"  # purge_and_reload: city of the test orders it purges and adds
TEST_ORDER_COUNT = 10  # purge_and_reload: orders added per run
TEST_EMPLOYEE_FIRST_NAMES = ("John", "Jane")  # purge_and_reload: employees purged
NEW_EMPLOYEES = (("John", "Doe"), ("Jane", "Smith"))  # purge_and_reload: first and last names added
RENAMED_LAST_NAME = "Doe-Johnson"  # purge_and_reload: John Doe's new last name
TAXED_INVOICE_TEXT = "Auto-generated invoice "  # invoice_maintenance: followed by i = 1, 2, 3
TAXED_INVOICE_NET = 100  # invoice_maintenance: net amount is this times i
TAXED_INVOICE_TAX = Decimal("0.20")  # invoice_maintenance: tax rate of the three invoices
PROMO_INVOICE = ("Zero Tax Promo", 1000, 1000, Decimal("0.00"))  # invoice_maintenance: text, net, gross, tax
NEW_LOAN_TITLE = "Book "  # loan_maintenance: followed by i = 0, 1, 2
NEW_LOAN_FEE = Decimal("0.0000")  # loan_maintenance: fee of the new loans
EVEN_STUDENT_CHARGE = Decimal("15.50")  # loan_maintenance: added to the fee of even student numbers
NEW_DEVELOPER = (101, "Alice")  # assignment_lifecycle: id and name
NEW_TASK = (5001, "Optimize Backend", "Pending")  # assignment_lifecycle: id, task, first status
RENEWAL_DATE = _dt.date(1999, 1, 1)  # renew_loans: loan date of the renewals
FEE_INCREASE = Decimal("15.50")  # renew_loans: added to every fee above 0
UPDATED_STATUS = "In Progress"  # assignment_lifecycle: status set and read back in batch 2


def open_store(spark: SparkSession, source_dir: str, names: Sequence[str], job: str) -> TableStore:
    """A store over the stored tables ``names``, with its own fresh folder for new versions."""
    return TableStore.adopt(
        spark, new_run_dir(spark, job), {n: (table_path(source_dir, n), ALL_TABLES[n]) for n in names}
    )


def _counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return literal_rows(spark, rows, schema)


# ---------------------------------------------------------------- archive_year

def year_orders(orders: DataFrame, year: int) -> DataFrame:
    return orders.where(in_calendar_period("order_date", year))


def archived_order_rows(orders: DataFrame, year: int, as_of: _dt.datetime) -> DataFrame:
    """``INSERT INTO archived_orders SELECT id, customer, employee, <as_of> ... WHERE YEAR(d) = y``."""
    return year_orders(orders, year).select(
        "order_id", "customer_id", "employee_id", stamp_literal(as_of).alias("archive_date")
    )


def archived_line_rows(lines: DataFrame, orders: DataFrame, year: int) -> DataFrame:
    """Lines (repeats kept) whose order is one of the year's orders: a semi join."""
    return keep_matching(lines, year_orders(orders, year).select("order_id"), ["order_id"])


def _tagged(archived: DataFrame, archived_lines: DataFrame) -> DataFrame:
    cols = ["order_id", "customer_id", "employee_id", "archive_date", "product_id", "unit_price", "quantity"]
    types = {f.name: f.dataType for f in archived.schema.fields + archived_lines.schema.fields}

    def shape(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name"),
            *[(F.col(c) if c in df.columns else F.lit(None).cast(types[c])).alias(c) for c in cols],
        )

    return shape(archived, ARCHIVED_ORDERS.name).unionByName(shape(archived_lines, ARCHIVED_ORDER_DETAILS.name))


def run_archive_year(spark: SparkSession, source_dir: str, year: int = 1996, as_of: _dt.datetime | None = None,
                     archive_dir: str | None = None) -> DataFrame:
    """Copy the year's orders, stamped ``as_of``, into the order archive, and their lines
    into a newly created line archive.

    The order archive is appended to, so a second run adds the orders again;
    creating the line archive then fails because it already exists. Sources
    are only read.
    """
    as_of = as_of or run_timestamp()
    archive_dir = archive_dir or new_run_dir(spark, "archive_year")
    orders, lines = read_tables(spark, source_dir, "sales_orders", "order_details")
    archived_orders_path = f"{archive_dir}/{ARCHIVED_ORDERS.name}"
    archived_lines_path = f"{archive_dir}/{ARCHIVED_ORDER_DETAILS.name}"
    # Orders first, as the original statements run: a second run appends them again and only
    # then fails, because the line archive already exists.
    archived_order_rows(orders, year, as_of).write.mode("append").parquet(archived_orders_path)
    archived_line_rows(lines, orders, year).write.mode("errorifexists").parquet(archived_lines_path)
    return _tagged(spark.read.parquet(archived_orders_path), spark.read.parquet(archived_lines_path))


# ---------------------------------------------------------------- archive_then_purge_year

def run_archive_then_purge_year(spark: SparkSession, source_dir: str, year: int = 1996,
                                as_of: _dt.datetime | None = None) -> DataFrame:
    """Archive the year's orders and lines, then delete them from the live tables, as one batch.

    The year's orders are fixed before any change. Lines whose order is
    missing stay live. Output: rows written (archives) or deleted (live
    tables) per table.
    """
    as_of = as_of or run_timestamp()
    root = new_run_dir(spark, "archive_then_purge_year")
    tables = {n: (table_path(source_dir, n), ALL_TABLES[n]) for n in ("sales_orders", "order_details")}
    for spec in (ARCHIVED_ORDERS, ARCHIVED_ORDER_DETAILS):
        write_table(literal_rows(spark, [], spec.schema), f"{root}/empty/{spec.name}")
        tables[spec.name] = (f"{root}/empty/{spec.name}", spec)
    store = TableStore.adopt(spark, root, tables)

    def archive_and_purge(b: Batch) -> None:
        orders, lines = b.table("sales_orders"), b.table("order_details")
        keys = year_orders(orders, year).select("order_id")
        b.insert("archived_orders", archived_order_rows(orders, year, as_of))
        b.insert("archived_order_details", archived_line_rows(lines, orders, year))
        b.delete_matching("order_details", keys, ["order_id"])
        b.delete_matching("sales_orders", keys, ["order_id"])

    outcome = store.run("archive_then_purge", archive_and_purge)
    if not outcome.committed:
        raise RuntimeError(f"archive_then_purge_year failed: {outcome.error}")
    c = outcome.counts
    rows = [
        ("archived_orders", c["archived_orders"]["inserted"]),
        ("archived_order_details", c["archived_order_details"]["inserted"]),
        ("order_details", c["order_details"]["deleted"]),
        ("sales_orders", c["sales_orders"]["deleted"]),
    ]
    return _counts_frame(spark, rows, "table_name string, rows_changed bigint")


ARCHIVE_THEN_PURGE_YEAR_SQL = """
WITH y AS (SELECT order_id FROM sales_orders
           WHERE order_date >= TIMESTAMP '1996-01-01' AND order_date < TIMESTAMP '1997-01-01'),
     l AS (SELECT COUNT(*) AS n FROM order_details WHERE order_id IN (SELECT order_id FROM y))
SELECT 'archived_orders' AS table_name, CAST((SELECT COUNT(*) FROM y) AS BIGINT) AS rows_changed
UNION ALL SELECT 'archived_order_details', CAST((SELECT n FROM l) AS BIGINT)
UNION ALL SELECT 'order_details', CAST((SELECT n FROM l) AS BIGINT)
UNION ALL SELECT 'sales_orders', CAST((SELECT COUNT(*) FROM y) AS BIGINT)
"""


# ---------------------------------------------------------------- customer order purge

def purge_customer_orders(customer_id: str) -> Callable[[Batch], None]:
    """Batch: delete the customer's lines, then its orders (keys taken before the change)."""

    def steps(b: Batch) -> None:
        keys = b.table("sales_orders").where(F.col("customer_id") == F.lit(customer_id)).select("order_id")
        b.delete_matching("order_details", keys, ["order_id"])
        b.delete("sales_orders", F.col("customer_id") == F.lit(customer_id))

    return steps


def run_purge_customer_orders_cascade(spark: SparkSession, source_dir: str,
                                      customer_id: str = "VALKO00000") -> DataFrame:
    """Delete one customer's orders and their lines together, lines first."""
    store = open_store(spark, source_dir, ["sales_orders", "order_details"], "purge_customer_orders_cascade")
    outcome = store.run("purge_customer_orders", purge_customer_orders(customer_id))
    if not outcome.committed:
        raise RuntimeError(f"purge_customer_orders_cascade failed: {outcome.error}")
    rows = [
        (t, outcome.counts.get(t, {}).get("deleted", 0), store.table(t).count())
        for t in ("order_details", "sales_orders")
    ]
    return _counts_frame(spark, rows, "table_name string, deleted bigint, remaining bigint")


PURGE_CUSTOMER_ORDERS_CASCADE_SQL = """
WITH k AS (SELECT order_id FROM sales_orders WHERE customer_id = 'VALKO00000')
SELECT 'order_details' AS table_name,
       CAST((SELECT COUNT(*) FROM order_details WHERE order_id IN (SELECT order_id FROM k)) AS BIGINT) AS deleted,
       CAST((SELECT COUNT(*) FROM order_details WHERE order_id NOT IN (SELECT order_id FROM k)) AS BIGINT) AS remaining
UNION ALL
SELECT 'sales_orders',
       CAST((SELECT COUNT(*) FROM k) AS BIGINT),
       CAST((SELECT COUNT(*) FROM sales_orders WHERE customer_id IS DISTINCT FROM 'VALKO00000') AS BIGINT)
"""


def run_dry_run_customer_purge(spark: SparkSession, source_dir: str, customer_id: str = "VALKO00000") -> DataFrame:
    """Rows the customer order purge would delete per table; nothing is written."""
    store = TableStore(
        spark,
        new_run_dir(spark, "dry_run_customer_purge"),
        TableStore.versions_of(spark, {n: (table_path(source_dir, n), ALL_TABLES[n])
                                       for n in ("sales_orders", "order_details")}),
    )
    counts = store.dry_run(purge_customer_orders(customer_id))
    rows = [(t, counts.get(t, {}).get("deleted", 0)) for t in ("order_details", "sales_orders")]
    return _counts_frame(spark, rows, "table_name string, matched bigint")


DRY_RUN_CUSTOMER_PURGE_SQL = """
WITH k AS (SELECT order_id FROM sales_orders WHERE customer_id = 'VALKO00000')
SELECT 'order_details' AS table_name,
       CAST((SELECT COUNT(*) FROM order_details WHERE order_id IN (SELECT order_id FROM k)) AS BIGINT) AS matched
UNION ALL SELECT 'sales_orders', CAST((SELECT COUNT(*) FROM k) AS BIGINT)
"""


# ---------------------------------------------------------------- purge_and_reload

def purge_and_reload_batches(spark: SparkSession, customer_id: str = "VALKO00000",
                             employee_id: int = 1) -> list[tuple[str, Callable[[Batch], None]]]:
    """The three batches: purge test rows; add and rename two employees; add ten orders
    for ``customer_id`` handled by ``employee_id``."""

    def purge(b: Batch) -> None:
        b.delete("sales_orders", F.col("ship_city") == F.lit(TEST_ORDER_CITY))
        b.delete("employees", F.col("first_name").isin(*TEST_EMPLOYEE_FIRST_NAMES))

    def add_employees(b: Batch) -> None:
        people = literal_rows(
            spark, [(first, last, None) for first, last in NEW_EMPLOYEES],
            "first_name string, last_name string, title string",
        )
        b.insert("employees", people)
        first, last = NEW_EMPLOYEES[0]
        b.update(
            "employees",
            {"last_name": F.lit(RENAMED_LAST_NAME)},
            (F.col("first_name") == first) & (F.col("last_name") == last),
        )

    def add_orders(b: Batch) -> None:
        orders = spark.range(TEST_ORDER_COUNT).select(
            F.lit(customer_id).alias("customer_id"),
            F.lit(employee_id).cast("bigint").alias("employee_id"),
            F.lit(None).cast("timestamp_ntz").alias("order_date"),
            F.lit(None).cast("string").alias("ship_country"),
            F.lit(TEST_ORDER_CITY).alias("ship_city"),
            F.lit(0).alias("is_cancelled"),
        )
        b.insert("sales_orders", orders)

    return [("purge", purge), ("add_employees", add_employees), ("add_orders", add_orders)]


def purge_and_reload(store: TableStore) -> DataFrame:
    """Run the three batches on ``store``; per table: purged, inserted, final row count."""
    spark = store.spark
    outcomes = [store.run(name, steps) for name, steps in purge_and_reload_batches(spark)]
    write_report(store)
    rows = []
    for t in ("employees", "sales_orders"):
        purged = sum(o.counts.get(t, {}).get("deleted", 0) for o in outcomes if o.committed)
        inserted = sum(o.counts.get(t, {}).get("inserted", 0) for o in outcomes if o.committed)
        rows.append((t, purged, inserted, store.table(t).count()))
    return _counts_frame(spark, rows, "table_name string, purged bigint, inserted bigint, final_rows bigint")


def run_purge_and_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    store = open_store(spark, source_dir, ["employees", "sales_orders"], "purge_and_reload")
    return purge_and_reload(store)


PURGE_AND_RELOAD_SQL = """
SELECT 'employees' AS table_name,
       CAST((SELECT COUNT(*) FROM employees WHERE first_name IN ('John', 'Jane')) AS BIGINT) AS purged,
       CAST(2 AS BIGINT) AS inserted,
       CAST((SELECT COUNT(*) FROM employees WHERE first_name IS NULL OR first_name NOT IN ('John', 'Jane')) + 2
            AS BIGINT) AS final_rows
UNION ALL
SELECT 'sales_orders',
       CAST((SELECT COUNT(*) FROM sales_orders WHERE ship_city = 'Warsaw') AS BIGINT),
       CAST(10 AS BIGINT),
       CAST((SELECT COUNT(*) FROM sales_orders WHERE ship_city IS DISTINCT FROM 'Warsaw') + 10 AS BIGINT)
"""


# ---------------------------------------------------------------- invoice_maintenance

def invoice_batches(spark: SparkSession, as_of: _dt.date) -> list[tuple[str, Callable[[Batch], None]]]:
    """A: delete one top-gross invoice. B: add three taxed invoices. C: double every gross,
    then add one untaxed invoice."""

    def delete_top(b: Batch) -> None:
        b.delete_one_max("invoice", "gross_amt", "invoice_key")

    def add_taxed(b: Batch) -> None:
        i = F.col("id")
        rows = spark.range(1, 4).select(
            stamp_literal(as_of, "date").alias("invoice_date"),
            F.concat(F.lit(TAXED_INVOICE_TEXT), i.cast("string")).alias("description_txt"),
            (i * TAXED_INVOICE_NET).cast("int").alias("net_amt"),
            F.lit(TAXED_INVOICE_TAX).cast(T.DecimalType(5, 2)).alias("tax_pct"),
        )
        b.insert("invoice", rows.withColumn("gross_amt", gross_from_net("net_amt", "tax_pct").cast("int")))

    def double_then_promo(b: Batch) -> None:
        # Doubled in bigint, so a value past the int range fails the assignment instead of wrapping.
        b.update("invoice", {"gross_amt": F.col("gross_amt").cast("bigint") * F.lit(2)})
        text, net, gross, tax = PROMO_INVOICE
        promo = spark.range(1).select(
            stamp_literal(as_of, "date").alias("invoice_date"),
            F.lit(text).alias("description_txt"),
            F.lit(net).alias("net_amt"),
            F.lit(gross).alias("gross_amt"),
            F.lit(tax).cast(T.DecimalType(5, 2)).alias("tax_pct"),
        )
        b.insert("invoice", promo)

    return [("delete_top_gross", delete_top), ("add_taxed", add_taxed), ("double_then_promo", double_then_promo)]


def run_invoice_maintenance(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Run the three invoice batches; each commits or rolls back alone, as the written report says. Returns the final table."""
    as_of = as_of or run_timestamp().date()
    store = open_store(spark, source_dir, ["invoice"], "invoice_maintenance")
    for name, steps in invoice_batches(spark, as_of):
        store.run(name, steps, export=True)
    write_report(store)
    return store.table("invoice")


# ---------------------------------------------------------------- loan_maintenance

def loan_batches(spark: SparkSession, as_of: _dt.date) -> list[tuple[str, Callable[[Batch], None]]]:
    """A: add three loans. B: charge 15.50 to even student numbers. C: delete one top-fee loan."""

    def add_loans(b: Batch) -> None:
        i = F.col("id")
        rows = spark.range(3).select(
            # Student numbers of the new loans: i * 1000 + (i * 56 mod 43), giving 0, 1013, 2026.
            (i * 1000 + (i * 56) % 43).cast("int").alias("student_index"),
            F.concat(F.lit(NEW_LOAN_TITLE), i.cast("string")).alias("book_title"),
            stamp_literal(as_of, "date").alias("loan_date"),
            F.lit(NEW_LOAN_FEE).cast(T.DecimalType(19, 4)).alias("overdue_fee"),
        )
        b.insert("library_loan", rows)

    def charge_even(b: Batch) -> None:
        # % keeps the dividend's sign, so negative even numbers qualify too.
        b.update(
            "library_loan",
            {"overdue_fee": F.col("overdue_fee") + F.lit(EVEN_STUDENT_CHARGE)},
            F.col("student_index") % 2 == 0,
        )

    def delete_top_fee(b: Batch) -> None:
        b.delete_one_max("library_loan", "overdue_fee", "loan_id")

    return [("add_loans", add_loans), ("charge_even", charge_even), ("delete_top_fee", delete_top_fee)]


def run_loan_maintenance(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Run the three loan batches; each commits or rolls back alone, as the written report says. Returns the final table."""
    as_of = as_of or run_timestamp().date()
    store = open_store(spark, source_dir, ["library_loan"], "loan_maintenance")
    for name, steps in loan_batches(spark, as_of):
        store.run(name, steps, export=True)
    write_report(store)
    return store.table("library_loan")


# ---------------------------------------------------------------- assignment_lifecycle

def assignment_lifecycle(store: TableStore, dev_id: int = NEW_DEVELOPER[0], assignment_id: int = NEW_TASK[0],
                         dev_name: str = NEW_DEVELOPER[1],
                         task: str = NEW_TASK[1]) -> tuple[DataFrame, list[BatchOutcome]]:
    """Add a developer and task; update and read back the status inside a batch; delete both.

    Returns the rows read in batch 2 (written with the batch) and the three outcomes.
    """
    spark = store.spark
    read_back: dict[str, DataFrame] = {}

    def add(b: Batch) -> None:
        task_row = literal_rows(spark, [(assignment_id, dev_id, task, NEW_TASK[2])],
                                "assignment_id bigint, dev_id bigint, task_name string, status string")
        b.insert("developers", literal_rows(spark, [(dev_id, dev_name)], "dev_id bigint, dev_name string"))
        b.insert("assignments", task_row)
        b.require_parents(task_row, ["dev_id"], "developers", ["dev_id"])

    def update_and_read(b: Batch) -> None:
        b.update("assignments", {"status": F.lit(UPDATED_STATUS)}, F.col("assignment_id") == F.lit(assignment_id))
        pending = b.table("assignments").where(F.col("dev_id") == F.lit(dev_id)).select("task_name", "status")
        read_back["rows"] = write_table(pending, f"{store.root}/read_back")

    def remove(b: Batch) -> None:
        b.delete("assignments", F.col("dev_id") == F.lit(dev_id))
        b.delete_restricted("developers", F.col("dev_id") == F.lit(dev_id), ["dev_id"], [("assignments", ["dev_id"])])

    outcomes = [store.run("add", add), store.run("update_and_read", update_and_read), store.run("remove", remove)]
    rows = read_back.get("rows") or literal_rows(spark, [], "task_name string, status string")
    return rows, outcomes


def run_assignment_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    store = open_store(spark, source_dir, ["developers", "assignments"], "assignment_lifecycle")
    rows, _ = assignment_lifecycle(store)
    return rows


ASSIGNMENT_LIFECYCLE_SQL = """
WITH ok AS (SELECT NOT EXISTS (SELECT 1 FROM developers WHERE dev_id = 101)
               AND NOT EXISTS (SELECT 1 FROM assignments WHERE assignment_id = 5001) AS added)
SELECT task_name, CASE WHEN assignment_id = 5001 THEN 'In Progress' ELSE status END AS status
FROM assignments WHERE dev_id = 101
UNION ALL
SELECT 'Optimize Backend', 'In Progress' FROM ok WHERE added
"""


# ---------------------------------------------------------------- apply_change_batches

def apply_change_batches(store: TableStore, batches: Sequence[tuple[str, Callable[[Batch], None]]]) -> DataFrame:
    """Apply ``batches`` in order, each all-or-nothing; a failed one is skipped and reported.

    Returns one row per batch with whether it committed, its error and its
    row counts per table.
    """
    outcomes = [store.run(name, steps) for name, steps in batches]
    return outcomes_frame(store.spark, outcomes)


def script_batches(spark: SparkSession) -> list[tuple[str, Callable[[Batch], None]]]:
    """The order-maintenance script as batches: flag a customer's orders, discount a product,
    refresh stored order counts, purge a customer's orders, and remove the busiest employee
    while orders still name them (rejected by the foreign-key check)."""

    def flag(b: Batch) -> None:
        b.update("sales_orders", {"is_cancelled": F.lit(1)}, F.col("customer_id") == F.lit("VALKO00000"))

    def discount(b: Batch) -> None:
        # Lines of the one product named "Kelpie Roe Reserve" on orders after 1997-05-15.
        pid = b.table("products").where(F.col("product_name") == "Kelpie Roe Reserve").select("product_id").scalar()
        later = b.table("sales_orders").where(strictly_after_day("order_date", _dt.date(1997, 5, 15)))
        b.update_matching(
            "order_details",
            {"quantity": F.round(F.col("quantity") * F.lit(Decimal("0.8")), 0)},
            later.select("order_id"),
            ["order_id"],
            where=F.col("product_id") == pid,
        )

    def refresh(b: Batch) -> None:
        counts = (
            b.table("sales_orders").where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        )
        b.update_from("customers", counts, ["customer_id"], {"total_order_count": "n"})

    def remove_employee(b: Batch) -> None:
        b.delete_restricted("employees", F.col("employee_id") == F.lit(3), ["employee_id"],
                            [("sales_orders", ["employee_id"])])

    return [
        ("flag_cancelled_orders", flag),
        ("discount_product_lines", discount),
        ("refresh_customer_order_counts", refresh),
        ("purge_customer_orders", purge_customer_orders("VALKO00000")),
        ("remove_busiest_employee", remove_employee),
    ]


def run_apply_change_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    store = open_store(
        spark, source_dir, ["sales_orders", "order_details", "customers", "employees", "products"],
        "apply_change_batches",
    )
    report = apply_change_batches(store, script_batches(spark))
    return save_result(spark, "apply_change_batches", report, [F.col("position")])


# ---------------------------------------------------------------- reprice_pricelist

def replace_open_prices(day: _dt.date, factor: Decimal) -> Callable[[Batch], None]:
    """Batch: end every open price from before ``day`` and let a new one follow it, its price times ``factor``."""

    def steps(b: Batch) -> None:
        is_open = F.col("date_to").isNull() & (F.col("date_from") < F.lit(day))
        new = b.table("pricelist").where(is_open).select(
            "product_id", F.round(F.col("price") * F.lit(factor), 2).alias("price"), F.lit(day).alias("date_from"),
            F.col("price_id").alias("follows"))
        b.update("pricelist", {"date_to": F.lit(day - _dt.timedelta(days=1))}, is_open)
        b.insert("pricelist", new, order="follows")

    return steps


def run_reprice_pricelist(spark: SparkSession, source_dir: str, day: _dt.date = _dt.date(1999, 1, 1),
                          factor: Decimal = Decimal("1.05")) -> DataFrame:
    """Create the price list from raw rows, then replace its open prices in one batch. Returns the final list."""
    raw, products = read_tables(spark, source_dir, "pricelist", "products")
    store, _ = load_into_store(spark, raw, PRICELIST, "reprice_pricelist", {"products": products})
    store.run("replace_open_prices", replace_open_prices(day, factor))
    write_report(store)
    return store.table("pricelist")


REPRICE_PRICELIST_SQL = """
WITH created AS (SELECT * FROM pricelist WHERE price IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
     replaced AS (SELECT * FROM created WHERE date_to IS NULL AND date_from < DATE '1999-01-01')
SELECT price_id, product_id, price, date_from,
       CASE WHEN date_to IS NULL AND date_from < DATE '1999-01-01' THEN DATE '1998-12-31' ELSE date_to END AS date_to
FROM created
UNION ALL
SELECT (SELECT MAX(price_id) FROM created) + row_number() OVER (ORDER BY price_id), product_id,
       CAST(round(price * 1.05, 2) AS DECIMAL(10, 2)), DATE '1999-01-01', NULL
FROM replaced
"""


# ---------------------------------------------------------------- renew_loans

def renewal_batches() -> list[tuple[str, Callable[[Batch], None]]]:
    """Renew the loans of 1998 that have a valid title, then all of 1997; raise the fees; clear those of 0."""

    def renew(year: int, valid_only: bool) -> Callable[[Batch], None]:
        def steps(b: Batch) -> None:
            loans = b.table("library_loan").where(in_calendar_period("loan_date", year))
            if valid_only:
                limit = b.spec("library_loan").column("book_title").max_length
                loans = loans.where(F.char_length("book_title") <= limit)
            b.insert("library_loan", loans.select("student_index", "book_title", F.lit(RENEWAL_DATE).alias("loan_date")))
        return steps

    fee = F.col("overdue_fee")
    raised, cleared = fee + F.lit(FEE_INCREASE), F.lit(None).cast("decimal(19,4)")
    return [
        ("renew_1998", renew(1998, True)),
        ("renew_1997", renew(1997, False)),
        ("raise_fees", lambda b: b.update("library_loan", {"overdue_fee": raised}, fee > 0)),
        ("clear_fees", lambda b: b.update("library_loan", {"overdue_fee": cleared}, fee == 0)),
    ]


def run_renew_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the renewal batches; one that would break a declared rule is refused and changes nothing.

    Violations already stored block none of them. Returns what each batch did and the table's totals after it.
    """
    store = open_store(spark, source_dir, ["library_loan"], "renew_loans")
    rows = []
    for number, (name, steps) in enumerate(renewal_batches(), 1):
        outcome = store.run(name, steps)
        changed = sum(outcome.counts.get("library_loan", {}).values())
        total = F.coalesce(F.sum("overdue_fee"), F.lit(0)).cast("decimal(38,4)")
        after = store.table("library_loan").agg(F.count("*"), total).first()
        rows.append((number, outcome.violations, changed, *after))
    write_report(store)
    return _counts_frame(spark, rows, "batch int, violations bigint, changed_rows bigint, table_rows bigint, "
                                      "fee_total decimal(38,4)")


RENEW_LOANS_SQL = """
WITH l AS (SELECT *, year(loan_date) AS y, book_title IS NULL OR length(book_title) > 100 AS bad FROM library_loan),
     s AS (SELECT COUNT(*) AS n, COALESCE(SUM(overdue_fee), 0) AS fees,
                  COUNT(*) FILTER (y = 1998 AND NOT bad) AS n98, COUNT(*) FILTER (y = 1997) AS n97,
                  COUNT(*) FILTER (y = 1997 AND bad) AS bad97, COUNT(*) FILTER (overdue_fee > 0) AS charged,
                  COUNT(*) FILTER (overdue_fee = 0) AS free FROM l),
     b AS (SELECT *, CASE WHEN bad97 = 0 THEN n97 ELSE 0 END AS added97 FROM s),
     c AS (SELECT *, free + n98 + added97 AS zero FROM b)
SELECT 1 AS batch, 0 AS violations, n98 AS changed_rows, n + n98 AS table_rows, fees AS fee_total FROM c
UNION ALL SELECT 2, bad97, added97, n + n98 + added97, fees FROM c
UNION ALL SELECT 3, 0, charged, n + n98 + added97, fees + 15.50 * charged FROM c
UNION ALL SELECT 4, zero, 0, n + n98 + added97, fees + 15.50 * charged FROM c
"""


# ---------------------------------------------------------------- invoice_open_orders

ORDER_INVOICE_TEXT = "Invoice for order "  # followed by the order's number
ORDER_INVOICE_TAX = Decimal("0.20")


def invoices_for_open_orders(orders: DataFrame, lines: DataFrame, invoices: DataFrame, year: int,
                             date: _dt.date) -> DataFrame:
    """Invoices that the year's orders still lack, without keys.

    An order has its invoice if one is described as its own, ignoring case and outer spaces. Cancelled orders and
    those worth less than 1 get none.
    """
    live = year_orders(orders, year).where(~F.coalesce(F.col("is_cancelled") == 1, F.lit(False)))
    text = F.concat(F.lit(ORDER_INVOICE_TEXT), F.col("order_id").cast("string"))
    wanted = live.select("order_id").distinct().select("order_id", text.alias("description_txt"), F.lower(text).alias("_plain"))
    held = invoices.select(F.lower(F.trim("description_txt")).alias("_plain"))
    open_orders = wanted.join(held.where(F.col("_plain").startswith(ORDER_INVOICE_TEXT.lower())), "_plain", "left_anti")
    value = F.floor(F.sum(F.col("unit_price") * F.col("quantity")))
    worth = lines.groupBy("order_id").agg(value.alias("net_amt")).where("net_amt >= 1")
    return open_orders.join(worth, "order_id").select(
        F.lit(date).alias("invoice_date"), "description_txt", "net_amt",
        gross_from_net("net_amt", F.lit(ORDER_INVOICE_TAX)).alias("gross_amt"),
        F.lit(ORDER_INVOICE_TAX).cast("decimal(5,2)").alias("tax_pct"))


def invoice_open_orders(store: TableStore, year: int = 1998, date: _dt.date = _dt.date(1999, 1, 1)) -> DataFrame:
    """Add the missing invoices to the store's invoice table in one batch and return them; a second run adds none.

    If the batch fails (an amount may not fit its column), it is reported and nothing is added.
    """
    added: list[DataFrame] = []

    def steps(b: Batch) -> None:
        missing = invoices_for_open_orders(b.table("sales_orders"), b.table("order_details"), b.table("invoice"), year, date)
        added.append(b.insert("invoice", missing))

    outcome = store.run("invoice_open_orders", steps)
    write_report(store)
    return added[0] if outcome.committed else store.table("invoice").limit(0)


def run_invoice_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return invoice_open_orders(open_store(spark, source_dir, ["sales_orders", "order_details", "invoice"],
                                          "invoice_open_orders"))


# Without the keys: which order gets which is open.
INVOICE_OPEN_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, 'Invoice for order ' || order_id AS txt FROM sales_orders
           WHERE order_date >= TIMESTAMP '1998-01-01' AND order_date < TIMESTAMP '1999-01-01'
             AND is_cancelled IS DISTINCT FROM 1 AND order_id IS NOT NULL),
     n AS (SELECT order_id, CAST(floor(SUM(unit_price * quantity)) AS BIGINT) AS net FROM order_details GROUP BY 1)
SELECT DATE '1999-01-01' AS invoice_date, txt AS description_txt, CAST(net AS INTEGER) AS net_amt,
       CAST(net * 120 // 100 AS INTEGER) AS gross_amt, CAST(0.20 AS DECIMAL(5, 2)) AS tax_pct
FROM o JOIN n USING (order_id)
WHERE net >= 1 AND lower(txt) NOT IN (SELECT lower(trim(description_txt, ' ')) FROM invoice WHERE description_txt IS NOT NULL)
"""
