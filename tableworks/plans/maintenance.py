"""Single changes to one table: refresh a stored count, flag, discount, purge,
delete top-n, add or tighten a column, and insert a stamped row.

Each runs as a batch on a table store and returns the table's next state; the
stored input is never overwritten. ``*_SQL`` constants give the next state in plain
SQL where the result is fixed by the input alone.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.functions.expressions import strictly_after_day
from tableworks.plans.batches import Batch, TableStore
from tableworks.session import new_run_dir, run_timestamp
from tableworks.sources.literal import literal_rows
from tableworks.sources.parquet import read_tables, table_path, write_table
from tableworks.spec import (
    ALL_TABLES,
    CUSTOMERS,
    INVOICE,
    LIBRARY_LOAN,
    ORDER_DETAILS,
    SALES_ORDERS,
    ColumnSpec,
)


def apply_single_change(spark: SparkSession, source_dir: str, table: str, job: str,
                        steps: Callable[[Batch], object]) -> DataFrame:
    """Apply one change to a stored table as a batch and return the table's next state.

    The new version keeps every file the change does not touch, so a small
    change writes little; a failed change raises and leaves nothing visible.
    """
    store = TableStore.adopt(spark, new_run_dir(spark, job), {table: (table_path(source_dir, table), ALL_TABLES[table])})
    outcome = store.run(job, steps)
    if not outcome.committed:
        raise RuntimeError(f"{job} failed: {outcome.error}")
    return store.table(table)


# ---------------------------------------------------------------- refresh_customer_order_counts

def run_refresh_customer_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each customer's current number of orders into ``total_order_count``.

    Customers without an order keep their stored value, NULL included. Orders are counted per id
    first, so a hot customer costs the update nothing.
    """
    (orders,) = read_tables(spark, source_dir, "sales_orders")
    counts = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return apply_single_change(
        spark, source_dir, "customers", "refresh_customer_order_counts",
        lambda b: b.update_from("customers", counts, ["customer_id"], {"total_order_count": "n"}),
    )


REFRESH_CUSTOMER_ORDER_COUNTS_SQL = """
SELECT c.customer_id, c.company_name,
       CASE WHEN o.n IS NOT NULL THEN CAST(o.n AS INTEGER) ELSE c.total_order_count END AS total_order_count
FROM customers c
LEFT JOIN (SELECT customer_id, COUNT(*) AS n FROM sales_orders
           WHERE customer_id IS NOT NULL GROUP BY customer_id) o
  ON o.customer_id = c.customer_id
"""


# ---------------------------------------------------------------- flag_cancelled_orders

def run_flag_cancelled_orders(spark: SparkSession, source_dir: str, customer_id: str = "VALKO00000") -> DataFrame:
    """Flag the customer's orders; only files holding one of them are rewritten."""
    return apply_single_change(
        spark, source_dir, "sales_orders", "flag_cancelled_orders",
        lambda b: b.update("sales_orders", {"is_cancelled": F.lit(1)}, F.col("customer_id") == F.lit(customer_id)),
    )


FLAG_CANCELLED_ORDERS_SQL = """
SELECT order_id, customer_id, employee_id, order_date, ship_country, ship_city,
       CASE WHEN customer_id = 'VALKO00000' THEN 1 ELSE is_cancelled END AS is_cancelled
FROM sales_orders
"""


# ---------------------------------------------------------------- discount_product_lines

def run_discount_product_lines(spark: SparkSession, source_dir: str,
                               product_name: str = "Kelpie Roe Reserve",
                               after: _dt.date = _dt.date(1997, 5, 15),
                               factor: Decimal = Decimal("0.8")) -> DataFrame:
    """Discount the product's lines; only files holding one of them are rewritten.

    Several products with the name fail the job, and nothing is committed.
    """
    products, orders = read_tables(spark, source_dir, "products", "sales_orders")
    pid = products.where(F.col("product_name") == F.lit(product_name)).select("product_id").scalar()
    later = orders.where(strictly_after_day("order_date", after)).select("order_id")
    return apply_single_change(
        spark, source_dir, "order_details", "discount_product_lines",
        lambda b: b.update_matching(
            "order_details",
            {"quantity": F.round(F.col("quantity") * F.lit(factor), 0)},
            later, ["order_id"], where=F.col("product_id") == pid,
        ),
    )


DISCOUNT_PRODUCT_LINES_SQL = """
SELECT d.order_id, d.product_id, d.unit_price,
       CASE WHEN d.product_id = (SELECT product_id FROM products WHERE product_name = 'Kelpie Roe Reserve')
             AND d.order_id IN (SELECT order_id FROM sales_orders
                                WHERE order_date > TIMESTAMP '1997-05-15 00:00:00')
            THEN CAST(round(d.quantity * 0.8, 0) AS SMALLINT)
            ELSE d.quantity END AS quantity
FROM order_details d
"""


# ---------------------------------------------------------------- purge_unreferenced_customers

def run_purge_unreferenced_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete the customers as one batch; only files holding a deleted customer are rewritten."""
    (orders,) = read_tables(spark, source_dir, "sales_orders")
    return apply_single_change(
        spark, source_dir, "customers", "purge_unreferenced_customers",
        lambda b: b.delete_not_in("customers", "customer_id", orders, "customer_id"),
    )


PURGE_UNREFERENCED_CUSTOMERS_SQL = """
SELECT * FROM customers
WHERE (customer_id NOT IN (SELECT customer_id FROM sales_orders)) IS NOT TRUE
"""


# ---------------------------------------------------------------- delete_small_lines_top_n

LINE_ORDER = ["order_id", "product_id", "unit_price", "quantity"]


def run_delete_small_lines_top_n(spark: SparkSession, source_dir: str, n: int = 5, limit: int = 5) -> DataFrame:
    """Delete the lines as one batch and write a one-row report of how many went.

    The batch rewrites only the files holding the deleted lines; the other
    files of the table stay as they are in the new version.
    """
    store = TableStore.adopt(
        spark, new_run_dir(spark, "delete_small_lines_top_n"),
        {"order_details": (table_path(source_dir, "order_details"), ORDER_DETAILS)},
    )
    outcome = store.run(
        "delete_small_lines",
        lambda b: b.delete_first_n("order_details", n, F.col("quantity") < F.lit(limit), LINE_ORDER),
    )
    if not outcome.committed:
        raise RuntimeError(f"delete_small_lines_top_n failed: {outcome.error}")
    deleted = outcome.counts.get("order_details", {}).get("deleted", 0)
    write_table(literal_rows(spark, [(deleted,)], "deleted bigint"), f"{store.root}/report")
    return store.table("order_details")


DELETE_SMALL_LINES_TOP_N_SQL = """
SELECT order_id, product_id, unit_price, quantity FROM (
  SELECT *, quantity < 5 AS candidate,
         row_number() OVER (PARTITION BY quantity < 5
                            ORDER BY order_id, product_id, unit_price, quantity NULLS FIRST) AS rn
  FROM order_details)
WHERE NOT (candidate IS TRUE AND rn <= 5)
"""


# ---------------------------------------------------------------- add_column

def run_add_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add ``is_cancelled int DEFAULT 0`` to the invoice table and record it in the spec.

    Runs on a table store: only the spec changes (a manifest line), no data
    file is rewritten, and existing rows read NULL for the new column.
    """
    store = TableStore.adopt(spark, new_run_dir(spark, "add_column"),
                             {"invoice": (table_path(source_dir, "invoice"), INVOICE)})
    store.add_column("invoice", ColumnSpec("is_cancelled", SALES_ORDERS.column("is_cancelled").dtype, default=0))
    return store.table("invoice")


ADD_COLUMN_SQL = "SELECT *, CAST(NULL AS INTEGER) AS is_cancelled FROM invoice"


# ---------------------------------------------------------------- alter_company_name

def company_name_violations(customers: DataFrame, limit: int = 100) -> DataFrame:
    """Customers whose company name is NULL or longer than ``limit`` characters."""
    name = F.col("company_name")
    return customers.where(name.isNull() | (F.char_length(name) > limit)).select(
        "customer_id", F.when(name.isNull(), F.lit("null")).otherwise(F.lit("too_long")).alias("violation")
    )


def run_alter_company_name(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """Tighten ``company_name`` to ``VARCHAR(limit) NOT NULL`` unless a row does not fit.

    Returns the violations. The check runs on a table store; when nothing
    violates, the new declaration is recorded in the store's spec (a manifest
    line) and no data file is rewritten. Otherwise table and spec stay as
    they were.
    """
    store = TableStore.adopt(spark, new_run_dir(spark, "alter_company_name"),
                             {"customers": (table_path(source_dir, "customers"), CUSTOMERS)})
    violations = write_table(company_name_violations(store.table("customers"), limit), f"{store.root}/violations")
    if violations.isEmpty():
        store.tighten_column(
            "customers", CUSTOMERS.column("company_name").with_(nullable=False, max_length=limit)
        )
    return violations


ALTER_COMPANY_NAME_SQL = """
SELECT customer_id, CASE WHEN company_name IS NULL THEN 'null' ELSE 'too_long' END AS violation
FROM customers WHERE company_name IS NULL OR length(company_name) > 100
"""


# ---------------------------------------------------------------- insert_order_now

def run_insert_order_now(spark: SparkSession, source_dir: str, as_of: _dt.datetime | None = None,
                         customer_id: str = "VALKO00000", employee_id: int = 4,
                         ship_country: str = "Poland") -> DataFrame:
    """Insert the order as a batch: the new version adds one small file to the table's files."""
    stamp = as_of or run_timestamp()
    row = literal_rows(
        spark, [(customer_id, employee_id, stamp, ship_country)],
        "customer_id string, employee_id bigint, order_date timestamp_ntz, ship_country string",
    )
    return apply_single_change(spark, source_dir, "sales_orders", "insert_order_now",
                               lambda b: b.insert("sales_orders", row))


# ---------------------------------------------------------------- change_column_types

TYPE_CHANGES = (  # table, column, new type
    (INVOICE, "gross_amt", T.LongType()),
    (ORDER_DETAILS, "unit_price", T.DecimalType(10, 2)),
    (LIBRARY_LOAN, "overdue_fee", T.DecimalType(10, 2)),
    (SALES_ORDERS, "order_date", T.DateType()),
)


def run_change_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change the type of four columns, each only if every stored value stays the same in the new type.

    Returns one row per change with the number of values that do not fit; any such value refuses the change.
    """
    store = TableStore.adopt(spark, new_run_dir(spark, "change_column_types"),
                             {spec.name: (table_path(source_dir, spec.name), spec) for spec, _, _ in TYPE_CHANGES})
    rows = []
    for spec, column, dtype in TYPE_CHANGES:
        misfits = store.change_type(spec.name, column, dtype)
        rows.append((spec.name, column, misfits, misfits == 0))
    return literal_rows(spark, rows, "table_name string, column_name string, misfits bigint, applied boolean")


CHANGE_COLUMN_TYPES_SQL = """
WITH m AS (
  SELECT 'invoice' AS table_name, 'gross_amt' AS column_name, 0 AS misfits
  UNION ALL SELECT 'order_details', 'unit_price', (SELECT COUNT(*) FROM order_details
    WHERE unit_price <> round(unit_price, 2) OR abs(unit_price) >= 100000000)
  UNION ALL SELECT 'library_loan', 'overdue_fee', (SELECT COUNT(*) FROM library_loan
    WHERE overdue_fee <> round(overdue_fee, 2) OR abs(overdue_fee) >= 100000000)
  UNION ALL SELECT 'sales_orders', 'order_date', (SELECT COUNT(*) FROM sales_orders
    WHERE order_date <> date_trunc('day', order_date)))
SELECT table_name, column_name, CAST(misfits AS BIGINT) AS misfits, misfits = 0 AS applied FROM m
"""
