"""Integrity checks over the order schema: orphans, key violations, NULLs, text
lengths, repeated rows, tax arithmetic, and identity keys for new rows.

Every check returns the violating rows, so an empty result means the rule
holds. ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.functions.expressions import gross_from_net
from tableworks.operators.changes import assign_identity
from tableworks.operators.integrity import (
    duplicate_rows,
    key_violations,
    null_counts,
    orphans,
    over_length,
)
from tableworks.operators.relational import rows_at_max
from tableworks.plans.output import save_result
from tableworks.sources.parquet import read_tables
from tableworks.spec import CUSTOMERS, INVOICE, LIBRARY_LOAN


def run_orders_without_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose non-null employee id names no employee."""
    orders, employees = read_tables(spark, source_dir, "sales_orders", "employees")
    bad = orphans(orders, ["employee_id"], employees, ["employee_id"]).select("order_id", "employee_id")
    return save_result(spark, "orders_without_employee", bad)


ORDERS_WITHOUT_EMPLOYEE_SQL = """
SELECT order_id, employee_id FROM sales_orders o
WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = o.employee_id)
"""


def run_check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose non-null customer id names no customer exactly."""
    orders, customers = read_tables(spark, source_dir, "sales_orders", "customers")
    bad = orphans(orders, ["customer_id"], customers, ["customer_id"]).select("order_id", "customer_id")
    return save_result(spark, "check_foreign_key", bad)


CHECK_FOREIGN_KEY_SQL = """
SELECT order_id, customer_id FROM sales_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""


def run_order_lines_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, repeats kept, whose order does not exist."""
    lines, orders = read_tables(spark, source_dir, "order_details", "sales_orders")
    return save_result(spark, "order_lines_without_orders", orphans(lines, ["order_id"], orders, ["order_id"]))


ORDER_LINES_WITHOUT_ORDERS_SQL = """
SELECT * FROM order_details d
WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_id = d.order_id)
"""


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers no order refers to; orders without a customer are ignored."""
    refs = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return customers.join(refs, "customer_id", "left_anti")


def run_customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    customers, orders = read_tables(spark, source_dir, "customers", "sales_orders")
    return save_result(spark, "customers_without_orders", customers_without_orders(customers, orders))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT * FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.customer_id = c.customer_id)
"""


def invoice_gross_mismatch(invoice: DataFrame) -> DataFrame:
    """Invoices whose stored gross differs from net plus tax truncated to a whole number."""
    expected = gross_from_net("net_amt", "tax_pct")
    known = F.col("net_amt").isNotNull() & F.col("gross_amt").isNotNull() & F.col("tax_pct").isNotNull()
    return invoice.where(known).select(
        "invoice_key", "net_amt", "tax_pct", "gross_amt", expected.alias("expected_gross")
    ).where(F.col("gross_amt") != F.col("expected_gross"))


def run_invoice_gross_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    (invoice,) = read_tables(spark, source_dir, "invoice")
    return save_result(spark, "invoice_gross_mismatch", invoice_gross_mismatch(invoice))


INVOICE_GROSS_MISMATCH_SQL = """
SELECT invoice_key, net_amt, tax_pct, gross_amt,
       CAST(trunc(CAST(net_amt AS DECIMAL(10,0)) * (1 + tax_pct)) AS BIGINT) AS expected_gross
FROM invoice
WHERE net_amt IS NOT NULL AND gross_amt IS NOT NULL AND tax_pct IS NOT NULL
  AND gross_amt <> CAST(trunc(CAST(net_amt AS DECIMAL(10,0)) * (1 + tax_pct)) AS BIGINT)
"""


def run_invoices_at_max_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every invoice tied at the largest non-null gross amount."""
    (invoice,) = read_tables(spark, source_dir, "invoice")
    return save_result(spark, "invoices_at_max_gross", rows_at_max(invoice, "gross_amt"))


INVOICES_AT_MAX_GROSS_SQL = "SELECT * FROM invoice WHERE gross_amt = (SELECT MAX(gross_amt) FROM invoice)"


def run_check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line key values (order, product) that are NULL or held by more than one line."""
    (lines,) = read_tables(spark, source_dir, "order_details")
    return save_result(spark, "check_primary_key", key_violations(lines, ["order_id", "product_id"]))


CHECK_PRIMARY_KEY_SQL = """
SELECT order_id, product_id, COUNT(*) AS copies FROM order_details
GROUP BY order_id, product_id
HAVING COUNT(*) > 1 OR order_id IS NULL OR product_id IS NULL
"""


def run_duplicate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines stored more than once as identical rows, with their number of copies."""
    (lines,) = read_tables(spark, source_dir, "order_details")
    return save_result(spark, "duplicate_order_lines", duplicate_rows(lines))


DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, product_id, unit_price, quantity, COUNT(*) AS copies FROM order_details
GROUP BY order_id, product_id, unit_price, quantity HAVING COUNT(*) > 1
"""


def run_check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every column the loan table declares required."""
    (loans,) = read_tables(spark, source_dir, "library_loan")
    return save_result(spark, "check_not_null", null_counts(loans, LIBRARY_LOAN.required))


CHECK_NOT_NULL_SQL = """
SELECT 'loan_id' AS column_name, COUNT(*) - COUNT(loan_id) AS null_count FROM library_loan
UNION ALL SELECT 'student_index', COUNT(*) - COUNT(student_index) FROM library_loan
UNION ALL SELECT 'book_title', COUNT(*) - COUNT(book_title) FROM library_loan
UNION ALL SELECT 'loan_date', COUNT(*) - COUNT(loan_date) FROM library_loan
UNION ALL SELECT 'overdue_fee', COUNT(*) - COUNT(overdue_fee) FROM library_loan
"""

# Declared text lengths checked by check_capacity: (table spec, key column, text column, length).
TEXT_LIMITS = [
    (INVOICE, "invoice_key", "description_txt", 255),
    (LIBRARY_LOAN, "loan_id", "book_title", 100),
    (CUSTOMERS, "customer_id", "company_name", 100),
]


def run_check_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values longer than their declared column length, across the three declared tables."""
    parts = []
    for spec, key, column, limit in TEXT_LIMITS:
        (table,) = read_tables(spark, source_dir, spec.name)
        parts.append(over_length(table, spec.name, key, column, limit))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return save_result(spark, "check_capacity", result)


CHECK_CAPACITY_SQL = """
SELECT 'invoice' AS table_name, CAST(invoice_key AS VARCHAR) AS row_key, 'description_txt' AS column_name,
       CAST(length(description_txt) AS INTEGER) AS char_length
FROM invoice WHERE length(description_txt) > 255
UNION ALL
SELECT 'library_loan', CAST(loan_id AS VARCHAR), 'book_title', CAST(length(book_title) AS INTEGER)
FROM library_loan WHERE length(book_title) > 100
UNION ALL
SELECT 'customers', customer_id, 'company_name', CAST(length(company_name) AS INTEGER)
FROM customers WHERE length(company_name) > 100
"""


def identity_batch(invoice: DataFrame) -> DataFrame:
    """New invoice keys for a batch: invoices without a date re-entered without their key.

    The batch gets the keys after the largest key issued so far, without gaps.
    """
    last = invoice.agg(F.coalesce(F.max("invoice_key"), F.lit(0))).scalar()
    batch = invoice.where(F.col("invoice_date").isNull()).drop("invoice_key")
    return assign_identity(batch, "invoice_key", last).select(*invoice.columns)


def run_identity_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    (invoice,) = read_tables(spark, source_dir, "invoice")
    return save_result(spark, "identity_keys", identity_batch(invoice))


# ---------------------------------------------------------------- invoice_key_gaps

_BLOCK_BITS = 21  # keys are compared in blocks of 2^21, blocks in blocks again; three levels hold every bigint


def missing_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """Runs of whole numbers from 1 to the largest ``key`` that no row holds, as ``first_key`` and ``last_key``.

    A window over all keys would run in one task. Here one runs per block of keys; what lies between two
    blocks follows from each block's smallest and largest key, again by blocks. So no task compares more
    than 2^21 different keys, whatever the table's size and however far its keys lie apart.
    """
    runs = df.where(F.col(key) >= 1).select(F.col(key).alias("low"), F.col(key).alias("high"))
    start = df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("high"))
    level, gaps = runs.unionByName(start), []  # key 0 stands before the first one issued
    for bits in (_BLOCK_BITS, 2 * _BLOCK_BITS, 3 * _BLOCK_BITS):
        block = F.shiftright("low", bits).alias("block")
        level = level.distinct()
        before = F.lag("high").over(Window.partitionBy(block).orderBy("low"))
        gaps.append(level.select((before + 1).alias("first_key"), (F.col("low") - 1).alias("last_key"))
                    .where("first_key <= last_key"))
        level = level.groupBy(block).agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("block")
    return reduce(DataFrame.unionByName, gaps)


def run_invoice_key_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing invoice keys as ranges, for an audit of the numbering."""
    (invoice,) = read_tables(spark, source_dir, "invoice")
    return save_result(spark, "invoice_key_gaps", missing_key_ranges(invoice, "invoice_key"))


INVOICE_KEY_GAPS_SQL = """
WITH k AS (SELECT DISTINCT invoice_key AS k FROM invoice WHERE invoice_key >= 1),
     g AS (SELECT COALESCE(lag(k) OVER (ORDER BY k), 0) + 1 AS first_key, k - 1 AS last_key FROM k)
SELECT first_key, last_key FROM g WHERE first_key <= last_key
"""
