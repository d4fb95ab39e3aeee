"""Validated loads: raw rows into a declared table, rule breakers to quarantine.

One pass computes every rule for every row (:func:`~tableworks.operators.integrity.validate`)
and a single write splits the rows into ``load_outcome=accepted`` and
``load_outcome=quarantined`` folders, so the joins behind the key and reference
rules run once. The accepted rows become a table that later batches can change. Quarantined rows keep their values and list the rules they
break in ``reasons``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.integrity import accepted_rows, validate
from tableworks.plans.batches import TableStore
from tableworks.session import new_run_dir
from tableworks.sources.parquet import read_tables, scan_table, table_path, write_table
from tableworks.spec import ASSIGNMENTS, INVOICE, LIBRARY_LOAN, ORDER_DETAILS, PRICELIST, SALES_ORDERS, TableSpec

# Partition column of the written load; a raw table must not have a column of this name.
OUTCOME = "load_outcome"


def load_into_store(spark: SparkSession, raw: DataFrame, spec: TableSpec, job: str,
                    parents: dict[str, DataFrame] | None = None) -> tuple[TableStore, DataFrame]:
    """Validate ``raw`` against ``spec`` and create the table from the rows that break no rule.

    Returns the store holding the table, which later batches can change, and the quarantined rows.
    """
    checked = validate(raw, spec, parents).withColumn(
        OUTCOME, F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("quarantined"))
    )
    root = new_run_dir(spark, job)
    path = f"{root}/checked/{spec.name}"
    checked.write.partitionBy(OUTCOME).parquet(path)
    stored = spark.read.schema(checked.schema).parquet(path)  # an empty load leaves no file to infer from
    store = TableStore(spark, root, {})
    store.create_all([(spec, accepted_rows(stored.where(F.col(OUTCOME) == "accepted"), spec))])
    return store, stored.where(F.col(OUTCOME) == "quarantined").drop(OUTCOME)


def load_validated(spark: SparkSession, raw: DataFrame, spec: TableSpec, job: str,
                   parents: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """The created table and the quarantined rows of :func:`load_into_store`."""
    store, quarantined = load_into_store(spark, raw, spec, job, parents)
    return store.table(spec.name), quarantined


def _raw(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    # Raw rows are read as stored; the rules, not the reader, decide what fits.
    return scan_table(spark, table_path(source_dir, spec.name))


def run_create_pricelist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw prices into the declared price list; rows naming no product are quarantined."""
    (products,) = read_tables(spark, source_dir, "products")
    accepted, _ = load_validated(spark, _raw(spark, source_dir, PRICELIST), PRICELIST, "create_pricelist",
                                 {"products": products})
    return accepted


CREATE_PRICELIST_SQL = """
SELECT * FROM pricelist p
WHERE price_id IS NOT NULL
  AND price_id IN (SELECT price_id FROM pricelist GROUP BY price_id HAVING COUNT(*) = 1)
  AND product_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)
  AND price IS NOT NULL AND date_from IS NOT NULL
"""


def run_load_invoices_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw invoices: unique non-null key, description of at most 255 characters."""
    accepted, _ = load_validated(spark, _raw(spark, source_dir, INVOICE), INVOICE, "load_invoices_validated")
    return accepted


LOAD_INVOICES_VALIDATED_SQL = """
SELECT * FROM invoice
WHERE invoice_key IS NOT NULL
  AND invoice_key IN (SELECT invoice_key FROM invoice GROUP BY invoice_key HAVING COUNT(*) = 1)
  AND (description_txt IS NULL OR length(description_txt) <= 255)
"""


def run_load_loans_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw loans: unique key, required columns present, title of at most 100 characters."""
    accepted, _ = load_validated(spark, _raw(spark, source_dir, LIBRARY_LOAN), LIBRARY_LOAN,
                                 "load_loans_validated")
    return accepted


LOAD_LOANS_VALIDATED_SQL = """
SELECT * FROM library_loan
WHERE loan_id IS NOT NULL
  AND loan_id IN (SELECT loan_id FROM library_loan GROUP BY loan_id HAVING COUNT(*) = 1)
  AND student_index IS NOT NULL AND book_title IS NOT NULL AND loan_date IS NOT NULL
  AND overdue_fee IS NOT NULL AND length(book_title) <= 100
"""


def run_load_assignments_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw assignments: unique key, and a non-null developer must exist."""
    (developers,) = read_tables(spark, source_dir, "developers")
    accepted, _ = load_validated(spark, _raw(spark, source_dir, ASSIGNMENTS), ASSIGNMENTS,
                                 "load_assignments_validated", {"developers": developers})
    return accepted


LOAD_ASSIGNMENTS_VALIDATED_SQL = """
SELECT * FROM assignments
WHERE assignment_id IS NOT NULL
  AND assignment_id IN (SELECT assignment_id FROM assignments GROUP BY assignment_id HAVING COUNT(*) = 1)
  AND (dev_id IS NULL OR dev_id IN (SELECT dev_id FROM developers))
"""


# ---------------------------------------------------------------- load_orders_with_lines

def repair_customer_ids(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``orders`` with ``stored_id``, the customer each one means.

    An id that no customer has is taken for the one customer whose id is the same but for case and outer
    spaces; ``stored_id`` is null if there is none or several. Repairs are looked up once per distinct id.
    """
    def plain(c: str) -> Column:
        return F.upper(F.trim(c))

    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    single = known.groupBy(plain("customer_id").alias("plain")).agg(
        F.min("customer_id").alias("like"), F.count("*").alias("n")).where("n = 1")
    ids = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    meant = (
        ids.join(known.select("customer_id", F.col("customer_id").alias("same")), "customer_id", "left")
        .join(single, plain("customer_id") == F.col("plain"), "left")
        .select("customer_id", F.coalesce("same", "like").alias("stored_id"))
    )
    return orders.join(meant, "customer_id", "left")


def load_orders_with_lines(spark: SparkSession, source_dir: str) -> tuple[TableStore, DataFrame, DataFrame]:
    """Load raw orders with their lines into one store, both or neither.

    Returns the store and the quarantined orders and lines with their reasons.
    """
    orders, lines, customers, employees, products = read_tables(
        spark, source_dir, "sales_orders", "order_details", "customers", "employees", "products")
    root = new_run_dir(spark, "load_orders_with_lines")
    staff = employees.select("employee_id", F.lit(True).alias("employed")).distinct()
    checked_orders = write_table(
        repair_customer_ids(orders, customers).join(staff, "employee_id", "left").select(
            *orders.columns, "stored_id",
            F.array_compact(F.array(
                F.when(F.col("customer_id").isNotNull() & F.col("stored_id").isNull(), "customer_id names no single customer"),
                F.when(F.col("employee_id").isNotNull() & F.col("employed").isNull(), "employee_id names no employee"),
            )).alias("reasons")),
        f"{root}/checked/orders")
    fine = F.size("reasons") == 0
    accepted = checked_orders.where(fine).withColumn("customer_id", F.col("stored_id")).select(*orders.columns)
    loaded = accepted.select("order_id", F.lit(True).alias("loaded")).distinct()
    sold = products.select("product_id", F.lit(True).alias("sold")).distinct()
    checked_lines = write_table(
        lines.join(loaded, "order_id", "left").join(sold, "product_id", "left").select(
            *lines.columns,
            F.array_compact(F.array(
                F.when(F.col("loaded").isNull(), "order_id names no accepted order"),
                F.when(F.col("sold").isNull(), "product_id names no product"),
            )).alias("reasons")),
        f"{root}/checked/lines")
    store = TableStore(spark, root, {})
    store.create_all([(SALES_ORDERS, accepted), (ORDER_DETAILS, checked_lines.where(fine))])
    return store, checked_orders.where(~fine).drop("stored_id"), checked_lines.where(~fine)


def run_load_orders_with_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded orders, each with its number of loaded lines."""
    store, _, _ = load_orders_with_lines(spark, source_dir)
    counts = store.table("order_details").groupBy("order_id").agg(F.count("*").alias("line_count"))
    return store.table("sales_orders").join(counts, "order_id", "left").fillna(0, ["line_count"])


LOAD_ORDERS_WITH_LINES_SQL = """
WITH single AS (SELECT upper(trim(customer_id, ' ')) AS plain, MIN(customer_id) AS id FROM customers
                WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT customer_id) = 1),
     o AS (SELECT s.* REPLACE (CASE WHEN s.customer_id IN (SELECT customer_id FROM customers) THEN s.customer_id
                                    ELSE single.id END AS customer_id), s.customer_id AS given
           FROM sales_orders s LEFT JOIN single ON single.plain = upper(trim(s.customer_id, ' '))),
     ok AS (SELECT * EXCLUDE (given) FROM o WHERE (given IS NULL OR customer_id IS NOT NULL)
              AND (employee_id IS NULL OR employee_id IN (SELECT employee_id FROM employees))),
     n AS (SELECT order_id, COUNT(*) AS line_count FROM order_details
           WHERE product_id IN (SELECT product_id FROM products) GROUP BY order_id)
SELECT ok.*, COALESCE(n.line_count, 0) AS line_count FROM ok LEFT JOIN n USING (order_id)
"""
