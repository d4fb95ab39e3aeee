"""Sales reports: volumes per employee and customer, monthly orders, product volumes,
moving sales, employee listings and bound-value lookups.

Each report is a DataFrame function; ``run_*`` reads the stored tables with
their declared schemas and writes the report. The ``*_SQL`` constants state
the same results in plain SQL over tables of the same names; tests compare
the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.expressions import in_calendar_period
from tableworks.operators.relational import global_moving_sum
from tableworks.plans.output import save_result
from tableworks.sources.parquet import read_declared, read_tables, scan_table, table_path
from tableworks.sources.text import write_csv_listing
from tableworks.spec import EMPLOYEES, LIBRARY_LOAN


# ---------------------------------------------------------------- employee_customer_volume

def employee_customer_volume(
    employees: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    lines: DataFrame,
    year: int = 1997,
    threshold: int = 100,
) -> DataFrame:
    """Total quantity each employee sold to each customer company in ``year``.

    Groups by first name, last name and company name as stored, so namesakes
    merge; keeps totals strictly above ``threshold``; largest first.

    Plan: lines are summed per order before the shuffle (a partial aggregate
    cuts the largest table to one row per order), joined to the year's
    orders (the date range is pushed into the scan), summed per
    (employee, customer) key pair, and only then joined to the two name
    tables -- so those joins see one row per pair, not per line. Sums are
    linear, so the early aggregation gives the same totals as joining first.
    """
    per_order = lines.groupBy("order_id").agg(F.sum("quantity").alias("qty"))
    year_orders = orders.where(in_calendar_period("order_date", year)).select(
        "order_id", "employee_id", "customer_id"
    )
    per_pair = (
        per_order.join(year_orders, "order_id")
        .groupBy("employee_id", "customer_id")
        .agg(F.sum("qty").alias("qty"))
    )
    named = per_pair.join(employees.select("employee_id", "first_name", "last_name"), "employee_id").join(
        customers.select("customer_id", "company_name"), "customer_id"
    )
    totals = named.groupBy("first_name", "last_name", "company_name").agg(
        F.sum("qty").cast("bigint").alias("total_quantity")
    )
    return totals.where(F.col("total_quantity") > threshold).select(
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("employee_full_name"),
        "company_name",
        "total_quantity",
    )


def run_employee_customer_volume(spark: SparkSession, source_dir: str, year: int = 1997,
                                 threshold: int = 100) -> DataFrame:
    tables = read_tables(spark, source_dir, "employees", "sales_orders", "customers", "order_details")
    report = employee_customer_volume(*tables, year=year, threshold=threshold)
    return save_result(spark, "employee_customer_volume", report, [F.col("total_quantity").desc()])


EMPLOYEE_CUSTOMER_VOLUME_SQL = """
SELECT e.first_name || ' ' || e.last_name AS employee_full_name,
       c.company_name,
       CAST(SUM(d.quantity) AS BIGINT) AS total_quantity
FROM employees e
JOIN sales_orders o ON o.employee_id = e.employee_id
JOIN customers c ON c.customer_id = o.customer_id
JOIN order_details d ON d.order_id = o.order_id
WHERE o.order_date >= TIMESTAMP '1997-01-01' AND o.order_date < TIMESTAMP '1998-01-01'
GROUP BY e.first_name, e.last_name, c.company_name
HAVING SUM(d.quantity) > 100
ORDER BY total_quantity DESC
"""


# ---------------------------------------------------------------- monthly_orders

def monthly_orders(orders: DataFrame, year: int = 1996, month: int = 7) -> DataFrame:
    """Orders placed in one calendar month, with a three-letter upper-case customer code."""
    return orders.where(in_calendar_period("order_date", year, month)).select(
        "order_id",
        F.upper(F.substring("customer_id", 1, 3)).alias("short_id"),
        "order_date",
    )


def run_monthly_orders(spark: SparkSession, source_dir: str, year: int = 1996, month: int = 7) -> DataFrame:
    (orders,) = read_tables(spark, source_dir, "sales_orders")
    return save_result(spark, "monthly_orders", monthly_orders(orders, year, month))


MONTHLY_ORDERS_SQL = """
SELECT order_id, upper(substring(customer_id, 1, 3)) AS short_id, order_date
FROM sales_orders
WHERE order_date >= TIMESTAMP '1996-07-01' AND order_date < TIMESTAMP '1996-08-01'
"""


# ---------------------------------------------------------------- high_volume_products

def high_volume_products(products: DataFrame, lines: DataFrame, min_avg: float = 20) -> DataFrame:
    """Lines per product name for names whose average quantity is at least ``min_avg``.

    Lines are first summed per product id (partial aggregation collapses a
    hot product to one row per partition), then joined to the product table
    and re-summed per name. Counts and sums are linear, so the result is the
    same as joining every line.
    """
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("q_sum"),
        F.count("quantity").alias("q_n"),
    )
    per_name = (
        per_product.join(products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.sum("n_lines").alias("total_orders"), F.sum("q_sum").alias("q_sum"), F.sum("q_n").alias("q_n"))
    )
    return per_name.where(
        (F.col("q_n") > 0) & (F.col("q_sum") >= F.lit(min_avg) * F.col("q_n"))
    ).select("product_name", F.col("total_orders").cast("bigint").alias("total_orders"))


def run_high_volume_products(spark: SparkSession, source_dir: str, min_avg: float = 20) -> DataFrame:
    products, lines = read_tables(spark, source_dir, "products", "order_details")
    report = high_volume_products(products, lines, min_avg)
    return save_result(spark, "high_volume_products", report, [F.col("total_orders").desc()])


HIGH_VOLUME_PRODUCTS_SQL = """
SELECT p.product_name, COUNT(*) AS total_orders
FROM order_details d JOIN products p ON d.product_id = p.product_id
GROUP BY p.product_name
HAVING AVG(d.quantity) >= 20
ORDER BY total_orders DESC
"""


# ---------------------------------------------------------------- product_average_quantity

def product_average_quantity(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Line count and integer (truncated) average quantity per product name."""
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("q_sum"),
        F.count("quantity").alias("q_n"),
    )
    per_name = (
        per_product.join(products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.sum("n_lines").alias("line_count"), F.sum("q_sum").alias("q_sum"), F.sum("q_n").alias("q_n"))
    )
    return per_name.select(
        "product_name",
        F.col("line_count").cast("bigint").alias("line_count"),
        F.when(F.col("q_n") > 0, F.expr("q_sum div q_n")).cast("bigint").alias("avg_quantity"),
    )


def run_product_average_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    products, lines = read_tables(spark, source_dir, "products", "order_details")
    return save_result(spark, "product_average_quantity", product_average_quantity(products, lines))


PRODUCT_AVERAGE_QUANTITY_SQL = """
SELECT p.product_name, COUNT(*) AS line_count,
       CAST(trunc(SUM(d.quantity)::DOUBLE / COUNT(d.quantity)) AS BIGINT) AS avg_quantity
FROM order_details d JOIN products p ON d.product_id = p.product_id
GROUP BY p.product_name
"""


# ---------------------------------------------------------------- moving_sales

def moving_sales(lines: DataFrame) -> DataFrame:
    """Each line's value and the moving sum over it and the two lines before it.

    The order is global -- order, product, price, then quantity with NULLs
    first -- and crosses order boundaries. See
    :func:`~tableworks.operators.relational.global_moving_sum` for how it
    runs without a single-task window.
    """
    valued = lines.select(
        "order_id", "product_id", "unit_price", "quantity",
        (F.col("unit_price") * F.col("quantity")).alias("product_value"),
    )
    order = ["order_id", "product_id", "unit_price", "quantity"]
    return global_moving_sum(valued, "product_value", order, preceding=2, output="moving_total_sale")


def run_moving_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    (lines,) = read_tables(spark, source_dir, "order_details")
    return save_result(spark, "moving_sales", moving_sales(lines))


MOVING_SALES_SQL = """
SELECT order_id, product_id, unit_price, quantity,
       CAST(unit_price * quantity AS DECIMAL(25,4)) AS product_value,
       CAST(SUM(unit_price * quantity) OVER (
            ORDER BY order_id, product_id, unit_price, quantity NULLS FIRST
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(35,4)) AS moving_total_sale
FROM order_details
"""


# ---------------------------------------------------------------- employee_directory

def run_employee_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee with id, first name, last name and title, also written as a CSV listing."""
    employees = read_declared(spark, source_dir, EMPLOYEES)
    return write_csv_listing(employees, "employee_directory")


EMPLOYEE_DIRECTORY_SQL = "SELECT employee_id, first_name, last_name, title FROM employees"


# ---------------------------------------------------------------- employees_by_ship_country

def employees_by_ship_country(spark: SparkSession, employees: DataFrame, orders: DataFrame,
                              country: str = "France", relaxed: bool = False) -> DataFrame:
    """Distinct employees with at least one order shipped to ``country``.

    The country is a bound parameter, never spliced into query text. The ids of
    matching orders are made distinct before they are joined, so the busiest
    employee costs one row per task. The match is
    exact unless ``relaxed``, which ignores case and trailing spaces.
    """
    shipped = "collate(o.ship_country, 'UTF8_LCASE_RTRIM')" if relaxed else "o.ship_country"
    return spark.sql(
        "SELECT e.employee_id, e.first_name, e.last_name FROM {employees} e "
        f"LEFT SEMI JOIN (SELECT DISTINCT o.employee_id FROM {{orders}} o WHERE {shipped} = :country) s "
        "ON s.employee_id = e.employee_id",
        args={"country": country},
        employees=employees,
        orders=orders,
    )


def run_employees_by_ship_country(spark: SparkSession, source_dir: str, country: str = "France") -> DataFrame:
    employees, orders = read_tables(spark, source_dir, "employees", "sales_orders")
    return write_csv_listing(employees_by_ship_country(spark, employees, orders, country),
                             "employees_by_ship_country")


EMPLOYEES_BY_SHIP_COUNTRY_SQL = """
SELECT e.employee_id, e.first_name, e.last_name FROM employees e
WHERE EXISTS (SELECT 1 FROM sales_orders o WHERE o.employee_id = e.employee_id AND o.ship_country = 'France')
"""


# ---------------------------------------------------------------- table_scan, parameterized_query

def run_table_scan(spark: SparkSession, source_dir: str, table: str = LIBRARY_LOAN.name) -> DataFrame:
    """Every row and column of a stored table, with the schema found in its files."""
    return scan_table(spark, table_path(source_dir, table))


TABLE_SCAN_SQL = "SELECT * FROM library_loan"


def orders_shipped_to_city(spark: SparkSession, orders: DataFrame, city: str) -> DataFrame:
    """Orders whose ship city equals ``city`` exactly; the value is bound, never spliced."""
    return spark.sql("SELECT * FROM {orders} WHERE ship_city = :city", args={"city": city}, orders=orders)


def run_parameterized_query(spark: SparkSession, source_dir: str, city: str = "Warsaw") -> DataFrame:
    (orders,) = read_tables(spark, source_dir, "sales_orders")
    return orders_shipped_to_city(spark, orders, city)


PARAMETERIZED_QUERY_SQL = "SELECT * FROM sales_orders WHERE ship_city = 'Warsaw'"


# ---------------------------------------------------------------- sales_totals

def sales_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and revenue per month and country, per month, per year and overall.

    Lines are summed per order first, so the join meets one row per order. The totals are then built
    upwards from the few rows per month and country.
    """
    revenue = lines.groupBy("order_id").agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"))
    kept = orders.where(F.col("order_date").isNotNull() & ~F.coalesce(F.col("is_cancelled") == 1, F.lit(False)))
    finest = (
        kept.select("order_id", F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month"),
                    F.upper(F.trim("ship_country")).alias("ship_country"))
        .join(revenue, "order_id", "left")
        .groupBy("sales_year", "sales_month", "ship_country")
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    year, month, country = F.col("sales_year"), F.col("sales_month"), F.col("ship_country")
    levels = {0: "country", 1: "month", 3: "year", 7: "all"}  # by the columns a total runs over, as bits
    level = reduce(lambda other, b: F.when(F.grouping_id() == b, levels[b]).otherwise(other), levels, F.lit(None))
    return finest.rollup(year, month, country).agg(
        level.alias("level"),
        F.sum("orders").alias("order_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
    ).where("order_count > 0").select("level", "sales_year", "sales_month", "ship_country", "order_count", "revenue")


def run_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_totals(*read_tables(spark, source_dir, "sales_orders", "order_details"))


SALES_TOTALS_SQL = """
WITH o AS (SELECT order_id, year(order_date) AS y, month(order_date) AS m, upper(trim(ship_country, ' ')) AS c
           FROM sales_orders WHERE order_date IS NOT NULL AND is_cancelled IS DISTINCT FROM 1),
     r AS (SELECT order_id, SUM(unit_price * quantity) AS revenue FROM order_details GROUP BY order_id)
SELECT CASE GROUPING(y, m, c) WHEN 0 THEN 'country' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       y AS sales_year, m AS sales_month, c AS ship_country, COUNT(*) AS order_count, COALESCE(SUM(revenue), 0) AS revenue
FROM o LEFT JOIN r USING (order_id) GROUP BY ROLLUP (y, m, c) HAVING COUNT(*) > 0
"""


# ---------------------------------------------------------------- list_price_variance

def list_price_variance(lines: DataFrame, orders: DataFrame, prices: DataFrame) -> DataFrame:
    """What each product's lines were charged against the list prices valid on the order dates.

    Where periods overlap, the latest start wins, then the highest price id. Lines are added up per
    product and day before prices come in, so the best-selling product is a few rows a day.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", F.to_date("order_date").alias("day"))
    daily = (
        lines.where(F.col("quantity").isNotNull()).join(dated, "order_id", "left")
        .groupBy("product_id", "day")
        .agg(F.count("*").alias("lines"), F.sum(F.col("quantity").cast("bigint")).alias("units"),
             F.sum(F.col("unit_price") * F.col("quantity")).alias("charged"))
    )
    valid = prices.where(F.col("price").isNotNull()).select(
        F.col("product_id").cast("bigint").alias("product_id"), "price_id", "price", "date_from", "date_to")
    days = daily.where(F.col("day").isNotNull()).select("product_id", "day")
    holds = F.col("day").between(F.col("date_from"), F.coalesce("date_to", "day"))
    listed = (
        days.join(valid, "product_id").where(holds).groupBy("product_id", "day")
        .agg(F.max_by("price", F.struct("date_from", "price_id")).alias("price"))
    )
    priced = F.col("price").isNotNull()

    def total(value: Column, dtype: str) -> Column:
        return F.coalesce(F.sum(F.when(priced, value)), F.lit(0)).cast(dtype)

    return daily.join(listed, ["product_id", "day"], "left").groupBy("product_id").agg(
        total(F.col("lines"), "bigint").alias("priced_lines"),
        F.coalesce(F.sum(F.when(~priced, F.col("lines"))), F.lit(0)).alias("unpriced_lines"),
        total(F.col("charged"), "decimal(38,4)").alias("charged_value"),
        total(F.col("price") * F.col("units"), "decimal(38,2)").alias("list_value"),
    )


def run_list_price_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    return list_price_variance(*read_tables(spark, source_dir, "order_details", "sales_orders", "pricelist"))


LIST_PRICE_VARIANCE_SQL = """
WITH l AS (SELECT row_number() OVER () AS line, d.product_id, d.unit_price, d.quantity, CAST(o.order_date AS DATE) AS day
           FROM order_details d LEFT JOIN sales_orders o USING (order_id) WHERE d.quantity IS NOT NULL),
     p AS (SELECT l.*, x.price, row_number() OVER (PARTITION BY line ORDER BY x.date_from DESC NULLS LAST, x.price_id DESC) AS rank
           FROM l LEFT JOIN pricelist x ON x.product_id = l.product_id AND x.price IS NOT NULL
            AND l.day >= x.date_from AND (x.date_to IS NULL OR l.day <= x.date_to))
SELECT product_id, COUNT(price) AS priced_lines, COUNT(*) - COUNT(price) AS unpriced_lines,
       COALESCE(SUM(unit_price * quantity) FILTER (price IS NOT NULL), 0) AS charged_value,
       COALESCE(SUM(price * quantity), 0) AS list_value
FROM p WHERE rank = 1 GROUP BY product_id
"""
