"""Text exports of whole tables: labelled rows and template lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableworks.sources.parquet import read_tables
from tableworks.sources.text import export_lines, labelled_lines, template_lines


def run_export_labelled_rows(spark: SparkSession, source_dir: str, table: str = "invoice") -> DataFrame:
    """Every row of ``table`` as ``name: value | ...`` lines, written as a text folder."""
    (df,) = read_tables(spark, source_dir, table)
    return export_lines(labelled_lines(df), f"export_labelled_rows_{table}")


EXPORT_LABELLED_ROWS_SQL = """
SELECT 'invoice_key: ' || coalesce(CAST(invoice_key AS VARCHAR), 'null')
    || ' | invoice_date: ' || coalesce(CAST(invoice_date AS VARCHAR), 'null')
    || ' | description_txt: ' || coalesce(description_txt, 'null')
    || ' | net_amt: ' || coalesce(CAST(net_amt AS VARCHAR), 'null')
    || ' | gross_amt: ' || coalesce(CAST(gross_amt AS VARCHAR), 'null')
    || ' | tax_pct: ' || coalesce(CAST(tax_pct AS VARCHAR), 'null') AS line
FROM invoice
"""

# Template of the employee report line.
EMPLOYEE_LINE = "ID: %s | Name: %s %s | Title: %s"


def run_export_report_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee list rendered through :data:`EMPLOYEE_LINE`, written as a text folder."""
    (employees,) = read_tables(spark, source_dir, "employees")
    lines = template_lines(employees, EMPLOYEE_LINE, ["employee_id", "first_name", "last_name", "title"])
    return export_lines(lines, "export_report_lines")


EXPORT_REPORT_LINES_SQL = """
SELECT 'ID: ' || coalesce(CAST(employee_id AS VARCHAR), 'null')
    || ' | Name: ' || coalesce(first_name, 'null') || ' ' || coalesce(last_name, 'null')
    || ' | Title: ' || coalesce(title, 'null') AS line
FROM employees
"""
