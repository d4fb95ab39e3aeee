"""Sources and sinks: declared reads, JDBC range reads and appends, text exports, literal rows."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tableworks.sources.literal import literal_rows
from tableworks.sources.parquet import read_declared, table_path
from tableworks.sources.text import export_lines, labelled_lines, write_csv_listing
from tableworks.spec import INVOICE, SALES_ORDERS, SchemaMismatch

# An in-process Derby database: no server, visible only to this JVM.
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def fresh_database() -> str:
    return f"jdbc:derby:memory:tw_test_{uuid.uuid4().hex};create=true"


def test_declared_read_fails_on_type_mismatch(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "invoice_key string, invoice_date string")
    bad.write.parquet(table_path(str(tmp_path), "invoice"))
    with pytest.raises(SchemaMismatch, match="invoice_key is string, declared bigint"):
        read_declared(spark, str(tmp_path), INVOICE)


def test_text_export_and_csv_listing(spark):
    rows = [(1, dt.date(1997, 1, 2), " padded ", 10, None, Decimal("0.20"))]
    df = spark.createDataFrame(rows, INVOICE.schema)
    kept = export_lines(labelled_lines(df), "test_export")
    assert kept.first()["line"] == (
        "invoice_key: 1 | invoice_date: 1997-01-02 | description_txt:  padded  | net_amt: 10 | "
        "gross_amt: null | tax_pct: 0.20"
    )
    listing = write_csv_listing(df.select("invoice_key", "description_txt"), "test_listing")
    assert [tuple(r) for r in listing.collect()] == [(1, " padded ")]


def test_literal_rows_keep_types_and_nulls(spark):
    df = literal_rows(spark, [(1, None, Decimal("1.50")), (2, "b", None)], "a bigint, b string, c decimal(19,4)")
    assert df.schema.simpleString() == "struct<a:bigint,b:string,c:decimal(19,4)>"
    assert sorted(map(tuple, df.collect())) == [(1, None, Decimal("1.5000")), (2, "b", None)]
    assert literal_rows(spark, [], "a int").count() == 0
    assert df.where(F.col("a") == 2).count() == 1


def test_bound_value_is_compared_literally(spark, tmp_path):
    from tableworks.plans.reports import orders_shipped_to_city

    # Made-up city names, one shaped like an injection attempt.
    tricky = "O'Brien' OR '1'='1"
    rows = [(1, "C", 1, None, "X", "Warsaw", 0), (2, "C", 1, None, "X", tricky, 0), (3, "C", 1, None, "X", "O'Brien", 0)]
    orders = spark.createDataFrame(rows, SALES_ORDERS.schema)
    assert [r["order_id"] for r in orders_shipped_to_city(spark, orders, tricky).collect()] == [2]
    assert [r["order_id"] for r in orders_shipped_to_city(spark, orders, "warsaw").collect()] == []


@pytest.mark.parametrize("job, column", [("employee_customer_volume", "total_quantity"),
                                         ("high_volume_products", "total_orders")])
def test_ranked_reports_come_sorted(spark, job, column):
    from tableworks.plans import reports

    out = getattr(reports, f"run_{job}")(spark, data_dir("sf0.01"))
    values = [r[column] for r in out.collect()]
    assert values and values == sorted(values, reverse=True)
