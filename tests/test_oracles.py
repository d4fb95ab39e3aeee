"""Each query against plain SQL stating the same result, run by DuckDB over the same files.

Runs on the smallest generated tables and on the odd tables (NULLs,
repeated rows, repeated keys, orphans).
"""

from __future__ import annotations

import pytest

from conftest import assert_same_bag, data_dir
from tableworks.plans import checks, exports, loads, maintenance, pairs, pricing, reports, workflows
from tableworks.streaming import order_counts, sessions

CASES = {
    "employee_customer_volume": (reports.run_employee_customer_volume, reports.EMPLOYEE_CUSTOMER_VOLUME_SQL),
    "monthly_orders": (reports.run_monthly_orders, reports.MONTHLY_ORDERS_SQL),
    "high_volume_products": (reports.run_high_volume_products, reports.HIGH_VOLUME_PRODUCTS_SQL),
    "product_average_quantity": (reports.run_product_average_quantity, reports.PRODUCT_AVERAGE_QUANTITY_SQL),
    "moving_sales": (reports.run_moving_sales, reports.MOVING_SALES_SQL),
    "sales_totals": (reports.run_sales_totals, reports.SALES_TOTALS_SQL),
    "list_price_variance": (reports.run_list_price_variance, reports.LIST_PRICE_VARIANCE_SQL),
    "change_column_types": (maintenance.run_change_column_types, maintenance.CHANGE_COLUMN_TYPES_SQL),
    "load_orders_with_lines": (loads.run_load_orders_with_lines, loads.LOAD_ORDERS_WITH_LINES_SQL),
    "reprice_pricelist": (workflows.run_reprice_pricelist, workflows.REPRICE_PRICELIST_SQL),
    "renew_loans": (workflows.run_renew_loans, workflows.RENEW_LOANS_SQL),
    "employee_directory": (reports.run_employee_directory, reports.EMPLOYEE_DIRECTORY_SQL),
    "employees_by_ship_country": (reports.run_employees_by_ship_country, reports.EMPLOYEES_BY_SHIP_COUNTRY_SQL),
    "table_scan": (reports.run_table_scan, reports.TABLE_SCAN_SQL),
    "parameterized_query": (reports.run_parameterized_query, reports.PARAMETERIZED_QUERY_SQL),
    "orders_without_employee": (checks.run_orders_without_employee, checks.ORDERS_WITHOUT_EMPLOYEE_SQL),
    "check_foreign_key": (checks.run_check_foreign_key, checks.CHECK_FOREIGN_KEY_SQL),
    "order_lines_without_orders": (checks.run_order_lines_without_orders, checks.ORDER_LINES_WITHOUT_ORDERS_SQL),
    "customers_without_orders": (checks.run_customers_without_orders, checks.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "invoice_gross_mismatch": (checks.run_invoice_gross_mismatch, checks.INVOICE_GROSS_MISMATCH_SQL),
    "invoices_at_max_gross": (checks.run_invoices_at_max_gross, checks.INVOICES_AT_MAX_GROSS_SQL),
    "check_primary_key": (checks.run_check_primary_key, checks.CHECK_PRIMARY_KEY_SQL),
    "duplicate_order_lines": (checks.run_duplicate_order_lines, checks.DUPLICATE_ORDER_LINES_SQL),
    "check_not_null": (checks.run_check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_capacity": (checks.run_check_capacity, checks.CHECK_CAPACITY_SQL),
    "refresh_customer_order_counts": (maintenance.run_refresh_customer_order_counts,
                                      maintenance.REFRESH_CUSTOMER_ORDER_COUNTS_SQL),
    "flag_cancelled_orders": (maintenance.run_flag_cancelled_orders, maintenance.FLAG_CANCELLED_ORDERS_SQL),
    "discount_product_lines": (maintenance.run_discount_product_lines, maintenance.DISCOUNT_PRODUCT_LINES_SQL),
    "purge_unreferenced_customers": (maintenance.run_purge_unreferenced_customers,
                                     maintenance.PURGE_UNREFERENCED_CUSTOMERS_SQL),
    "delete_small_lines_top_n": (maintenance.run_delete_small_lines_top_n, maintenance.DELETE_SMALL_LINES_TOP_N_SQL),
    "add_column": (maintenance.run_add_column, maintenance.ADD_COLUMN_SQL),
    "alter_company_name": (maintenance.run_alter_company_name, maintenance.ALTER_COMPANY_NAME_SQL),
    "create_pricelist": (loads.run_create_pricelist, loads.CREATE_PRICELIST_SQL),
    "load_invoices_validated": (loads.run_load_invoices_validated, loads.LOAD_INVOICES_VALIDATED_SQL),
    "load_loans_validated": (loads.run_load_loans_validated, loads.LOAD_LOANS_VALIDATED_SQL),
    "load_assignments_validated": (loads.run_load_assignments_validated, loads.LOAD_ASSIGNMENTS_VALIDATED_SQL),
    "export_labelled_rows": (exports.run_export_labelled_rows, exports.EXPORT_LABELLED_ROWS_SQL),
    "export_report_lines": (exports.run_export_report_lines, exports.EXPORT_REPORT_LINES_SQL),
    "archive_then_purge_year": (workflows.run_archive_then_purge_year, workflows.ARCHIVE_THEN_PURGE_YEAR_SQL),
    "purge_customer_orders_cascade": (workflows.run_purge_customer_orders_cascade,
                                      workflows.PURGE_CUSTOMER_ORDERS_CASCADE_SQL),
    "dry_run_customer_purge": (workflows.run_dry_run_customer_purge, workflows.DRY_RUN_CUSTOMER_PURGE_SQL),
    "purge_and_reload": (workflows.run_purge_and_reload, workflows.PURGE_AND_RELOAD_SQL),
    "assignment_lifecycle": (workflows.run_assignment_lifecycle, workflows.ASSIGNMENT_LIFECYCLE_SQL),
    "streaming_customer_order_counts": (order_counts.run_streaming_customer_order_counts,
                                        order_counts.STREAMING_CUSTOMER_ORDER_COUNTS_SQL),
    "streaming_user_sessions": (sessions.run_streaming_user_sessions, sessions.STREAMING_USER_SESSIONS_SQL),
    "pricelist_without_overlaps": (pricing.run_pricelist_without_overlaps, pricing.PRICELIST_WITHOUT_OVERLAPS_SQL),
    "spread_order_discount": (pricing.run_spread_order_discount, pricing.SPREAD_ORDER_DISCOUNT_SQL),
    "invoice_key_gaps": (checks.run_invoice_key_gaps, checks.INVOICE_KEY_GAPS_SQL),
    "products_bought_together": (pairs.run_products_bought_together, pairs.PRODUCTS_BOUGHT_TOGETHER_SQL),
}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, data):
    run, sql = CASES[name]
    folder = data_dir(data)
    assert_same_bag(run(spark, folder), folder, sql)
