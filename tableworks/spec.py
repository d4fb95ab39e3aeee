"""Declared table specs: the rules a table states beyond its Spark schema.

Parquet files carry column names and types only. A :class:`TableSpec` adds
what the relational declarations say: which columns are required, the key,
the identity column, defaults for omitted columns, maximum text lengths and
references to other tables. Checks and loads in :mod:`tableworks.operators`
enforce these rules with Spark jobs.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The stored table does not have the columns and types its spec declares."""


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    nullable: bool = True
    default: Any = None
    max_length: int | None = None

    def with_(self, **changes: Any) -> "ColumnSpec":
        return replace(self, **changes)


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    identity: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def with_column(self, col: ColumnSpec) -> "TableSpec":
        """Spec with ``col`` added at the end, or replacing the column of that name."""
        names = self.column_names
        if col.name in names:
            cols = tuple(col if c.name == col.name else c for c in self.columns)
        else:
            cols = self.columns + (col,)
        return replace(self, columns=cols)

    def check_schema(self, actual: T.StructType) -> None:
        """Raise :class:`SchemaMismatch` unless every declared column is stored with its type."""
        stored = {f.name: f.dataType for f in actual.fields}
        problems = []
        for c in self.columns:
            if c.name not in stored:
                problems.append(f"missing column {c.name}")
            elif stored[c.name] != c.dtype:
                problems.append(
                    f"column {c.name} is {stored[c.name].simpleString()}, "
                    f"declared {c.dtype.simpleString()}"
                )
        if problems:
            raise SchemaMismatch(f"table {self.name}: " + "; ".join(problems))


def _col(name: str, dtype: T.DataType, **kw: Any) -> ColumnSpec:
    return ColumnSpec(name, dtype, **kw)


_BIGINT = T.LongType()
_INT = T.IntegerType()
_SMALLINT = T.ShortType()
_TEXT = T.StringType()
_DATE = T.DateType()
_STAMP = T.TimestampNTZType()

EMPLOYEES = TableSpec(
    "employees",
    (
        _col("employee_id", _BIGINT, nullable=False),
        _col("first_name", _TEXT, nullable=False),
        _col("last_name", _TEXT),
        _col("title", _TEXT),
    ),
    key=("employee_id",),
    identity="employee_id",
)

PRODUCTS = TableSpec(
    "products",
    (_col("product_id", _BIGINT, nullable=False), _col("product_name", _TEXT)),
    key=("product_id",),
)

PRICELIST = TableSpec(
    "pricelist",
    (
        _col("price_id", _BIGINT, nullable=False),
        _col("product_id", _INT, nullable=False),
        _col("price", T.DecimalType(10, 2), nullable=False),
        _col("date_from", _DATE, nullable=False),
        _col("date_to", _DATE),
    ),
    key=("price_id",),
    identity="price_id",
    foreign_keys=(ForeignKey(("product_id",), "products", ("product_id",)),),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        _col("customer_id", _TEXT, nullable=False),
        _col("company_name", _TEXT),
        _col("total_order_count", _INT),
    ),
    key=("customer_id",),
)

SALES_ORDERS = TableSpec(
    "sales_orders",
    (
        _col("order_id", _BIGINT, nullable=False),
        _col("customer_id", _TEXT),
        _col("employee_id", _BIGINT),
        _col("order_date", _STAMP),
        _col("ship_country", _TEXT),
        _col("ship_city", _TEXT),
        _col("is_cancelled", _INT, default=0),
    ),
    key=("order_id",),
    identity="order_id",
    foreign_keys=(
        ForeignKey(("customer_id",), "customers", ("customer_id",)),
        ForeignKey(("employee_id",), "employees", ("employee_id",)),
    ),
)

ORDER_DETAILS = TableSpec(
    "order_details",
    (
        _col("order_id", _BIGINT, nullable=False),
        _col("product_id", _BIGINT, nullable=False),
        _col("unit_price", T.DecimalType(19, 4), nullable=False),
        _col("quantity", _SMALLINT),
    ),
    key=("order_id", "product_id"),
    foreign_keys=(
        ForeignKey(("order_id",), "sales_orders", ("order_id",)),
        ForeignKey(("product_id",), "products", ("product_id",)),
    ),
)

INVOICE = TableSpec(
    "invoice",
    (
        _col("invoice_key", _BIGINT, nullable=False),
        _col("invoice_date", _DATE),
        _col("description_txt", _TEXT, max_length=255),
        _col("net_amt", _INT),
        _col("gross_amt", _INT),
        _col("tax_pct", T.DecimalType(5, 2)),
    ),
    key=("invoice_key",),
    identity="invoice_key",
)

LIBRARY_LOAN = TableSpec(
    "library_loan",
    (
        _col("loan_id", _BIGINT, nullable=False),
        _col("student_index", _INT, nullable=False),
        _col("book_title", _TEXT, nullable=False, max_length=100),
        _col("loan_date", _DATE, nullable=False),
        _col("overdue_fee", T.DecimalType(19, 4), nullable=False, default=0),
    ),
    key=("loan_id",),
    identity="loan_id",
)

DEVELOPERS = TableSpec(
    "developers",
    (_col("dev_id", _BIGINT, nullable=False), _col("dev_name", _TEXT)),
    key=("dev_id",),
)

ASSIGNMENTS = TableSpec(
    "assignments",
    (
        _col("assignment_id", _BIGINT, nullable=False),
        _col("dev_id", _BIGINT),
        _col("task_name", _TEXT),
        _col("status", _TEXT),
    ),
    key=("assignment_id",),
    foreign_keys=(ForeignKey(("dev_id",), "developers", ("dev_id",)),),
)

ARCHIVED_ORDERS = TableSpec(
    "archived_orders",
    (
        _col("order_id", _BIGINT),
        _col("customer_id", _TEXT),
        _col("employee_id", _BIGINT),
        _col("archive_date", _STAMP),
    ),
)

ARCHIVED_ORDER_DETAILS = TableSpec(  # an archive takes lines as they are, so it declares no rules
    "archived_order_details",
    tuple(c.with_(nullable=True) for c in ORDER_DETAILS.columns),
)

ALL_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        EMPLOYEES,
        PRODUCTS,
        PRICELIST,
        CUSTOMERS,
        SALES_ORDERS,
        ORDER_DETAILS,
        INVOICE,
        LIBRARY_LOAN,
        DEVELOPERS,
        ASSIGNMENTS,
    )
}


def spec_to_json(spec: TableSpec) -> str:
    """The spec as one JSON line, to keep beside the table it describes."""
    return json.dumps(
        {
            "name": spec.name,
            "columns": [
                {
                    "name": c.name,
                    "type": c.dtype.simpleString(),
                    "nullable": c.nullable,
                    "default": c.default,
                    "max_length": c.max_length,
                }
                for c in spec.columns
            ],
            "key": list(spec.key),
            "identity": spec.identity,
            "foreign_keys": [
                {"columns": list(f.columns), "parent": f.parent, "parent_columns": list(f.parent_columns)}
                for f in spec.foreign_keys
            ],
        }
    )


def spec_from_json(text: str) -> TableSpec:
    """Inverse of :func:`spec_to_json`."""
    d = json.loads(text)
    return TableSpec(
        d["name"],
        tuple(
            ColumnSpec(c["name"], T._parse_datatype_string(c["type"]), c["nullable"], c["default"], c["max_length"])
            for c in d["columns"]
        ),
        key=tuple(d["key"]),
        identity=d["identity"],
        foreign_keys=tuple(
            ForeignKey(tuple(f["columns"]), f["parent"], tuple(f["parent_columns"])) for f in d["foreign_keys"]
        ),
    )
