"""The employee and customer volume report, kept current from lists of changed rows.

Making the report anew reads every order line. Here the sums that lead to it are stored, and a change list
(rows with ``copies_change``, see :mod:`tableworks.operators.differences`) is carried through them:

* ``order_volumes``: quantity per order id, from the lines;
* ``year_orders``: the year's orders with their employee and customer;
* ``pair_volumes``: quantity per employee and customer, the join of these two;
* ``employee_names``, ``company_names``: the names to report under;
* ``named_volumes``: quantity per pair of names, which the report filters.

Each of these tables is a sum: rows of one key add up, so a change is recorded by appending its signed
effect. As joins are linear in each input, the effect of a changed input is the change joined to the
*current* state of the others, inputs being taken in turn.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.functions.expressions import in_calendar_period
from tableworks.operators.differences import CHANGE, signed
from tableworks.plans.batches import Batch, TableStore
from tableworks.sources.literal import literal_rows
from tableworks.spec import ColumnSpec, TableSpec

_MEASURES = {"quantity", "counted", "copies"}  # columns that add up; all others are keys


def _sums(name: str, **columns: T.DataType) -> TableSpec:
    return TableSpec(name, tuple(ColumnSpec(c, t) for c, t in columns.items()))


_LONG, _TEXT = T.LongType(), T.StringType()
ORDER_VOLUMES = _sums("order_volumes", order_id=_LONG, quantity=_LONG, counted=_LONG)
YEAR_ORDERS = _sums("year_orders", order_id=_LONG, employee_id=_LONG, customer_id=_TEXT, copies=_LONG)
PAIR_VOLUMES = _sums("pair_volumes", employee_id=_LONG, customer_id=_TEXT, quantity=_LONG, counted=_LONG)
EMPLOYEE_NAMES = _sums("employee_names", employee_id=_LONG, first_name=_TEXT, last_name=_TEXT, copies=_LONG)
COMPANY_NAMES = _sums("company_names", customer_id=_TEXT, company_name=_TEXT, copies=_LONG)
NAMED_VOLUMES = _sums("named_volumes", first_name=_TEXT, last_name=_TEXT, company_name=_TEXT, quantity=_LONG,
                      counted=_LONG)


def _summed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key of ``spec``, its measures added up; keys whose measures are all 0 go."""
    keys = [c for c in spec.column_names if c not in _MEASURES]
    measures = [c for c in spec.column_names if c in _MEASURES]
    some = reduce(lambda a, b: a | b, (F.col(m) != 0 for m in measures))
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures]).where(some)


def _line_volumes(lines: DataFrame) -> DataFrame:
    """Change of ``order_volumes``: ``counted`` is the number of lines that have a quantity."""
    has = F.when(F.col("quantity").isNotNull(), F.col(CHANGE)).otherwise(0)
    return _summed(lines.select("order_id", F.coalesce(F.col(CHANGE) * F.col("quantity"), F.lit(0)).alias("quantity"),
                                has.alias("counted")), ORDER_VOLUMES)


def _copies(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return _summed(rows.withColumn("copies", F.col(CHANGE)), spec)


def _pair_volumes(orders: DataFrame, volumes: DataFrame) -> DataFrame:
    joined = _summed(volumes, ORDER_VOLUMES).join(orders, "order_id")
    return joined.select("employee_id", "customer_id", (F.col("quantity") * F.col("copies")).alias("quantity"),
                         (F.col("counted") * F.col("copies")).alias("counted"))


def _named_volumes(pairs: DataFrame, employees: DataFrame, companies: DataFrame) -> DataFrame:
    times = F.col("e.copies") * F.col("c.copies")
    joined = (_summed(pairs, PAIR_VOLUMES).alias("p").join(employees.alias("e"), "employee_id")
              .join(companies.alias("c"), "customer_id"))
    return joined.select("first_name", "last_name", "company_name", (F.col("quantity") * times).alias("quantity"),
                         (F.col("counted") * times).alias("counted"))


class VolumeReport:
    """The stored report of one year; :meth:`create` makes it, :meth:`apply` follows a change list."""

    def __init__(self, store: TableStore, year: int):
        self.store = store
        self.year = year

    @classmethod
    def create(cls, spark: SparkSession, root: str, tables: Mapping[str, DataFrame], year: int = 1997) -> "VolumeReport":
        """Make the report from whole tables: employees, sales_orders, customers and order_details."""
        store = TableStore(spark, root, {})
        specs = (ORDER_VOLUMES, YEAR_ORDERS, PAIR_VOLUMES, EMPLOYEE_NAMES, COMPANY_NAMES, NAMED_VOLUMES)
        store.create_all([(spec, literal_rows(spark, [], spec.schema)) for spec in specs])
        report = cls(store, year)
        report.apply({name: signed(rows, 1) for name, rows in tables.items()})
        return report

    @classmethod
    def open(cls, spark: SparkSession, root: str, year: int = 1997) -> "VolumeReport":
        """The report as the last change list left it."""
        return cls(TableStore.open(spark, root), year)

    def apply(self, changes: Mapping[str, DataFrame], most_folders: int = 20) -> None:
        """Bring the report up to date with one change list: per changed table its differences.

        The list takes effect as a whole or, if an error is raised, not at all. Once a stored sum has more than
        ``most_folders`` appended parts, it is added up and written anew.
        """
        outcome = self.store.run("changes", lambda b: self._follow(b, changes, most_folders))
        if not outcome.committed:
            raise RuntimeError(f"the report was not changed: {outcome.error}")

    def _follow(self, b: Batch, changes: Mapping[str, DataFrame], most_folders: int) -> None:
        pairs, named = [], []
        if "order_details" in changes:
            volumes = b.insert("order_volumes", _line_volumes(changes["order_details"]))
            pairs.append(_pair_volumes(b.table("year_orders"), volumes))
        if "sales_orders" in changes:
            of_year = changes["sales_orders"].where(in_calendar_period("order_date", self.year))
            orders = b.insert("year_orders", _copies(of_year, YEAR_ORDERS))
            pairs.append(_pair_volumes(orders, b.table("order_volumes")))
        if pairs:
            # Stored only after the orders' part is planned: the lines' part joins the orders from before.
            change = b.insert("pair_volumes", _summed(reduce(DataFrame.unionByName, pairs), PAIR_VOLUMES))
            named.append(_named_volumes(change, b.table("employee_names"), b.table("company_names")))
        if "employees" in changes:
            people = b.insert("employee_names", _copies(changes["employees"], EMPLOYEE_NAMES))
            named.append(_named_volumes(b.table("pair_volumes"), people, b.table("company_names")))
        if "customers" in changes:
            companies = b.insert("company_names", _copies(changes["customers"], COMPANY_NAMES))
            named.append(_named_volumes(b.table("pair_volumes"), b.table("employee_names"), companies))
        if named:
            b.insert("named_volumes", _summed(reduce(DataFrame.unionByName, named), NAMED_VOLUMES))
        for name in list(b.counts):
            if len(b.versions[name].folders) > most_folders:
                b.rewrite(name, _summed(b.table(name), b.spec(name)))

    def rows(self, threshold: int = 100) -> DataFrame:
        """The report: pairs of names whose total quantity is above ``threshold``."""
        totals = _summed(self.store.table("named_volumes"), NAMED_VOLUMES)
        return totals.where((F.col("counted") > 0) & (F.col("quantity") > threshold)).select(
            F.concat("first_name", F.lit(" "), "last_name").alias("employee_full_name"), "company_name",
            F.col("quantity").alias("total_quantity"))
