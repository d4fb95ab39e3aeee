"""Column expressions for dates, integer averages, tax arithmetic and text rendering."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stamp_literal(value: _dt.datetime | _dt.date | str, kind: str = "timestamp_ntz") -> Column:
    """A literal of ``kind`` (``timestamp_ntz`` or ``date``) with no time-zone shift."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat()
    else:
        text = value
    return F.lit(text).cast(kind)


def _period(year: int, month: int | None) -> tuple[_dt.date, _dt.date]:
    if month is None:
        return _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)
    start = _dt.date(year, month, 1)
    end = _dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_calendar_period(col: str | Column, year: int, month: int | None = None,
                       kind: str = "timestamp_ntz") -> Column:
    """``YEAR(c) = year [AND MONTH(c) = month]`` as a half-open range.

    A range on the raw column is pushed into the Parquet scan and prunes row
    groups; ``year(c) = y`` would only push ``IsNotNull``. NULL stays NULL and
    so drops out of a filter.
    """
    c = F.col(col) if isinstance(col, str) else col
    start, end = _period(year, month)
    return (c >= stamp_literal(start, kind)) & (c < stamp_literal(end, kind))


def strictly_after_day(col: str | Column, day: _dt.date | str) -> Column:
    """``c > 'yyyy-mm-dd'``: after midnight of ``day``, so later times that day match."""
    c = F.col(col) if isinstance(col, str) else col
    return c > stamp_literal(f"{day} 00:00:00" if isinstance(day, str) else
                             _dt.datetime.combine(day, _dt.time()))


def integer_average(col: str) -> Column:
    """Average of the non-null integer values truncated toward zero; NULL when none.

    Integer ``AVG`` in the source dialect divides the integer sum by the count.
    """
    return F.expr(f"sum(`{col}`) div count(`{col}`)")


def gross_from_net(net: str | Column, rate: str | Column) -> Column:
    """``net * (1 + rate)`` in exact decimals, truncated toward zero to a whole number."""
    n = F.col(net) if isinstance(net, str) else net
    r = F.col(rate) if isinstance(rate, str) else rate
    return (n.cast(T.DecimalType(10, 0)) * (F.lit(1).cast(T.DecimalType(1, 0)) + r)).cast("bigint")


def all_null_or_sum(*terms: Column) -> Column:
    """Sum of the non-null terms, NULL when every term is NULL (SQL ``SUM`` over a frame)."""
    any_present = F.lit(False)
    total = None
    for t in terms:
        any_present = any_present | t.isNotNull()
        part = F.coalesce(t, F.lit(0))
        total = part if total is None else total + part
    return F.when(any_present, total)


def plain_text(col: str | Column) -> Column:
    """The value as plain text (numbers in decimal, dates as yyyy-mm-dd); NULL prints ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("null"))


# Collation that ignores letter case and trailing spaces.
RELAXED_TEXT = "UTF8_LCASE_RTRIM"


def text_equals(col: str | Column, value: str | Column, relaxed: bool = False) -> Column:
    """Text equality: exact by default (case and spaces count, so Parquet can push it down).

    With ``relaxed`` the comparison ignores case and trailing spaces, as a
    case-insensitive database collation does; it is then not pushed into the
    scan.
    """
    c = F.col(col) if isinstance(col, str) else col
    v = F.lit(value) if isinstance(value, str) else value
    return F.collate(c, RELAXED_TEXT) == v if relaxed else c == v
