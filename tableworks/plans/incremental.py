"""Restartable archiving in increments.

The year's orders are archived one calendar month at a time. Each increment
is written with dynamic partition overwrite into its own ``increment=``
partition of the archive and then recorded in a progress table. A run skips
recorded increments, so a job stopped at any point and started again neither
loses nor repeats an order: an increment written but not yet recorded is
simply written again, replacing its own partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.expressions import stamp_literal
from tableworks.session import new_run_dir, run_timestamp
from tableworks.sources.literal import literal_rows
from tableworks.sources.parquet import read_if_stored, read_tables

INCREMENT = "increment"


def _done(spark: SparkSession, progress_path: str) -> set[str]:
    recorded = read_if_stored(spark, progress_path)
    if recorded is None:
        return set()
    # At most one row per increment: 12 or 366 for a year.
    return {r[INCREMENT] for r in recorded.select(INCREMENT).distinct().collect()}


def _increments(year: int, grain: str) -> list[tuple[str, _dt.date, _dt.date]]:
    """``(label, first day, day after)`` for each month or day of ``year``."""
    if grain == "month":
        bounds = [_dt.date(year, m, 1) for m in range(1, 13)] + [_dt.date(year + 1, 1, 1)]
        return [(f"{a:%Y-%m}", a, b) for a, b in zip(bounds, bounds[1:])]
    if grain == "day":
        first = _dt.date(year, 1, 1)
        days = (_dt.date(year + 1, 1, 1) - first).days
        return [(f"{first + _dt.timedelta(d):%Y-%m-%d}", first + _dt.timedelta(d), first + _dt.timedelta(d + 1))
                for d in range(days)]
    raise ValueError(f"grain must be 'month' or 'day', not {grain!r}")


def archive_in_increments(
    spark: SparkSession,
    orders: DataFrame,
    archive_dir: str,
    year: int = 1996,
    as_of: _dt.datetime | None = None,
    stop_after: int | None = None,
    grain: str = "month",
) -> DataFrame:
    """Archive the year's orders one ``grain`` (month or day) at a time under ``archive_dir``.

    Returns the archive. ``stop_after`` ends the run after that many new
    increments, as a stop would; calling again with the same ``archive_dir``
    (and grain) resumes. Rows carry the timestamp of the run that archived
    them.
    """
    as_of = as_of or run_timestamp()
    archive_path = f"{archive_dir}/archived_orders"
    progress_path = f"{archive_dir}/progress"
    done = _done(spark, progress_path)
    written = 0
    for label, start, end in _increments(year, grain):
        if label in done:
            continue
        if stop_after is not None and written >= stop_after:
            break
        in_increment = (F.col("order_date") >= stamp_literal(start)) & (F.col("order_date") < stamp_literal(end))
        rows = orders.where(in_increment).select(
            "order_id", "customer_id", "employee_id",
            stamp_literal(as_of).alias("archive_date"), F.lit(label).alias(INCREMENT),
        )
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(INCREMENT)
            .parquet(archive_path)
        )
        literal_rows(spark, [(label, as_of)], f"{INCREMENT} string, recorded_at timestamp_ntz").write.mode(
            "append"
        ).parquet(progress_path)
        written += 1
    archive = read_if_stored(spark, archive_path)
    if archive is None:  # the year has no orders at all
        return literal_rows(
            spark, [], "order_id bigint, customer_id string, employee_id bigint, archive_date timestamp_ntz"
        )
    return archive.drop(INCREMENT)


def run_incremental_archive_restart(spark: SparkSession, source_dir: str, year: int = 1996,
                                    archive_dir: str | None = None) -> DataFrame:
    """Archive the year's orders in restartable monthly increments and return the archive."""
    (orders,) = read_tables(spark, source_dir, "sales_orders")
    return archive_in_increments(spark, orders, archive_dir or new_run_dir(spark, "incremental_archive"), year)
