"""Tables as bags of rows: what differs between two states, and following such differences.

Differences are rows with ``copies_change``: how many more copies (or, below 0, fewer copies) of the
row the new state holds. Rows are compared by all their columns, and two NULLs count as equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE = "copies_change"
_BLOCK = 65_536  # copies made from one array


def signed(rows: DataFrame, copies: int) -> DataFrame:
    """``rows`` as differences: each one added (1) or removed (-1) once."""
    return rows.withColumn(CHANGE, F.lit(copies).cast("bigint"))


def table_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """The distinct rows whose number of copies differs between ``old`` and ``new``.

    Both states go through one grouping, counted per task before any row moves, so a row stored very
    often costs no more than another and neither state needs a key.
    """
    both = signed(new, 1).unionByName(signed(old, -1))
    return both.groupBy(*old.columns).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) != 0)


def repeat_rows(df: DataFrame, copies: Column, number: str | None = None) -> DataFrame:
    """Each row ``copies`` times (none for 0 or less), with its copy's ``number`` from 1 if a name is given.

    Copies are made in blocks, so one row repeated millions of times needs no array of that length.
    """
    counted = df.withColumn("_rep_n", copies.cast("bigint")).where(F.col("_rep_n") > 0)
    blocks = counted.withColumn("_rep_b", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(_rep_n - 1) div {_BLOCK}"))))
    last = F.least(F.lit(_BLOCK), F.col("_rep_n") - F.col("_rep_b") * _BLOCK)
    rows = blocks.withColumn("_rep_i", F.explode(F.sequence(F.lit(1).cast("bigint"), last)))
    named = [] if number is None else [(F.col("_rep_b") * _BLOCK + F.col("_rep_i")).alias(number)]
    return rows.select(*df.columns, *named)


def apply_differences(table: DataFrame, differences: DataFrame) -> DataFrame:
    """``table`` after ``differences``, as :func:`table_differences` returns them.

    While Spark broadcasts the differences, only rows that they name are counted and written out anew, and all others
    pass where they are. Beyond that every row moves in any case, so all are counted together, with no join to sort for.
    Removing more copies than there are fails.
    """
    columns = table.columns
    other = differences.select(*[F.col(c).alias(f"_d_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_d_{c}")) for c in columns))
    others = table.join(other, same, "left_anti")
    plan = table.sparkSession.sql("EXPLAIN SELECT * FROM {others}", others=others).first()[0]
    in_place = "BroadcastHashJoin" in plan
    counted = table.join(other, same, "left_semi") if in_place else table
    left = signed(counted, 1).unionByName(differences.select(*columns, CHANGE)).groupBy(*columns).agg(F.sum(CHANGE).alias("_left"))
    checked = F.when(F.col("_left") < 0, F.raise_error(F.lit("differences remove more copies of a row than the table holds")).cast("bigint")
                     ).otherwise(F.col("_left"))
    followed = repeat_rows(left, checked).select(*columns)
    return others.unionByName(followed) if in_place else followed
