"""Relational operators whose SQL semantics need more than one built-in call.

* :func:`not_in_split` -- ``k NOT IN (subquery)`` under three-valued logic,
  without Spark's null-aware anti join, which broadcasts the subquery side
  whatever its size.
* :func:`rows_at_max` -- every row tied at a column's maximum, as one plan.
* :func:`first_n` -- at most ``n`` rows in a stated order, without a global sort.
* :func:`global_moving_sum` -- ``SUM(v) OVER (ORDER BY ... ROWS k PRECEDING)``
  with no ``PARTITION BY``, run in parallel ranges instead of one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableworks.functions.expressions import all_null_or_sum
from tableworks.session import new_run_dir
from tableworks.sources.parquet import write_table


def not_in_marker(keys: DataFrame, key_column: str) -> Callable[[DataFrame, str], tuple[DataFrame, Column]]:
    """A function marking rows of a DataFrame by ``column NOT IN (SELECT key_column FROM keys)``.

    Given ``(df, column)`` it returns ``df`` joined to the subquery's distinct
    keys and the predicate, TRUE exactly where SQL's NOT IN is TRUE.
    """
    k = F.col(key_column)
    stats = keys.agg(F.struct(F.count(F.lit(1)).alias("n"), F.count_if(k.isNull()).alias("nulls"))).scalar()
    n_rows = stats.getField("n")
    n_nulls = stats.getField("nulls")
    distinct_keys = (
        keys.where(k.isNotNull()).select(k.alias("_nin_key")).distinct().withColumn("_nin_hit", F.lit(True))
    )

    def mark(df: DataFrame, column: str) -> tuple[DataFrame, Column]:
        marked = df.join(distinct_keys, df[column] == F.col("_nin_key"), "left")
        is_true = (n_rows == 0) | ((n_nulls == 0) & F.col(column).isNotNull() & F.col("_nin_hit").isNull())
        return marked, F.coalesce(is_true, F.lit(False))

    return mark


def not_in_split(df: DataFrame, column: str, keys: DataFrame, key_column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by whether ``column NOT IN (SELECT key_column FROM keys)`` is TRUE.

    Returns ``(true_rows, other_rows)``. Under SQL semantics an empty subquery
    makes the predicate TRUE for every row, NULL keys included; one NULL in
    the subquery makes it never TRUE; otherwise a NULL ``column`` gives NULL
    and a non-matching value gives TRUE.

    The subquery is reduced to one row of counts (a scalar subquery, computed
    once) and to its distinct non-null keys, which an ordinary shuffled or
    broadcast join matches -- Catalyst picks by size. The distinct step runs
    map-side first, so a hot key costs one row per partition.
    """
    marked, is_true = not_in_marker(keys, key_column)(df, column)
    cols = [df[c] for c in df.columns]
    return marked.where(is_true).select(*cols), marked.where(~is_true).select(*cols)


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals the maximum of its non-null values; none if all are NULL."""
    top = df.agg(F.max(column)).scalar()
    return df.where(F.col(column) == top)


def first_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n per partition, then one small merge)."""
    return df.orderBy(*order).limit(n)


def moving_sum_pieces(df: DataFrame, order: list[str], rows_per_piece: int = 1_000_000) -> DataFrame:
    """``df`` stored in consecutive ranges of the sort order, numbered ``_mv_b``.

    A row number ends the sort key, so any run of rows can be cut, also one order that holds most
    lines or a line stored many times. Range bounds are sampled and would differ between two
    evaluations; the rows are therefore written once and read from there.
    """
    spark = df.sparkSession
    pieces = max(spark.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_piece))
    ranged = df.withColumn("_mv_row", F.monotonically_increasing_id()).repartitionByRange(
        pieces, *[F.col(c).asc_nulls_first() for c in [*order, "_mv_row"]]
    )
    return write_table(ranged.withColumn("_mv_b", F.spark_partition_id()), f"{new_run_dir(spark, 'moving_sum')}/pieces")


def global_moving_sum(
    df: DataFrame,
    value: str,
    order: list[str],
    preceding: int,
    output: str,
    rows_per_piece: int = 1_000_000,
) -> DataFrame:
    """Add ``output`` = sum of ``value`` over the current row and ``preceding`` rows before it.

    The order is global (no partitioning), which Spark would run in a single
    task. ``order`` names the sort columns, each ascending with NULLs first.
    Rows are cut into ranges of that order (:func:`moving_sum_pieces`):

    1. the window runs inside each range in parallel;
    2. the last ``preceding`` rows of every range -- a top-k per group,
       which Spark limits on each map task before shuffling -- go through the
       global window, giving each range the values that come just before it;
    3. those carried values, one row per range, complete the first
       ``preceding`` rows of each range.

    Rows that tie on every ``order`` column must be interchangeable (equal
    ``value``), as SQL leaves their order open.
    """
    k = preceding
    bucketed = moving_sum_pieces(df, order, rows_per_piece)
    keys = [*order, "_mv_row"]
    asc = [F.col(c).asc_nulls_first() for c in keys]
    desc = [F.col(c).desc_nulls_last() for c in keys]
    w = Window.partitionBy("_mv_b").orderBy(*asc)
    win = bucketed.withColumn("_mv_rn", F.row_number().over(w)).withColumn(
        "_mv_sum", F.sum(value).over(w.rowsBetween(-k, 0))
    )
    sum_type = win.schema["_mv_sum"].dataType

    # Carry-in: for each range, the k values just before its first row. The
    # last k rows of each bucket are a top-k per group, which Spark limits
    # map-side before the shuffle, so this branch moves only a few rows.
    tails = (
        bucketed.withColumn("_mv_rd", F.row_number().over(Window.partitionBy("_mv_b").orderBy(*desc)))
        .where(F.col("_mv_rd") <= k)
        .select("_mv_b", "_mv_rd", value)
    )
    tw = Window.orderBy(F.col("_mv_b").asc(), F.col("_mv_rd").desc())
    carry = (
        tails.select(
            "_mv_b",
            F.lag("_mv_b", 1).over(tw).alias("_mv_prev_b"),
            *[F.lag(value, j).over(tw).alias(f"_mv_c{j}") for j in range(1, k + 1)],
        )
        .where(F.col("_mv_prev_b").isNull() | (F.col("_mv_prev_b") != F.col("_mv_b")))
        .drop("_mv_prev_b")
    )
    joined = win.join(carry, "_mv_b", "left")

    fixed = F.col("_mv_sum")
    for r in range(k, 0, -1):
        carries = [F.col(f"_mv_c{j}") for j in range(1, k + 2 - r)]
        fixed = F.when(F.col("_mv_rn") == r, all_null_or_sum(F.col("_mv_sum"), *carries)).otherwise(fixed)
    return joined.select(*[F.col(c) for c in df.columns], fixed.cast(sum_type).alias(output))
