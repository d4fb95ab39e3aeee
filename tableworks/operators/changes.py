"""Set-based table changes: insert, update, delete and their variants.

Parquet tables have no UPDATE, DELETE or identity columns, so every change is
a function from the table's current DataFrame to its next one. Predicates go
through :func:`hit`, so a row whose predicate is NULL is neither updated nor
deleted, and every assignment reads the old row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.operators.relational import first_n
from tableworks.spec import TableSpec

_POS_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def hit(where: Column | None) -> Column:
    """The predicate with NULL read as FALSE (a change touches only rows where it is TRUE)."""
    return F.lit(True) if where is None else F.coalesce(where, F.lit(False))


def assign(value: Column, target: T.DataType, column: str) -> Column:
    """``value`` converted to the column's type the way an assignment does: a value
    that does not fit (an integer overflow, too many decimal digits) raises an
    error instead of turning NULL or wrapping, whatever the session's ANSI
    setting."""
    fits = value.isNull() | value.try_cast(target).isNotNull()
    return F.when(fits, value.try_cast(target)).otherwise(
        F.raise_error(F.concat(F.lit(f"value does not fit column {column} ({target.simpleString()}): "),
                               value.cast("string")))
    ).cast(target)


def update(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """``UPDATE t SET c = expr, ... WHERE p``; values must fit the column types.

    Evaluate expressions that can overflow in a wider type (``c.cast("bigint") * 2``):
    the assignment back into the column is checked.
    """
    h = hit(where)
    types = {f.name: f.dataType for f in df.schema.fields}
    values = {}
    for c, e in assignments.items():
        given = df.select(e.alias("_value")).schema[0].dataType
        values[c] = e if given == types[c] else assign(e, types[c], c)
    return df.withColumns({c: F.when(h, v).otherwise(F.col(c)) for c, v in values.items()})


def delete(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: keep every row where ``p`` is not TRUE."""
    return df.where(~hit(where))


def delete_matching(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``DELETE ... WHERE (k) IN (subquery)``: an anti join, which never multiplies rows."""
    return df.join(keys.select(*on).distinct(), on, "left_anti")


def keep_matching(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``... WHERE (k) IN (subquery)``: a semi join."""
    return df.join(keys.select(*on).distinct(), on, "left_semi")


def keyed_source(source: DataFrame, on: list[str], values: Mapping[str, str], hit_column: str) -> DataFrame:
    """One row per key of ``source``: the key, ``values`` (new name to source column) and ``hit_column``, true.

    A key that several rows hold fails the job, since each of them would be a different update.
    Keys with a NULL match nothing and are left out.
    """
    whole = source.where(reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in on)))
    one = whole.groupBy(*on).agg(F.count("*").alias("_rows"), *[F.first(v).alias(n) for n, v in values.items()])
    repeated = F.raise_error(F.concat_ws(" ", F.lit("the source repeats the key"), *[F.col(c).cast("string") for c in on]))
    return one.withColumn(hit_column, F.when(F.col("_rows") > 1, repeated.cast("boolean")).otherwise(F.lit(True))).drop("_rows")


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: list[str],
    assignments: Mapping[str, str],
) -> DataFrame:
    """``UPDATE t SET c = s.v FROM t JOIN s ON ...``.

    Matched rows take the source value, NULL included; unmatched rows keep
    theirs. A ``source`` that repeats a key fails, see :func:`keyed_source`.
    """
    marked = keyed_source(source, on, {f"_src_{c}": v for c, v in assignments.items()}, "_src_hit")
    joined = target.join(marked, on, "left")
    types = {f.name: f.dataType for f in target.schema.fields}
    out = [
        F.when(F.col("_src_hit"), F.col(f"_src_{c}").cast(types[c])).otherwise(F.col(c)).alias(c)
        if c in assignments
        else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def conform(rows: DataFrame, spec: TableSpec, fill_defaults: bool = True) -> DataFrame:
    """Shape new rows to ``spec``: named columns are cast, omitted ones get their default or NULL.

    An explicit NULL stays NULL; a default applies only to a column the rows do
    not carry at all.
    """
    have = {f.name: f.dataType for f in rows.schema.fields}
    cols = []
    for c in spec.columns:
        if c.name in have:
            value = F.col(c.name) if have[c.name] == c.dtype else assign(F.col(c.name), c.dtype, c.name)
            cols.append(value.alias(c.name))
        elif fill_defaults and c.default is not None:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return rows.select(*cols)


def assign_identity(rows: DataFrame, column: str, last_key: int | Column, step: int = 1,
                    place: str | None = None) -> DataFrame:
    """Give ``rows`` the keys ``last_key + step``, ``last_key + 2*step``, ... without gaps.

    ``last_key`` is the last key issued, a number or a scalar column such as
    ``table.agg(max(key)).scalar()``.

    Each partition counts its rows (a partial aggregate, one row per
    partition); a window over those few counts gives every partition its
    offset, which is broadcast back. No row moves and no single task sees
    more than its own partition. ``rows`` must be deterministic in content
    and partitioning, as a table scan or a literal batch is. Where the keys must
    follow an order, sort the rows, add ``monotonically_increasing_id()`` as a
    column, store them, and name that column as ``place``.
    """
    mid = F.col(place) if place else F.monotonically_increasing_id()
    tagged = rows.withColumn("_id_mid", mid)
    part = F.shiftright(F.col("_id_mid"), _POS_BITS)
    pos = F.col("_id_mid").bitwiseAND((1 << _POS_BITS) - 1)
    counts = tagged.groupBy(part.alias("_id_p")).agg(F.count(F.lit(1)).alias("_id_n"))
    offsets = counts.select(
        "_id_p",
        F.coalesce(
            F.sum("_id_n").over(Window.orderBy("_id_p").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_id_off"),
    )
    keyed = tagged.withColumn("_id_p", part).join(F.broadcast(offsets), "_id_p")
    base = last_key if isinstance(last_key, Column) else F.lit(last_key)
    key = base + (F.col("_id_off") + pos + 1) * F.lit(step)
    other = [c for c in rows.columns if c != column]
    out = keyed.select(key.cast("bigint").alias(column), *other)
    return out.select(*([column] + other) if column not in rows.columns else rows.columns)


def insert(
    table: DataFrame,
    rows: DataFrame,
    spec: TableSpec,
    last_key: int | None = None,
) -> DataFrame:
    """``INSERT INTO t (cols) VALUES ...`` or ``... SELECT``: duplicates are kept.

    Omitted columns get the identity key (continuing after ``last_key``), their
    default, or NULL.
    """
    shaped = rows
    if spec.identity and spec.identity not in rows.columns:
        if last_key is None:
            raise ValueError(f"{spec.name}: inserting without {spec.identity} needs the last issued key")
        shaped = assign_identity(rows, spec.identity, last_key)
    return table.unionByName(conform(shaped, spec))


def delete_one_max(df: DataFrame, column: str, key: str) -> DataFrame:
    """Delete exactly one row holding the maximum of ``column``, the lowest ``key`` among ties.

    Nothing is deleted when the table is empty or the column is all NULL.
    The victim is found by a top-1 (no global sort) and removed by a
    broadcast anti join of one key.
    """
    victim = first_n(df.where(F.col(column).isNotNull()), 1, [F.col(column).desc(), F.col(key).asc()])
    return df.join(F.broadcast(victim.select(key)), key, "left_anti")


def with_row_identity(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """``df`` with columns that tell its rows apart, even identical ones.

    For rows read from Parquet files this is the file and the row's place in
    it (Spark's ``_metadata`` columns): the same on every evaluation, so a
    recomputed task or a second branch of the plan sees the same ids. Other
    inputs get ``monotonically_increasing_id``, which needs the input's
    partitioning and row order to repeat.
    """
    try:
        tagged = df.select(
            "*",
            F.col("_metadata.file_path").alias("_rid_file"),
            F.col("_metadata.row_index").alias("_rid_row"),
        )
        return tagged, ["_rid_file", "_rid_row"]
    except AnalysisException:
        return df.withColumn("_rid", F.monotonically_increasing_id()), ["_rid"]


def delete_first_n(df: DataFrame, n: int, where: Column, order: list[str]) -> DataFrame:
    """``DELETE TOP (n) FROM t WHERE p`` with the victims chosen first in ``order``.

    Exactly ``min(n, matches)`` rows go, even when rows repeat: rows are told
    apart by :func:`with_row_identity`, the first ``n`` candidates are picked
    by a top-n and an anti join takes them out.
    """
    tagged, ids = with_row_identity(df)
    ranked = [F.col(c).asc_nulls_first() for c in order] + [F.col(c) for c in ids]
    victims = first_n(tagged.where(hit(where)), n, ranked)
    return tagged.join(victims.select(*ids), ids, "left_anti").select(*df.columns)

