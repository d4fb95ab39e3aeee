"""Integrity checks and validated loads.

The relational declarations (primary key, foreign key, NOT NULL, text length,
numeric precision) are not enforced by Parquet tables, so each becomes a Spark
job that returns the violating rows. :func:`validate` applies all of a
table's rules at once and splits raw rows into accepted and quarantined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableworks.spec import TableSpec


def _all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def orphans(child: DataFrame, columns: list[str], parent: DataFrame, parent_columns: list[str]) -> DataFrame:
    """Child rows whose non-null reference matches no parent key exactly.

    A reference with a NULL part is not checked, as SQL foreign keys do.
    Parent keys are de-duplicated map-side before the anti join.
    """
    keys = parent.select(*[F.col(p).alias(f"_fk_{i}") for i, p in enumerate(parent_columns)]).distinct()
    cond = [F.col(c) == F.col(f"_fk_{i}") for i, c in enumerate(columns)]
    return child.where(_all_not_null(columns)).join(keys, cond, "left_anti")


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row or with a NULL part, with ``copies``.

    A grouped count: partial aggregation on each partition first, so a value
    repeated on a third of all rows still leaves one row per partition.
    """
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    any_null = ~_all_not_null(key)
    return counted.where((F.col("copies") > 1) | any_null)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows stored more than once (NULLs equal), with ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, null_count)`` for each column, from a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count")


def over_length(df: DataFrame, table: str, key: str, column: str, limit: int) -> DataFrame:
    """Values of ``column`` longer than ``limit`` characters, as
    ``(table_name, row_key, column_name, char_length)``."""
    length = F.char_length(F.col(column))
    return df.where(length > limit).select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("row_key"),
        F.lit(column).alias("column_name"),
        length.cast("int").alias("char_length"),
    )


def broken_rules(spec: TableSpec, values: Mapping[str, Column]) -> Column:
    """The NOT NULL and text length rules of ``spec`` that ``values`` (column name to value) break, as an array."""
    rules = [F.lit(None).cast("string")]
    for name, value in values.items():
        declared = spec.column(name)
        if not declared.nullable:
            rules.append(F.when(value.isNull(), F.lit(f"{name} is null")))
        if declared.max_length is not None:
            rules.append(F.when(F.char_length(value.cast("string")) > declared.max_length,
                                F.lit(f"{name} longer than {declared.max_length}")))
    return F.array_compact(F.array(*rules))


def validate(
    raw: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame] | None = None,
    check_key: bool = True,
) -> DataFrame:
    """Every raw row with ``reasons``: the declared rules it breaks (empty if none).

    Rules: the key is non-null and held by one row only (every copy of a
    repeated key breaks it); required columns are non-null; text fits its
    declared length; each value fits its declared type; references name an
    existing parent row (for parents given in ``parents``). Columns the spec
    declares must exist in ``raw``; their values are cast to the declared
    types only where they fit, so nothing is silently changed.
    """
    missing = [c for c in spec.column_names if c not in raw.columns]
    if missing:
        raise ValueError(f"{spec.name}: raw rows lack declared columns {missing}")
    reasons: list[Column] = []
    df = raw
    stored = {f.name: f.dataType for f in raw.schema.fields}

    if check_key and spec.key:
        key = list(spec.key)
        reasons.append(F.when(~_all_not_null(key), F.lit("key is null")))
        repeated = (
            raw.where(_all_not_null(key))
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("_v_copies"))
            .where(F.col("_v_copies") > 1)
            .withColumn("_v_dup", F.lit(True))
            .drop("_v_copies")
        )
        df = df.join(repeated, key, "left")
        reasons.append(F.when(F.col("_v_dup"), F.lit("key repeated")))

    for c in spec.columns:
        col = F.col(c.name)
        if stored[c.name] != c.dtype:
            reasons.append(
                F.when(col.isNotNull() & col.try_cast(c.dtype).isNull(),
                       F.lit(f"{c.name} does not fit {c.dtype.simpleString()}"))
            )

    for i, fk in enumerate(spec.foreign_keys):
        if not parents or fk.parent not in parents:
            continue
        marker = f"_v_fk{i}"
        keys = (
            parents[fk.parent]
            .select(*[F.col(p).alias(f"{marker}_{j}") for j, p in enumerate(fk.parent_columns)])
            .distinct()
            .withColumn(marker, F.lit(True))
        )
        cond = [F.col(c) == F.col(f"{marker}_{j}") for j, c in enumerate(fk.columns)]
        df = df.join(keys, cond, "left")
        cols = list(fk.columns)
        reasons.append(
            F.when(_all_not_null(cols) & F.col(marker).isNull(),
                   F.lit(f"{','.join(cols)} names no {fk.parent}"))
        )

    declared = broken_rules(spec, {c: F.col(c) for c in spec.column_names})
    reason_list = F.concat(F.array_compact(F.array(F.lit(None).cast("string"), *reasons)), declared)
    return df.select(*[F.col(c) for c in raw.columns], reason_list.alias("reasons"))


def accepted_rows(checked: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of :func:`validate` output that break no rule, in the declared schema."""
    return checked.where(F.size("reasons") == 0).select(
        *[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns]
    )
