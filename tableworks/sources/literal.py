"""Small literal tables built on the JVM side.

``createDataFrame`` on a Python list starts Python workers when the rows are
first used; a handful of rows (a report line, a batch of new rows, a spec)
is cheaper as literal columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_rows(spark: SparkSession, rows: Sequence[Sequence[Any]], schema: T.StructType | str) -> DataFrame:
    """A DataFrame of ``rows`` (tuples in ``schema`` order) with the exact ``schema`` types."""
    struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    fields = struct.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))
