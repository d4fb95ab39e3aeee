"""Overlapping periods resolved to one value per day, without going through the days.

Many rows can be valid on one day, and a row can stay valid for ever, so joining rows to days or to each
other grows with their product. Instead each period is cut into few blocks of 1, 2, 4, 8 ... days, aligned to
their own length: at most two of each length. A block keeps only its best row, found by a grouping that
Spark starts before rows move. The best row on a given day is then the best among the blocks that hold the
day, one per length. Only days on which a period starts or ends need asking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEVELS = 23  # block lengths of 2^0 to 2^22 days
_NO_END = 1 << (_LEVELS - 1)  # as a day number after 1970, beyond the year 9999


def _blocks(first: Column, after: Column) -> Column:
    """The aligned blocks that make up the days from ``first`` up to, but not including, ``after``.

    At each length, ``low`` is the first block to start in the period and ``high`` the first not to end in it.
    Odd ones at the edges cannot be part of a longer block that fits.
    """
    pieces = []
    for level in range(_LEVELS):
        low, high = -F.shiftright(-first, level), F.shiftright(after, level)
        for edge, block in ((low, low), (high, high - 1)):
            piece = F.struct(F.lit(level).alias("level"), block.alias("block"))
            pieces.append(F.when((low < high) & (edge % 2 != 0), piece))
    return F.array_compact(F.array(*pieces))


def one_value_per_day(rows: DataFrame, keys: list[str], value: str, date_from: str, date_to: str,
                      prefer: list[str]) -> DataFrame:
    """The fewest periods that give each key one ``value`` per day.

    A row is valid from ``date_from`` to ``date_to``, both inclusive, and without end if ``date_to`` is NULL.
    Where several rows are valid, the one with the largest ``prefer`` columns counts. Neighbouring days with
    the same value form one period; days without a valid row belong to none. Rows with a NULL key, value or
    start are left out, as are rows that end before they start. Returns ``keys``, ``value``, ``date_from``
    and ``date_to`` (NULL if the period never ends).
    """
    first, after = F.unix_date(date_from), F.coalesce(F.unix_date(date_to) + 1, F.lit(_NO_END))
    valid = rows.dropna(subset=[*keys, value, date_from]).select(
        *keys, value, *[F.col(p).alias(f"_pref_{i}") for i, p in enumerate(prefer)],
        first.alias("_first"), after.alias("_after")).where("_first < _after")
    best = F.max(F.struct(*[f"_pref_{i}" for i in range(len(prefer))], value)).alias("best")
    blocks = (
        valid.withColumn("_b", F.explode(_blocks(F.col("_first"), F.col("_after"))))
        .groupBy(*keys, F.col("_b.level").alias("level"), F.col("_b.block").alias("block")).agg(best)
    )
    days = valid.select(*keys, F.explode(F.array("_first", "_after")).alias("day")).distinct()
    around = F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("day", k).alias("block")) for k in range(_LEVELS)])
    asked = days.withColumn("_b", F.explode(around)).select(*keys, "day", "_b.level", "_b.block")
    found = asked.join(blocks, [*keys, "level", "block"], "left").groupBy(*keys, "day").agg(F.max("best").alias("best"))
    by_day = Window.partitionBy(*keys).orderBy("day")  # at most one row per calendar day and key
    now = F.col(f"best.{value}")
    changes = found.select(*keys, "day", now.alias(value), F.lag(now).over(by_day).alias("_before")).where(
        ~F.col(value).eqNullSafe(F.col("_before")))
    ends = F.lead("day").over(by_day)
    return changes.withColumn("_end", ends).where(F.col(value).isNotNull()).select(
        *keys, value, F.date_from_unix_date("day").alias("date_from"),
        F.when(F.col("_end") < _NO_END, F.date_from_unix_date(F.col("_end") - 1)).alias("date_to"))
