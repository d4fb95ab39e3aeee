"""Text exports: rows rendered as lines, or listings written as CSV.

Rendering is plain column expressions (``concat``/``format_string``), so it
runs inside whole-stage code generation; writing is one task per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.functions.expressions import plain_text
from tableworks.session import new_run_dir
from tableworks.sources.parquet import write_table


def labelled_lines(df: DataFrame, separator: str = " | ") -> DataFrame:
    """One ``line`` per row: ``name: value`` for every column in table order.

    Values are in plain text form (decimals keep their scale, dates are
    yyyy-mm-dd, strings unchanged) and NULL prints as ``null``.
    """
    pairs = [F.concat(F.lit(f"{c}: "), plain_text(F.col(f"`{c}`"))) for c in df.columns]
    return df.select(F.concat_ws(separator, *pairs).alias("line"))


def template_lines(df: DataFrame, template: str, columns: list[str]) -> DataFrame:
    """One ``line`` per row from a ``%s`` template; NULL values print as ``null``."""
    return df.select(F.format_string(template, *[plain_text(c) for c in columns]).alias("line"))


def export_lines(lines: DataFrame, job: str) -> DataFrame:
    """Write ``lines`` (one ``line`` column) as a text folder and return them.

    The lines are kept as a Parquet table as well: a value holding a newline
    would split when the text is read back.
    """
    run = new_run_dir(lines.sparkSession, job)
    kept = write_table(lines, f"{run}/lines")
    kept.write.text(f"{run}/export")
    return kept


def write_csv_listing(df: DataFrame, job: str) -> DataFrame:
    """Keep ``df`` as a Parquet table and write it as a CSV listing with a header.

    Text is written exactly (no trimming); NULL is written as ``null``.
    """
    run = new_run_dir(df.sparkSession, job)
    kept = write_table(df, f"{run}/result")
    (
        kept.write.option("header", True)
        .option("nullValue", "null")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{run}/export")
    )
    return kept
