"""Where and how jobs write their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tableworks.session import new_run_dir
from tableworks.sources.parquet import write_table


def save_result(spark: SparkSession, job: str, df: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Write a job's result as a Parquet table in a fresh run folder and return it.

    ``order`` re-applies the result's sort on the written table: file order is
    not kept by readers.
    """
    written = write_table(df, f"{new_run_dir(spark, job)}/result")
    return written.orderBy(*order) if order else written
