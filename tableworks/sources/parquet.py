"""Parquet tables: one folder or file per table under a source directory."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableworks.spec import ALL_TABLES, TableSpec


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (``<dir>/<name>.parquet``)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Every row and column of the Parquet table at ``path``, schema as stored."""
    return spark.read.parquet(path)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or ``None`` if nothing is stored there; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without files
            return None
        raise


def read_declared(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table and hold it to its declared schema.

    Fails with :class:`~tableworks.spec.SchemaMismatch` when a declared column
    is missing or stored with another type; extra stored columns are dropped.
    Only the footer is read here; filters and projections applied later are
    still pushed into the scan.
    """
    df = spark.read.parquet(table_path(source_dir, spec.name))
    spec.check_schema(df.schema)
    return df.select(*spec.column_names)


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """:func:`read_declared` for several tables of the built-in schema."""
    return [read_declared(spark, source_dir, ALL_TABLES[n]) for n in names]


def stream_table(spark: SparkSession, path: str, schema: T.StructType | str, files_per_trigger: int) -> DataFrame:
    """The table's files as a stream, oldest first, at most ``files_per_trigger`` per micro-batch.

    A table stored as one file is watched through its folder, for that file name only.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    stored = spark.read.format("binaryFile").load(path).select("path").first()
    if folder and stored and stored["path"].endswith(f"/{name}"):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    Reading the result back cuts the lineage, and any error the plan hides
    (overflow, a failed cast) surfaces here instead of in a later reader.
    Never point ``path`` at a table the plan is reading.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
