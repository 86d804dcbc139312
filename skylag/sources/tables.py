"""Read the input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.schema import TABLE_SCHEMAS
from skylag.sources import fs


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None):
    """Read the files of table ``name`` as a stream, in file order.

    A file source watches a folder.  A table that is a folder of part files is
    watched itself; for a table that is one file among others,
    ``pathGlobFilter`` narrows the watched folder to it.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    whole_table = fs.is_folder(spark, table_path(tables_dir, name))
    if not whole_table:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(tables_dir, name) if whole_table else tables_dir)
