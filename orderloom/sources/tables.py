"""Read a job's input tables from a folder or a mapping of DataFrames."""

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.formats import load_table
from orderloom.sources.schemas import SCHEMAS

# A folder containing `<table>.parquet` for each table, or DataFrames keyed by table name.
DataSource = str | PathLike | Mapping[str, DataFrame]


def read_table(spark: SparkSession, data: DataSource, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if isinstance(data, Mapping):
        return data[name]
    return load_table(spark, f"{data}/{name}.parquet", SCHEMAS[name])


def read_tables(spark: SparkSession, data: DataSource, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data, name) for name in names]
