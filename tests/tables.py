"""Helpers for building input DataFrames and injecting failures into jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.skew import MIN_HOT_ROWS_SETTING
from orderloom.sources import files
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.tables import read_table
from tests.odd_data import arrow_schema

# Process small inputs like large tables: use multiple partitions and split hot keys.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    MIN_HOT_ROWS_SETTING: "1",
}


def load_dataframes(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load all tables in a folder, keyed by name."""
    return {name: read_table(spark, folder, name) for name in SCHEMAS}


def table(spark: SparkSession, name: str, columns: str, *rows: tuple) -> DataFrame:
    """Build an input table with values for the given columns and nulls in the rest."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema(name)), SCHEMAS[name]
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and rows."""
    columns = [field.split()[0] for field in schema.split(", ")]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


@contextmanager
def stopped_before_filing(receipt: str) -> Iterator[None]:
    """Make the block fail after writing its data, just before the named receipt is committed."""
    original_rename = files.rename

    def failing_rename(spark: SparkSession, source: str, target: str) -> None:
        if receipt in target:
            raise OSError("stopped by the test")
        original_rename(spark, source, target)

    with mock.patch.object(files, "rename", failing_rename):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
