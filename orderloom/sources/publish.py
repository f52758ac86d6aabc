"""Publish reports as plain partitioned Parquet folders that any tool can read."""

from datetime import date

from pyspark.sql import DataFrame


def write_report(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in `df`, and read the whole folder back.

    Rebalancing gives small partitions one file each and spreads a large one over many tasks.
    """
    (
        df.hint("rebalance", partition_by)
        .write.partitionBy(partition_by)
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite")
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def overwrite_day_partition(
    df: DataFrame, path: str, partition_by: str, day: date
) -> DataFrame:
    """Overwrite one day's partition and read it back.

    Unlike with `write_report`, a rerun with an empty DataFrame clears the existing rows.
    """
    partition_path = f"{path}/{partition_by}={day.isoformat()}"
    df.write.parquet(partition_path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(partition_path)
