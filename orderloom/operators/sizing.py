"""Shuffle sizing that scales the partition count with the data to keep task sizes bounded."""

from math import ceil

from pyspark.sql import DataFrame

from orderloom.session import shuffle_partitions

# Approximate maximum number of rows a task sorts or groups. The setting overrides it per session.
ROWS_PER_TASK = 500_000
ROWS_PER_TASK_SETTING = "spark.orderloom.taskRows"


def in_bounded_tasks(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by key into enough partitions for a downstream step of about `count` rows.

    By default Spark never exceeds the session's shuffle partition count, and it coalesces
    partitions by compressed size, regardless of how a later step expands the rows. Small inputs are
    returned unchanged, and data already partitioned this way is not shuffled again. Rows with the
    same key go to the same partition.
    """
    spark = rows.sparkSession
    num_tasks = ceil(
        count / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    )
    if num_tasks <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return rows
    return rows.repartition(max(num_tasks, shuffle_partitions(spark)), *keys)
