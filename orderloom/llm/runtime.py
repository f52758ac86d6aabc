"""Run NumPy and Arrow code in Spark tasks with bounded memory and low disk usage."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from math import ceil
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.buffers import chunk_slices
from orderloom.sources import files
from orderloom.sources.workspace import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Spark's 64 MB default suits narrow rows. Use less because text batches are copied several times.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"
TASK_BYTES = 128 << 20

_PACKAGE = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `transform` to each partition as an iterator of Arrow batches."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each group as one Arrow table. The caller must bound the group size."""
    _prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: transform(group), schema)


def map_texts(
    transform: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply `transform` as an Arrow UDF, chunking the input by the first column's byte size."""

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        chunks = chunk_slices(arrays[0])
        return pa.concat_arrays(
            [transform(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    _prepare_session(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)(*columns)


def distribute_reads(reads: DataFrame, num_reads: int, total_bytes: int) -> DataFrame:
    """Repartition `num_reads` small file-read descriptors based on the `total_bytes` they cover."""
    target_partitions = max(
        reads.sparkSession.sparkContext.defaultParallelism,
        ceil(total_bytes / TASK_BYTES),
    )
    return reads.repartition(max(1, min(num_reads, target_partitions)))


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if it is unset, and ship this package to executors."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, _PACKAGE.name)}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)
