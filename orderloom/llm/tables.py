"""Corpus table schemas, and helpers to read the tables and split them into folds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.sources import files
from orderloom.sources.tables import DataSource

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT",
}

# Spark's minimum file split is 4 MB, but even 1 MB of text takes seconds to process.
SPARK_SPLIT_BYTES = 4 << 20
MIN_TASK_BYTES = 1 << 20


def read_corpus(spark: SparkSession, source: DataSource, name: str) -> DataFrame:
    """Read a corpus table, selecting the declared columns present and casting them to their types.

    A table too small for Spark to split across the cores is repartitioned for parallelism.
    """
    if isinstance(source, Mapping):
        return source[name]
    path = f"{source}/{name}.parquet"
    df, schema = spark.read.parquet(path), StructType.fromDDL(CORPUS_SCHEMAS[name])
    present_fields = [field for field in schema if field.name in df.columns]
    df = df.select([F.col(field.name).cast(field.dataType) for field in present_fields])
    total_bytes = files.get_total_bytes(spark, path)
    cores = spark.sparkContext.defaultParallelism
    if 2 * MIN_TASK_BYTES <= total_bytes < cores * SPARK_SPLIT_BYTES:
        return df.repartition(min(cores, total_bytes // MIN_TASK_BYTES), df.columns[0])
    return df


def in_fold(fold: int, *, of: int) -> Column:
    """Test whether `doc_id` is in `fold`, out of `of` even folds assigned by its string's CRC-32."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
