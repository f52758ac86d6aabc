"""Data skew detection: find hot keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.session import shuffle_partitions

# Keys with fewer rows than this are never worth splitting. The setting overrides it per session.
MIN_HOT_ROWS = 20_000
MIN_HOT_ROWS_SETTING = "spark.orderloom.minHotRows"

# Expected number of sampled rows for the smallest hot key.
SAMPLES_PER_HOT_KEY = 100


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys that would fill over half a shuffle partition, or None if none do.

    There can be at most twice as many hot keys as partitions, which bounds the data collected to
    the driver. Counts are estimated from a sample, which is sufficient because they only affect
    partitioning, never results.
    """
    return detect_hot_keys_with_count(df, keys)[0]


def detect_hot_keys_with_count(
    df: DataFrame, keys: Sequence[str]
) -> tuple[Column | None, int]:
    """Return the `detect_hot_keys` predicate and a row count estimated from the same sample."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / min_rows)
    max_hot_keys = 2 * shuffle_partitions(spark)
    # Cast so the predicate also works on the other side of a join if its key types are narrower.
    types = dict(df.dtypes)
    key_hash = F.xxhash64(*[F.col(key).cast(types[key]) for key in keys])
    sample = df.select(key_hash.alias("group")).sample(fraction, seed=1)
    # The rollup adds a grand total row, so one pass gives both the per-key and the total counts.
    key_counts = dict(
        sample.rollup("group").count().orderBy(F.desc("count")).take(max_hot_keys + 1)
    )
    sample_size = key_counts.pop(None, 0)
    threshold = max(sample_size / max_hot_keys, min_rows * fraction)
    hot_hashes = [
        hash_value for hash_value, count in key_counts.items() if count > threshold
    ]
    return (key_hash.isin(hot_hashes) if hot_hashes else None), round(
        sample_size / fraction
    )


def deduplicate_hot_rows(df: DataFrame) -> DataFrame:
    """Deduplicate only the rows that repeat often enough to overload a task.

    For operations that are insensitive to duplicates, this is far cheaper than a full `distinct`.
    """
    is_hot = detect_hot_keys(df, df.columns)
    return (
        df if is_hot is None else df.filter(~is_hot).union(df.filter(is_hot).distinct())
    )
