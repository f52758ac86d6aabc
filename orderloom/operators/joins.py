"""Joins that handle null or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import all_of
from orderloom.operators.skew import detect_hot_keys
from orderloom.session import shuffle_partitions
from orderloom.sources.workspace import materialize_with_metrics

# Limits the broadcast to a few tens of megabytes.
MAX_BROADCAST_IDS = 2_000_000

# Salts are hash-partitioned, so several per partition are needed for an even distribution.
SALTS_PER_PARTITION = 8


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key has a match in `other`, treating nulls as equal."""
    return _filter_by_key(rows, other, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key has no match in `other`, treating nulls as equal."""
    return _filter_by_key(rows, other, keys, "left_anti")


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows matching `ids`, broadcasting the ids if small enough to avoid a shuffle."""
    ids, metrics = materialize_with_metrics(ids, count=F.count("*"))
    lookup = F.broadcast(ids) if metrics["count"] <= MAX_BROADCAST_IDS else ids
    return rows.join(lookup, ids.columns, "left_semi")


def uniform_salted_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join with every key salted, including null, without running hot key detection.

    Each fact row gets a salt, and a lookup row is replicated only for the salts its facts use.
    """
    num_salts = F.lit(shuffle_partitions(facts.sparkSession) * SALTS_PER_PARTITION)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(*facts.columns), num_salts)
    )
    salted_lookup = salted_facts.select(key, "_salt").distinct().join(lookup, key)
    return salted_facts.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of `facts` to distribute them across tasks.

    Adaptive query execution (AQE) only handles skew when both sides come directly from a shuffle
    and, by default, nothing downstream relies on the join's partitioning. Salting has no such
    restrictions. Only the lookup rows for hot keys are replicated, once per salt.
    """
    is_hot = detect_hot_keys(facts, [key])
    if is_hot is None:
        return facts.join(lookup, key, how)
    num_salts = F.when(is_hot, shuffle_partitions(facts.sparkSession)).otherwise(1)
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*facts.columns), num_salts))
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def with_group_totals(
    rows: DataFrame, key: str | Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates onto rows with a non-null key, without sending a group to one task.

    The key is re-emitted as an aggregate to force a new shuffle of the totals, which AQE needs in
    order to split a hot key in the join. Composite keys are supported.
    """
    keys = [key] if isinstance(key, str) else list(key)
    grouped = rows.groupBy(*[F.col(name).alias(f"_key_{name}") for name in keys])
    totals = grouped.agg(*[F.max(name).alias(name) for name in keys], *aggregates)
    return rows.join(totals.drop(*[f"_key_{name}" for name in keys]), keys)


def _filter_by_key(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*[F.col(name).alias(f"_key_{name}") for name in keys])
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys
    )
    return rows.join(other_keys, join_condition, how)
