"""Size-bounded sampling of labelled texts for classifier training."""

from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderloom.llm.documents import texts_by_id
from orderloom.operators.ranking import get_first_per_group
from orderloom.sources.workspace import materialize, scratch_scope

SAMPLE_ORDER = ("turn", "label", "doc_id")


class SampleLimits(NamedTuple):
    """Maximum row count and total text bytes for a training sample.

    A sampled text is skipped only if it exceeds the remaining byte budget. A label left with no
    examples gets its shortest sampled text even if that exceeds the budget, so labels with long
    texts are still represented.
    """

    rows: int = 6_000
    text_bytes: int = 12 << 20


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    content: Column,
    *,
    balanced: bool = True,
) -> DataFrame:
    """Sample up to `max_rows` labelled documents as (doc_id, label, turn, content) rows.

    `labels` has `doc_id` and `label`; rows with a null in either or with no matching document are
    skipped. `content` is an expression over `text`. `turn` is the sampling order, which weights all
    labels equally if `balanced` is set. It is derived from id hashes, so it is deterministic. Rows
    are deduplicated on (doc_id, label), keeping the text with the lowest hash. Only sampled texts
    are shuffled.
    """
    texts = texts_by_id(docs)
    valid_labels = (
        labels.select(F.col("doc_id").cast("long"), "label").dropna().distinct()
    )
    candidates = materialize(
        valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
    )
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    if balanced:
        # Materialize the label counts so Spark knows they are small and avoids a shuffle by label.
        candidates = candidates.join(
            materialize(candidates.groupBy("label").count()), "label"
        )
    population_size = F.col("count") if balanced else F.lit(candidates.count())
    sampled_ids = materialize(
        candidates.select(
            "doc_id", "label", (hash_fraction * population_size).alias("turn")
        )
        # Each unit of `turn` yields about one id, so higher values are not needed for the sample.
        .filter(F.col("turn") <= 2 * max_rows + 64)
        .orderBy(*SAMPLE_ORDER)
        .limit(max_rows)
    )
    examples = texts.join(F.broadcast(sampled_ids), "doc_id").select(
        *sampled_ids.columns,
        F.xxhash64("text").alias("version"),
        content.alias("content"),
    )
    return get_first_per_group(examples, ["doc_id", "label"], ["version"]).drop(
        "version"
    )


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Collect full texts with their `label`, balanced across labels as far as sizes allow.

    The byte budget is allocated using the sampled texts' lengths, before any text is collected.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        examples = sample_examples(docs, labels, limits.rows, F.col("text"))
        candidates = materialize(
            examples.withColumn("key", F.xxhash64("doc_id", "label"))
        )
        sizes = candidates.select(
            *SAMPLE_ORDER, "key", F.octet_length("content").alias("size")
        )
        selected_keys = _select_within_budget(
            sorted(sizes.collect()), limits.text_bytes
        )
        keys = spark.createDataFrame(
            pa.table({"key": pa.array(selected_keys, pa.int64())})
        )
        sample = candidates.join(F.broadcast(keys), "key", "left_semi").toArrow()
    sorted_sample = sample.sort_by([(name, "ascending") for name in SAMPLE_ORDER])
    return pa.table({"text": sorted_sample["content"], "label": sorted_sample["label"]})


def _select_within_budget(candidates: list[Row], max_bytes: int) -> set[int]:
    """Select keys in two passes: fill equal per-label byte quotas, then the remaining budget."""
    shortest_by_label = {
        row.label: row.key for row in sorted(candidates, key=lambda row: -row.size)
    }
    selected_keys = set()
    used_bytes = Counter()
    remaining_bytes = max_bytes
    for quota in (max_bytes // max(len(shortest_by_label), 1), max_bytes):
        for row in candidates:
            if row.key not in selected_keys and row.size <= min(
                remaining_bytes, quota - used_bytes[row.label]
            ):
                selected_keys.add(row.key)
                used_bytes[row.label] += row.size
                remaining_bytes -= row.size
    return selected_keys | {
        key for label, key in shortest_by_label.items() if label not in used_bytes
    }
