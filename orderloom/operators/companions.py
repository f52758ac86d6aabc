"""Item-to-item recommendations based on co-occurrence counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import integer_divide, sum_or_zero
from orderloom.operators.ranking import top_k
from orderloom.session import shuffle_partitions
from orderloom.sources.workspace import materialize, materialize_with_metrics

# Number of weight matrix columns packed into one row.
BLOCK_WIDTH = 32

# Items are indexed within shards of about this size, so that no task has to sort them all.
ITEMS_PER_SHARD = 100_000

# Diagonal weight that excludes owned items: low enough that no sum of counts can offset it.
OWNED_ITEM_PENALTY = -(2**62)


def recommend_by_cooccurrence(
    owned_items: DataFrame, pairs: DataFrame, k: int
) -> DataFrame:
    """Return (owner, rank, item, score) for each owner's `k` highest-scoring unowned items.

    `owned_items` has distinct (owner, item) rows, and `pairs` comes from `find_frequent_pairs`. An
    item's score is the sum of its basket co-occurrence counts with the owner's items. Ties go to
    the lower item ID, and items with no co-occurrences are never returned.

    This is a sparse matrix product. Packing `BLOCK_WIDTH` weights into each row reduces the rows in
    the join and aggregation by that factor, compared with one row per pair.
    """
    pairs, metrics = materialize_with_metrics(
        pairs.select("item_a", "item_b", "baskets"),
        items=F.approx_count_distinct("item_a") + F.approx_count_distinct("item_b"),
    )
    weights = pairs.toDF("item", "companion", "weight")
    weights = weights.union(pairs.select("item_b", "item_a", "baskets"))
    shard = F.pmod(
        F.xxhash64("companion"), F.lit(metrics["items"] // ITEMS_PER_SHARD + 1)
    )
    column_index = materialize(
        weights.groupBy(shard.alias("shelf"))
        .agg(F.sort_array(F.collect_set("companion")).alias("companions"))
        .select("shelf", F.posexplode("companions").alias("place", "companion"))
        .select(
            "companion", (F.shiftleft("shelf", 32) + F.col("place")).alias("position")
        )
    )

    slot_cols = [f"slot_{slot}" for slot in range(BLOCK_WIDTH)]
    slot_index = F.col("position") % BLOCK_WIDTH
    matrix = (
        weights.union(
            column_index.select("companion", "companion", F.lit(OWNED_ITEM_PENALTY))
        )
        .join(column_index, "companion")
        .groupBy("item", integer_divide("position", BLOCK_WIDTH).alias("block"))
        .agg(
            *[
                sum_or_zero("weight", slot_index == slot).alias(name)
                for slot, name in enumerate(slot_cols)
            ]
        )
    )
    block_start = F.col("block") * BLOCK_WIDTH
    entries = [
        F.struct(
            (-F.col(name)).alias("deficit"), (block_start + slot).alias("position")
        )
        for slot, name in enumerate(slot_cols)
    ]
    candidates = (
        owned_items.repartition(shuffle_partitions(owned_items.sparkSession), "owner")
        .join(matrix, "item")
        .groupBy("owner", "block")
        .agg(*[F.sum(name).alias(name) for name in slot_cols])
        .select("owner", F.inline(F.slice(F.sort_array(F.array(*entries)), 1, k)))
        .filter(F.col("deficit") < 0)
    )
    top_items = top_k(
        candidates.join(column_index, "position"),
        ["owner"],
        ["deficit", "companion"],
        k,
    )
    return top_items.select(
        "owner",
        "rank",
        F.col("companion").alias("item"),
        (-F.col("deficit")).alias("score"),
    )
