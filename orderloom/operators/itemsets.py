"""Frequent pair and itemset mining with exact support counts.

Unless stated otherwise, the operators take distinct, non-null (basket, item) rows. Baskets are
never truncated or skipped, regardless of size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import coalesce_zero
from orderloom.operators.joins import salted_join
from orderloom.session import shuffle_partitions
from orderloom.sources.workspace import materialize, materialize_with_metrics

# Baskets with more items than this are treated as large.
BLOCK_ITEMS = 256

# Each item carries an array of the deferred baskets that contain it, so this must stay small.
MAX_DEFERRED_BASKETS = 64


def find_frequent_pairs(
    items: DataFrame, min_support: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the pairs item_a < item_b that co-occur in at least `min_support` baskets.

    `baskets` is the pair's support count; `baskets_a` and `baskets_b` are those of each item. Three
    optimizations keep a very large basket from causing quadratic work in a single task:

    * Items in fewer than `min_support` baskets cannot form a frequent pair and are dropped first.
    * A frequent pair must also occur outside the `min_support - 1` largest baskets. Those are
      deferred: they are never expanded and only add to the counts of pairs found elsewhere.
    * Other large baskets are split into blocks of about `block_items` and distributed across tasks.
    """
    item_counts = materialize(
        items.groupBy("item").count().filter(F.col("count") >= min_support)
    )
    items = items.join(item_counts, "item", "left_semi")
    basket_sizes = items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_items).alias("blocks")
    )
    large_baskets, metrics = materialize_with_metrics(
        basket_sizes.filter(F.col("blocks") > 1), baskets=F.count("*")
    )
    num_deferred = min(metrics["baskets"], min_support - 1, MAX_DEFERRED_BASKETS)
    deferred_baskets = large_baskets.orderBy(F.desc("blocks"), "basket").take(
        num_deferred
    )
    is_deferred = F.col("basket").isin([row.basket for row in deferred_baskets])

    if metrics["baskets"] > num_deferred:
        pairs = _generate_blocked_pairs(items.filter(~is_deferred), large_baskets)
    else:
        pairs = _generate_pairs_within_blocks(
            items.filter(~is_deferred).groupBy("basket").agg(_collect_sorted_items())
        )
    deferred_by_item = (
        items.filter(is_deferred).groupBy("item").agg(F.collect_list("basket"))
    )
    item_stats = item_counts.join(deferred_by_item, "item", "left")
    deferred_support = coalesce_zero(
        F.array_size(F.array_intersect("aside_a", "aside_b"))
    )
    return (
        pairs.groupBy("item_a", "item_b")
        .count()
        .filter(F.col("count") >= min_support - num_deferred)
        .join(item_stats.toDF("item_a", "baskets_a", "aside_a"), "item_a")
        .join(item_stats.toDF("item_b", "baskets_b", "aside_b"), "item_b")
        .withColumn("baskets", F.col("count") + deferred_support)
        .filter(F.col("baskets") >= min_support)
        .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
    )


def count_basket_pairs(
    baskets: DataFrame, min_support: int, max_basket_size: int
) -> DataFrame:
    """Return frequent (item_a, item_b, baskets) rows from each `basket`'s sorted `content` array.

    Counts pairs directly if `max_basket_size` fits in one block, else uses `find_frequent_pairs`.
    """
    if max_basket_size > BLOCK_ITEMS:
        items = baskets.select("basket", F.explode("content").alias("item"))
        return find_frequent_pairs(items, min_support).select(
            "item_a", "item_b", "baskets"
        )
    pair_counts = (
        _generate_pairs_within_blocks(baskets)
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )
    return pair_counts.filter(F.col("baskets") >= min_support)


def find_frequent_itemsets(items: DataFrame, min_support: int) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_support` baskets.

    Each result row has a sorted `items` array and its support count, `baskets`.

    Uses pattern growth with one pass per itemset size. Baskets are projected to (prefix, tail),
    where the tail keeps only the later items that form a frequent itemset with the prefix, and
    duplicate rows are merged into one weighted row. Spark can distribute and spill these rows,
    whereas an FP-tree would have to fit in one task's memory. A tail contains at most the items
    that appear in frequent pairs.
    """
    pairs = find_frequent_pairs(items, min_support)
    itemsets = materialize(
        pairs.select(
            F.array("item_a").alias("prefix"), F.col("item_b").alias("item"), "baskets"
        )
    )
    paired_items = itemsets.select(
        F.explode(F.array_append("prefix", F.col("item"))).alias("item")
    )
    baskets = materialize(
        items.join(materialize(paired_items.distinct()), "item", "left_semi")
        .groupBy("basket")
        .agg(_collect_sorted_items().alias("tail"))
        .filter(F.size("tail") > 2)
        .groupBy("tail")
        .agg(F.count("*").alias("weight"))
    )
    branches = _extend_prefixes(baskets.withColumn("prefix", F.slice("tail", 1, 0)))
    results = [itemsets]
    while True:
        projected, metrics = materialize_with_metrics(
            _prune_branches(branches, itemsets), rows=F.count("*")
        )
        if not metrics["rows"]:
            break
        branches = _extend_prefixes(projected)
        itemsets = materialize(
            branches.select("prefix", F.explode("tail").alias("item"), "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("baskets"))
            .filter(F.col("baskets") >= min_support)
        )
        results.append(itemsets)
    return reduce(DataFrame.union, results).select(
        F.array_append("prefix", F.col("item")).alias("items"), "baskets"
    )


def _collect_sorted_items() -> Column:
    return F.sort_array(F.collect_list("item")).alias("content")


def _generate_pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    """Generate the (item_a, item_b) pairs in each block. They are counted before any shuffle."""
    exploded = blocks.select(
        "content", F.posexplode("content").alias("place", "item_a")
    )
    later_items = F.slice("content", F.col("place") + 2, F.size("content"))
    return exploded.select("item_a", F.explode(later_items).alias("item_b"))


def _generate_blocked_pairs(items: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Generate all co-occurring pairs, splitting each large basket into its number of `blocks`."""
    block_id = F.pmod(F.xxhash64("item"), F.coalesce("blocks", F.lit(1))).alias("block")
    blocks = materialize(
        items.join(large_baskets, "basket", "left")
        .select("basket", "blocks", block_id, "item")
        .repartition("basket", "block")
        .groupBy("basket", "blocks", "block")
        .agg(_collect_sorted_items())
    )
    split_baskets = blocks.filter(F.col("blocks") > 1).drop("blocks")
    cross_block_pairs = (
        split_baskets.withColumn("other", F.explode(F.sequence(F.lit(0), "block")))
        .filter(F.col("other") < F.col("block"))
        .join(
            split_baskets.toDF("basket", "other", "other_content"), ["basket", "other"]
        )
        .repartition(shuffle_partitions(items.sparkSession), "basket", "block", "other")
        .select(F.explode("content").alias("one"), "other_content")
        .select("one", F.explode("other_content").alias("two"))
        .select(F.least("one", "two"), F.greatest("one", "two"))
    )
    return _generate_pairs_within_blocks(blocks).union(cross_block_pairs)


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Append each tail item to the prefix in turn, keeping the items after it as the new tail."""
    return (
        projected.select("*", F.posexplode("tail").alias("place", "item"))
        .filter(F.col("place") + 1 < F.size("tail"))
        .select(
            F.array_append("prefix", F.col("item")).alias("prefix"),
            F.slice("tail", F.col("place") + 2, F.size("tail")).alias("tail"),
            "weight",
        )
    )


def _prune_branches(branches: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Keep the branches that can still yield a frequent itemset larger than those in `itemsets`."""
    extensions = itemsets.groupBy("prefix").agg(
        _collect_sorted_items().alias("frequent")
    )
    extendable_prefixes = materialize(extensions.filter(F.size("frequent") > 1))
    return (
        salted_join(branches.filter(F.size("tail") > 1), extendable_prefixes, "prefix")
        .withColumn("tail", F.sort_array(F.array_intersect("frequent", "tail")))
        .groupBy("prefix", "tail")
        .agg(F.sum("weight").alias("weight"))
        .filter(F.size("tail") > 1)
    )
