"""Test generic operators against brute force on random data with nulls, ties and a hot key."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, product
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.operators.asof import asof_join
from orderloom.operators.companions import BLOCK_WIDTH, recommend_by_cooccurrence
from orderloom.operators.graph import (
    find_ancestors,
    connected_components,
    build_parent_links,
    resolve_roots,
)
from orderloom.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from orderloom.operators.joins import salted_join
from orderloom.operators.knapsack import choose_within_budget
from orderloom.operators.neighbours import find_cosine_neighbours
from orderloom.operators.ordered import (
    carry_over,
    add_row_numbers,
    add_running_max,
    add_running_sums,
)
from orderloom.operators.quantiles import discrete_quantile, rank_values
from orderloom.operators.skew import detect_hot_keys
from orderloom.session import overridden
from tests.compare import assert_same_rows
from tests.tables import create_df

pytestmark = pytest.mark.usefixtures("spread")

KEYED_SCHEMA = "key STRING, id BIGINT, amount BIGINT"


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def keyed(draw):
    keys = ["hot"] * 8 + [None] * 4 + list("abcdefghijkl")
    return [
        (draw.choice(keys), n, draw.choice([None, None, -3, 1, 5, n]))
        for n in range(300)
    ]


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


def test_detect_hot_keys_flags_only_large_groups(spark, keyed):
    df = create_df(spark, KEYED_SCHEMA, keyed)
    assert {row.key for row in df.filter(detect_hot_keys(df, ["key"])).collect()} == {
        "hot",
        None,
    }
    assert detect_hot_keys(df, ["id"]) is None


@pytest.mark.parametrize("few_groups", [False, True])
def test_running_sums(spark, keyed, few_groups):
    def expected_sum(key, after_id):
        return sum(
            amount or 0
            for row_key, n, amount in keyed
            if row_key == key and n > after_id
        )

    df = create_df(spark, KEYED_SCHEMA, keyed)
    result = add_running_sums(
        df, ["key"], [F.desc("id")], {"sum": "amount"}, few_groups=few_groups
    )
    expected = [
        (key, n, amount, expected_sum(key, n), expected_sum(key, -1))
        for key, n, amount in keyed
    ]
    assert_same_rows(result.collect(), expected)


def test_running_max_propagates_across_all_null_slices(spark, keyed):
    def expected_max(key, n):
        values = [
            m % 100
            for row_key, m, _ in keyed
            if row_key == key and m % 37 == 0 and m > n
        ]
        return max(values, default=None)

    sparse_col = F.when(F.col("id") % 37 == 0, F.pmod("id", F.lit(100)))
    result = add_running_max(
        create_df(spark, KEYED_SCHEMA, keyed),
        ["key"],
        [F.desc("id")],
        sparse_col,
        "record",
    )
    assert_same_rows(
        result.collect(), [(*row, expected_max(*row[:2])) for row in keyed]
    )


@pytest.mark.parametrize("backward", [False, True])
def test_carry_over_propagates_across_all_null_slices(spark, keyed, backward):
    def expected_fill(key, n):
        values = [m for row_key, m, _ in keyed if row_key == key and m % 37 == 0]
        candidates = [m for m in values if (m > n if backward else m < n)]
        return min(candidates, key=lambda m: abs(m - n), default=None)

    df = create_df(spark, KEYED_SCHEMA, keyed)
    sparse_col = F.when(F.col("id") % 37 == 0, F.col("id"))
    result = carry_over(df, ["key"], ["id"], sparse_col, "mark", backward=backward)
    assert_same_rows(
        result.collect(), [(*row, expected_fill(*row[:2])) for row in keyed]
    )


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(50_000).withColumn("key", F.greatest(F.col("id"), F.lit(45_000)))
    lookup = spark.range(50_000).toDF("key").hint("merge")
    with overridden(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered = add_row_numbers(df, ["key"], ["id"]).filter(F.col("position") > 0)
        for result in (numbered, salted_join(df, lookup, "key")):
            assert (
                largest_partition_share(
                    result.withColumn("task", F.spark_partition_id())
                )
                < 0.3
            )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, keyed, how):
    facts = create_df(spark, KEYED_SCHEMA, keyed)
    lookup = create_df(
        spark, "key STRING, label BIGINT", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    salted = salted_join(facts, lookup, "key", how)
    assert_same_rows(salted.collect(), facts.join(lookup, "key", how).collect())


@pytest.mark.parametrize("strict, forward", list(product([False, True], repeat=2)))
def test_asof_join(spark, draw, strict, forward):
    def generate_events(count):
        keys = ["hot"] * 5 + ["a", "b", "c", None]
        times = [datetime(2025, 3, 9, hour) for hour in range(24)]
        return [(draw.choice(keys), draw.choice(times), n) for n in range(count)]

    def expected_match(key, left_ts):
        sign = 1 if forward else -1
        candidates = [
            ((right_ts - left_ts) * sign, -n)
            for right_key, right_ts, n in right
            if right_key == key
        ]
        in_tolerance = [
            candidate
            for candidate in candidates
            if timedelta(hours=strict) <= candidate[0] <= tolerance
        ]
        return -min(in_tolerance)[1] if in_tolerance and key else None

    left = generate_events(120)
    right = generate_events(50) * 2
    tolerance = timedelta(hours=2)
    schema = "key STRING, at TIMESTAMP_NTZ, id BIGINT"
    input_dfs = [create_df(spark, schema, rows) for rows in (left, right)]
    result = asof_join(
        *input_dfs,
        ["key"],
        "at",
        "at",
        prefer="id",
        strict=strict,
        forward=forward,
        within=tolerance,
    )
    expected = [(n, expected_match(key, left_ts)) for key, left_ts, n in left]
    assert_same_rows(result.select("id", "match.id").collect(), expected)


def test_discrete_quantiles(spark, keyed):
    def expected_quantiles(key):
        values = sorted(
            amount
            for row_key, _, amount in keyed
            if row_key == key and amount is not None
        )
        return [
            values[ceil(len(values) * percentile / 100) - 1]
            for percentile in percentiles
        ]

    percentiles = [1, 50, 90, 100]
    ranked = rank_values(create_df(spark, KEYED_SCHEMA, keyed), ["key"], "amount")
    result = ranked.groupBy("key").agg(
        *[discrete_quantile("amount", p) for p in percentiles]
    )
    assert_same_rows(
        result.collect(),
        [(key, *expected_quantiles(key)) for key in {r[0] for r in keyed}],
    )


@pytest.fixture
def parents(draw):
    chain = {n: n - 1 for n in range(1, 70)}
    cycles = {100: 100, 101: 102, 102: 103, 103: 101, 104: 103, 105: 104}
    return {
        0: None,
        **chain,
        **cycles,
        110: 999,
        **{n: draw.randrange(70) for n in range(120, 150)},
    }


def path_to_root(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_roots_and_ancestors(spark, parents):
    links = build_parent_links(
        create_df(spark, "id BIGINT, up BIGINT", list(parents.items())), "id", "up"
    )
    paths = {node: path_to_root(parents, node) for node in parents}
    rooted_paths = {
        node: path for node, path in paths.items() if parents[path[-1]] not in parents
    }
    assert_same_rows(
        resolve_roots(links).collect(),
        [(n, path[-1], len(path) - 1) for n, path in rooted_paths.items()],
    )
    assert_same_rows(
        find_ancestors(links).collect(),
        [
            (n, ancestor, distance)
            for n, path in paths.items()
            for distance, ancestor in enumerate(path)
        ],
    )


def test_connected_components(spark, draw):
    chain = draw.sample(range(100), 100)
    star = list(range(100, 160))
    edges = [
        *zip(chain, chain[1:]),
        *[(n, 130) for n in star],
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    components = connected_components(create_df(spark, "a BIGINT, b BIGINT", edges))
    result = components.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    assert sorted(nodes for _, nodes in result.collect()) == [
        sorted(chain),
        star,
        [200, 201],
    ]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, "basket BIGINT, item BIGINT", rows)


@pytest.mark.parametrize("min_baskets", [1, 4])
def test_frequent_pairs_handles_oversized_baskets(spark, draw, min_baskets):
    sizes = [40, 35, 30, 25, 20, 12] + [draw.randint(1, 4) for _ in range(80)]
    baskets = [sorted(draw.sample(range(40), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    result = find_frequent_pairs(
        create_basket_items_df(spark, baskets), min_baskets, block_items=4
    )
    assert_same_rows(result.collect(), expected)


def test_frequent_itemsets(spark, draw):
    baskets = [sorted(draw.sample(range(9), draw.randint(1, 6))) for _ in range(60)]
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 7)
        for itemset in combinations(basket, size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in itemset_counts.items()
        if count >= 3
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 5
    assert_same_rows(
        find_frequent_itemsets(create_basket_items_df(spark, baskets), 3).collect(),
        expected,
    )


def test_cooccurrence_recommendations_across_blocks(spark, draw):
    items = range(3 * BLOCK_WIDTH)
    pairs = [
        (*pair, draw.randint(1, 3))
        for pair in draw.sample(list(combinations(items, 2)), 300)
    ]
    items_by_owner = {
        owner: draw.sample(range(100), draw.choice([1, 5, 95])) for owner in range(30)
    }
    expected = []
    for owner, owned_items in items_by_owner.items():
        scores = Counter()
        for a, b, weight in pairs:
            if (a in owned_items) != (b in owned_items):
                scores[b if a in owned_items else a] += weight
        top_items = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:3]
        expected += [
            (owner, rank, *entry) for rank, entry in enumerate(top_items, start=1)
        ]
    result = recommend_by_cooccurrence(
        create_basket_items_df(spark, items_by_owner.values()).toDF("owner", "item"),
        create_df(spark, "item_a BIGINT, item_b BIGINT, baskets BIGINT", pairs),
        3,
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("count", [1, 3, 400])
def test_cosine_neighbours(spark, count):
    vectors = np.random.default_rng(1).poisson(0.4, (count, 12))
    vectors[np.arange(count), np.arange(count) % 12] += 1
    vectors[: count // 3] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    k = min(5, count - 1)
    entries = [
        (int(n), f"f{dim}", int(vectors[n, dim])) for n, dim in np.argwhere(vectors)
    ]
    df = create_df(spark, "id BIGINT, feature STRING, weight BIGINT", entries)

    result = find_cosine_neighbours(df, 5, block_rows=32).collect()
    assert sorted((r.id, r.rank) for r in result) == list(
        product(range(count), range(1, k + 1))
    )
    assert len({(r.id, r.neighbour) for r in result if r.id != r.neighbour}) == len(
        result
    )
    assert all(
        r.similarity == pytest.approx(similarities[r.id, r.neighbour]) for r in result
    )
    assert (
        sum(r.similarity for r in result)
        >= 0.95 * np.sort(similarities)[:, -k - 1 : -1].sum()
    )


@pytest.mark.parametrize(
    "budget, core_steps", [(0, 100), (60, 100), (60, 1), (10_000, 1)]
)
def test_choose_within_budget_is_within_one_option_of_optimal(
    spark, draw, monkeypatch, budget, core_steps
):
    monkeypatch.setattr("orderloom.operators.knapsack.CORE_STEPS", core_steps)
    option_keys = product(range(40), "abc")
    options = [
        (n, label, draw.randint(0, 6), draw.uniform(-2, 9)) for n, label in option_keys
    ]
    best_by_cost = {0: 0.0}
    for n in range(40):
        for total_cost, total_gain in list(best_by_cost.items()):
            for _, _, cost, gain in options[3 * n : 3 * n + 3]:
                if total_cost + cost <= budget:
                    best_by_cost[total_cost + cost] = max(
                        best_by_cost.get(total_cost + cost, 0), total_gain + gain
                    )

    df = create_df(spark, "id BIGINT, way STRING, cost BIGINT, gain DOUBLE", options)
    chosen = choose_within_budget(df, "id", "way", budget).collect()
    optimality_gap = max(best_by_cost.values()) - sum(row.gain for row in chosen)
    assert len({row.id for row in chosen}) == len(chosen)
    assert sum(row.cost for row in chosen) <= budget
    assert optimality_gap < (9 if (budget, core_steps) == (60, 1) else 1e-9)
