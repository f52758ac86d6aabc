"""Test community detection on planted partitions, minimal graphs and a product category baseline."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from orderloom.operators.communities import (
    _split_disconnected_communities,
    _merge_singletons,
    detect_communities,
)
from orderloom.plans.offers.ranges import product_communities
from tests.compare import connect_duckdb
from tests.tables import create_df

EDGE_SCHEMA = "a BIGINT, b BIGINT, weight BIGINT"


def community_strengths(edges: list[tuple], get_community=lambda node: node) -> Counter:
    strengths = Counter()
    for a, b, weight in edges:
        strengths[get_community(a)] += weight
        strengths[get_community(b)] += weight
    return strengths


def modularity(edges: list[tuple], labels: dict) -> float:
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = sum(weight for a, b, weight in edges if labels[a] == labels[b])
    return internal_weight / total_weight - sum(
        (s / total_weight / 2) ** 2
        for s in community_strengths(edges, labels.get).values()
    )


def find_nodes_reachable_from_labels(edges: list[tuple], labels: dict) -> set:
    neighbors = defaultdict(set)
    visited = set(labels.values())
    for a, b, _ in edges:
        if labels[a] == labels[b]:
            neighbors[a].add(b)
            neighbors[b].add(a)
    queue = list(visited)
    for node in queue:
        queue += neighbors[node] - visited
        visited |= neighbors[node]
    return visited


def test_finds_communities_around_hub_regardless_of_edge_direction_and_partitioning(
    spark, spread
):
    rng, hub = random.Random(0), 1000
    edges = [
        (a, b, rng.randint(1, 3))
        for a, b in combinations(range(120), 2)
        if rng.random() < (0.6 if a % 6 == b % 6 else 0.02)
    ]
    edges += [(node, hub, 4) for node in range(120)]
    actual = sorted(detect_communities(create_df(spark, EDGE_SCHEMA, edges)).collect())
    assert [row.community for row in actual[:-1]] == [node % 6 for node in range(120)]
    assert {row.node: row.strength for row in actual} == community_strengths(edges)
    assert sorted(row.size for row in actual) == [20] * 100 + [21] * 21
    reversed_df = create_df(
        spark, EDGE_SCHEMA, [(b, a, weight) for a, b, weight in edges]
    ).repartition(3)
    assert sorted(detect_communities(reversed_df).collect()) == actual


@pytest.mark.parametrize(
    "edges, homes",
    [
        ([(7, 9, 1)], [7, 7]),
        ([(1, 2, 10**12), (2, 3, 1), (3, 4, 10**12)], [1, 1, 3, 3]),
    ],
)
def test_node_pairs_merge_instead_of_swapping_communities(spark, edges, homes):
    actual = sorted(detect_communities(create_df(spark, EDGE_SCHEMA, edges)).collect())
    assert [row.community for row in actual] == homes


def test_merge_singletons_assigns_nodes_to_target_community(spark):
    targets = {1: 2, 2: 1, 3: 1, 4: 2, 5: 5, 6: 5}
    nodes = [(node, 1, target) for node, target in targets.items()]
    merged_df = _merge_singletons(
        create_df(spark, "node BIGINT, strength BIGINT, target BIGINT", nodes)
    )
    assert [row.community for row in sorted(merged_df.collect())] == [1, 1, 1, 1, 5, 5]


def test_splits_disconnected_community(spark):
    members = [(node, 1, 9 if node == 3 else 8) for node in range(1, 6)]
    split_df = _split_disconnected_communities(
        create_df(spark, "node BIGINT, strength BIGINT, community BIGINT", members),
        create_df(spark, EDGE_SCHEMA, [(node, node + 1, 1) for node in range(1, 5)]),
    )
    assert [row[2:] for row in sorted(split_df.collect())] == [
        (1, 2),
        (1, 2),
        (3, 1),
        (4, 2),
        (4, 2),
    ]


def test_product_communities_are_connected_and_exceed_category_modularity(spark, small):
    connection = connect_duckdb(small)
    edges = connection.sql("""
        WITH items AS (
            SELECT DISTINCT order_id, product_id
            FROM order_lines JOIN order_headers USING (order_id) WHERE ordered_at < '2025-07-01'
        )
        SELECT a.product_id, b.product_id, count(*)
        FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
        GROUP BY ALL""").fetchall()
    categories = dict(
        connection.sql("SELECT product_id, category FROM products").fetchall()
    )
    actual = product_communities(spark, small).collect()
    labels = {row.product_id: row.community_id for row in actual}
    sizes = Counter(labels.values())
    assert sorted(actual) == sorted(
        (
            product,
            categories.get(product),
            strength,
            labels[product],
            sizes[labels[product]],
        )
        for product, strength in community_strengths(edges).items()
    )
    assert all(labels[label] == label <= product for product, label in labels.items())
    assert find_nodes_reachable_from_labels(edges, labels) == labels.keys()
    category_modularity = modularity(
        edges, {row.product_id: row.category for row in actual}
    )
    assert modularity(edges, labels) > 1.2 * category_modularity
