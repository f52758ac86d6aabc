"""Test the Jaccard join against brute force and LSH forest collision rates against theory."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import jaccard_join
from orderloom.llm.jaccard_join import (
    JaccardJoinConfig,
    find_similar_pairs,
    cluster_similar_documents,
    remove_near_duplicates,
)
from orderloom.llm.lsh_forest import DEPTH, ForestConfig
from orderloom.llm.shingles import shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_chinese_text,
    generate_text,
    shingles,
    words,
)


def generate_near_duplicate(seed: int, count: int, num_edits: int, variant: int) -> str:
    tokens = words(seed, count)
    for position in random.Random(variant).sample(range(count), num_edits):
        tokens[position] = f"edit{variant}"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def texts():
    chain_words = words(7, 400)
    corpus = (
        [generate_text(1, 80)] * 40
        + [generate_text(1, 80).upper().replace(" ", ", ")]
        + EDGE_CASE_TEXTS * 2
    )
    corpus += [
        generate_near_duplicate(2, 200, variant % 7, variant) for variant in range(70)
    ]
    corpus += [
        generate_near_duplicate(10 + variant // 2, 100, variant % 3, variant)
        for variant in range(40)
    ]
    corpus += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    corpus += [
        f"{generate_text(3, 60)} {generate_text(100 + n, 20)}" for n in range(30)
    ]
    corpus += [
        f"{generate_text(4, 90)} {generate_text(200 + n % 25, 2 + n % 19)}"
        for n in range(60)
    ]
    corpus += [
        generate_chinese_text(1, 400),
        generate_chinese_text(1, 400).replace(generate_chinese_text(1, 200)[-1], "の"),
    ]
    random.Random(0).shuffle(corpus)
    return dict(enumerate(corpus, -50))


def expected_similar_pairs(texts, threshold=0.8):
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in texts.items()}
    for a, b in combinations(sorted(shingles_by_id), 2):
        if (
            similarity := len(shingles_by_id[a] & shingles_by_id[b])
            / len(shingles_by_id[a] | shingles_by_id[b])
        ) >= threshold:
            yield a, b, similarity


def expected_clusters(texts, threshold=0.8):
    cluster_ids, link_counts = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for a, b, _ in expected_similar_pairs(texts, threshold):
        link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
        low, high = sorted((cluster_ids[a], cluster_ids[b]))
        cluster_ids = {
            doc_id: low if cluster_id == high else cluster_id
            for doc_id, cluster_id in cluster_ids.items()
        }
    return [(doc_id, cluster_ids[doc_id], link_counts[doc_id]) for doc_id in texts]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(threshold=0.6, block_shingles=6000),
        JaccardJoinConfig(block_shingles=3000, crowd=3),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, spread, texts, join):
    docs = documents(spark, [*texts.items(), *texts.items()])
    expected = expected_clusters(texts, join.threshold)
    assert (
        sorted(cluster_similar_documents(docs, join).drop("text_id").collect())
        == expected
    )
    without_counts = cluster_similar_documents(docs, join, count_links=False)
    assert sorted(without_counts.drop("text_id").collect()) == [
        row[:2] for row in expected
    ]


def test_pairs_and_membership_match_brute_force(spark, texts):
    first_id_by_shingles = {}
    text_ids = {
        doc_id: first_id_by_shingles.setdefault(shingles(text), doc_id)
        for doc_id, text in texts.items()
    }
    docs = documents(spark, texts.items())
    pairs, members = find_similar_pairs(docs, JaccardJoinConfig(block_shingles=9000))
    assert dict(members.collect()) == text_ids
    assert sorted(pairs.collect()) == list(
        expected_similar_pairs({n: texts[n] for n in first_id_by_shingles.values()})
    )


def test_counts_all_links_in_large_dense_cluster(spark):
    text_expr = f"concat('{generate_text(5, 120)} visitor ', id) AS text"
    clusters = cluster_similar_documents(
        spark.range(5000).selectExpr("id AS doc_id", text_expr)
    )
    assert clusters.groupBy("class_id", "n_links").count().collect() == [
        (0, 4999, 5000)
    ]


def test_shared_template_does_not_inflate_block_assignments(spark, monkeypatch):
    original_search = jaccard_join._search
    assignment_counts = []

    def spy_search(assignments, *args):
        assignment_counts.append(assignments.count())
        return original_search(assignments, *args)

    monkeypatch.setattr(jaccard_join, "_search", spy_search)
    pair_text_expr = "array_join(transform(sequence(1, 20), n -> concat('w', n, 'x', id DIV 2)), ' ')"
    text_expr = (
        f"concat('{generate_text(5, 104)} ', {pair_text_expr}, ' visitor', id) AS text"
    )
    clusters = cluster_similar_documents(
        spark.range(8000).selectExpr("id AS doc_id", text_expr)
    )
    assert (
        clusters.filter("class_id = doc_id - doc_id % 2 AND n_links = 1").count()
        == 8000
    )
    assert assignment_counts[0] < 4 * 8000


def test_keeps_one_document_per_cluster_regardless_of_length(spark):
    long_text = generate_text(6, 100_000)
    retained_rows = [
        (1, long_text),
        (2, f"{long_text[:400_000]} {generate_text(7, 50_000)}"),
        (3, None),
        (None, long_text),
    ]
    docs = documents(
        spark, [*retained_rows, (4, f"a new start {long_text[999:]}"), (5, "")]
    )
    deduplicated = remove_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and set(deduplicated.collect()) == set(
        docs.collect()[:4]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []


def test_label_collision_rate_matches_jaccard_similarity():
    word_lists = [words(seed, 104) for seed in range(300)]
    left, right = (
        ForestConfig().labels(
            shingle_sets(
                pa.array([" ".join(tokens[window]) for tokens in word_lists]), 5
            )
        )
        for window in (slice(0, 94), slice(10, 104))
    )
    collision_rates = np.logical_and.accumulate(left == right, axis=2).mean(axis=(0, 1))
    assert collision_rates == pytest.approx(0.8 ** np.arange(1, DEPTH + 1), abs=0.02)


def test_forest_search_matches_shorter_prefixes_among_many_dissimilar_sets():
    forest = ForestConfig()
    labels = np.random.default_rng(0).integers(
        0, 256, (1001, forest.trees, DEPTH), np.uint8
    )
    labels[1, 0, :4] = labels[0, 0, :4]
    assert forest.meeting_depth(0.8) == 6
    for num_sets, expected in [(1, []), (1000, [0])]:
        eligible = np.ones((1, num_sets), bool)
        candidate_mask = forest.climb(
            labels[:1], labels[1 : num_sets + 1], eligible, 0.8
        )
        assert np.flatnonzero(candidate_mask).tolist() == expected
