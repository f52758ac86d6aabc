"""Tests for the quality classifier: features and trees vs. Python references, held-out accuracy."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm.boosting import BoostingConfig, fit_trees
from orderloom.llm.quality import QualityModel, fit_quality, filter_by_quality
from orderloom.llm.queries import quality_scores
from orderloom.llm.sampling import sample_examples
from orderloom.llm.tables import in_fold
from orderloom.llm.text_statistics import CHARACTER_CLASSES, STATISTICS, text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_df_with_conflicts,
    words,
)

LABEL_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}


def article(seed: int) -> str:
    sentences = [
        generate_text(seed * 100 + n, 6 + n % 9).capitalize()
        for n in range(3 + seed % 20)
    ]
    return ".\n".join(sentences) + "."


def text_of(doc_id: int) -> str:
    """Return synthetic prose, or one of several kinds of low-quality text for every fourth ID."""
    low_quality_texts = [
        article(doc_id).upper().replace(" ", "!! "),
        article(doc_id).replace(" ", "### "),
        " | ".join(words(doc_id, 60)),
        f"{generate_text(doc_id, 2)} " * 50,
        f"{generate_text(doc_id, 9)}.\n" * 12,
    ]
    return article(doc_id) if doc_id % 4 else low_quality_texts[doc_id // 4 % 7 % 5]


def expected_feature_counts(text: str) -> Counter:
    data = text.encode()
    tokens = [word.encode() for word in re.findall(r"[^\W_]+", text.lower())]
    lines = re.findall(b"[^\r\n]+", data)
    word_counts = Counter(tokens).values()
    counts = {
        char_class: sum(map(text.count, chars))
        for char_class, chars in CHARACTER_CLASSES.items()
    }
    non_ascii_bytes = sum(byte > 127 for byte in data)
    counts |= {"controls": len(data) - non_ascii_bytes - sum(counts.values())}
    for n in (1, 2, 3, 5):
        ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
        counts[f"repeated_{n}_words"] = len(ngrams) - len(set(ngrams))
    return Counter(
        **counts,
        beyond_ascii=non_ascii_bytes,
        bytes=len(data),
        stutters=len(re.findall(rb"(?s)(?=(.)\1\1)", data)),
        words=len(tokens),
        word_bytes=sum(map(len, tokens)),
        short_words=sum(len(word) <= 3 for word in tokens),
        long_words=sum(len(word) >= 20 for word in tokens),
        top_word=max(word_counts, default=0),
        word_surprise=sum(
            count * math.log2(len(tokens) / count) for count in word_counts
        ),
        lines=len(lines),
        short_lines=sum(len(line) <= 30 for line in lines),
        ended_lines=sum(line[-1] in b".!?\"'" for line in lines),
        bullets=sum(line[0] in b"-*#>" for line in lines),
        repeated_lines=len(lines) - len(set(lines)),
        repeated_line_bytes=sum(map(len, lines)) - sum(map(len, set(lines))),
    )


@pytest.fixture(scope="module")
def corpus(spark):
    doc_rows = [(n, text_of(n)) for n in range(500)] + [(500, None), (1, text_of(1))]
    label_rows = [(n, int(n % 4 > 0)) for n in range(500)] + [
        (1, 1),
        (500, None),
        (None, 0),
        (999, 0),
    ]
    return {
        "documents": documents(spark, doc_rows),
        "labels": create_df_with_conflicts(spark, LABEL_SCHEMA, label_rows),
    }


def test_text_statistics_match_reference_counts():
    texts = [text for text in EDGE_CASE_TEXTS if "İ" not in (text or "")] + list(
        map(text_of, range(30))
    )
    texts += [
        "aaa",
        "a",
        "- x\r\n\r\n- x\n* 12,5%",
        "\n".join(map(article, range(1200))),
    ]
    expected = [
        [
            counts[numerator] / max(counts[denominator], 1)
            for numerator, denominator in STATISTICS
        ]
        for counts in (expected_feature_counts(text or "") for text in texts)
    ]
    assert text_statistics(pa.array(texts)) == pytest.approx(
        np.array(expected), rel=1e-6
    )


def test_each_split_maximizes_gain():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 20, (400, 3)).astype(float)
    labels = rng.random(400) < (features[:, 0] > 12) * 0.5 + (features[:, 2] < 5) * 0.4
    trees = fit_trees(features, labels, BoostingConfig(trees=1, depth=2, min_gain=0))
    prior = 1 / (1 + math.exp(-trees.base))

    def leaf_gain(mask: np.ndarray) -> float:
        return (prior - labels[mask]).sum() ** 2 / (
            mask.sum() * prior * (1 - prior) + 1
        )

    node_masks = [np.ones(400, bool)]
    for node_mask, feature, threshold in zip(
        node_masks, trees.features[0], trees.thresholds[0]
    ):
        splits = [
            features[:, column] > value for column in range(3) for value in range(20)
        ]
        best_split = max(
            splits,
            key=lambda split: leaf_gain(node_mask & split)
            + leaf_gain(node_mask & ~split),
        )
        assert ((features[:, feature] > threshold) == best_split)[node_mask].all()
        node_masks += [node_mask & ~best_split, node_mask & best_split]


def test_trees_learn_feature_interaction_and_match_row_wise_traversal():
    features = np.random.default_rng(1).normal(size=(4000, 4))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > -0.5)
    trees = fit_trees(features[:3000], labels[:3000])
    probabilities = trees.chances(features[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97
    for row, probability in zip(features[3000:3050], probabilities):
        logit = trees.base
        for split_features, thresholds, leaf_values in zip(
            trees.features, trees.thresholds, trees.values
        ):
            node = 0
            while node < len(split_features):
                node = 2 * node + (
                    2 if row[split_features[node]] > thresholds[node] else 1
                )
            logit += leaf_values[node - len(split_features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-logit)))


def test_contributions_sum_to_centered_logit_and_are_zero_for_unused_features():
    features = np.random.default_rng(2).normal(size=(1000, 3)) * [1, 1, 0]
    trees = fit_trees(
        features, (features[:, 0] > -1) & (features[:, 1] < 1), BoostingConfig(trees=20)
    )
    probabilities = trees.chances(features)
    contributions = trees.contributions(features)
    logits = np.log(probabilities / (1 - probabilities))
    assert contributions.sum(axis=1) == pytest.approx(logits - logits.mean())
    assert not contributions[:, 2].any()
    assert trees.contributions(np.array([[-2.0, 0, 0], [0, 2, 0]])).argmin(
        1
    ).tolist() == [0, 1]


def test_flaws_report_statistic_that_lowers_score(spark):
    features = np.zeros((200, len(STATISTICS)), np.float32)
    features[:, STATISTICS.index(("digits", "bytes"))] = digit_ratio = np.linspace(
        0, 1, len(features)
    )
    model = QualityModel(fit_trees(features, digit_ratio < 0.5))
    docs_df = documents(
        spark, enumerate(["a123", article(1), None, "", "9" * 2_000_000])
    )
    rows = sorted(docs_df.select("doc_id", model.flaws(docs_df.text)).collect())
    actual = [[(flaw.statistic, flaw.value) for flaw in flaws] for _, flaws in rows]
    assert actual == [[("digits/bytes", 0.75)], [], [], [], [("digits/bytes", 1.0)]]


def test_saved_model_round_trips_and_rejects_mismatched_statistics(spark, tmp_path):
    features = text_statistics(pa.array(map(text_of, range(100))))
    trees = fit_trees(features, np.arange(100) % 4 > 0)
    path = tmp_path / "model.json"
    QualityModel(trees).save(spark, str(path))
    loaded_trees = QualityModel.load(spark, str(path)).trees
    assert (loaded_trees.chances(features) == trees.chances(features)).all()
    assert (loaded_trees.contributions(features) == trees.contributions(features)).all()
    (tmp_path / "older.json").write_text(path.read_text().replace("stutters", "other"))
    with pytest.raises(ValueError, match="other statistics"):
        QualityModel.load(spark, f"{tmp_path}/older.json")


def test_held_out_predictions_are_accurate_without_label_leakage(spark, corpus):
    flipped_label = F.when(in_fold(0, of=5), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_corpus = {
        **corpus,
        "labels": corpus["labels"].withColumn("quality", flipped_label).repartition(3),
    }
    predictions = sorted(quality_scores(spark, corpus).collect())
    assert (
        predictions == sorted(quality_scores(spark, flipped_corpus).collect())
        and len(predictions) == 502
    )
    is_correct = [
        row.predicted == (row.doc_id % 4 > 0)
        for row in predictions[:-1]
        if row.held_out
    ]
    assert len(is_correct) > 80 and sum(is_correct) >= 0.99 * len(is_correct)


def test_scores_edge_case_and_long_texts_and_filter_preserves_passing_rows(
    spark, corpus
):
    model = fit_quality(corpus["documents"], corpus["labels"], sample_rows=300)
    text_with_noisy_suffix = article(3) + " !!! ###" * 200_000
    edge_case_df = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, text_with_noisy_suffix])
    )
    scores = [
        score
        for _, score in sorted(
            edge_case_df.select("doc_id", model.score(edge_case_df.text)).collect()
        )
    ]
    assert (
        all(0 < score < 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] < 0.3
    )
    docs_df = documents(
        spark, [(1, article(7)), (1, article(7)), (None, article(9)), (2, text_of(8))]
    )
    assert filter_by_quality(docs_df, model).collect() == docs_df.collect()[:3]


def test_sample_is_bounded_and_preserves_label_distribution(corpus):
    labels_df = corpus["labels"].select("doc_id", F.col("quality").alias("label"))
    sample = sample_examples(
        corpus["documents"], labels_df, 200, F.lit(0), balanced=False
    ).collect()
    assert len(sample) == 200 and 135 <= sum(row.label for row in sample) <= 165


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([0], 0, 0.29), ([1], 0.7, 1)]
)
def test_fit_handles_empty_or_single_class_labels(spark, labels, low, high):
    docs_df = documents(spark, [(0, "some text"), (1, None)])
    model = fit_quality(
        docs_df, create_df_with_conflicts(spark, LABEL_SCHEMA, enumerate(labels))
    )
    assert all(
        low <= score <= high
        for (score,) in docs_df.select(model.score(docs_df.text)).collect()
    )


def test_empty_input_returns_no_rows(spark, corpus):
    assert (
        quality_scores(spark, {**corpus, "documents": documents(spark, [])}).collect()
        == []
    )
