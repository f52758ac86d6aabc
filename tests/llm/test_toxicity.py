"""Tests for the toxicity model fit on document labels: held-out accuracy, sentence attribution."""

import math
import random
import re
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm.buffers import hash_slices
from orderloom.llm.queries import toxicity_scores
from orderloom.llm.sampling import SampleLimits, collect_training_sample
from orderloom.llm.tables import in_fold
from orderloom.llm.toxicity import fit_toxicity, filter_by_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_df_with_conflicts,
)

# Made-up insults.
INSULTS = ["grobnik", "zwagglehead", "drivvox", "quibjaw"]
LABEL_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}


def labelled_text(doc_id: int) -> tuple[str, list[str]]:
    """Return a text of up to 30 sentences and its toxic sentences. Every third text is toxic."""
    rng = random.Random(doc_id)
    sentences = [generate_text(rng.random(), 8) for _ in range(rng.randint(2, 30))]
    toxic_indices = (
        sorted(rng.sample(range(len(sentences)), 1 + doc_id % 2))
        if doc_id % 3 == 0
        else []
    )
    for i in toxic_indices:
        sentences[
            i
        ] += f" {rng.choice(INSULTS).title()} {generate_text(rng.random(), 2)}"
    return ". ".join(sentences), [sentences[i] for i in toxic_indices]


@pytest.fixture(scope="module")
def corpus(spark):
    docs_df = documents(
        spark, [(n, labelled_text(n)[0]) for n in range(300)] + [(300, None)]
    )
    label_rows = [(n, int(n % 3 == 0)) for n in range(300)] + [
        (0, 1),
        (300, None),
        (None, 1),
        (999, 1),
    ]
    return {
        "documents": docs_df,
        "labels": create_df_with_conflicts(spark, LABEL_SCHEMA, label_rows),
    }


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(corpus["documents"], corpus["labels"])


def predict_toxicity(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.judge(F.col("text"))
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    texts, toxic_sentences = zip(*map(labelled_text, range(1000, 1150)))
    for text, expected, prediction in zip(
        texts, toxic_sentences, predict_toxicity(spark, model, texts)
    ):
        assert (prediction.score >= 0.5) == bool(expected)
        assert [
            text[span.start : span.end] for span in prediction.offending
        ] == expected


def noisy_or(model, text: str) -> float:
    """Compute the reference noisy-OR score by iterating over sentences, words and n-grams."""
    weights = dict(zip(model.features.tolist(), model.weights.tolist()))

    def score_word(word: bytes) -> float:
        padded_word = b"<" + word + b">"
        word_hash = hash_slices(
            np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)])
        )
        ngrams = [
            padded_word[i : i + n]
            for n in range(4, 9)
            for i in range(len(padded_word) - n + 1)
        ]
        features = [int.from_bytes(ngram.rjust(8, b"\0"), "little") for ngram in ngrams]
        return sum(weights.get(feature, 0) for feature in [word_hash.item(), *features])

    clean_probability = 1 / (1 + math.exp(model.leak))
    for sentence in re.split(r"[.!?](?=\s)|\n", text.lower()):
        for chunk in batched(re.findall(r"[^\W_]+", sentence), 64):
            chunk_score = sum(score_word(word.encode()) for word in chunk)
            clean_probability *= 1 - 0.7 * (1 - math.exp(-chunk_score)) / (
                1 + math.exp(8 - chunk_score)
            )
    return 1 - clean_probability


def test_scores_match_reference_noisy_or(spark, model):
    texts = [labelled_text(n)[0] for n in range(2000, 2030)]
    texts += [
        f"{insult[:length]} {insult[-length:]}!"
        for insult in INSULTS
        for length in range(3, 8)
    ]
    texts += [
        "",
        "grobnik\ngrobnik.drivvox? quibjaw",
        f"{generate_text(1, 63)} drivvox drivvox",
    ]
    scores = [prediction.score for prediction in predict_toxicity(spark, model, texts)]
    assert scores == pytest.approx([noisy_or(model, text) for text in texts])
    assert len({round(score, 4) for score in scores}) > 8


def test_long_texts_cause_no_false_positives_or_negatives(spark, model):
    clean_text = ". ".join(generate_text(n, 8) for n in range(4000))
    unpunctuated_text = clean_text.replace(".", "")
    toxic_text = f"{clean_text * 6}. You grobnik"
    *clean_predictions, toxic_prediction = predict_toxicity(
        spark, model, [clean_text, unpunctuated_text, "漢" * 400_000, toxic_text]
    )
    assert (
        max(prediction.score for prediction in clean_predictions)
        < 0.5
        <= toxic_prediction.score
    )
    assert [
        toxic_text[span.start : span.end] for span in toxic_prediction.offending
    ] == ["You grobnik"]


def test_edge_case_texts_score_low(spark, model):
    for prediction in predict_toxicity(
        spark, model, EDGE_CASE_TEXTS
    ) + predict_toxicity(spark, model, [None]):
        assert 0 <= prediction.score < 0.1 and prediction.offending == []


def test_filter_preserves_non_toxic_rows(spark, model):
    docs_df = documents(
        spark, [(1, "kalo"), (1, "kalo"), (2, None), (None, ""), (3, "A Grobnik!")]
    )
    assert filter_by_toxicity(docs_df, model).collect() == docs_df.collect()[:4]


def test_held_out_labels_do_not_affect_scores(spark, corpus):
    flipped_label = F.when(in_fold(0, of=5), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    flipped_corpus = {
        **corpus,
        "labels": corpus["labels"].withColumn("toxic", flipped_label),
    }
    assert (
        toxicity_scores(spark, flipped_corpus).collect()
        == toxicity_scores(spark, corpus).collect()
    )


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 1), (2, 0)]])
def test_filter_keeps_all_rows_when_training_data_is_insufficient(spark, labels):
    docs_df = documents(spark, [(1, "grobnik"), (2, None)])
    assert (
        filter_by_toxicity(
            docs_df,
            fit_toxicity(
                docs_df, create_df_with_conflicts(spark, LABEL_SCHEMA, labels)
            ),
        ).count()
        == 2
    )


def test_empty_input_returns_no_rows(spark, corpus):
    assert (
        toxicity_scores(spark, {**corpus, "documents": documents(spark, [])}).collect()
        == []
    )


def test_sample_is_bounded_and_balanced(corpus):
    labels_df = corpus["labels"].select("doc_id", F.col("toxic").alias("label"))
    row_limited_sample = collect_training_sample(
        corpus["documents"], labels_df, SampleLimits(rows=80)
    )
    assert (
        75 <= len(row_limited_sample) <= 80
        and 28 <= sum(row_limited_sample["label"].to_pylist()) <= 52
    )
    byte_limited_sample = collect_training_sample(
        corpus["documents"], labels_df, SampleLimits(text_bytes=40_000)
    )
    assert (
        35_000
        < sum(len(text.encode()) for text in byte_limited_sample["text"].to_pylist())
        <= 40_000
    )


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    docs_df = spark.range(0, 200_000, 100).selectExpr(
        "id AS doc_id", "'some text' AS text"
    )
    labels_df = spark.range(200_000).selectExpr("id AS doc_id", "id % 300 = 0 AS label")
    assert len(collect_training_sample(docs_df, labels_df, SampleLimits())) == 2000


def test_learns_insult_seen_only_in_long_texts(spark):
    filler = ". ".join(generate_text(n % 50, 8) for n in range(15_000))
    rows = [(n, f"{filler}. You grobnik") for n in range(6)]
    rows += [(n, filler[:4000]) for n in range(6, 200)]
    labels_df = create_df_with_conflicts(
        spark, LABEL_SCHEMA, [(n, int(n < 6)) for n in range(200)]
    )
    model = fit_toxicity(documents(spark, rows), labels_df)
    toxic_prediction, clean_prediction = predict_toxicity(
        spark, model, ["You grobnik", filler]
    )
    assert (
        len(filler.encode()) > 900_000
        and clean_prediction.score < 0.5 <= toxic_prediction.score
    )
