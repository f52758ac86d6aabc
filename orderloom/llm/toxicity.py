"""Detect toxic documents and their toxic sentences using only document-level labels.

Uses multiple-instance learning with a noisy-OR (Maron and Lozano-Pérez, NIPS 1997). A logistic
model scores each sentence from its words and their character n-grams, and a document is toxic if
any sentence is:

    P(toxic) = 1 - (1 - leak) * product over sentences of (1 - CONFIDENCE_THRESHOLD * p(sentence))

Training maximises the likelihood of the document labels under this formula, so the model infers
which sentences are toxic. Weights are non-negative, so padding an insult with harmless words does
not lower its score. A sentence with no weighted features scores exactly 0, so scores do not
accumulate over long clean texts. The leak term covers toxic documents with no recognised features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.buffers import (
    lengths_to_bounds,
    chunk_slices,
    hash_slices,
    mix64,
    sliding_uint64,
    group_indices,
    concat_ranges,
    run_starts,
    iter_text_slices,
)
from orderloom.llm.runtime import map_texts
from orderloom.llm.sampling import SampleLimits, collect_training_sample
from orderloom.llm.words import WordSpans, split_words

GRAM_BYTES = (4, 5, 6, 7, 8)
# Text without punctuation is split into sentences of this many words.
MAX_SENTENCE_WORDS = 64
# Cap on the probability one sentence can contribute. At 1, a common insult would fully explain its
# document's label, and rarer insults in the same document would never be learned.
CONFIDENCE_THRESHOLD = 0.7
# A sentence scores about 0.5 when its feature weights sum to this value.
EVEN_ODDS_EVIDENCE = 8.0
# Upper bound on the leak logit, so the leak alone never classifies a text as toxic.
MAX_LEAK_LOGIT = -1.0

# Feature selection: the minimum G-test statistic and lift in toxic documents to get a weight.
MIN_EVIDENCE = 15.0
MIN_LIFT = 3.0
HASH_BUCKET_BITS = 22
SPARSITY = 0.06
TRAINING_STEPS = 300
LEARNING_RATE = 0.3

PREDICTION_SCHEMA = (
    "struct<score double, offending array<struct<start long, end long, score double>>>"
)


class _Sentences(NamedTuple):
    """Sentence boundaries for a batch of texts, plus the features of each distinct word."""

    words: WordSpans
    firsts: np.ndarray
    texts: np.ndarray
    spellings: np.ndarray
    features: np.ndarray
    feature_spellings: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.firsts, append=len(self.spellings))


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR classifier defined by sparse feature weights and a leak logit."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, text: Column, threshold: float = 0.5) -> Column:
        """Return a struct with the text's toxicity `score` (0 to 1) and its `offending` sentences.

        Offending sentences individually score at least `threshold` and are reported as character
        ranges [start, end) from their first word to their last. Null texts and texts with no words
        score the leak probability. Texts are never truncated, and duplicates get the same result.
        """
        predict = partial(self._judge, threshold=threshold)
        return map_texts(predict, PREDICTION_SCHEMA, F.make_valid_utf8(text))

    def _judge(self, texts: pa.Array, threshold: float) -> pa.Array:
        hazards = np.full(len(texts), _hazard(_sigmoid(self.leak)))
        char_offsets, toxic_spans = np.zeros(len(texts), np.int64), []
        for chunk in iter_text_slices(texts):
            sentences = _split_sentences(chunk)
            probs = self._score(sentences)
            hazards += np.bincount(
                sentences.texts, _hazard(CONFIDENCE_THRESHOLD * probs), len(texts)
            )
            toxic_idx = np.flatnonzero(probs >= threshold)
            doc_idx = sentences.texts[toxic_idx]
            bounds = [
                bound + char_offsets[doc_idx]
                for bound in _character_ranges(sentences, toxic_idx)
            ]
            toxic_spans.append((doc_idx, *bounds, probs[toxic_idx]))
            char_offsets += pc.utf8_length(chunk).to_numpy()
        doc_idx, *columns = map(np.concatenate, zip(*toxic_spans))
        spans_per_doc = pa.ListArray.from_arrays(
            lengths_to_bounds(np.bincount(doc_idx, minlength=len(texts))),
            pa.StructArray.from_arrays(columns, ["start", "end", "score"]),
        )
        return pa.StructArray.from_arrays(
            [-np.expm1(-hazards), spans_per_doc], ["score", "offending"]
        )

    def _score(self, sentences: _Sentences) -> np.ndarray:
        weight_idx = (
            pc.index_in(sentences.features, pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )
        sentence_idx, feature_idx = _find_feature_occurrences(
            sentences, weight_idx >= 0
        )
        evidence = np.bincount(
            sentence_idx, self.weights[weight_idx[feature_idx]], len(sentences.firsts)
        )
        return _sentence_scores(evidence)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train a model from `labels` (doc_id, toxic) on a sample of whole texts limited by `sample`.

    Null labels and labels with no matching document are skipped, and duplicate labels count once.
    Texts may be any length. Without both toxic and clean examples (e.g. an empty table), the model
    learns nothing and every text scores below 0.5.
    """
    typed_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("label")
    )
    examples = collect_training_sample(docs, typed_labels, sample)
    return _fit(examples["text"].combine_chunks(), examples["label"].to_numpy())


def filter_by_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below `threshold`. Each is scored on its text alone, with no shuffle."""
    return docs.filter(model.judge(F.col("text"))["score"] < threshold)


def _split_sentences(texts: pa.Array) -> _Sentences:
    """Split texts into sentences at line breaks, and at '.', '!' or '?' followed by whitespace."""
    words = split_words(texts)
    data = words.data
    doc_idx = group_indices(words.per_text)
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    breaks = np.flatnonzero(
        is_terminator & (np.roll(data, -1) <= ord(" ")) | (data == ord("\n"))
    )
    sentence_starts = run_starts(np.searchsorted(breaks, words.starts), doc_idx)
    word_positions = concat_ranges(0, np.diff(sentence_starts, append=len(doc_idx)))
    sentence_starts = np.flatnonzero(word_positions % MAX_SENTENCE_WORDS == 0)

    encoded = pa.array(
        hash_slices(data, words.starts, words.lengths)
    ).dictionary_encode()
    vocab_ids = encoded.indices.to_numpy()
    word_hashes = encoded.dictionary.to_numpy()
    example_idx = np.zeros(len(word_hashes), np.int64)
    example_idx[vocab_ids] = np.arange(len(vocab_ids))
    ngrams = _character_ngrams(
        data, words.starts[example_idx], words.lengths[example_idx]
    )
    features, feature_vocab_ids = map(
        np.concatenate, zip((word_hashes, np.arange(len(word_hashes))), *ngrams)
    )
    return _Sentences(
        words,
        sentence_starts,
        doc_idx[sentence_starts],
        vocab_ids,
        features,
        feature_vocab_ids,
    )


def _character_ngrams(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (integer-encoded n-grams, word indices) per size, with words wrapped in '<' and '>'."""
    padded = data.take(concat_ranges(starts - 1, lengths + 2), mode="clip")
    bounds = lengths_to_bounds(lengths + 2)
    padded[bounds[:-1]], padded[bounds[1:] - 1] = ord("<"), ord(">")
    windows = sliding_uint64(padded)
    for size in GRAM_BYTES:
        counts = np.maximum(lengths + 3 - size, 0)
        yield windows[concat_ranges(bounds[:-1], counts)] << 8 * (
            8 - size
        ), group_indices(counts)


def _find_feature_occurrences(
    sentences: _Sentences, feature_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and `sentences.features` index of each selected feature occurrence."""
    feature_idx = np.flatnonzero(feature_mask)
    feature_idx = feature_idx[
        np.argsort(sentences.feature_spellings[feature_idx], kind="stable")
    ]
    counts = np.bincount(
        sentences.feature_spellings[feature_idx], minlength=len(sentences.spellings)
    )
    features_per_word = counts[sentences.spellings]
    gather_idx = concat_ranges(
        lengths_to_bounds(counts)[sentences.spellings], features_per_word
    )
    return (
        np.repeat(group_indices(sentences.sizes), features_per_word),
        feature_idx[gather_idx],
    )


def _character_ranges(
    sentences: _Sentences, sentence_idx: np.ndarray
) -> list[np.ndarray]:
    words = sentences.words
    last_words = (sentences.firsts + sentences.sizes - 1)[sentence_idx]
    byte_bounds = (
        words.starts[sentences.firsts[sentence_idx]],
        words.starts[last_words] + words.lengths[last_words],
    )
    text_starts = words.text_bounds[sentences.texts[sentence_idx]]
    continuation_idx = np.flatnonzero(words.data & 0xC0 == 0x80)
    return [
        bound
        - text_starts
        - (
            np.searchsorted(continuation_idx, bound)
            - np.searchsorted(continuation_idx, text_starts)
        )
        for bound in byte_bounds
    ]


def _fit(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), MAX_LEAK_LOGIT)
    bucket_mask = _select_discriminative_buckets(texts, is_toxic)
    sentence_idx, features, doc_idx = [], [], []
    for chunk in chunk_slices(texts):
        sentences = _split_sentences(texts[chunk])
        local_sentence_idx, local_feature_idx = _find_feature_occurrences(
            sentences, bucket_mask[_hash_to_buckets(sentences.features)]
        )
        sentence_idx.append(local_sentence_idx + sum(map(len, doc_idx)))
        features.append(sentences.features[local_feature_idx])
        doc_idx.append(sentences.texts + chunk.start)
    features, feature_idx = np.unique(np.concatenate(features), return_inverse=True)
    params = _maximise_likelihood(
        np.concatenate(sentence_idx), feature_idx, np.concatenate(doc_idx), is_toxic
    )
    nonzero_idx = np.flatnonzero(params[:-1])
    return ToxicityModel(features[nonzero_idx], params[nonzero_idx], params[-1].item())


def _hash_to_buckets(features: np.ndarray) -> np.ndarray:
    return (mix64(features) >> 64 - HASH_BUCKET_BITS).astype(np.int64)


def _select_discriminative_buckets(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask of feature hash buckets that are significantly more common in toxic documents."""
    toxic_counts, total_counts = np.zeros((2, 1 << HASH_BUCKET_BITS), np.float32)
    for chunk in chunk_slices(texts):
        sentences = _split_sentences(texts[chunk])
        pairs = np.sort(
            group_indices(sentences.words.per_text) << 32 | sentences.spellings
        )
        doc_idx, vocab_ids = np.divmod(pairs[run_starts(pairs)], 1 << 32)
        buckets = _hash_to_buckets(sentences.features)
        for counts, weights in (
            (toxic_counts, labels[chunk][doc_idx]),
            (total_counts, None),
        ):
            doc_freqs = np.bincount(vocab_ids, weights).astype(np.float32)
            np.add.at(counts, buckets, doc_freqs[sentences.feature_spellings])
    base_rate = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    bucket_mask = (
        toxic_counts * (1 - base_rate)
        > MIN_LIFT * (total_counts - toxic_counts) * base_rate
    )
    toxic_counts, total_counts = toxic_counts[bucket_mask], total_counts[bucket_mask]
    g_statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (total_counts * expected_rate))
        for observed, expected_rate in (
            (toxic_counts, base_rate),
            (total_counts - toxic_counts, 1 - base_rate),
        )
    )
    bucket_mask[bucket_mask] = g_statistic >= MIN_EVIDENCE
    return bucket_mask


def _maximise_likelihood(
    sentence_idx: np.ndarray,
    feature_idx: np.ndarray,
    doc_idx: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Fit non-negative weights with projected Adam and return them, followed by the leak logit.

    Sentence `sentence_idx[i]` has feature `feature_idx[i]`; sentence j is in document `doc_idx[j]`.
    """
    active_sentences, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    doc_idx = doc_idx[active_sentences]
    params = np.append(np.zeros(feature_idx.max(initial=-1) + 1), -EVEN_ODDS_EVIDENCE)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(TRAINING_STEPS):
        evidence = np.bincount(sentence_idx, params[feature_idx])
        leak = _sigmoid(params[-1])
        probs = _sentence_scores(evidence)
        hazards = _hazard(leak) + np.bincount(
            doc_idx, _hazard(CONFIDENCE_THRESHOLD * probs), len(is_toxic)
        )
        # The loss is -log(1 - exp(-hazard)) for a toxic document, and the hazard for a clean one.
        grad_hazard = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        grad_prob = (
            grad_hazard[doc_idx]
            * CONFIDENCE_THRESHOLD
            / (1 - CONFIDENCE_THRESHOLD * probs)
        )
        grad_evidence = (
            grad_prob * (1 - probs) * _sigmoid(evidence - EVEN_ODDS_EVIDENCE)
        )
        grad_weight = SPARSITY + np.bincount(feature_idx, grad_evidence[sentence_idx])
        gradient = np.append(grad_weight, grad_hazard.sum() * leak)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        params -= (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / np.sqrt(second_moment + 1e-12)
        )
        params = np.append(np.maximum(params[:-1], 0), min(params[-1], MAX_LEAK_LOGIT))
    return params


def _sentence_scores(evidence: np.ndarray) -> np.ndarray:
    """Map summed feature weights to probabilities with a logistic curve rescaled to start at 0."""
    return _sigmoid(evidence - EVEN_ODDS_EVIDENCE) * -np.expm1(-evidence)


def _hazard(probs: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to cumulative hazards, -log(1 - p), which turns a noisy-OR into a sum."""
    return -np.log1p(-probs)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
