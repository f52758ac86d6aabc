"""Two-stage language identification: predict the language family, then the language within it.

The features that separate Spanish from German differ from those that separate it from Portuguese.
Each family therefore has a one-vs-rest linear support vector machine (SVM). Within a family, each
pair of languages has a one-vs-one SVM, and the language with the most votes is predicted.
Features are hashed byte n-grams of the full text.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.buffers import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    chunk_slices,
    flatten_bytes,
    sliding_uint64,
    concat_ranges,
    run_starts,
    iter_text_slices,
)
from orderloom.llm.runtime import map_texts
from orderloom.llm.sampling import SampleLimits, collect_training_sample

UNDETERMINED = "und"

# ISO 639-1 codes grouped by language family or script. An unlisted language is its own family.
FAMILIES = {
    "Arabic script": "ar fa ps sd ug ur",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "East Asian": "ja ko zh",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "as bn gu hi mr ne or pa sa si",
    "Malayo-Polynesian": "id jv mg ms su tl",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az ba kk ky tk tr tt uz",
    "Uralic": "et fi hu",
}

GRAM_BYTES = (2, 3, 4)
FEATURE_BITS = 16
LETTER = r"\pL"

COST = 10.0
MAX_EPOCHS = 20
TOLERANCE = 0.1
# Slope of the sigmoid that maps a margin to a confidence; a margin of 1 gives 0.98.
CONFIDENCE_SLOPE = 4.0

PREDICTION_SCHEMA = "struct<lang string, family string, score double>"

# Sorted keys (row index in the high bits, feature index in the low bits) and their counts.
_Counts = tuple[np.ndarray, np.ndarray]


class _Vectors(NamedTuple):
    """A sparse CSR matrix with no empty rows. Row i has the entries `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "_Vectors":
        sizes = np.diff(self.bounds)[rows]
        entries = concat_ranges(self.bounds[rows], sizes)
        return _Vectors(
            lengths_to_bounds(sizes), self.columns[entries], self.values[entries]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights.take(self.columns) * self.values, self.bounds[:-1]
        )


@dataclass(frozen=True)
class FamilyClassifier:
    """A family's one-vs-rest SVM (`weights`) and its languages' one-vs-one SVMs (`duels`)."""

    name: str
    languages: list[str]
    weights: np.ndarray
    duels: dict[tuple[int, int], np.ndarray]

    def vote(self, vectors: _Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted language and its minimum margin, which also breaks ties."""
        count = len(self.languages)
        margins = np.full((count, count, len(vectors.bounds) - 1), np.inf)
        for (first, second), weights in self.duels.items():
            margins[first, second] = vectors.dot(weights)
            margins[second, first] = -margins[first, second]
        min_margins = margins.min(axis=1)
        winners = ((margins > 0).sum(axis=1) + np.tanh(min_margins) / 3).argmax(axis=0)
        return (
            np.array(self.languages)[winners],
            min_margins[winners, np.arange(len(winners))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with one classifier for each family in the training data."""

    families: list[FamilyClassifier]

    def identify(self, text: Column) -> Column:
        """Return a struct of `lang`, `family` and a `score` from 0 to 1 that combines both stages.

        The result is UNDETERMINED, with a null family and a score of 0, if the text is null or has
        no letters, or if the model is empty. Exact ties go to the name that sorts first. Texts are
        never truncated, and duplicate rows get the same prediction.
        """
        return map_texts(self._identify, PREDICTION_SCHEMA, F.make_valid_utf8(text))

    def _identify(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        family_names = np.full(len(texts), None, object)
        scores = np.zeros(len(texts))
        if self.families:
            vectors = _vectorise(texts)
            has_letter = _has_letter(texts)
            margins = np.array(
                [vectors.dot(family.weights) for family in self.families]
            )
            for index, family in enumerate(self.families):
                rows = np.flatnonzero(has_letter & (margins.argmax(axis=0) == index))
                languages[rows], min_margins = family.vote(vectors.take(rows))
                family_names[rows] = family.name
                scores[rows] = _confidence(margins[index, rows]) * _confidence(
                    min_margins
                )
        return pa.StructArray.from_arrays(
            [
                pa.array(languages, pa.string()),
                pa.array(family_names, pa.string()),
                scores,
            ],
            ["lang", "family", "score"],
        )


def fit_languages(
    docs: DataFrame,
    sample: SampleLimits = SampleLimits(),
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train a model on a sample of untruncated (doc_id, text, lang) rows, limited by `sample`.

    Rows with a null language or id, or with no letters, are skipped, and duplicate rows count once.
    No language is dropped for having long texts. `families` maps a family name to space-separated
    language codes; a label such as pt-BR is assigned to a family by its primary subtag.
    """
    examples = collect_training_sample(
        docs, docs.select("doc_id", F.col("lang").alias("label")), sample
    )
    examples = examples.filter(_has_letter(examples["text"]))
    if not len(examples):
        return LanguageModel([])
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_numpy()
    bounds, columns, values = zip(
        *(_vectorise(texts[rows]) for rows in chunk_slices(texts))
    )
    sizes = np.concatenate([np.diff(chunk_bounds) for chunk_bounds in bounds])
    vectors = _Vectors(
        lengths_to_bounds(sizes), np.concatenate(columns), np.concatenate(values)
    )

    family_by_code = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        code = language.replace("_", "-").partition("-")[0].lower()
        languages_by_family.setdefault(family_by_code.get(code, language), []).append(
            language
        )

    def fit_family(name: str, languages: list[str]) -> FamilyClassifier:
        masks = [(labels == language).astype(int) for language in languages]
        pairwise_weights = {
            (first, second): _fit_linear_svm(vectors, masks[first] - masks[second])
            for first, second in combinations(range(len(languages)), 2)
        }
        return FamilyClassifier(
            name,
            languages,
            _fit_linear_svm(vectors, 2 * sum(masks) - 1),
            pairwise_weights,
        )

    return LanguageModel(
        [fit_family(*family) for family in sorted(languages_by_family.items())]
    )


def _has_letter(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, LETTER).fill_null(False), bool)


def _vectorise(texts: pa.Array) -> _Vectors:
    """Convert a chunk of texts to unit vectors: the square roots of relative n-gram frequencies."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.fill_null("")), " ", ""
    )
    keys, counts = reduce(_add_counts, map(_count_ngrams, iter_text_slices(padded)))
    bounds = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    totals = np.repeat(np.add.reduceat(counts, bounds[:-1]), np.diff(bounds))
    return _Vectors(bounds, keys.astype(np.uint16), np.sqrt(counts / totals))


def _count_ngrams(texts: pa.Array) -> _Counts:
    data, bounds = flatten_bytes(texts)
    windows = sliding_uint64(data)[:-1].copy()
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(bounds)
    )
    sentinel = np.uint32(len(texts) << FEATURE_BITS)
    keys = np.empty((len(GRAM_BYTES), len(data)), np.uint32)
    for ngram_keys, size in zip(keys, GRAM_BYTES):
        ngram_keys[:] = (
            windows << 8 * (8 - size) | size
        ) * GOLDEN_GAMMA >> 64 - FEATURE_BITS
        ngram_keys |= rows
        # N-grams that cross a text boundary get a sentinel key, which sorts last and is dropped.
        ngram_keys[np.maximum(bounds[1:, None] - np.arange(1, size), 0)] = sentinel
    keys = np.sort(keys, axis=None)
    keys = keys[: np.searchsorted(keys, sentinel)]
    starts = run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys)).astype(np.float32)


def _add_counts(some: _Counts, more: _Counts) -> _Counts:
    keys, counts = map(np.concatenate, zip(some, more))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts).astype(np.float32)


def _fit_linear_svm(vectors: _Vectors, labels: np.ndarray) -> np.ndarray:
    """Fit a linear SVM on the rows labelled 1 or -1, ignoring those labelled 0; return its weights.

    Uses dual coordinate descent on the squared hinge loss (Hsieh et al., ICML 2008).
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = np.zeros(len(labels))
    ridge = 1 / (2 * COST)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_delta = 0.0
        for row in rng.permutation(np.flatnonzero(labels)):
            entries = slice(*vectors.bounds[row : row + 2])
            columns = vectors.columns[entries]
            values = vectors.values[entries]
            gradient = (
                labels[row] * (weights.take(columns) @ values) - 1 + ridge * duals[row]
            )
            if delta := max(-gradient / (1 + ridge), -duals[row]):
                duals[row] += delta
                weights[columns] += float(labels[row] * delta) * values
                max_delta = max(max_delta, abs(delta))
        if max_delta < TOLERANCE:
            break
    return weights


def _confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(CONFIDENCE_SLOPE * margins / 2)) / 2
