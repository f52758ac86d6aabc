"""Score document quality with boosted trees trained on text statistics."""

import json
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.boosting import BoostingConfig, FlatTrees, fit_trees
from orderloom.llm.buffers import lengths_to_bounds
from orderloom.llm.runtime import map_texts
from orderloom.llm.sampling import sample_examples
from orderloom.llm.text_statistics import STATISTICS, text_statistics
from orderloom.sources import files

SAMPLE_ROWS = 50_000

STATISTIC_NAMES = [f"{count}/{unit}" if unit else count for count, unit in STATISTICS]
FLAWS_SCHEMA = "array<struct<statistic string, value float, effect double>>"
# Logit contributions smaller than this are treated as rounding error.
MIN_EFFECT = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A boosted-tree quality classifier that uses only text statistics as features."""

    trees: FlatTrees

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """The model that `save` wrote; raises ValueError if it was fitted to other statistics."""
        payload = json.loads(files.read_text(spark, path))
        if payload["statistics"] != STATISTIC_NAMES:
            raise ValueError(f"the model in {path} was fitted to other statistics")
        return cls(FlatTrees.from_plain(payload["trees"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file so it can be reused to score other corpora."""
        payload = {"statistics": STATISTIC_NAMES, "trees": self.trees.to_plain()}
        files.write_text(spark, path, json.dumps(payload, allow_nan=False))

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality.

        Texts are never truncated, and null is treated as an empty string. Rows are scored
        independently, so identical texts and duplicate rows get the same score.
        """
        return map_texts(self._score, "double", F.make_valid_utf8(text))

    def flaws(self, text: Column, top_k: int = 3) -> Column:
        """Return up to `top_k` features that lower a text's score, most negative first.

        Each entry has the feature's `value` and its `effect` on the logit. Ties are broken by the
        order of STATISTICS. Null, malformed and long texts are handled as in `score`.
        """
        return map_texts(
            partial(self._flaws, top_k), FLAWS_SCHEMA, F.make_valid_utf8(text)
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.trees.chances(text_statistics(texts)))

    def _flaws(self, top_k: int, texts: pa.Array) -> pa.Array:
        features = text_statistics(texts)
        effects = self.trees.contributions(features)
        worst_features = np.argsort(effects, axis=1, kind="stable")[:, :top_k]
        is_negative = np.take_along_axis(effects, worst_features, axis=1) < -MIN_EFFECT
        indices = np.nonzero(is_negative)[0], worst_features[is_negative]
        columns = [
            pa.array(STATISTIC_NAMES).take(indices[1]),
            features[indices],
            effects[indices],
        ]
        flaws = pa.StructArray.from_arrays(columns, ["statistic", "value", "effect"])
        return pa.ListArray.from_arrays(
            lengths_to_bounds(is_negative.sum(axis=1)), flaws
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = SAMPLE_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityModel:
    """Train a quality model on up to `sample_rows` documents using `labels` (doc_id, quality).

    Sampling is independent of label and length, so scores reflect the corpus's class distribution.
    Features are extracted on executors, so no text is collected to the driver. Null labels and
    labels with no matching document are skipped; duplicate rows count once. With no examples every
    text scores 0.5, and with a single class every text gets that label. Other columns in either
    table are ignored.
    """
    binary_labels = labels.select(
        "doc_id", F.col("quality").cast("boolean").alias("label")
    )
    features_col = map_texts(_extract_features, "array<float>", F.col("text"))
    examples = sample_examples(
        docs, binary_labels, sample_rows, features_col, balanced=False
    ).toArrow()
    examples = examples.sort_by([(name, "ascending") for name in ("doc_id", "label")])
    features = (
        examples["content"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return QualityModel(fit_trees(features, examples["label"].to_numpy(), boosting))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving all columns. Requires no shuffle."""
    return docs.filter(model.score(F.col("text")) >= threshold)


def _extract_features(texts: pa.Array) -> pa.Array:
    features = pa.FixedSizeListArray.from_arrays(
        text_statistics(texts).ravel(), len(STATISTICS)
    )
    return features.cast(pa.list_(pa.float32()))
