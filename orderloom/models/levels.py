"""Target encoding for categorical features of any cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import (
    ColumnOrName,
    to_column,
    coalesce_zero,
    safe_divide,
)
from orderloom.models.regression import COEFFICIENT_DECIMALS
from orderloom.sources.workspace import materialize_with_metrics

# Maps each output column name to the input columns whose combined values define a level.
Categories = Mapping[str, Sequence[ColumnOrName]]


@dataclass(frozen=True)
class TargetEncoding:
    """A fitted encoding that holds each level's smoothed deviation from the global label mean."""

    categories: Categories
    effects: DataFrame

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add an encoded column per category. Null is its own level; unseen levels encode as 0."""
        for name, columns in self.categories.items():
            lookup = self.effects.toDF("_level", name)
            df = df.join(
                lookup, _hash_level(name, columns) == F.col("_level"), "left"
            ).drop("_level")
        return df.fillna(0.0, list(self.categories))


def fit_target_encoding(
    train_df: DataFrame,
    categories: Categories,
    label: ColumnOrName,
    *,
    weight: Column | None = None,
    prior: float = 20.0,
) -> TargetEncoding:
    """Fit the encoding in one pass. A level with total weight `prior` is shrunk halfway to the mean."""
    weight = F.lit(1.0) if weight is None else weight
    levels = F.array(
        *[_hash_level(name, columns) for name, columns in categories.items()]
    )
    weighted_label = weight * to_column(label).cast("double")
    level_totals, metrics = materialize_with_metrics(
        train_df.withColumn("_level", F.explode(levels))
        .groupBy("_level")
        .agg(F.sum(weighted_label).alias("sum"), F.sum(weight).alias("size")),
        mean=coalesce_zero(safe_divide(F.sum("sum"), F.sum("size"))),
    )
    effect = (F.col("sum") - metrics["mean"] * F.col("size")) / (F.col("size") + prior)
    return TargetEncoding(
        categories, level_totals.select("_level", F.round(effect, COEFFICIENT_DECIMALS))
    )


def _hash_level(name: str, columns: Sequence[ColumnOrName]) -> Column:
    # Hash each column separately so that the position of a null affects the result.
    return F.xxhash64(F.lit(name), *map(F.xxhash64, columns))
