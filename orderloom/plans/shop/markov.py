"""Markov chain attribution of purchases to traffic sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, safe_divide, sum_or_zero
from orderloom.operators.matrices import invert_matrix
from orderloom.operators.ordered import carry_over, add_row_numbers
from orderloom.plans.rules import TOUCH_TYPES
from orderloom.sources.tables import DataSource, read_table
from orderloom.sources.workspace import materialize, materialize_with_metrics

# Indices of the start and conversion states. Source states follow; the drop-off state is implicit.
START, WON = 0, 1


def count_journey_transitions(
    events: DataFrame, touch_types: Sequence[str]
) -> DataFrame:
    """Count the transitions from each `origin` source to each `target` source.

    A null origin marks the start of a journey, and a null target marks the purchase that ends it.
    """
    is_touch = F.col("event_type").isin(*touch_types) & all_not_null("source")
    target = F.when(is_touch, F.col("source")).alias("target")
    journey_events = events.filter(
        all_not_null("account_id") & (is_touch | (F.col("event_type") == "purchase"))
    )
    order_by = ["event_time", "event_id"]
    distinct_events = journey_events.select("account_id", *order_by, target).distinct()
    return (
        carry_over(
            distinct_events,
            ["account_id"],
            order_by,
            F.struct("target"),
            "before",
            like=journey_events,
        )
        .groupBy(F.col("before.target").alias("origin"), "target")
        .count()
        .filter(all_not_null("origin") | all_not_null("target"))
    )


def markov_attribution(
    spark: SparkSession, data: DataSource, *, touch_types: Sequence[str] = TOUCH_TYPES
) -> DataFrame:
    """Score each traffic source by the drop in conversion probability if it were removed.

    A customer's touches up to each purchase form a converting journey; those after the last purchase
    form a non-converting one. Their transitions define a Markov chain, in which `removal_effect` is
    the share of conversions that pass through the source. `credit_share` normalizes these to sum to 1.

    Removing a source loses exactly the conversions of the journeys that reach it, so a single
    fundamental matrix (expected visits to each state from each state) gives every removal effect.
    """
    transitions = materialize(
        count_journey_transitions(read_table(spark, data, "shop_events"), touch_types)
    )
    by_source = transitions.filter(all_not_null("target")).groupBy(
        F.col("target").alias("source")
    )
    indexed_sources = add_row_numbers(
        by_source.agg(sum_or_zero("count").alias("touches")), [], ["source"]
    )
    sources, source_metrics = materialize_with_metrics(
        indexed_sources.select(
            "source", "touches", (F.col("position") + WON).alias("state")
        ),
        sources=F.count("*"),
    )
    visits = invert_matrix(
        _identity_minus_transitions(transitions, sources), source_metrics["sources"] + 2
    )

    i = F.col("i")
    j = F.col("j")
    value = F.col("value")
    reach_prob = safe_divide(
        sum_or_zero(value, (i == START) & (j != WON)), sum_or_zero(value, i == j)
    )
    conversion_probs = (
        visits.filter((i == START) | (j == WON) | (i == j))
        .groupBy(F.when(j == WON, i).otherwise(j).alias("state"))
        .agg((reach_prob * sum_or_zero(value, j == WON)).alias("won"))
    )
    conversion_probs, totals = materialize_with_metrics(
        conversion_probs,
        overall=sum_or_zero("won", F.col("state") == START),
        by_sources=sum_or_zero("won", F.col("state") > WON),
    )
    return sources.join(conversion_probs, "state").select(
        "source",
        "touches",
        safe_divide("won", F.lit(totals["overall"])).alias("removal_effect"),
        safe_divide("won", F.lit(totals["by_sources"])).alias("credit_share"),
    )


def _identity_minus_transitions(
    transitions: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return the (i, j, value) entries of I - Q, where Q holds the transition probabilities."""
    journey_count = transitions.agg(
        sum_or_zero("count", ~all_not_null("origin"))
    ).scalar()
    negated_probs = (
        transitions.join(sources.toDF("origin", "leaving", "i"), "origin", "left")
        .join(sources.select("source", "state").toDF("target", "j"), "target", "left")
        .fillna({"i": START, "j": WON})
        .select(
            "i",
            "j",
            (-safe_divide("count", F.coalesce("leaving", journey_count))).alias(
                "value"
            ),
        )
    )
    states = sources.select("state").union(
        transitions.sparkSession.range(START, WON + 1, 1, 1)
    )
    return negated_probs.union(states.select("state", "state", F.lit(1.0)))
