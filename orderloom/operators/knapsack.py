"""Multiple-choice knapsack: maximize gain within a budget, with at most one option per group."""

from decimal import Decimal
from fractions import Fraction
from itertools import groupby
from math import lcm

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import (
    all_not_null,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from orderloom.operators.ordered import add_running_sums
from orderloom.operators.ranking import get_latest_per_group, top_k
from orderloom.sources.workspace import materialize, materialize_with_metrics

# Grid search for the budget's shadow price, over base-2 exponents in this range, refined each pass.
PRICE_EXPONENT_RANGE = (-10.0, 30.0)
PRICES_PER_PASS = 24
PRICE_PASSES = 2

# Number of steps on either side of the first over-budget step that are re-optimized together.
CORE_STEPS = 100
# If the core has more non-dominated plans than this, plans with nearly equal gain are merged.
MAX_PLANS = 1 << 16

Budget = float | Decimal


def choose_within_budget(
    options: DataFrame, group_col: str, option_col: str, budget: Budget
) -> DataFrame:
    """Select at most one option per group to maximize net `gain` with total `cost` within budget.

    Expects a few options per group. Starts from the greedy multiple-choice knapsack solution (Sinha
    and Zoltners, 1979): each group's options become incremental steps of decreasing marginal gain
    per unit cost, and steps from all groups are taken in that order until the next would exceed the
    budget. Groups with a step near that point (the core) are collected and re-optimized by dynamic
    programming. The optimality gap is less than one step's gain, and usually negligible.
    """
    eligible = options.filter((F.col("gain") > 0) & (F.col("cost") <= budget))
    candidates = materialize(
        eligible.withColumn("_id", F.monotonically_increasing_id())
    )
    order = [F.desc("_rate"), group_col, "cost"]
    amounts = {"spent": "_extra", "steps": F.lit(1)}
    within_budget = F.col("spent_before") + F.col("_extra") <= budget
    steps, metrics = materialize_with_metrics(
        add_running_sums(
            _compute_hull_steps(candidates, group_col, option_col), [], order, amounts
        ),
        taken=F.count_if(within_budget),
        spent=sum_or_zero("_extra", within_budget),
    )
    core_groups = steps.filter(
        F.abs(F.col("steps_before") - metrics["taken"]) <= CORE_STEPS
    ).select(group_col)
    greedy_costs = steps.filter(within_budget).select(
        group_col, F.col("_extra").alias("cost")
    )
    rows = candidates.select(group_col, "_id", "cost", "gain").unionByName(
        greedy_costs, True
    )
    rows = rows.join(F.broadcast(core_groups), group_col, "left_semi").collect()
    non_core_cost = metrics["spent"] - sum(
        row.cost for row in rows if row["_id"] is None
    )
    core_options = sorted(
        (row for row in rows if row["_id"] is not None), key=lambda r: (r[0], *r[2:])
    )
    selected_ids = _solve_exact_knapsack(
        core_options, Decimal(str(budget)) - Decimal(str(non_core_cost))
    )
    non_core_steps = steps.filter(within_budget).join(
        F.broadcast(core_groups), group_col, "left_anti"
    )
    core_selection = candidates.filter(F.col("_id").isin(selected_ids)).select(
        options.columns
    )
    return (
        get_latest_per_group(non_core_steps, [group_col], ["cost"])
        .select(options.columns)
        .union(core_selection)
    )


def choose_within_limits(
    options: DataFrame,
    group_col: str,
    option_col: str,
    budget: Budget,
    resource_col: str,
    capacity: int,
) -> DataFrame:
    """Like `choose_within_budget`, but select at most `capacity` options per resource.

    Each group may have one constrained option, meaning one with a non-null `resource_col`. Budget
    and capacity are handled jointly by Lagrangian relaxation: given a shadow price for the budget,
    the best plan can be computed directly (`_build_plans_by_price`), and no plan of equal or lower
    cost gains more. A grid search finds the lowest price whose plan fits the budget. That plan
    allocates the capacity, and the budget is then optimized over the options still available.
    """
    is_constrained = all_not_null(resource_col)
    cost_gain = F.struct(
        *[F.col(name).cast("double").alias(name) for name in ("cost", "gain")]
    )
    group_options = materialize(
        options.filter(F.col("cost") <= budget)
        .groupBy(group_col)
        .agg(
            F.max(resource_col).alias(resource_col),
            F.any_value(F.when(is_constrained, cost_gain), True).alias("held"),
            F.collect_list(F.when(~is_constrained, cost_gain)).alias("free"),
        )
    )
    low, high = PRICE_EXPONENT_RANGE
    for _ in range(PRICE_PASSES):
        step = (high - low) / (PRICES_PER_PASS + 1)
        exponents = [low + step * i for i in range(1, PRICES_PER_PASS + 1)]
        fallbacks, allocations = _build_plans_by_price(
            group_options, group_col, resource_col, capacity, exponents
        )
        upgrades = allocations.filter(F.col("advantage") > 0).select(
            "exponent", "extra"
        )
        costs_by_price = (
            fallbacks.select("exponent", "fallback.cost")
            .union(upgrades)
            .groupBy("exponent")
        )
        total_costs = costs_by_price.agg(sum_or_zero("cost")).collect()
        low = max(
            (exponent for exponent, cost in total_costs if round(cost, 6) > budget),
            default=low,
        )
        high = low + step
    _, allocations = _build_plans_by_price(
        group_options, group_col, resource_col, capacity, [high]
    )
    allocated_options = options.filter(is_constrained).join(
        allocations, group_col, "left_semi"
    )
    return choose_within_budget(
        options.filter(~is_constrained).unionByName(allocated_options),
        group_col,
        option_col,
        budget,
    )


def _build_plans_by_price(
    group_options: DataFrame,
    group_col: str,
    resource_col: str,
    capacity: int,
    exponents: list[float],
) -> tuple[DataFrame, DataFrame]:
    """Return, per price, each group's best unconstrained option and the groups allocated capacity.

    Capacity goes to groups whose constrained option has the largest `advantage` over that fallback.
    """

    def apply_price(option: Column) -> Column:
        net_value = option["gain"] - F.pow(2.0, "exponent") * option["cost"]
        return F.struct(net_value.alias("worth"), option["cost"].alias("cost"))

    no_selection = F.struct(F.lit(0.0).alias("worth"), F.lit(0.0).alias("cost"))
    constrained = apply_price(F.col("held"))
    fallback = F.col("fallback")
    fallbacks = (
        group_options.withColumn("exponent", F.explode(F.lit(exponents)))
        .withColumn(
            "fallback",
            F.greatest(no_selection, F.array_max(F.transform("free", apply_price))),
        )
        .withColumn("advantage", constrained["worth"] - fallback["worth"])
        .withColumn("extra", constrained["cost"] - fallback["cost"])
    )
    candidates = fallbacks.filter(all_not_null(resource_col))
    order = [F.desc("advantage"), group_col]
    return fallbacks, top_k(candidates, ["exponent", resource_col], order, capacity)


def _compute_hull_steps(
    options: DataFrame, group_col: str, option_col: str
) -> DataFrame:
    """Return each group's upper convex hull options, with `_extra` cost and marginal `_rate`."""
    by_cost = Window.partitionBy(group_col).orderBy("cost", F.desc("gain"), option_col)
    preceding = by_cost.rowsBetween(Window.unboundedPreceding, -1)
    following = by_cost.rowsBetween(1, Window.unboundedFollowing)

    def compute_slopes(points_col: str) -> Column:
        return F.transform(
            points_col,
            lambda point: safe_divide(
                point.gain - F.col("gain"), point.cost - F.col("cost")
            ),
        )

    slope_from_origin = F.coalesce(safe_divide("gain", "cost"), F.lit(float("inf")))
    points = F.collect_list(F.struct("cost", "gain"))
    return (
        options.withColumn(
            "_beaten", F.greatest(F.max("gain").over(preceding), F.lit(0))
        )
        .filter(F.col("gain") > F.col("_beaten"))
        .withColumns(
            {"_cheaper": points.over(preceding), "_dearer": points.over(following)}
        )
        .withColumn(
            "_rate", F.least(slope_from_origin, F.array_min(compute_slopes("_cheaper")))
        )
        .filter(F.col("_rate") > coalesce_zero(F.array_max(compute_slopes("_dearer"))))
        .withColumn(
            "_extra", F.col("cost") - coalesce_zero(F.lag("cost").over(by_cost))
        )
        .select(*options.columns, "_rate", "_extra")
    )


def _solve_exact_knapsack(options: list[Row], budget: Decimal) -> list[int]:
    """Return the ids selected from (group, id, cost, gain) rows, which must be sorted by group.

    Adds one group at a time, keeping only non-dominated plans (Nemhauser and Ullmann, 1969).
    """
    exact_costs = {
        row.cost: Fraction(row.cost).limit_denominator(10**6) for row in options
    }
    scale = lcm(*(cost.denominator for cost in exact_costs.values()))
    costs = np.zeros(1)
    gains = np.zeros(1)
    history = []
    for _, group_options in groupby(options, key=lambda row: row[0]):
        _, ids, option_costs, option_gains = zip(*group_options)
        num_prev_plans = len(costs)
        costs = np.add.outer(
            [0, *(float(exact_costs[cost] * scale) for cost in option_costs)], costs
        ).ravel()
        gains = np.add.outer([0, *map(float, option_gains)], gains).ravel()
        frontier = np.argsort(costs, kind="stable")
        frontier = frontier[costs[frontier] <= max(float(budget * scale), 0)]
        best_gains = np.maximum.accumulate(gains[frontier])
        if len(frontier) > MAX_PLANS * (len(ids) + 1):
            best_gains = np.floor(best_gains / best_gains[-1] * MAX_PLANS)
        frontier = frontier[np.diff(best_gains, prepend=-1) > 0]
        frontier = frontier[np.diff(costs[frontier], append=np.inf) > 0]
        costs, gains = costs[frontier], gains[frontier]
        history.append((ids, num_prev_plans, frontier.astype(np.int32)))
    plan_index, selected_ids = len(costs) - 1, []
    for ids, num_prev_plans, frontier in reversed(history):
        choice, plan_index = divmod(frontier[plan_index], num_prev_plans)
        selected_ids += ids[choice - 1 : choice] if choice else ()
    return selected_ids
