"""Capacity-constrained assignment of items that maximises total benefit.

Items of the same `kind` are interchangeable, so the problem reduces to how many of each kind go to
each assignee (`taker`). This transportation problem is solved exactly by the auction algorithm with
epsilon scaling (Bertsekas and Castañón, 1989), one task per market. Individual items are counted
before the auction and assigned after it, so they are never collected into a single task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.ordered import add_row_numbers
from orderloom.session import shuffle_partitions
from orderloom.sources.workspace import materialize

# Epsilon, the minimum bid increment, is divided by this factor between auctions.
EPSILON_SCALING_FACTOR = 6

AuctionSolver = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def solve_assignment(items: DataFrame, offers: DataFrame) -> DataFrame:
    """Add the assigned `taker` and its `benefit` to items that have a unique `item` and a `kind`.

    `offers` has a (market, kind, taker, capacity, benefit) row for every kind and assignee in each
    market. All columns but `market` are integers. Each kind and assignee belongs to one market, and
    a market's offers must fit in one task. Items are assigned up to capacity; the rest get nulls.
    """
    numbered_items = materialize(add_row_numbers(items, ["kind"], ["item"]))
    supplies = numbered_items.filter(F.col("position") == 1).select(
        "kind", "group_size"
    )
    solver = make_auction_solver()

    def solve_market(market: pa.Table) -> pa.Table:
        kinds, first_kind_idx, row_idx = np.unique(
            market["kind"], return_index=True, return_inverse=True
        )
        assignees, first_assignee_idx, col_idx = np.unique(
            market["taker"], return_index=True, return_inverse=True
        )
        benefits = np.zeros((len(kinds), len(assignees)), np.int64)
        benefits[row_idx, col_idx] = market["benefit"].to_numpy()
        supply = market["group_size"].to_numpy()
        capacity = market["capacity"].to_numpy()
        flows = solver(benefits, supply[first_kind_idx], capacity[first_assignee_idx])
        nonzero_idx = np.nonzero(flows)
        key_columns = {
            "kind": kinds[nonzero_idx[0]],
            "taker": assignees[nonzero_idx[1]],
        }
        return pa.table(
            key_columns
            | {"benefit": benefits[nonzero_idx], "amount": flows[nonzero_idx]}
        )

    long_casts = {
        name: F.col(name).cast("long")
        for name in ("kind", "taker", "capacity", "benefit")
    }
    allocations = materialize(
        offers.withColumns(long_casts)
        .join(supplies, "kind")
        .repartition(shuffle_partitions(items.sparkSession), "market")
        .groupBy("market")
        .applyInArrow(solve_market, "kind long, taker long, benefit long, amount long")
        .withColumn(
            "last", F.sum("amount").over(Window.partitionBy("kind").orderBy("taker"))
        )
        .withColumnRenamed("kind", "lot_kind")
    )
    in_range = F.col("position").between(
        F.col("last") - F.col("amount") + 1, F.col("last")
    )
    assigned = numbered_items.join(
        allocations, (F.col("kind") == F.col("lot_kind")) & in_range, "left"
    )
    return assigned.select(*items.columns, "taker", "benefit")


def make_auction_solver() -> AuctionSolver:
    """Build a solver mapping benefits[kind, assignee], supplies and capacities to optimal flows."""

    def run_auction(benefits, supplies, capacities, prices, epsilon) -> np.ndarray:
        """Raise prices until every item's assignment is within `epsilon` of its best net value."""
        flows = np.zeros_like(benefits)
        bids = np.zeros_like(benefits)
        unassigned = supplies.copy()
        while len(bidders := np.flatnonzero(unassigned)):
            for kind in bidders:
                net_values = benefits[kind] - prices
                # Break ties in favour of the kind's current assignees to prevent cycling.
                assignee = np.argmax(2 * net_values + (flows[kind] > 0))
                net_values[assignee] = net_values.min()
                bids[kind, assignee] = (
                    benefits[kind, assignee] - net_values.max() + epsilon
                )
                flows[kind, assignee] += unassigned[kind]
                unassigned[kind] = 0
                assigned_kinds = np.flatnonzero(flows[:, assignee])
                assigned_kinds = assigned_kinds[
                    np.argsort(-bids[assigned_kinds, assignee], kind="stable")
                ]
                assigned_amounts = flows[assigned_kinds, assignee]
                excess = np.cumsum(assigned_amounts) - capacities[assignee]
                if excess[-1] >= 0:
                    outbid = np.minimum(np.maximum(excess, 0), assigned_amounts)
                    flows[assigned_kinds, assignee] -= outbid
                    unassigned[assigned_kinds] += outbid
                    prices[assignee] = bids[
                        assigned_kinds[np.searchsorted(excess, 0)], assignee
                    ]
        return flows

    def solve(
        benefits: np.ndarray, supplies: np.ndarray, capacities: np.ndarray
    ) -> np.ndarray:
        # A dummy kind fills spare capacity, and a dummy assignee absorbs excess supply.
        slack = capacities.sum() - supplies.sum()
        supplies = np.append(supplies, max(slack, 0))
        capacities = np.append(capacities, -slack)
        flows = np.zeros((len(supplies), len(capacities)), np.int64)
        has_capacity = capacities > 0
        # Scale the benefits so that the assignment is optimal once epsilon reaches 1.
        scaled_benefits = np.pad(benefits, (0, 1))[:, has_capacity] * (
            has_capacity.sum() + 1
        )
        prices = np.zeros(has_capacity.sum(), np.int64)
        epsilon = np.abs(scaled_benefits).max(initial=2)
        while epsilon > 1 and has_capacity.any():
            epsilon = max(epsilon // EPSILON_SCALING_FACTOR, 1)
            flows[:, has_capacity] = run_auction(
                scaled_benefits, supplies, capacities[has_capacity], prices, epsilon
            )
        return flows[:-1, :-1]

    return solve
