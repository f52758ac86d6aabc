"""Active customer metrics and customer lifecycle states."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import coalesce_zero
from orderloom.functions.dates import age_in_days, month_ends, window_start
from orderloom.operators.calendar import explode_days, first_day, sum_active_spans
from orderloom.plans.facts import get_customer_orders, get_ledger_orders
from orderloom.plans.rules import AS_OF, LEDGER_AS_OF, WINDOW_DAYS
from orderloom.sources.tables import DataSource, read_tables

# Bit flags for the windows in which a customer ordered: current, previous, and any earlier one.
CURRENT, PRIOR, OLDER = 1, 2, 4

# The first state whose flags are all set applies; if none matches, the state is 'never'.
LIFECYCLE_FLAGS = {
    "retained": CURRENT | PRIOR,
    "reactivated": CURRENT | OLDER,
    "new": CURRENT,
    "lapsed": PRIOR,
    "dormant": OLDER,
}


def order_window_flags(as_of: date, days: int) -> Column:
    """Aggregate `order_date` into a bitmask of the windows up to `as_of` that contain an order."""
    days_old = age_in_days("order_date", as_of)
    return F.bit_or(
        F.when(days_old >= 2 * days, OLDER)
        .when(days_old >= days, PRIOR)
        .when(days_old >= 0, CURRENT)
    )


def lifecycle_state(flags_col: str) -> Column:
    """Map a column of `order_window_flags` bitmasks to lifecycle states."""
    states = [
        next(
            (state for state, mask in LIFECYCLE_FLAGS.items() if flags & mask == mask),
            "never",
        )
        for flags in range((CURRENT | PRIOR | OLDER) + 1)
    ]
    return F.get(F.lit(states), coalesce_zero(flags_col))


def active_customers(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = LEDGER_AS_OF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the ledger customers who placed an order of any status in the last `days` days."""
    customer, orders = read_tables(spark, data, "customer", "orders")
    recent_orders = get_ledger_orders(
        orders, first=window_start(as_of, days), last=as_of
    )
    buyers = recent_orders.select(F.col("o_custkey").alias("c_custkey")).distinct()
    active = customer.join(buyers, "c_custkey", "left_semi")
    return active.select("c_custkey", "c_name", "c_nationkey", "c_mktsegment")


def rolling_active_customers(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the exact daily count of known accounts with an order in the trailing `days` days.

    Each order date starts an active interval that ends after `days` days or at the account's next
    order date, whichever comes first. An account's intervals never overlap, so summing them gives
    a distinct count.
    """
    headers, accounts = read_tables(spark, data, "order_headers", "accounts")
    next_order_date = F.lead("start").over(
        Window.partitionBy("account_id").orderBy("start")
    )
    spans = (
        get_customer_orders(headers, last=as_of)
        .select("account_id", F.col("order_date").alias("start"))
        .distinct()
        .withColumn("end", F.least(F.date_add("start", days), next_order_date))
        .withColumn("active_customers", F.lit(1))
        .join(accounts.select("account_id"), "account_id")
    )
    calendar = explode_days(first_day(headers, "ordered_at"), as_of)
    return sum_active_spans(spans, calendar, "day", ["active_customers"])


def customer_lifecycle(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the lifecycle state and last order date of each account.

    An account with an order in the last `days` days is 'retained' if it also ordered in the
    previous window, 'reactivated' if its earlier orders all predate that window, and 'new'
    otherwise. Without a recent order, the corresponding states are 'lapsed', 'dormant' and 'never'.
    """
    accounts, headers = read_tables(spark, data, "accounts", "order_headers")
    history = (
        get_customer_orders(headers, last=as_of)
        .groupBy("account_id")
        .agg(
            order_window_flags(as_of, days).alias("windows"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return accounts.join(history, "account_id", "left").select(
        "account_id", lifecycle_state("windows").alias("state"), "last_order_date"
    )


def monthly_customer_flows(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    days: int = WINDOW_DAYS,
    months: int = 12,
) -> DataFrame:
    """Count accounts by lifecycle state transition between consecutive month ends.

    Accounts whose state is unchanged are included, so each month sums to the total account count.
    The states for all month ends are computed in a single pass over the orders.
    """
    accounts, headers = read_tables(spark, data, "accounts", "order_headers")
    end_dates = month_ends(as_of, months + 1)
    history = (
        get_customer_orders(headers, last=end_dates[-1])
        .groupBy("account_id")
        .agg(*[order_window_flags(end, days).alias(str(end)) for end in end_dates])
    )
    transitions = [
        F.struct(
            F.lit(end).alias("month_end"),
            F.col(str(prev_end)).alias("before"),
            F.col(str(end)).alias("after"),
        )
        for prev_end, end in pairwise(end_dates)
    ]
    return (
        accounts.join(history, "account_id", "left")
        .select(F.inline(F.array(*transitions)))
        .groupBy(
            "month_end",
            lifecycle_state("before").alias("from_state"),
            lifecycle_state("after").alias("to_state"),
        )
        .agg(F.count("*").alias("accounts"))
    )
