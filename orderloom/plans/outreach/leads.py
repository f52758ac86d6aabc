"""Lead lists, lead assignment and account coverage for sales reps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, coalesce_zero, sum_or_zero
from orderloom.functions.dates import in_date_range, window_start
from orderloom.functions.money import money_as_double
from orderloom.functions.text import phone_key
from orderloom.operators.ordered import add_row_numbers
from orderloom.operators.ranking import top_k
from orderloom.plans.customers.retention import is_overdue, order_cadence_aggregates
from orderloom.plans.facts import (
    compute_buyer_rfm,
    get_customer_orders,
    get_ledger_orders,
    aggregate_daily_orders,
    get_active_reps,
)
from orderloom.plans.outreach.consent import get_opt_outs
from orderloom.plans.rules import AS_OF, LEDGER_AS_OF, WINDOW_DAYS
from orderloom.sources.publish import overwrite_day_partition
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import resolve_output_folder

# Days to suppress contact after any attempt, including the day of the attempt.
COOLDOWN_DAYS = 7


def get_recently_contacted_accounts(
    attempts: DataFrame, as_of: date, days: int = COOLDOWN_DAYS
) -> DataFrame:
    """Return distinct accounts with a contact attempt in the `days` days ending on `as_of`."""
    recent_attempts = attempts.filter(
        in_date_range("started_at", window_start(as_of, days), as_of)
    )
    return recent_attempts.select("account_id").distinct()


def winback_list(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = LEDGER_AS_OF,
    days: int = WINDOW_DAYS,
    k: int = 10,
) -> DataFrame:
    """Return each nation's top `k` lapsed customers (no order in `days` days) by booked value."""
    orders, customer, nation = read_tables(spark, data, "orders", "customer", "nation")
    lapsed_customers = (
        get_ledger_orders(orders, last=as_of)
        .groupBy(F.col("o_custkey").alias("custkey"))
        .agg(
            sum_or_zero("booked").alias("booked"),
            F.max("order_date").alias("last_order_date"),
        )
        .filter(F.col("last_order_date") < window_start(as_of, days))
        .join(customer, F.col("custkey") == F.col("c_custkey"))
        .join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
    )
    return (
        top_k(lapsed_customers, ["n_name"], [F.desc("booked"), "custkey"], k)
        .select(
            F.col("n_name").alias("nation"),
            "rank",
            "custkey",
            "booked",
            "last_order_date",
        )
        .transform(money_as_double)
    )


def call_list_publish(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    as_of: date = AS_OF,
    days: int = WINDOW_DAYS,
    rest_days: int = COOLDOWN_DAYS,
    k: int = 20,
) -> DataFrame:
    """Publish each active rep's daily call list: the top `k` eligible accounts by booked value.

    Eligible accounts are 'lapsed' (no order in `days` days) or 'due' based on their order cadence.
    They must have a valid phone number, no phone opt-out and no contact attempt in the last
    `rest_days` days. Output is partitioned by date; a rerun overwrites only its own partition.
    """
    accounts, headers, reps, attempts, consent = read_tables(
        spark,
        data,
        "accounts",
        "order_headers",
        "reps",
        "contact_attempts",
        "consent_log",
    )
    reason = F.when(F.col("days_since") >= days, "lapsed").when(is_overdue(), "due")
    phone_opt_outs = get_opt_outs(consent.filter(F.col("channel") == "phone"), as_of)
    contactable_accounts = (
        accounts.filter(phone_key("phone").isNotNull())
        .join(get_active_reps(reps, as_of), "rep_id", "left_semi")
        .join(
            get_recently_contacted_accounts(attempts, as_of, rest_days),
            "account_id",
            "left_anti",
        )
        .join(phone_opt_outs, "account_id", "left_anti")
    )
    candidates = (
        aggregate_daily_orders(get_customer_orders(headers, last=as_of))
        .groupBy("account_id")
        .agg(*order_cadence_aggregates(as_of), F.sum("booked").alias("booked"))
        .filter(reason.isNotNull())
        .join(contactable_accounts, "account_id")
    )
    call_list = top_k(
        candidates, ["rep_id"], [F.desc("booked"), "account_id"], k
    ).select("rep_id", "rank", "account_id", reason.alias("reason"), "phone", "booked")
    output_path = f"{resolve_output_folder(spark, out, 'call_list_publish')}/call_lists"
    return money_as_double(
        overwrite_day_partition(call_list, output_path, "list_date", as_of)
    )


def lead_assignment(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Assign accounts without an active rep round-robin to the active reps in their region.

    Accounts are assigned in descending order of booked value to balance count and value per rep.
    Managers are excluded. `new_rep_id` is null if the region is unknown or has no eligible reps.
    """
    accounts, reps, headers = read_tables(
        spark, data, "accounts", "reps", "order_headers"
    )
    active_reps = get_active_reps(reps, as_of)
    managers = reps.select(F.col("manager_id").alias("rep_id")).distinct()
    eligible_reps = active_reps.join(managers, "rep_id", "left_anti").select(
        "region",
        F.row_number()
        .over(Window.partitionBy("region").orderBy("rep_id"))
        .alias("seat"),
        F.col("rep_id").alias("new_rep_id"),
    )
    unassigned_accounts = (
        accounts.filter(F.col("created_on") <= as_of)
        .join(active_reps, "rep_id", "left_anti")
        .join(compute_buyer_rfm(headers, as_of), "account_id", "left")
        .select("account_id", "region", coalesce_zero("booked").alias("booked"))
    )
    return (
        add_row_numbers(
            unassigned_accounts,
            ["region"],
            [F.desc("booked"), "account_id"],
            few_groups=True,
        )
        .join(
            eligible_reps.groupBy("region").agg(F.count("*").alias("seats")),
            "region",
            "left",
        )
        .withColumn("seat", F.pmod(F.col("position") - 1, "seats") + 1)
        .join(eligible_reps, ["region", "seat"], "left")
        .select("account_id", "region", "booked", "new_rep_id")
        .transform(money_as_double)
    )


def seller_coverage(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count the contacted, ordering and neglected accounts in each rep's portfolio.

    An account is `neglected` if it has no contact attempts and no orders in the last `days` days.
    `neglected_booked` is the lifetime booked value of those accounts. Accounts without a rep are
    grouped under a null `rep_id`.
    """
    accounts, headers, attempts = read_tables(
        spark, data, "accounts", "order_headers", "contact_attempts"
    )
    contacted_accounts = get_recently_contacted_accounts(
        attempts, as_of, days
    ).withColumn("tried", F.lit(True))
    has_recent_order = all_not_null("recency_days") & (F.col("recency_days") < days)
    is_neglected = ~all_not_null("tried") & ~has_recent_order
    return (
        accounts.filter(F.col("created_on") <= as_of)
        .join(compute_buyer_rfm(headers, as_of), "account_id", "left")
        .join(contacted_accounts, "account_id", "left")
        .groupBy("rep_id")
        .agg(
            F.count("*").alias("accounts"),
            F.count("tried").alias("contacted"),
            F.count_if(has_recent_order).alias("ordering"),
            F.count_if(is_neglected).alias("neglected"),
            sum_or_zero("booked", is_neglected).alias("neglected_booked"),
        )
        .transform(money_as_double)
    )
