"""Group accounts by ownership or by shared contact details."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, sum_or_zero
from orderloom.functions.money import money_as_double
from orderloom.functions.text import email_key, phone_key
from orderloom.operators.graph import (
    connected_components,
    build_parent_links,
    resolve_roots,
)
from orderloom.plans.facts import compute_buyer_rfm
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_table, read_tables
from orderloom.sources.workspace import materialize


def account_groups(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's root parent company, with the group's size and booked value.

    An account with an unknown parent is the root of its own group. An account whose parent chain
    contains a cycle has no group and gets nulls.
    """
    accounts, headers = read_tables(spark, data, "accounts", "order_headers")
    roots = resolve_roots(build_parent_links(accounts, "account_id", "parent_id"))
    members = roots.toDF("account_id", "root_id", "depth")
    group_totals = materialize(
        members.join(compute_buyer_rfm(headers, as_of), "account_id", "left")
        .groupBy("root_id")
        .agg(
            F.count("*").alias("group_accounts"),
            sum_or_zero("booked").alias("group_booked"),
        )
    )
    return (
        accounts.join(members.join(group_totals, "root_id"), "account_id", "left")
        .select("account_id", "root_id", "depth", "group_accounts", "group_booked")
        .transform(money_as_double)
    )


def cluster_accounts_by_contact(accounts: DataFrame) -> DataFrame:
    """Return (account_id, master_id, cluster_size), clustering transitively by email or phone."""
    # Email keys contain '@' and phone keys only digits, so the two key types cannot collide.
    contact_key = F.explode(F.array(email_key("email"), phone_key("phone"))).alias(
        "key"
    )
    account_keys = accounts.select("account_id", contact_key).filter(
        all_not_null("key")
    )
    # Link the accounts that share a key to one hub account to avoid an edge for every pair.
    hubs = materialize(
        account_keys.groupBy("key")
        .agg(F.min("account_id").alias("hub"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = account_keys.join(hubs, "key").select("account_id", "hub").toDF("a", "b")
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "account_id")
    )
    clusters = materialize(
        components.join(accounts, "account_id")
        .groupBy("component")
        .agg(
            F.min_by("account_id", F.struct("created_on", "account_id")).alias(
                "master_id"
            ),
            F.count("*").alias("cluster_size"),
        )
    )
    return accounts.join(
        components.join(clusters, "component"), "account_id", "left"
    ).select(
        "account_id",
        F.coalesce("master_id", "account_id").alias("master_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def duplicate_accounts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Assign one master account to accounts that share an email or phone, directly or transitively.

    The master is the oldest account in the cluster. Case, whitespace and punctuation are ignored,
    and placeholders such as 'n/a' or all zeros never match.
    """
    return cluster_accounts_by_contact(read_table(spark, data, "accounts"))
