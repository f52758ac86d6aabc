"""Customer opt-ins and opt-outs per contact channel.

The latest consent record applies, and an opt-out takes precedence over an opt-in with the same
timestamp. Customers with no consent record may be contacted.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null
from orderloom.functions.dates import on_or_before
from orderloom.functions.text import email_key, phone_key
from orderloom.operators.asof import asof_join
from orderloom.operators.ranking import get_first_per_group
from orderloom.plans.facts import get_active_reps
from orderloom.sources.tables import DataSource, read_tables

CONSENT_KEY = ["account_id", "channel"]


def get_opt_outs(consent: DataFrame, as_of: date) -> DataFrame:
    """Return the (account_id, channel) pairs that are opted out at the end of `as_of`."""
    consent_history = consent.filter(on_or_before("recorded_at", as_of))
    latest_consent = get_first_per_group(
        consent_history, CONSENT_KEY, [F.desc("recorded_at"), "allowed"]
    )
    return latest_consent.filter(~F.col("allowed")).select(CONSENT_KEY)


def get_permitted_channels(
    accounts: DataFrame, reps: DataFrame, consent: DataFrame, as_of: date
) -> DataFrame:
    """Return each account's channels that have valid contact details and no opt-out.

    Output columns are (account_id, segment, channel, rep_id). The phone channel requires the
    account's assigned rep to be active. For other channels, `rep_id` is null.
    """
    active_reps = get_active_reps(reps, as_of).select(
        "rep_id", F.col("rep_id").alias("caller")
    )
    has_phone = phone_key("phone").isNotNull()
    available_channels = F.array(
        F.when(has_phone & all_not_null("caller"), "phone"),
        F.when(has_phone, "sms"),
        F.when(email_key("email").isNotNull(), "email"),
    )
    return (
        accounts.join(active_reps, "rep_id", "left")
        .withColumn("channel", F.explode(F.array_compact(available_channels)))
        .join(get_opt_outs(consent, as_of), CONSENT_KEY, "left_anti")
        .withColumn("rep_id", F.when(F.col("channel") == "phone", F.col("caller")))
        .select("account_id", "segment", "channel", "rep_id")
    )


def consent_breaches(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return contact attempts made while the customer was opted out of the channel.

    `refused_at` is when the opt-out was recorded. Later opt-ins do not apply retroactively.
    """
    attempts, consent = read_tables(spark, data, "contact_attempts", "consent_log")
    distinct_attempts = attempts.select(
        "attempt_id", "account_id", "rep_id", "channel", "started_at"
    ).distinct()
    attempts_with_consent = asof_join(
        distinct_attempts,
        consent,
        CONSENT_KEY,
        "started_at",
        "recorded_at",
        prefer=~F.col("allowed"),
    )
    breaches = attempts_with_consent.filter(~F.col("match.allowed"))
    return breaches.select(
        *distinct_attempts.columns, F.col("match.recorded_at").alias("refused_at")
    )
