"""Detect duplicate sign-ups by fuzzy name matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_of, coalesce_zero, safe_divide, sum_or_zero
from orderloom.functions.text import email_key, name_key, phone_key
from orderloom.operators.joins import with_group_totals
from orderloom.operators.sizing import in_bounded_tasks
from orderloom.session import shuffle_partitions
from orderloom.sources.tables import DataSource, read_table
from orderloom.sources.workspace import materialize, materialize_with_metrics

# In shorter names, a one-letter difference too often means a different person.
MIN_LETTERS_FOR_TYPOS = 8
CONTACT_COLUMNS = ("email", "phone")
KEYS_PER_LETTER = 3


def fuzzy_account_matching(
    spark: SparkSession,
    data: DataSource,
    *,
    min_letters: int = MIN_LETTERS_FOR_TYPOS,
    max_namesakes: float = 0.05,
) -> DataFrame:
    """Find accounts that likely duplicate an older account but share no email or phone with it.

    Two accounts in the same territory match if their names, ignoring case, accents and punctuation,
    differ by at most one edit: an insertion, deletion, substitution or adjacent transposition. An
    edit is allowed only if the longer name has at least `min_letters`. Digits must match, since
    they distinguish branches. Each account is reported once, with its oldest match and a name
    `similarity` from 0 to 1.

    A common name is weak evidence. `namesakes` is the expected number of unrelated customers with
    that name in the territory, estimated from the other territories. Names above `max_namesakes`
    are not matched.

    Blocking avoids pairwise comparison. Two names share a blocking key only if they match, and a
    block of any size is represented by at most five of its oldest accounts.

    Accounts and keys use sort-merge joins. Otherwise Spark would estimate their size from the
    compressed names and collect millions of keys on the driver for a broadcast.
    """
    accounts, total_letters = _with_name_counts(read_table(spark, data, "accounts"))
    eligible = accounts.filter(F.col("namesakes") <= max_namesakes)
    signup = F.struct("created_on", "account_id", *CONTACT_COLUMNS).alias("signup")
    # Count keys before joining the sign-up details, which only the few shared keys need.
    shared_keys = _find_shared_blocking_keys(
        eligible, min_letters, KEYS_PER_LETTER * total_letters
    )
    keyed_signups = materialize(
        shared_keys.join(eligible.hint("merge"), "account_id").select("key", signup)
    )
    no_shared_contact = all_of(
        _differ_or_null(f"signup.{name}", f"elder.{name}") for name in CONTACT_COLUMNS
    )
    matches = (
        keyed_signups.join(
            _select_oldest_candidates(keyed_signups).hint("merge"), "key"
        )
        .filter(no_shared_contact & (F.col("elder") < F.col("signup")))
        .groupBy("signup.account_id")
        .agg(F.min("elder")["account_id"].alias("match_id"))
    )
    match_details = accounts.select(
        F.col("account_id").alias("match_id"), F.struct("*").alias("match")
    )
    max_length = F.greatest(F.length("name"), F.length("match.name"))
    return (
        matches.join(accounts.hint("merge"), "account_id")
        .join(match_details.hint("merge"), "match_id")
        .select(
            "account_id",
            "match_id",
            "territory",
            "account_name",
            F.col("match.account_name").alias("match_name"),
            (1 - (F.col("name") != F.col("match.name")).cast("int") / max_length).alias(
                "similarity"
            ),
            "namesakes",
        )
    )


def _with_name_counts(accounts: DataFrame) -> tuple[DataFrame, int]:
    """Normalise names and contact details, drop accounts with an empty `name`, and add `namesakes`.

    Return those accounts and the total length of their normalised names.
    """
    normalised, metrics = materialize_with_metrics(
        accounts.repartition(
            shuffle_partitions(accounts.sparkSession), "account_id"
        ).select(
            "account_id",
            "account_name",
            "territory",
            "created_on",
            F.xxhash64("territory").alias("area"),
            name_key("account_name").alias("name"),
            email_key("email").alias("email"),
            phone_key("phone").alias("phone"),
        ),
        accounts=F.count("*"),
        letters=sum_or_zero(F.length("name")),
    )
    name_counts = materialize(
        normalised.groupBy("name", "area").agg(F.count("*").alias("here"))
    )
    with_name_totals = with_group_totals(
        name_counts.hint("merge"), "name", F.sum("here").alias("anywhere")
    )
    with_area_totals = with_name_totals.join(
        name_counts.groupBy("area").agg(F.sum("here").alias("residents")), "area"
    )
    # Discount one account in another territory, which may be the same customer after a move.
    unrelated_count = F.greatest(F.col("anywhere") - F.col("here") - 1, F.lit(0))
    expected = unrelated_count * coalesce_zero(
        safe_divide("residents", metrics["accounts"] - F.col("residents"))
    )
    estimates = with_area_totals.select(
        "name", "area", expected.alias("namesakes")
    ).hint("merge")
    enriched = materialize(
        normalised.filter(F.col("name") != "").join(estimates, ["name", "area"])
    )
    return enriched, metrics["letters"]


def _find_shared_blocking_keys(
    accounts: DataFrame, min_letters: int, estimated_key_count: int
) -> DataFrame:
    """Return (key, account_id) for the blocking keys shared by more than one account."""
    keys = _generate_blocking_keys(
        in_bounded_tasks(accounts, estimated_key_count, "account_id"), min_letters
    )
    partitioned = in_bounded_tasks(keys, estimated_key_count, "key").hint("merge")
    # Count account_id so that both sides of the join read the same columns and reuse one shuffle.
    with_counts = with_group_totals(
        partitioned, "key", F.count("account_id").alias("holders")
    )
    return materialize(
        with_counts.filter(F.col("holders") > 1).select("key", "account_id")
    )


def _generate_blocking_keys(accounts: DataFrame, min_letters: int) -> DataFrame:
    """Generate blocking keys for each name and its single-edit variants.

    At each position, the variants substitute a wildcard, insert one, or sort the adjacent pair.
    """
    length = F.length("name")
    position = F.col("place")
    pair = F.substring("name", position, 2)
    allows_typo = length >= min_letters
    sorted_pair = F.concat(F.lit("~"), F.least(pair, F.reverse(pair)))
    variants = F.array(
        F.when(position == 1, F.col("name")),
        F.when(
            allows_typo & (position <= length),
            F.overlay("name", F.lit("?"), position, 1),
        ),
        F.when(length + 1 >= min_letters, F.overlay("name", F.lit("?"), position, 0)),
        F.when(
            allows_typo & (position < length),
            F.overlay("name", sorted_pair, position, 2),
        ),
    )
    return (
        accounts.withColumn(
            "block", F.xxhash64("area", F.regexp_replace("name", r"\p{L}+", ""))
        )
        .withColumn("place", F.explode(F.sequence(F.lit(1), length + 1)))
        .withColumn("form", F.explode(variants))
        .filter(F.col("form").isNotNull())
        .select("account_id", F.xxhash64("block", "form").alias("key"))
    )


def _select_oldest_candidates(keyed_signups: DataFrame) -> DataFrame:
    """Select candidates per key that include the oldest sign-up without any given email and phone.

    The candidates are the oldest sign-up overall, the oldest that does not share its email, the
    oldest that does not share its phone, and, for each of the last two, the oldest that also does
    not share that candidate's other contact field.
    """
    oldest = F.min("signup").alias("elder")
    frontier = materialize(keyed_signups.groupBy("key").agg(oldest))
    candidates = frontier
    frontier = frontier.withColumns(
        {name: F.lit(None).cast("string") for name in CONTACT_COLUMNS}
    )
    next_exclusions = [
        F.struct(*CONTACT_COLUMNS).withField(name, F.coalesce(name, f"elder.{name}"))
        for name in CONTACT_COLUMNS
    ]
    is_allowed = all_of(
        _differ_or_null(f"signup.{name}", name) for name in CONTACT_COLUMNS
    )
    for _ in CONTACT_COLUMNS:
        exclusions = frontier.select("key", F.inline(F.array(*next_exclusions))).hint(
            "merge"
        )
        frontier = materialize(
            keyed_signups.join(exclusions, "key")
            .filter(is_allowed)
            .groupBy("key", *CONTACT_COLUMNS)
            .agg(oldest)
        )
        candidates = candidates.union(frontier.select("key", "elder"))
    return candidates


def _differ_or_null(left: str, right: str) -> Column:
    """Return true if the two columns differ or either is null."""
    return F.coalesce(F.col(left) != F.col(right), F.lit(True))
