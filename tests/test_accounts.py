"""Tests for fuzzy account name matching and holdout sampling."""

import random
import string
from datetime import date
from math import sqrt

import pytest
from pyspark.sql import functions as F

from orderloom.plans.accounts.matching import fuzzy_account_matching
from orderloom.plans.outreach.campaigns import holdout_sample
from orderloom.sources.tables import read_table
from tests.compare import connect_duckdb
from tests.tables import table


def test_matches_names_within_one_edit_in_same_territory(spark):
    # Synthetic test data.
    records = {
        1: ("Mara Tolvan & Sons", "T1", "mara@shop.example"),
        2: (" MÁRA TÖLVAN SONS", "T1", "n/a"),
        3: ("Mara Tovlan & Sons", "T1", None),
        4: ("Mara Tolan & Sons", "T1", None),
        5: ("Mara Tolvin & Sons", "T1", None),
        6: ("Mara Tolvan & Sons", "T1", "MARA@shop.example"),
        7: ("Mara Tolvan & Sons", "T2", None),
        8: ("Sara Molvan & Sons", "T1", None),
        9: ("Corner Store 12", "T1", None),
        10: ("Corner Store 13", "T1", None),
        11: ("Ko Li", None, "n/a"),
        12: ("Ko Lu", None, None),
        13: ("KO LI", None, "n/a"),
        14: ("-", "T1", None),
        15: ("?", "T1", None),
    }
    rows = [
        (account_id, *record, date(2020, 1, account_id))
        for account_id, record in records.items()
    ]
    accounts = table(
        spark, "accounts", "account_id account_name territory email created_on", *rows
    )
    matches = fuzzy_account_matching(spark, {"accounts": accounts}).collect()
    # Account 6 shares its email with account 1, so its oldest eligible match is account 2.
    assert dict(row[:2] for row in matches) == {2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 13: 11}
    assert {row.account_id for row in matches if row.similarity == 1} == {2, 6, 13}
    assert all(0.8 < row.similarity <= 1 for row in matches)


def find_account_matches(spark, records: list[tuple]) -> dict[int, int]:
    """Map account ID to match ID for (name, territory, email, phone) records, oldest first."""
    rows = [
        (account_id, *record, date(2020, 1, 1))
        for account_id, record in enumerate(records)
    ]
    columns = "account_id account_name territory email phone created_on"
    matches = fuzzy_account_matching(
        spark, {"accounts": table(spark, "accounts", columns, *rows)}
    )
    return dict(matches.select("account_id", "match_id").collect())


def test_matches_oldest_eligible_account_and_rejects_two_edits(spark):
    # Synthetic test data.
    records = [
        ("Mara Tolvan", "T", "x@shop.example", None),
        ("Mara Tolvine", "T", "y@shop.example", None),
        ("Mara Tolvin", "T", "x@shop.example", None),
        ("Anna Berger", "T", None, None),
        ("Ann Bergner", "T", None, None),
    ]
    rng, expected = random.Random(0), {2: 1}
    emails = ["a@x", "a@x", "a@x", "b@x", None]
    phones = ["5550001"] * 3 + ["5550002", None]
    for account_id in range(len(records), 600):
        name = f"Branch {account_id % 60}"
        contacts = (rng.choice(emails), rng.choice(phones))
        for older_id, (older_name, _, *older_contacts) in enumerate(records):
            if older_name == name and not set(contacts) & set(older_contacts) - {None}:
                expected.setdefault(account_id, older_id)
        records.append((name, "T", *contacts))
    assert find_account_matches(spark, records) == expected


def test_distinguishes_injected_duplicates_from_common_names(spark):
    rng = random.Random(0)

    def generate_name() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=12))

    common_names = [generate_name() for _ in range(20)]
    names = [generate_name() for _ in range(2000)] + rng.choices(common_names, k=2000)
    records = [(name, f"T{rng.randrange(25)}", None, None) for name in names]
    expected = {}
    for original_id in range(200):
        (name, *rest), pos = records[original_id], rng.randrange(11)
        typo = rng.choice([name[pos], f"x{name[pos + 1]}", name[pos + 1] + name[pos]])
        expected[len(records)] = original_id
        records.append((name[:pos] + typo + name[pos + 2 :], *rest))
    assert find_account_matches(spark, records) == expected


def test_name_matching_finds_duplicates_when_shared_email_is_masked(spark, medium):
    null_columns = {name: F.lit(None).cast("string") for name in ("email", "phone")}
    accounts = read_table(spark, medium, "accounts").withColumns(null_columns)
    matches = fuzzy_account_matching(spark, {"accounts": accounts})
    match_ids = dict(matches.select("account_id", "match_id").collect())

    def find_root(account_id: int) -> int:
        return (
            find_root(match_ids[account_id]) if account_id in match_ids else account_id
        )

    sql = """
        SELECT a.account_id, b.account_id
        FROM accounts a JOIN accounts b ON lower(trim(a.email)) = lower(trim(b.email))
        WHERE a.email LIKE '%@%' AND a.account_id < b.account_id"""
    expected_pairs = connect_duckdb(medium).sql(sql).fetchall()
    assert sum(find_root(a) == find_root(b) for a, b in expected_pairs) >= 0.95 * len(
        expected_pairs
    )
    assert len(match_ids) < 0.1 * accounts.count()


@pytest.mark.parametrize("data", ["odd", "medium"])
def test_holdout_is_unbiased_ten_percent_of_each_stratum(spark, spread, request, data):
    accounts = read_table(spark, request.getfixturevalue(data), "accounts")
    assignments = holdout_sample(spark, {"accounts": accounts})
    rows = assignments.join(
        accounts.select("account_id", "created_on"), "account_id"
    ).toPandas()
    assert len(rows) == accounts.count()
    for _, stratum in rows.groupby(["region", "segment"], dropna=False):
        assert stratum.holdout.sum() == (len(stratum) + 5) // 10
    holdout_count = rows.holdout.sum()
    for sort_columns in (["account_id"], ["created_on", "account_id"]):
        first_half_count = (
            rows.sort_values(sort_columns).holdout.iloc[: len(rows) // 2].sum()
        )
        assert abs(first_half_count - holdout_count / 2) <= 2 * sqrt(holdout_count) + 1


def test_holdout_depends_on_seed_but_not_partitioning(spark, small):
    def collect_holdout(accounts, **options):
        assignments = holdout_sample(spark, {"accounts": accounts}, **options)
        return set(assignments.where("holdout").collect())

    accounts = read_table(spark, small, "accounts")
    assert (
        collect_holdout(accounts.repartition(5))
        == collect_holdout(accounts)
        != collect_holdout(accounts, seed=2)
    )
