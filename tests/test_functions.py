"""Test column expressions for money, dates and text."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.functions.dates import month_ends, to_instant, to_wall_clock, year_before
from orderloom.functions.money import hundredths
from orderloom.functions.text import email_key, name_key, phone_key
from orderloom.plans.orderbook.open_orders import build_age_buckets
from tests.tables import create_df


def apply_to_cases(spark, function, data_type: str, cases: dict) -> dict:
    result_df = create_df(
        spark, f"value {data_type}", [(value,) for value in cases]
    ).select(function("value"))
    return dict(zip(cases, [row[0] for row in result_df.collect()]))


def test_hundredths_rounds_half_away_from_zero_and_maps_non_finite_to_null(spark):
    cases = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        1e17: Decimal(10**17),
        None: None,
    }
    cases |= {float(text): None for text in ("nan", "inf", "-inf")}
    assert apply_to_cases(spark, hundredths, "DOUBLE", cases) == cases


def test_timestamp_conversion_ignores_session_timezone(spark):
    dst_gap = datetime(2025, 3, 9, 2, 30, 0, 1)
    dst_overlap = datetime(2025, 11, 2, 1, 30)
    times = [dst_gap, dst_overlap, datetime(1969, 12, 31, 23, 59, 59, 999999)]
    instant = to_instant("time")
    df = create_df(spark, "time TIMESTAMP_NTZ", [(time,) for time in times])
    converted_df = df.select("time", F.unix_seconds(instant), to_wall_clock(instant))
    for time, seconds, round_tripped in converted_df.collect():
        assert (seconds, round_tripped) == (
            time.replace(tzinfo=timezone.utc).timestamp() // 1,
            time,
        )


def test_normalizes_emails_phones_and_names(spark):
    # All contact details are synthetic.
    emails = {
        " Ann@Shop.Example ": "ann@shop.example",
        "É@x": "É@x",
        "n/a": None,
        None: None,
    }
    phones = {
        "+9 (99) 00-12": "9990012",
        "123456": None,
        "000 0000": None,
        "١٢٣٤٥٦٧": None,
    }
    names = {
        " Łúcia Ñú & Sons, 2 ": "lucianusons2",
        "Lúcia": "lucia",
        "李 明": "李明",
        "-": "",
    }
    for function, cases in [
        (email_key, emails),
        (phone_key, phones),
        (name_key, names),
    ]:
        assert apply_to_cases(spark, function, "STRING", cases) == cases


def test_calendar_helpers():
    assert month_ends(date(2024, 3, 30), 2) == [date(2024, 1, 31), date(2024, 2, 29)]
    assert month_ends(date(2024, 12, 31), 1) == [date(2024, 12, 31)]
    assert year_before(date(2024, 2, 29)) == date(2023, 2, 28)


def test_age_buckets():
    assert [bucket.label for bucket in build_age_buckets([7, 30])] == [
        "0-6",
        "7-29",
        "30+",
    ]
    with pytest.raises(ValueError, match="rising"):
        build_age_buckets([30, 30])
