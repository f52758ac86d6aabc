"""A small synthetic dataset that covers the edge cases of every rule.

All data is fictional, including the names, addresses and malformed records. Values are sampled
from short lists, so ties are common; timestamps fall on, or a microsecond off, window boundaries;
and keys are skewed: one account, one product and one order each hold about a third of their tables.
"""

import csv
import io
import json
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(15,2)": pa.decimal128(15, 2),
    "DECIMAL(3,2)": pa.decimal128(3, 2),
}
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EDGE_AGES = [
    -1,
    0,
    0,
    6,
    7,
    29,
    30,
    59,
    60,
    61,
    89,
    90,
    91,
    179,
    180,
    364,
    365,
    400,
    455,
    456,
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    'say "hi"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "\\N",
    "\\",
    "é😀",
    "#",
]
NAMES = ["Mara Tolvan", "MARA TOLVAN", "Mára Tovlan", "Ko Li", "-"]
DATES = ["2025-06-01"] * 6 + ["2024-02-29", "2025-02-29", "2025-6-1", "01/06/2025"]
MONEY = ["0.00", "10.00", "10.00", "10.01", "25.50", "99.99", "-10.00", "1234.56"]
CHANNELS = ["phone", "phone", "email", "sms", "Phone"]
REGIONS = ["NORTH", "NORTH", "SOUTH", "north", "EAST", None]
STATUSES = ["O", "O", "P", "F", "o", "", None]


def arrow_schema(table: str) -> pa.Schema:
    """Convert a table's declared schema to an Arrow schema."""
    columns = re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", SCHEMAS[table])
    return pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in columns])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet; omitted tables are empty and missing columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        arrow_table = pa.Table.from_pylist(tables.get(name, []), arrow_schema(name))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


class EdgeCaseDataGenerator(random.Random):
    """Generates the test tables deterministically from a seed."""

    def tables(self) -> dict[str, list[dict]]:
        """Generate all tables, keyed by name."""
        finance_tables = ["product_costs", "rep_quotas"]
        data = {
            name: list(getattr(self, name)())
            for name in SCHEMAS
            if name not in finance_tables
        }
        tables_with_duplicates = [
            "order_lines",
            "order_changes",
            "shop_events",
            "campaign_members",
        ]
        for name in [
            *tables_with_duplicates,
            "contact_attempts",
            "consent_log",
            "lineitem",
        ]:
            data[name] += self.choices(data[name], k=40) + data[name][:1] * 60
        for rows in data.values():
            self.shuffle(rows)
        for name in finance_tables:
            rows = list(getattr(self, name)())
            data[name] = self.choices(rows, k=20) + rows
        return {
            name: [dict(zip(arrow_schema(name).names, row)) for row in rows]
            for name, rows in data.items()
        }

    def pick(self, *values):
        return self.choice(values)

    def key(self, num_keys: int, nullable: bool = True) -> int | None:
        """Return a skewed key: 1 about a third of the time, occasionally unmatched or null."""
        if nullable and self.random() < 0.06:
            return None
        return 1 if self.random() < 0.33 else self.randint(1, num_keys + 2)

    def money(self, nullable: bool = True) -> Decimal | None:
        return None if nullable and self.random() < 0.1 else Decimal(self.choice(MONEY))

    def around(self, timestamp: datetime) -> datetime:
        return timestamp + self.pick(0, 0, 0, 0, 1, -1) * TICK

    def aged(self, as_of: datetime) -> datetime:
        age_days = self.pick(
            self.choice(EDGE_AGES), self.randrange(120), self.randrange(600)
        )
        return self.around(
            as_of - age_days * DAY + self.pick(0, 0, 10, 20, 150) * HOUR / 60
        )

    def recent(self) -> datetime:
        day = (
            datetime(2025, 6, 30)
            - self.pick(-1, 0, 0, 1, 1, 2, 7, 8, 14, 30, 113) * DAY
        )
        return self.around(day + self.pick(0, 1, 2, 3, 4, 5, 6, 46, 47) * HOUR / 2)

    def arrival(self, event_time: datetime) -> datetime:
        return self.around(event_time + self.pick(0, 0, 0.5, 1, 2, 2, 2, 50, -1) * HOUR)

    def accounts(self):
        for account_id in range(1, 61):
            email = f"user{self.randrange(40)}@shop.example"
            phone = f"555{self.randrange(40):04d}"
            parent_overrides = {
                30: 30,
                31: 32,
                32: 33,
                33: 31,
                34: 33,
                35: 999,
                1: None,
            }
            parent_id = account_id - 1 if account_id < 22 else self.pick(None, None, 1)
            yield (
                account_id,
                self.pick(*NAMES, f"No {account_id}"),
                self.pick(email, f" {email.upper()} ", "É@x", "é@x", "n/a", "", None),
                self.pick(
                    phone, f"({phone[:3]}) {phone[3:]}", "0000000", "555123", None
                ),
                self.pick("RETAIL", "TRADE", "trade", None),
                self.choice(REGIONS),
                self.pick("T1", "T2", None),
                parent_overrides.get(account_id, parent_id),
                self.key(12),
                self.pick(
                    date(2020, 1, 1),
                    date(2021, 1, 1),
                    date(2025, 6, 30),
                    date(2025, 7, 1),
                ),
            )

    def products(self):
        for product_id in range(1, 25):
            brand = self.pick(
                "a", "B", "b", "c", "d", "e", "f", "g", "é", "😀", "￮", "", None
            )
            category = self.pick("tools", "Tools", "paint", "😀", "￮", None)
            yield product_id, f"Item {product_id % 7}", brand, category, self.money(), None

    def reps(self):
        managers = {1: None, 2: 1, 3: 2, 4: 3, 5: 6, 6: 5, 7: 7, 8: 99, 9: 5}
        for rep_id in range(1, 13):
            left_on = self.pick(None, None, None, date(2025, 6, 30), date(2025, 7, 1))
            region = self.choice(REGIONS[:4]) if rep_id > 1 else None
            yield rep_id, f"Rep {rep_id}", managers.get(rep_id, 2), region, (
                left_on if rep_id > 1 else None
            )

    def order(self, ordered_at: datetime | None) -> tuple:
        account_id = self.key(50)
        if ordered_at and account_id and account_id % 3 == 0:
            ordered_at -= self.pick(91, 181) * DAY
        channel = self.pick("portal", "Portal", None)
        return (
            account_id,
            self.key(12),
            channel,
            ordered_at,
            self.choice(STATUSES),
            self.money(),
        )

    def order_headers(self):
        for order_id in range(1, 401):
            yield order_id, *self.order(self.aged(datetime(2025, 6, 30)))

    def order_lines(self):
        posting_dates = [
            date(2025, *day)
            for day in [(5, 10), (5, 11), (5, 31), (6, 1), (6, 30), (7, 1)]
        ]
        rates = [None, Decimal("0.00"), Decimal("0.15"), Decimal("1.00")]
        for order_id in range(1, 406):
            for line_no in range(400 if order_id == 1 else self.pick(0, 1, 1, 2, 3, 7)):
                shipped_on = self.aged(datetime(2025, 6, 30)).date()
                yield (
                    *(
                        order_id,
                        line_no,
                        self.key(24),
                        self.pick(-2, 0, 1, 1, 3, 12),
                        self.money(False),
                    ),
                    *(
                        self.choice(rates),
                        self.choice(rates),
                        self.pick("R", "N", "r", None),
                    ),
                    *(
                        shipped_on if self.random() < 0.9 else None,
                        self.choice(posting_dates),
                    ),
                    "call back" if (order_id + line_no) % 3 == 0 else None,
                )

    def order_changes(self):
        for change_id in range(1, 401):
            day = self.pick(-1, 0, 0, 1, 30, 31, 60, 61, 91, 92)
            changed_at = self.around(
                datetime(2025, 8, 1) + day * DAY + self.pick(0, 0, 5) * HOUR
            )
            received_at = changed_at + self.pick(0, 0, 1, 45) * DAY
            ordered_at = self.pick(None, *[self.aged(datetime(2025, 9, 1))] * 9)
            order_id = self.pick(1, self.randint(380, 420), self.randint(1, 420))
            op = self.pick("I", "U", "U", "D", "d")
            yield change_id, order_id, op, changed_at, received_at, *self.order(
                ordered_at
            )

    def order_inbox(self):
        for record_id in range(1, 301):
            ref = self.pick(
                "A1",
                " A1 ",
                "a1",
                f"B{record_id % 50}",
                f"C{record_id}",
                f"D{record_id}",
                "",
            )
            buyer = self.choice(EDGE_CASE_STRINGS)
            order_date = self.choice(DATES)
            amount = self.pick(
                *MONEY, "7", "1.5", "1.234", "1,5", "+1", "1e3", "9" * 13, "9" * 14
            )
            fields = {
                "order_ref": ref,
                "buyer": buyer,
                "order_date": order_date,
                "total": amount,
            }
            file_format = self.pick("csv", "json")
            payload = (
                _csv_line(fields.values())
                if file_format == "csv"
                else json.dumps(fields)
            )
            truncated = payload[: self.randrange(len(payload))]
            payload = self.pick(
                *[payload] * 12,
                truncated,
                truncated,
                payload + ",x",
                payload + payload,
                None,
            )
            received_at = datetime(2025, 6, self.randint(1, 3))
            yield record_id, f"file.{file_format}", record_id, file_format, payload, received_at

    def shop_events(self):
        event_types = [
            "view",
            "view",
            "click",
            "click",
            "cart",
            "purchase",
            "purchase",
            "View",
            None,
        ]
        for event_id in range(1, 901):
            event_time = self.recent()
            source = self.pick("ads", "Ads", "mail", "start", "", None)
            yield (
                *(
                    event_id,
                    self.key(16),
                    self.choice(event_types),
                    event_time,
                    self.arrival(event_time),
                ),
                *(self.key(14), source, self.money(), None),
            )

    def campaigns(self):
        start_dates = [
            date(2024, 7, 1),
            date(2024, 12, 31),
            date(2025, 1, 1),
            date(2025, 2, 1),
        ]
        for campaign_id, starts_on in enumerate(
            [*start_dates, date(2025, 6, 1), date(2025, 4, 2)], 1
        ):
            cost = [Decimal("0.25"), Decimal("0.00"), None][campaign_id % 3]
            yield campaign_id, f"Offer {campaign_id}", self.choice(
                CHANNELS
            ), starts_on, None, cost
        yield 99, "Unused", "sms", date(2025, 5, 1), date(2025, 5, 2), Decimal("1.00")

    def campaign_members(self):
        for campaign_id in range(1, 8):
            for account_id in self.sample(range(1, 64), 30):
                yield campaign_id, account_id, campaign_id != 3 and self.random() < 0.3

    def contact_attempts(self):
        outcomes = [
            "no_reply",
            "declined",
            "callback",
            "callback",
            "accepted",
            "Accepted",
            None,
        ]
        for attempt_id in range(1, 401):
            started_at = self.recent()
            callback_at = self.pick(None, self.recent(), self.around(started_at + HOUR))
            yield (
                *(attempt_id, self.key(16, nullable=False), self.key(6), self.key(12)),
                *(
                    self.choice(CHANNELS),
                    started_at,
                    self.arrival(started_at),
                    self.pick(None, 0, 300),
                ),
                *(self.choice(outcomes), callback_at, None),
            )

    def consent_log(self):
        for _ in range(200):
            account_id = self.key(30, nullable=False)
            yield account_id, self.choice(CHANNELS), self.pick(
                True, False
            ), self.recent()

    def product_costs(self):
        for product_id in range(1, 27):
            effective_dates = {
                self.aged(datetime(2025, 6, 30)).date() for _ in range(product_id % 5)
            }
            for valid_from in sorted(effective_dates, reverse=True):
                yield product_id, valid_from, self.money(False)

    def rep_quotas(self):
        for quota_id in range(1, 201):
            yield quota_id, self.key(12, False), date(
                2025, self.randint(1, 8), 1
            ), None, self.money()

    def region(self):
        return [(1, "AFRICA"), (2, "ASIA")]

    def nation(self):
        return [(1, "N1", 1), (2, "N2", 1), (3, "N3", 2), (4, "N4", 9)]

    def customer(self):
        for customer_id in range(1, 61):
            segment = self.pick("BUILDING", "MACHINERY", "building", "OTHER", None)
            yield customer_id, self.pick("Name", None), self.key(4), 0.0, segment

    def price(self) -> float | None:
        invalid = [None, float("nan"), float("inf"), float("-inf")]
        return self.choice(
            invalid + [0.0, -0.0, 1.005, 2.675, -0.125, 100.0, 1e-7, 12345.678] * 2
        )

    def orders(self):
        for order_id in range(1, 301):
            typical_times = [self.aged(datetime(2001, 6, 30))] * 18
            ordered_at = self.pick(None, datetime(2001, 4, 1, 2, 30), *typical_times)
            priority = self.pick(None, *EDGE_CASE_STRINGS)
            yield order_id, self.key(60), self.choice(
                STATUSES
            ), self.price(), ordered_at, priority

    def lineitem(self):
        for _ in range(700):
            discount = self.pick(None, float("nan"), -0.0, 0.045, 0.05, 0.1)
            yield self.key(300, False), self.key(
                90
            ), 1, 1, self.price(), self.price(), discount


def _csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")
