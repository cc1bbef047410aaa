"""Random accounting data sampled from small pools of edge cases to cover their combinations.

All names and text are synthetic, and the corrupt values are intentional.
"""

import math
import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tallymill import settings
from tallymill.layout import REVERSAL_LINKS
from tests.support.tables import append_rows

# The last two sort differently by code point than by UTF-16 code unit.
TAG_VALUES = [
    "Upland",
    "upland",
    "Upland East",
    "a | b",
    "a",
    "",
    None,
    "～",
    "\U0001f600",
]
TAG_TYPES = [
    *settings.STANDARD_SETTINGS.ledger_tag_types,
    *[settings.COST_CENTER, settings.SUPPLIER, settings.PROJECT] * 2,
    settings.CUSTOMER,
    settings.COST_CENTER.upper(),
    settings.SUPPLIER + " ",
    None,
]
MEMOS = [
    None,
    "",
    " padded ",
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf\r",
    "NULL",
    "#1\t;",
    "é" * 20_000,
]
AMOUNTS = [
    0.01,
    0.02,
    0.042,
    0.00005,
    10.0,
    10.0,
    10.0,
    12.34565,
    -7.5,
    0.0,
    100.0,
    2500.0,
]
EXTREME_AMOUNTS = [math.nan, math.inf, 1e15, 9e14, -9e14, None]
EDGE_CASE_NUMBERS = ["7\n", "٣", "9" * 18, "9" * 19, "-1", None]
ACCOUNT_TYPES = {
    "0010": " ASSET ",
    "11110": "Asset",
    "20110": "Liability",
    "30": "equity",
    "40": "Revenue",
    "41": "Income",
    "60": "Expense",
    "61": "expense ",
    "62": "Expense\t",
    "70": None,
}
CODES = [
    *ACCOUNT_TYPES,
    "20110",
    "60",
    "60",
    "61",
    "twice",
    "unknown",
    "101",
    "13",
    "30",
    "",
    None,
]
COMPANIES = [
    "c1",
    "c1",
    "c1",
    "c1",
    "c2",
    "c2",
    "c3",
    "c4",
    "gone",
    "unknown",
    "",
    None,
]
CURRENCIES = ["AVL", "AVL", "AVL", "BRK", "BRK", "", None]
BOUNDARY_DATES = [
    date(2025, 6, 15),
    date(2025, 6, 30),
    date(2025, 10, 1),
    date(2025, 12, 31),
    None,
]
BOUNDARY_DATES += [
    date(2025, 12, 31) - timedelta(days) for days in (30, 31, 60, 61, 90, 91, -1)
]
SYNC_BASES = [
    datetime(*day, tzinfo=UTC) for day in ((2025, 1, 1), (2025, 7, 1), (2025, 10, 1))
]


def write_messy_books(data_dir: Path, seed: int) -> str:
    """Write all source tables, splitting each journal table across three files."""
    rng = random.Random(seed)
    tables = defaultdict(list)
    for connection, num_entries in (("fin.one", 500), ("Fin.Two", 120)):
        generator = _MessyBooksGenerator(rng, connection, tables)
        generator.master_data()
        generator.calendar()
        generator.journals(num_entries)
        generator.standing_entries()
        generator.plans(num_entries // 3)
    for name, rows in tables.items():
        rng.shuffle(rows)
        num_files = 3 if name.startswith("journal_entry") else 1
        for part in range(num_files):
            append_rows(data_dir, name, rows[part::num_files])
    return str(data_dir)


class _MessyBooksGenerator:
    def __init__(self, rng, connection, tables):
        self.dice = rng
        self.connection = connection
        self.tables = tables
        self.pick = rng.choice
        self.tag_ids = [f"t{number}" for number in range(30)]

    def sometimes(self, probability):
        return self.dice.random() < probability

    def add(self, table, copies=1, **row):
        metadata = {
            "_deleted": self.pick([False, None]),
            "source_relation": self.connection,
        }
        self.tables[table].extend([{**metadata, **row}] * copies)

    def add_landed(self, table, **row):
        delete_flag = {"_deleted": True} if self.sometimes(0.06) else {}
        self.add(table, 2 if self.sometimes(0.06) else 1, **delete_flag, **row)

    def sync_times(self, base_time):
        """Return one sync timestamp per row version, many of them on or near a boundary."""
        offsets = [
            timedelta(0),
            timedelta(minutes=30),
            timedelta(hours=1),
            timedelta(hours=24),
        ]
        timestamps = set()
        for version in range(self.pick([1, 1, 1, 1, 2, 3])):
            jitter = timedelta(microseconds=self.pick([0, 0, 0, 1, -1]))
            offset = self.pick(offsets) * self.pick([1, -1])
            start = self.pick(SYNC_BASES) if version else base_time
            timestamps.add(
                start + offset + (jitter if offset.seconds == 0 else timedelta(0))
            )
        return sorted(timestamps)

    def amount(self):
        return self.pick(EXTREME_AMOUNTS if self.sometimes(0.02) else AMOUNTS)

    def master_data(self):
        companies = [
            ("c1", "AVL", "A"),
            ("c2", "BRK", "B"),
            ("c3", None, "A2"),
            ("c4", "", "B"),
            ("gone", "AVL", "A"),
        ]
        for company, currency, schedule in companies:
            self.add(
                "company",
                id=company,
                organization_name=self.pick(
                    [f"{company} of {self.connection}"] * 3 + [None]
                ),
                organization_code=company.upper(),
                currency_id=currency,
                fiscal_schedule_code=schedule,
                reverse_debit_credit=self.pick([True, False, None]),
                _deleted=company == "gone",
            )
            self.add("ledger", id=f"l-{company}", ledger_code="L", company_id=company)
        self.add("ledger", id="l-unknown")
        for code, account_type in ACCOUNT_TYPES.items():
            details = {
                "name": self.pick(["x", "y"]),
                "type": account_type,
                "retired": code == "41",
            }
            self.add("ledger_account", id=code, account_set_id="s1", **details)
        self.add(
            "ledger_account", id="60", account_set_id="s2", type="Asset", _deleted=True
        )
        for account_set in ("s1", None):
            self.add(
                "ledger_account", id="twice", account_set_id=account_set, type="Expense"
            )
        self.add(
            "worktag", id="t0", attribute=settings.ORGANIZATION.lower(), value="Upland"
        )
        for tag_id in self.tag_ids[:25]:
            for tag_type in dict.fromkeys(self.dice.choices(TAG_TYPES, k=2)):
                self.add(
                    "worktag",
                    id=tag_id,
                    attribute=tag_type,
                    value=self.pick(TAG_VALUES),
                )
        for tag_id in self.tag_ids[22:28]:
            for code in "xyz":
                self.add(
                    "custom_worktag",
                    id=tag_id,
                    worktag_code=code,
                    configuration_code=self.pick(
                        ["Campaign", "CAMPAIGN", settings.COST_CENTER]
                    ),
                    value=self.pick(TAG_VALUES),
                    inactive=self.sometimes(0.3),
                    _deleted=self.sometimes(0.1),
                )

    def calendar(self):
        """Add fiscal years with quarters of uneven length.

        One schedule has two codes, and one code is shared by two schedules.
        """
        years = [
            ("a", "A", 2024, 2024.7),
            ("a", "A2", 2025, None),
            ("b", None, 2024, None),
            ("b", "B", 2025, 2024.0),
            ("c", "A2", 2025, math.nan),
        ]
        for schedule, code, year, year_number in years:
            key = {"fiscal_schedule_id": schedule, "fiscal_year_name": f"FY{year}"}
            self.add(
                "fiscal_year",
                **key,
                fiscal_year_id=f"{schedule}{year}",
                fiscal_schedule_code=code,
                fiscal_year_number=year_number,
                fiscal_year_start_date=None if schedule == "c" else date(year, 1, 1),
                fiscal_year_end_date=date(year, 12, 31),
                _deleted=code is None,
            )
            starts = [date(year, month, 1) for month in (1, 4, 7, 10)]
            ends = [
                start + timedelta(self.pick([85, 90, 91, 130])) for start in starts[:3]
            ]
            periods = [
                *zip(starts, [*ends, date(year, 12, 31)]),
                (None, None),
                (ends[0], starts[0]),
            ]
            for position, (start, end) in enumerate(periods):
                self.add(
                    "fiscal_period",
                    **key,
                    fiscal_posting_interval_id=f"{schedule.replace('c', 'a')}{position}",
                    fiscal_posting_interval_code=f"Q{position}",
                    fiscal_period_start_date=start,
                    fiscal_period_end_date=end,
                )

    def journals(self, count):
        entry_ids = [
            f"{self.pick('eE' + TAG_VALUES[-1] + TAG_VALUES[-2])}{n}"
            for n in range(count)
        ]
        for position, entry_id in enumerate(entry_ids):
            base_time = self.pick(SYNC_BASES)
            reversal_candidates = [
                *entry_ids[max(0, position - 2) : position + 2] * 2,
                "nowhere",
                "",
            ]
            for synced_at in self.sync_times(base_time):
                header = self.header(reversal_candidates)
                self.add_landed(
                    "journal_entry", id=entry_id, _synced=synced_at, **header
                )
            if self.sometimes(0.4):
                sign = self.pick([1, 1, -1])
                for index, (code, amount) in enumerate(
                    [("60", 10 * sign), ("20110", -10 * sign)]
                ):
                    self.journal_line(entry_id, index, base_time, code, "AVL", amount)
                continue
            for index in self.dice.sample(
                [0, 1, 2, 3, 2**40, None], self.pick([0, 1, 2, 3, 6])
            ):
                for synced_at in self.sync_times(base_time):
                    code = self.pick(CODES)
                    currency = self.pick(CURRENCIES)
                    self.journal_line(
                        entry_id, index, synced_at, code, currency, self.amount()
                    )
        self.journal_line("headless", 0, SYNC_BASES[0], "60", "AVL", 1.0)

    def standing_entries(self):
        """Add entries that repeat in 3-9 of ten months, on both sides of the recurrence threshold."""
        for amount in range(12):
            for month in self.dice.sample(range(1, 11), self.dice.randrange(3, 10)):
                entry_id = f"standing-{amount}-{month}"
                day = date(2025, month, self.pick([1, 15, 28]))
                header = {"journal_entry_status": "POSTED", "accounting_date": day}
                lease = {
                    "company_id": COMPANIES[0],
                    "external_reference_id": f"lease-{amount}",
                }
                self.add(
                    "journal_entry",
                    id=entry_id,
                    **header,
                    **(lease if amount % 2 else {}),
                )
                self.journal_line(entry_id, 0, SYNC_BASES[0], "61", None, amount)

    def header(self, reversal_candidates):
        company = self.pick(COMPANIES)
        day = date(2024, 3, 1) + timedelta(self.dice.randrange(640))
        created_at = datetime(day.year, day.month, day.day, 23, 30, tzinfo=UTC)
        sequence_number = f"{self.dice.randrange(90):03d}"
        return {
            "journal_entry_status": self.pick(
                ["POSTED"] * 12 + ["UNPOSTED", "Posted", None]
            ),
            "company_id": company,
            "ledger_id": self.pick([f"l-{company}"] * 8 + ["l-c2", None]),
            "ledger_period_id": self.pick(["p1", "p2", None]),
            "journal_sequence_number": self.pick(
                [sequence_number] * 9 + EDGE_CASE_NUMBERS
            ),
            "book_code": self.pick(["COMMON", None]),
            "journal_source_id": self.pick(["manual"] * 4 + ["allocations", None]),
            "accounting_date": (
                self.pick(BOUNDARY_DATES) if self.sometimes(0.2) else day
            ),
            "creation_date": self.pick(
                [created_at + timedelta(self.dice.randrange(-3, 40)), None]
            ),
            "total_ledger_debits": self.pick([0.0, 0.01, 0.02, 10.0, None, math.nan]),
            "total_ledger_credits": self.pick([0.0, 0.0, 10.0, None]),
            "external_reference_id": self.pick(
                ["X", "", None, f"X{self.dice.randrange(150)}"]
            ),
            "memo": self.pick(MEMOS[:-1]),
            **{
                link: self.pick(reversal_candidates)
                for link in REVERSAL_LINKS
                if self.sometimes(0.22)
            },
        }

    def journal_line(self, entry_id, index, synced_at, code, currency, amount):
        rate = self.pick([1.0, 1.0, 1.04, 1.3, 0.0, -1.0, math.inf, math.nan, None])
        is_integer = isinstance(amount, int)
        side = "debit" if is_integer else self.pick(["debit", "credit"])
        ledger_amount = amount if is_integer or self.sometimes(0.7) else self.amount()
        self.add_landed(
            "journal_entry_line",
            journal_entry_id=entry_id,
            index=index,
            ledger_account_code=code,
            ledger_account_id=self.pick([f"id-{code}"] * 12 + ["mixed", "", None]),
            line_company_id=self.pick(COMPANIES),
            currency_id=currency,
            currency_rate=rate,
            quantity=self.pick([None, 0.0, -0.0, 1e-7]),
            line_order=self.pick(["0010", ""]),
            budget_date=self.pick(BOUNDARY_DATES),
            memo=self.pick(MEMOS if self.sometimes(0.05) else MEMOS[:-1]),
            exclude_from_spend_report=self.pick([False, False, None, True]),
            _synced=synced_at,
            **{f"{side}_amount": amount, f"ledger_{side}_amount": ledger_amount},
        )
        for tag_id in self.dice.choices(
            [*self.tag_ids, None], k=self.pick([0, 1, 1, 3])
        ):
            self.add_landed(
                "journal_entry_line_worktag",
                journal_entry_id=entry_id,
                journal_entry_line_index=index,
                worktag_id=tag_id,
            )

    def plans(self, count):
        for _ in range(count):
            self.add_landed(
                "business_plan_detail",
                id=f"p{self.dice.randrange(count)}",
                index=self.pick([0] * 8 + [1, None]),
                company_id=self.pick(COMPANIES),
                currency_id=self.pick(CURRENCIES),
                year=self.pick([2024, 2025, 2025, 2025, 0, None]),
                fiscal_time_interval_id=self.pick(
                    ["a0", "a1", "a1", "a3", "a4", "b1", "b2", None]
                ),
            )
        for _ in range(count * 4):
            tag_ids = self.dice.choices(
                [*self.tag_ids, None], k=self.pick([0, 0, 1, 3])
            )
            self.add_landed(
                "business_plan_entry_line",
                business_plan_detail_id=f"p{self.dice.randrange(count)}",
                business_plan_detail_index=self.pick([0] * 8 + [1, None]),
                index=self.pick([0, 1, 2, None]),
                ledger_account_id=self.pick(CODES),
                debit_amount=self.amount(),
                credit_amount=self.pick([None, None, 10.0]),
                worktag_ids=self.pick([tag_ids, tag_ids, tag_ids, None]),
                _synced=self.pick(SYNC_BASES),
            )
