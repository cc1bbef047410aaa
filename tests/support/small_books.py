"""Builder for small accounting datasets, for tests with hand-computed expected results."""

import calendar
from collections import defaultdict
from datetime import date
from pathlib import Path

from tallymill.sources.schemas import TABLES
from tests.support.tables import append_rows

ACCOUNTS = {
    "1000": ("Cash", "Asset"),
    "2000": ("Payables", "Liability"),
    "4000": ("Sales", "Revenue"),
    "6000": ("Supplies", "Expense"),
    "6100": ("Travel", "Expense"),
}


class SmallBooks:
    """Dataset seeded with two companies, a ledger for each, five accounts and calendar year 2025."""

    def __init__(self, data_dir: Path):
        self.folder = data_dir
        self.pending = defaultdict(list)
        self._line_counts = defaultdict(int)
        self._tags = set()
        for company, currency in (("north", "USD"), ("south", "EUR")):
            self.add(
                "company",
                id=company,
                organization_name=company.title(),
                currency_id=currency,
                fiscal_schedule_code="CAL",
            )
            self.add("ledger", id=f"{company}-actuals", company_id=company)
        for code, (name, account_type) in ACCOUNTS.items():
            self.add(
                "ledger_account",
                id=code,
                account_set_id="chart",
                name=name,
                type=account_type,
            )
        self.add(
            "fiscal_year",
            fiscal_year_id="y25",
            fiscal_schedule_id="cal",
            fiscal_schedule_code="CAL",
            fiscal_year_name="FY25",
            fiscal_year_number=2025,
            fiscal_year_start_date=date(2025, 1, 1),
            fiscal_year_end_date=date(2025, 12, 31),
        )
        for month in range(1, 13):
            last_day = date(2025, month, calendar.monthrange(2025, month)[1])
            self.period(f"m{month}", date(2025, month, 1), last_day)

    def add(self, table, **row):
        self.pending[table].append(row)

    def period(self, interval_id, start, end, year="FY25", schedule="cal"):
        self.add(
            "fiscal_period",
            fiscal_schedule_id=schedule,
            fiscal_year_name=year,
            fiscal_posting_interval_id=interval_id,
            fiscal_posting_interval_code=interval_id.upper(),
            fiscal_period_start_date=start,
            fiscal_period_end_date=end,
        )

    def header(self, entry_id, day="2025-01-15", **fields):
        defaults = {
            "id": entry_id,
            "journal_entry_status": "POSTED",
            "company_id": "north",
            "ledger_id": "north-actuals",
            "accounting_date": day and date.fromisoformat(day),
        }
        self.add("journal_entry", **{**defaults, **fields})

    def line(self, entry_id, code, amount, tags=(), **fields):
        """Add a debit line, or a credit if the amount is negative. Tags are (type, value) pairs."""
        side = "debit" if amount >= 0 else "credit"
        row = {
            "journal_entry_id": entry_id,
            "index": self._line_counts[entry_id],
            "ledger_account_id": f"id-{code}",
            "ledger_account_code": code,
            "currency_id": "USD",
            "currency_rate": 1,
            f"{side}_amount": abs(amount),
            f"ledger_{side}_amount": abs(amount),
            **fields,
        }
        self._line_counts[entry_id] += 1
        self.add("journal_entry_line", **row)
        for tag in tags:
            self.add(
                "journal_entry_line_worktag",
                journal_entry_id=entry_id,
                journal_entry_line_index=row["index"],
                worktag_id=self.tag(*tag),
            )

    def entry(self, entry_id, day, *lines, **fields):
        """Add a journal header and its lines, each given as a tuple of :meth:`line` arguments."""
        self.header(entry_id, day, **fields)
        metadata = {
            name: fields[name]
            for name in ("_synced", "source_relation")
            if name in fields
        }
        for line in lines:
            self.line(entry_id, *line, **metadata)

    def tag(self, tag_type, value):
        """Return the tag's ID, creating the tag on first use."""
        tag_id = f"{tag_type}:{value}"
        if tag_id not in self._tags:
            self._tags.add(tag_id)
            self.add("worktag", id=tag_id, attribute=tag_type, value=value)
        return tag_id

    def plan(self, plan_id, interval_id, *lines, **fields):
        """Add a business plan and its lines, each an (account code, amount[, tags]) tuple."""
        defaults = {
            "company_id": "north",
            "currency_id": "USD",
            "year": 2025,
            "index": 0,
        }
        self.add(
            "business_plan_detail",
            id=plan_id,
            fiscal_time_interval_id=interval_id,
            **{**defaults, **fields},
        )
        for index, (code, amount, *tags) in enumerate(lines):
            self.add(
                "business_plan_entry_line",
                business_plan_detail_id=plan_id,
                business_plan_detail_index=0,
                index=index,
                ledger_account_id=code,
                worktag_ids=[self.tag(*tag) for tag in (tags[0] if tags else ())],
                **{"debit_amount" if amount >= 0 else "credit_amount": abs(amount)},
            )

    def write(self) -> str:
        """Write the rows added since the last call to new files and return the data directory."""
        is_first_write = not self.folder.exists()
        for name in TABLES:
            if (rows := self.pending.pop(name, [])) or is_first_write:
                append_rows(self.folder, name, rows)
        return str(self.folder)
