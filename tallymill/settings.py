"""Report configuration. Settings are validated on construction, before any data is read."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from tallymill.layout import RESERVED_COLUMNS

# Tag type names as they appear in the source accounting system.
ORGANIZATION = "Organization_Reference_ID"
CUSTOM_ORGANIZATION = "Custom_Organization_Reference_ID"
COST_CENTER = "Cost_Center_Reference_ID"
REGION = "Region_Reference_ID"
SPEND_CATEGORY = "Spend_Category_ID"
REVENUE_CATEGORY = "Revenue_Category_ID"
PROJECT = "Project_Reference_ID"
SUPPLIER = "Supplier_Reference_ID"
CUSTOMER = "Customer_Reference_ID"
CAMPAIGN = "Campaign"


def tag_column(tag_type: str) -> str:
    """The name of a tag type's column: ``Sales Channel`` becomes ``sales_channel``."""
    name = re.sub(r"[^a-z0-9_]", "", re.sub(r"[ -]+", "_", tag_type.strip().lower()))
    if not name:
        raise ValueError(
            f"tag type {tag_type!r} has no ASCII letter or digit to name a column by"
        )
    return f"_{name}" if name[0].isdigit() else name


def tag_columns(tag_types: Iterable[str | None]) -> dict[str, str]:
    """Map column names to tag types, skipping blanks and keeping the first type on a collision."""
    columns: dict[str, str] = {}
    for tag_type in tag_types:
        if tag_type and tag_type.strip():
            columns.setdefault(tag_column(tag_type), tag_type.strip())
    if conflicts := sorted(RESERVED_COLUMNS.intersection(columns)):
        raise ValueError(
            f"tag columns {conflicts} would hide report columns of the same name"
        )
    return columns


@dataclass(frozen=True)
class Settings:
    """Report options. Output schemas depend on these settings, never on the data.

    Attributes:
        posted_statuses: Header statuses to include in the reports, matched exactly.
        ledger_tag_types: Tag types that get a descriptive column on the general ledger.
        budget_tag_types: Tag types added to the budget report's grouping key.
        fiscal_calendar: Read the fiscal tables and assign ledger lines to fiscal periods.
        business_plans: Read the plan tables. With ``fiscal_calendar``, enables the budget report.
        current_versions: Deduplicate journal headers and lines to their latest version, for feeds
            that append updates instead of overwriting rows.
        currency_table: A ``currency`` table exists; adds currency codes to the reports.
        journal_source_table: A ``journal_source`` table exists; adds source names to the ledger.
        plan_tag_table: Plan lines link to tags through a bridge table instead of an array column.
    """

    posted_statuses: Sequence[str] = ("POSTED",)
    ledger_tag_types: Sequence[str] = ()
    budget_tag_types: Sequence[str] = ()
    fiscal_calendar: bool = False
    business_plans: bool = False
    current_versions: bool = False
    currency_table: bool = False
    journal_source_table: bool = False
    plan_tag_table: bool = False

    def __post_init__(self) -> None:
        for name in ("posted_statuses", "ledger_tag_types", "budget_tag_types"):
            if isinstance(getattr(self, name), str):
                raise ValueError(f"{name} must be a list, not a single text")
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if not self.posted_statuses:
            raise ValueError(
                "posted_statuses is empty, so no entry could reach the reports"
            )
        self._check_tag_types()

    @property
    def budget_report(self) -> bool:
        """Whether the budget report is enabled. It matches plans to postings by fiscal period."""
        return self.fiscal_calendar and self.business_plans

    def _check_tag_types(self) -> None:
        ledger_columns = tag_columns(self.ledger_tag_types)
        for column, tag_type in tag_columns(self.budget_tag_types).items():
            if tag_type.lower() in (ORGANIZATION.lower(), CUSTOM_ORGANIZATION.lower()):
                raise ValueError(
                    f"{tag_type} cannot key the budget report, as one line may carry several "
                    f"organizations; try {COST_CENTER} or {REGION}"
                )
            ledger_tag_type = ledger_columns.get(column, tag_type)
            if self.budget_report and ledger_tag_type.lower() != tag_type.lower():
                raise ValueError(
                    f"ledger tag type {ledger_tag_type!r} and budget tag type {tag_type!r} differ "
                    f"but would share the column {column}"
                )


# A typical full configuration, used as the default by jobs that build every report.
STANDARD_SETTINGS = Settings(
    ledger_tag_types=(
        ORGANIZATION,
        COST_CENTER,
        REGION,
        SPEND_CATEGORY,
        REVENUE_CATEGORY,
        CAMPAIGN,
    ),
    budget_tag_types=(COST_CENTER, SPEND_CATEGORY, REVENUE_CATEGORY),
    fiscal_calendar=True,
    business_plans=True,
)
