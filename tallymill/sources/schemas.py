"""Source table schemas: columns, staged column names and keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from tallymill.functions.amounts import MONEY_TYPE
from tallymill.layout import REVERSAL_LINKS
from tallymill.settings import Settings

TEXT = StringType()
INTEGER = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class Field:
    """A source column, with an optional rename and cast applied during staging."""

    name: str
    type: DataType = TEXT
    rename: str | None = None
    narrow_to: str | None = None

    @property
    def staged_name(self) -> str:
        return self.rename or self.name


@dataclass(frozen=True)
class Table:
    """A source table definition.

    Attributes:
        name: The table's logical name in this library.
        fields: Its columns, excluding the common connection, soft-delete and sync time columns.
        key: Source columns that should uniquely identify a row within a connection. Not enforced.
        required: Source columns that should never be null.
        enabled_by: The setting that enables an optional table.
        stored_as: The table's physical name in the source, if different.
        versioned: Whether updates may arrive as additional rows with the same key.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    enabled_by: str | None = None
    stored_as: str | None = None
    versioned: bool = False

    def staged_names(self, columns: tuple[str, ...]) -> list[str]:
        """Return the staged names of the given source columns."""
        name_mapping = {field.name: field.staged_name for field in self.fields}
        return [name_mapping[column] for column in columns]

    def is_enabled(self, settings: Settings) -> bool:
        return self.enabled_by is None or getattr(settings, self.enabled_by)


def _money_field(name: str) -> Field:
    return Field(name, DOUBLE, narrow_to=MONEY_TYPE)


_TABLES = (
    Table(
        "journal_entry",
        (
            Field("id", rename="journal_entry_id"),
            Field("company_id"),
            Field("ledger_id"),
            Field("journal_source_id"),
            Field("currency_id"),
            Field("ledger_period_id"),
            Field("accounting_date", DATE),
            Field("transaction_date", DATE),
            Field("creation_date", TIMESTAMP, rename="created_at"),
            Field("journal_number"),
            Field("journal_sequence_number"),
            Field("journal_entry_status"),
            Field("book_code"),
            Field("memo", rename="journal_entry_memo"),
            Field("external_reference_id"),
            _money_field("total_ledger_debits"),
            _money_field("total_ledger_credits"),
            *map(Field, REVERSAL_LINKS),
        ),
        key=("id",),
        required=("id",),
        versioned=True,
    ),
    Table(
        "journal_entry_line",
        (
            Field("journal_entry_id"),
            Field("index", INTEGER, rename="journal_entry_line_index"),
            Field("ledger_account_id"),
            Field("ledger_account_code"),
            Field("account_set_name"),
            Field("line_company_id"),
            Field("currency_id"),
            Field("currency_rate", DOUBLE),
            _money_field("debit_amount"),
            _money_field("credit_amount"),
            _money_field("ledger_debit_amount"),
            _money_field("ledger_credit_amount"),
            Field("quantity", DOUBLE),
            Field("journal_line_number", DOUBLE),
            Field("line_order"),
            Field("budget_date", DATE),
            Field("memo", rename="journal_entry_line_memo"),
            Field("exclude_from_spend_report", BOOLEAN),
        ),
        key=("journal_entry_id", "index"),
        required=("journal_entry_id", "index"),
        versioned=True,
    ),
    Table(
        "journal_entry_line_worktag",
        (
            Field("journal_entry_id"),
            Field("journal_entry_line_index", INTEGER),
            Field("worktag_id"),
        ),
        key=("journal_entry_id", "journal_entry_line_index", "worktag_id"),
        required=("journal_entry_id", "journal_entry_line_index", "worktag_id"),
    ),
    Table(
        "worktag",
        (
            Field("id", rename="worktag_id"),
            Field("attribute", rename="worktag_type"),
            Field("descriptor", rename="worktag_name"),
            Field("value", rename="worktag_value"),
        ),
        key=("id", "attribute"),
        required=("id",),
    ),
    Table(
        "custom_worktag",
        (
            Field("id", rename="custom_worktag_id"),
            Field("worktag_code"),
            Field("configuration_code"),
            Field("value", rename="custom_worktag_value"),
            Field("inactive", BOOLEAN, rename="is_inactive"),
        ),
        key=("id", "worktag_code"),
        required=("id",),
    ),
    Table(
        "ledger",
        (
            Field("id", rename="ledger_id"),
            Field("ledger_code"),
            Field("ledger_type"),
            Field("company_id"),
        ),
        key=("id",),
        required=("id",),
    ),
    Table(
        "ledger_account",
        (
            Field("id", rename="ledger_account_id"),
            Field("account_set_id"),
            Field("name", rename="ledger_account_name"),
            Field("type", rename="ledger_account_type"),
            Field("retired", BOOLEAN, rename="is_retired"),
        ),
        key=("account_set_id", "id"),
        required=("id",),
    ),
    Table(
        "company",
        (
            Field("id", rename="company_id"),
            Field("organization_name", rename="company_name"),
            Field("organization_code", rename="company_code"),
            Field("organization_active", BOOLEAN, rename="is_active"),
            Field("currency_id"),
            Field("account_set_id"),
            Field("fiscal_schedule_code"),
            Field("default_reporting_book_code"),
            Field("reverse_debit_credit", BOOLEAN, rename="is_debit_credit_reversed"),
            Field(
                "keep_debit_credit_and_reverse_sign", BOOLEAN, rename="is_sign_reversed"
            ),
        ),
        key=("id",),
        required=("id",),
    ),
    Table(
        "journal_source",
        (
            Field("id", rename="journal_source_id"),
            Field("journal_source_id", rename="journal_source_reference_id"),
            Field("journal_source_name"),
        ),
        key=("id",),
        required=("id",),
        enabled_by="journal_source_table",
    ),
    Table(
        "currency",
        (
            Field("id", rename="currency_id"),
            Field("currency_code"),
            Field("description", rename="currency_name"),
            Field("numeric_code", rename="currency_numeric_code"),
            Field("symbol", rename="currency_symbol"),
            Field("precision", DOUBLE, rename="currency_precision"),
        ),
        key=("id",),
        required=("id",),
        enabled_by="currency_table",
    ),
    Table(
        "business_plan_detail",
        (
            Field("id", rename="business_plan_detail_id"),
            Field("index", INTEGER, rename="business_plan_detail_index"),
            Field("business_plan_details_ref_id", rename="business_plan_reference_id"),
            Field("business_plan_structure_id"),
            Field("company_id"),
            Field("currency_id"),
            Field("year", INTEGER, rename="plan_year", narrow_to="int"),
            Field("fiscal_time_interval_id"),
            Field("fiscal_posting_interval_code"),
            Field("organizing_dimension_id"),
            Field("project_budget_code"),
            Field("award_contract_id"),
            Field("award_proposal_code"),
            Field("award_posting_interval_code"),
            Field("plan_memo", rename="business_plan_memo"),
        ),
        key=("id", "index"),
        required=("id",),
        enabled_by="business_plans",
    ),
    Table(
        "business_plan_entry_line",
        (
            Field("business_plan_detail_id"),
            Field("business_plan_detail_index", INTEGER),
            Field("index", INTEGER, rename="business_plan_entry_line_index"),
            Field("ledger_account_id"),
            Field("ledger_account_summary_id"),
            _money_field("debit_amount"),
            _money_field("credit_amount"),
            Field("line_order"),
            Field("line_memo", rename="business_plan_entry_line_memo"),
            Field("worktag_ids", ArrayType(TEXT)),
        ),
        key=("business_plan_detail_id", "business_plan_detail_index", "index"),
        required=("business_plan_detail_id", "index"),
        enabled_by="business_plans",
    ),
    Table(
        "business_plan_line_worktag",
        (
            Field("business_plan_detail_id"),
            Field("business_plan_detail_index", INTEGER),
            Field("business_plan_entry_line_index", INTEGER),
            Field("worktag_id"),
        ),
        key=(
            "business_plan_detail_id",
            "business_plan_detail_index",
            "business_plan_entry_line_index",
            "worktag_id",
        ),
        required=(
            "business_plan_detail_id",
            "business_plan_entry_line_index",
            "worktag_id",
        ),
        enabled_by="plan_tag_table",
        stored_as="business_plan_entry_line_worktag",
    ),
    Table(
        "fiscal_period",
        (
            Field("fiscal_schedule_id"),
            Field("fiscal_year_name"),
            Field("fiscal_posting_interval_id"),
            Field("fiscal_posting_interval_code"),
            Field("fiscal_period_start_date", DATE, rename="fiscal_month_start_date"),
            Field("fiscal_period_end_date", DATE, rename="fiscal_month_end_date"),
        ),
        key=("fiscal_schedule_id", "fiscal_year_name", "fiscal_posting_interval_id"),
        required=("fiscal_schedule_id",),
        enabled_by="fiscal_calendar",
    ),
    Table(
        "fiscal_year",
        (
            Field("fiscal_year_id"),
            Field("fiscal_schedule_id"),
            Field("fiscal_schedule_code"),
            Field("fiscal_year_name"),
            Field("fiscal_year_code"),
            Field("fiscal_year_number", DOUBLE, narrow_to="int"),
            Field("fiscal_year_start_date", DATE),
            Field("fiscal_year_end_date", DATE),
        ),
        key=("fiscal_schedule_id", "fiscal_year_name"),
        required=("fiscal_year_id", "fiscal_schedule_id"),
        enabled_by="fiscal_calendar",
    ),
)

TABLES = {table.name: table for table in _TABLES}
