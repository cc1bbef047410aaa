"""Keys and column layouts shared by the reports and their downstream consumers."""

# Join keys start with the id rather than the connection. Sorts first compare a prefix of the
# leading key, and that prefix distinguishes ids but is identical across connection names.
ENTRY_KEY = ["journal_entry_id", "source_relation"]
LINE_KEY = [*ENTRY_KEY, "journal_entry_line_index"]
PLAN_KEY = ["business_plan_detail_id", "source_relation", "business_plan_detail_index"]
PLAN_LINE_KEY = [*PLAN_KEY, "business_plan_entry_line_index"]

FISCAL_YEAR = ["fiscal_schedule_id", "fiscal_year_name"]
FISCAL_PERIOD = [*FISCAL_YEAR, "fiscal_posting_interval_id"]

# A journal line has two account identifiers. Monthly balances use the opaque id (a "series");
# the chart of accounts and budgets use the code (an "account").
SERIES_KEY = [
    "source_relation",
    "company_id",
    "ledger_account_id",
    "ledger_currency_id",
]
ACCOUNT_KEY = [
    "source_relation",
    "company_id",
    "ledger_account_code",
    "ledger_currency_id",
]

# In the budget report, ledger_account_id holds the account code.
BUDGET_ACCOUNT = ["source_relation", "company_id", "ledger_account_id", "currency_id"]
BUDGET_KEY = [*BUDGET_ACCOUNT, *FISCAL_PERIOD]

REVERSAL_LINKS = [
    "cancel_reverses_journal_entry_id",
    "cancel_reversed_by_journal_entry_id",
    "functional_reverses_journal_entry_id",
    "functional_reversed_by_journal_entry_id",
]

# Pass-through journal columns. No ledger join, filter or amount depends on them.
CARRIED_COLUMNS = [
    "ledger_period_id",
    "transaction_date",
    "created_at",
    "journal_number",
    "journal_sequence_number",
    "book_code",
    "journal_entry_memo",
    "external_reference_id",
    *REVERSAL_LINKS,
    "ledger_account_id",
    "account_set_name",
    "line_company_id",
    "currency_rate",
    "quantity",
    "journal_line_number",
    "line_order",
    "budget_date",
    "journal_entry_line_memo",
    "exclude_from_spend_report",
]

FISCAL_COLUMNS = [
    "fiscal_schedule_id",
    "fiscal_schedule_code",
    "fiscal_year_name",
    "fiscal_year_start_date",
    "fiscal_year_end_date",
    "fiscal_posting_interval_id",
    "fiscal_month_name",
    "fiscal_month_start_date",
    "fiscal_month_end_date",
]

# General ledger columns with all options enabled. Tag columns are appended at the end.
LEDGER_COLUMNS = [
    "source_relation",
    "general_ledger_id",
    "journal_entry_id",
    "journal_entry_line_index",
    "journal_number",
    "journal_sequence_number",
    "journal_entry_status",
    "book_code",
    "accounting_date",
    "transaction_date",
    "created_at",
    "budget_date",
    *FISCAL_COLUMNS,
    "company_id",
    "company_name",
    "company_code",
    "line_company_id",
    "ledger_id",
    "ledger_code",
    "ledger_type",
    "ledger_account_id",
    "ledger_account_code",
    "ledger_account_name",
    "ledger_account_type",
    "account_set_id",
    "account_set_name",
    "journal_source_id",
    "journal_source_name",
    "currency_id",
    "currency_code",
    "ledger_currency_id",
    "ledger_currency_code",
    "currency_rate",
    "debit_amount",
    "credit_amount",
    "net_amount",
    "ledger_debit_amount",
    "ledger_credit_amount",
    "ledger_net_amount",
    "quantity",
    "journal_line_number",
    "line_order",
    "journal_entry_memo",
    "journal_entry_line_memo",
    "external_reference_id",
    "exclude_from_spend_report",
    *REVERSAL_LINKS,
    "is_debit_credit_reversed",
    "is_sign_reversed",
]

# Budget report columns with all options enabled. Tag columns go between these two lists.
BUDGET_LABEL_COLUMNS = [
    "source_relation",
    "budget_vs_actuals_id",
    "company_id",
    "company_name",
    "company_code",
    "has_company",
    "ledger_account_id",
    "ledger_account_name",
    "ledger_account_type",
    "currency_id",
    "currency_code",
]
BUDGET_PERIOD_COLUMNS = [
    *FISCAL_COLUMNS,
    "has_budget",
    "has_actuals",
    "budget_amount",
    "actual_amount",
    "variance_amount",
    "variance_percent",
    "budget_amount_year_to_date",
    "actual_amount_year_to_date",
    "variance_amount_year_to_date",
]

# Names that tag columns cannot use because they would collide with existing columns.
RESERVED_COLUMNS = frozenset(
    [
        *LEDGER_COLUMNS,
        *BUDGET_LABEL_COLUMNS,
        *BUDGET_PERIOD_COLUMNS,
        *PLAN_LINE_KEY,
        "plan_year",
        "worktag_ids",
        "synced_at",
        "is_deleted",
    ]
)
