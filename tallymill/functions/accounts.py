"""Account classification derived from the free-text account type."""

BALANCE_SHEET_CLASSES = ("asset", "liability", "equity")

ACCOUNT_CLASS = """
    CASE lower(trim(ledger_account_type))
        WHEN 'asset' THEN 'asset'
        WHEN 'liability' THEN 'liability'
        WHEN 'equity' THEN 'equity'
        WHEN 'income' THEN 'income'
        WHEN 'revenue' THEN 'income'
        WHEN 'expense' THEN 'expense'
        ELSE 'unclassified'
    END
"""


def has_account_class(*classes: str) -> str:
    """Return a SQL predicate that matches accounts in any of the given classes."""
    return f"{ACCOUNT_CLASS} IN ({', '.join(map(repr, classes))})"


IS_SPEND = f"{has_account_class('expense')} AND exclude_from_spend_report IS NOT TRUE"
