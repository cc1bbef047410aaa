"""Dimension lookups for the reports, built from master data."""

from pyspark.sql import DataFrame

from tallymill.operators.frames import aggregate
from tallymill.operators.joins import join_lookup
from tallymill.sources.books import Books


def summarize_account_codes(accounts: DataFrame) -> DataFrame:
    """Return one row per account code, with its number of ``definitions`` in the chart of accounts.

    The attribute columns are meaningful only for codes with exactly one definition.
    """
    attributes = (
        "ledger_account_name",
        "ledger_account_type",
        "account_set_id",
        "is_retired",
    )
    return aggregate(
        accounts.filter("ledger_account_id IS NOT NULL"),
        ["ledger_account_id AS ledger_account_code", "source_relation"],
        definitions="count(*)",
        **{name: f"max({name})" for name in attributes},
    )


def get_unambiguous_accounts(accounts: DataFrame) -> DataFrame:
    """Return the accounts whose code is defined exactly once.

    Journal lines do not identify their account set. A code found in multiple sets is left
    unlabelled, since joining on it could assign the wrong labels or duplicate the line.
    """
    return (
        summarize_account_codes(accounts)
        .filter("definitions = 1")
        .drop("definitions", "is_retired")
    )


def get_company_labels(companies: DataFrame) -> DataFrame:
    """Return company labels and sign convention flags. The flags are never applied to amounts."""
    return companies.selectExpr(
        "source_relation",
        "company_id",
        "company_name",
        "company_code",
        "is_debit_credit_reversed",
        "is_sign_reversed",
    )


def get_ledger_currencies(ledgers: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each ledger with its owner's currency. The owner may not be the posting company."""
    owner_currencies = companies.selectExpr(
        "source_relation", "company_id", "currency_id AS ledger_currency_id"
    )
    return join_lookup(ledgers, owner_currencies, "company_id").selectExpr(
        "source_relation",
        "ledger_id",
        "ledger_code",
        "ledger_type",
        "ledger_currency_id",
    )


def with_currency_code(df: DataFrame, books: Books, prefix: str) -> DataFrame:
    """Add ``<prefix>_code`` for the currency in ``<prefix>_id``, if there is a currency table."""
    if not books.settings.currency_table:
        return df
    currency_codes = books.staged("currency").selectExpr(
        "source_relation",
        f"currency_id AS {prefix}_id",
        f"currency_code AS {prefix}_code",
    )
    return join_lookup(df, currency_codes, f"{prefix}_id")


def with_journal_source_name(df: DataFrame, books: Books) -> DataFrame:
    """Add ``journal_source_name``, if there is a journal source table."""
    if not books.settings.journal_source_table:
        return df
    source_names = books.staged("journal_source").selectExpr(
        "source_relation", "journal_source_id", "journal_source_name"
    )
    return join_lookup(df, source_names, "journal_source_id")
