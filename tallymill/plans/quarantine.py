"""Validate posted entries before period close and quarantine invalid ones with all their lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.amounts import CENT, sum_or_zero
from tallymill.layout import ENTRY_KEY
from tallymill.operators.frames import aggregate, cast_decimals_to_double, union_by_name
from tallymill.operators.joins import anti_join_keys, join_lookup, restrict
from tallymill.reports.dimensions import summarize_account_codes
from tallymill.reports.ledger import general_ledger, get_posted_entries, with_ledger
from tallymill.session import materialize, run_concurrently
from tallymill.sources.books import JOURNAL_TABLES, Books, Source, open_books
from tallymill.sources.stores import Target, resolve_target_store

CHECKED_LEDGER_TABLE = "checked_ledger"
QUARANTINE_TABLE = "quarantined_entries"

# Failure reasons and the SQL predicates that detect them, in reporting order.
QUARANTINE_RULES = {
    "no lines": "line_count = 0",
    "no date": "accounting_date IS NULL",
    "no company": "has_company IS NULL",
    "no currency": "ledger_currency_id IS NULL",
    "no account": "unknown_accounts > 0",
    "unbalanced": f"abs(debit_total - credit_total) > {CENT}",
    "control total": f"abs(total_ledger_debits - debit_total) > {CENT}"
    f" OR abs(total_ledger_credits - credit_total) > {CENT}",
}

_TOTALS = {
    "debit_total": sum_or_zero("ledger_debit_amount"),
    "credit_total": sum_or_zero("ledger_credit_amount"),
}


def quarantine_faulty_entries(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write valid posted entries to the checked ledger and quarantine the rest with failure reasons.

    Only current versions are validated and both tables are replaced together, so a corrected entry
    leaves quarantine on the next run. An entry without lines is quarantined as one row with a null
    ledger id. Returns each entry's totals and validation status, read back from the two tables.
    """
    books = open_books(spark, source, current_versions=True)
    store = resolve_target_store(spark, target)
    invalid_entries = materialize(faulty_entries(books), "faulty-entries")
    invalid_keys = invalid_entries.select(ENTRY_KEY)
    valid_headers = anti_join_keys(books.unrounded("journal_entry"), invalid_keys)
    valid_lines = general_ledger(books.with_landed(journal_entry=valid_headers))
    quarantine_books = books.with_landed(
        **{
            name: restrict(books.unrounded(name), invalid_keys)
            for name in JOURNAL_TABLES
        }
    )
    quarantined = general_ledger(quarantine_books)
    tables = {
        CHECKED_LEDGER_TABLE: valid_lines.select(quarantined.columns),
        QUARANTINE_TABLE: invalid_entries.join(quarantined, ENTRY_KEY, "left").select(
            *quarantined.columns, "faults"
        ),
    }
    with store.draft(spark) as draft:
        run_concurrently(
            spark, {name: partial(draft.write, name, tables[name]) for name in tables}
        )
    entries = aggregate(
        union_by_name(draft.published.values()),
        [*ENTRY_KEY, "faults"],
        line_count="count(general_ledger_id)",
        **_TOTALS,
    )
    return cast_decimals_to_double(entries).selectExpr(
        "source_relation",
        "journal_entry_id",
        "line_count",
        *_TOTALS,
        "faults",
        "faults IS NULL AS is_released",
    )


def faulty_entries(books: Books) -> DataFrame:
    """Return the posted entries that fail validation, with comma-separated reasons in ``faults``."""
    accounts = summarize_account_codes(books.staged("ledger_account"))
    lines = join_lookup(
        books.staged("journal_entry_line"), accounts, "ledger_account_code"
    )
    measures = {
        "line_count": "count(*)",
        "unknown_accounts": "count_if(definitions IS DISTINCT FROM 1)",
        **_TOTALS,
    }
    companies = books.staged("company").selectExpr(
        "source_relation", "company_id", "true AS has_company"
    )
    headers = with_ledger(
        join_lookup(get_posted_entries(books), companies, "company_id"), books
    )
    entries = headers.join(aggregate(lines, ENTRY_KEY, **measures), ENTRY_KEY, "left")
    reasons_sql = ", ".join(
        f"if({predicate}, '{reason}', NULL)"
        for reason, predicate in QUARANTINE_RULES.items()
    )
    return (
        entries.fillna(0, list(measures))
        .selectExpr(*ENTRY_KEY, f"concat_ws(', ', {reasons_sql}) AS faults")
        .filter("faults <> ''")
    )
