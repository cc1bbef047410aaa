"""Journal entry audits: balancing, currency conversion, control totals, reversals and sequencing."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.functions.amounts import CENT, is_finite, sum_or_zero
from tallymill.layout import ENTRY_KEY
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import join_aggregated
from tallymill.operators.ordered import with_previous_row

# Differences below this threshold are floating-point error from applying the exchange rate.
_CONVERSION_TOLERANCE = 1e-6

# Maps each reversal link to the inverse link expected on the referenced entry.
_INVERSE_LINKS = {
    "cancel_reverses": "cancel_reversed_by",
    "cancel_reversed_by": "cancel_reverses",
    "functional_reverses": "functional_reversed_by",
    "functional_reversed_by": "functional_reverses",
}


def unbalanced_entries(ledger: DataFrame, tolerance: Decimal = CENT) -> DataFrame:
    """Return entries whose debits and credits do not balance, with one row per failed check.

    Ledger amounts are always compared. Transaction amounts are only compared for single-currency
    entries, since they cannot be summed across currencies.
    """
    # Hash the currency ID: min/max can use hash aggregation on numbers, but not on strings.
    currency_hash = "if(currency_id IS NULL, NULL, xxhash64(currency_id))"
    entry_totals = aggregate(
        ledger,
        ENTRY_KEY,
        ledger_debits=sum_or_zero("ledger_debit_amount"),
        ledger_credits=sum_or_zero("ledger_credit_amount"),
        debits=sum_or_zero("debit_amount"),
        credits=sum_or_zero("credit_amount"),
        one_currency=f"min({currency_hash}) <=> max({currency_hash})",
    )
    checks_expr = """stack(2,
        'ledger currency', true, ledger_debits, ledger_credits,
        'transaction currency', one_currency, debits, credits
    ) AS (check_type, applies, debit_total, credit_total)"""
    return (
        entry_totals.filter("ledger_debits <> ledger_credits OR debits <> credits")
        .selectExpr("source_relation", "journal_entry_id", checks_expr)
        .selectExpr("*", "debit_total - credit_total AS difference")
        .filter(f"applies AND abs(difference) > {tolerance}")
        .drop("applies")
    )


def conversion_mismatches(
    ledger: DataFrame,
    share: float = 0.05,
    at_least: float = 0.01,
    at_most: float = 1000,
) -> DataFrame:
    """Return lines whose ledger amount differs from the transaction amount at the recorded rate.

    Recorded rates are rounded, so each side has a tolerance of ``share`` times its absolute ledger
    amount, clamped between ``at_least`` and ``at_most``. Revaluations have no transaction amount
    to convert and are skipped.
    """
    convertible_lines = ledger.filter(
        f"currency_rate <> 0 AND {is_finite('currency_rate')}"
        " AND (debit_amount <> 0 OR credit_amount <> 0)"
    )
    diff_exprs, conditions = [], []
    for side in ("debit", "credit"):
        ledger_amount = f"coalesce(double(ledger_{side}_amount), 0)"
        diff = (
            f"abs({ledger_amount} - coalesce(double({side}_amount), 0) * currency_rate)"
        )
        diff_exprs.append(
            f"if({diff} < {_CONVERSION_TOLERANCE}, 0, {diff}) AS {side}_difference"
        )
        conditions.append(
            f"{diff} > least(greatest({share} * abs({ledger_amount}), {at_least}), {at_most})"
        )
    return convertible_lines.filter(" OR ".join(conditions)).selectExpr(
        "source_relation",
        "journal_entry_id",
        "journal_entry_line_index",
        "currency_id",
        "ledger_currency_id",
        "currency_rate",
        "debit_amount",
        "ledger_debit_amount",
        "credit_amount",
        "ledger_credit_amount",
        *diff_exprs,
    )


def control_total_mismatches(
    headers: DataFrame, lines: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return headers whose debit or credit control total does not match their ingested lines."""
    line_totals = aggregate(
        lines,
        ENTRY_KEY,
        lines="count(*)",
        debits="sum(ledger_debit_amount)",
        credits="sum(ledger_credit_amount)",
    )
    headers_with_totals = join_aggregated(headers, line_totals, ENTRY_KEY).selectExpr(
        "source_relation",
        "journal_entry_id",
        "journal_entry_status",
        "total_ledger_debits",
        "total_ledger_credits",
        "coalesce(lines, 0) AS line_count",
        "coalesce(debits, 0) AS line_debits",
        "coalesce(credits, 0) AS line_credits",
    )
    return headers_with_totals.filter(
        f"abs(total_ledger_debits - line_debits) > {tolerance}"
        f" OR abs(total_ledger_credits - line_credits) > {tolerance}"
    )


def reversal_link_faults(headers: DataFrame) -> DataFrame:
    """Return reversal links that are self-referencing, orphaned or missing their inverse link.

    ``headers`` must contain only the current version of each entry.
    """
    stack_args = ", ".join(
        f"'{link}', {link}_journal_entry_id" for link in _INVERSE_LINKS
    )
    links = headers.selectExpr(
        "source_relation",
        "journal_entry_id",
        f"stack({len(_INVERSE_LINKS)}, {stack_args}) AS (link, linked_entry_id)",
    ).filter("linked_entry_id IS NOT NULL")
    linked_entries = headers.selectExpr(
        "source_relation",
        "journal_entry_id AS linked_entry_id",
        "true AS is_found",
        *(f"{link}_journal_entry_id AS {link}" for link in _INVERSE_LINKS),
    )
    inverse_cases = " ".join(
        f"WHEN '{link}' THEN {inverse}" for link, inverse in _INVERSE_LINKS.items()
    )
    fault_expr = f"""CASE
        WHEN linked_entry_id = journal_entry_id THEN 'self'
        WHEN is_found IS NULL THEN 'missing'
        WHEN CASE link {inverse_cases} END IS DISTINCT FROM journal_entry_id THEN 'one-sided'
    END AS fault"""
    return (
        links.join(linked_entries, ["linked_entry_id", "source_relation"], "left")
        .selectExpr(
            "source_relation", "journal_entry_id", "link", "linked_entry_id", fault_expr
        )
        .filter("fault IS NOT NULL")
    )


def sequence_gaps(headers: DataFrame) -> DataFrame:
    """Return gaps and duplicates in the journal sequence numbers of each ledger period."""
    partition_columns = ["source_relation", "ledger_id", "ledger_period_id"]
    numbered_headers = headers.filter(
        "ledger_id IS NOT NULL AND ledger_period_id IS NOT NULL"
    ).filter(col("journal_sequence_number").rlike(r"\A[0-9]{1,18}\z"))
    sequence_counts = aggregate(
        numbered_headers,
        [*partition_columns, "try_cast(journal_sequence_number AS bigint) AS number"],
        entries="count(DISTINCT journal_entry_id)",
    )
    findings_expr = """stack(2,
        number - previous.number > 1, 'gap', previous.number + 1, number - 1, 0L,
        entries > 1, 'reused', number, number, entries
    ) AS (is_found, finding, first_number, last_number, entry_count)"""
    return (
        with_previous_row(sequence_counts, partition_columns, ["number"])
        .selectExpr(*partition_columns, findings_expr)
        .filter("is_found")
        .drop("is_found")
    )
