"""Cash flow statement and payment-to-bill matching."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallymill.functions.amounts import sum_or_zero
from tallymill.functions.dates import ACCOUNTING_MONTH
from tallymill.functions.keys import listed, text_literal
from tallymill.operators.frames import aggregate
from tallymill.operators.ordered import forward_fill, with_running_total

_COMPANY_KEY = ["source_relation", "company_id", "ledger_currency_id"]
_CASH_FLOW_TYPES = ("operating", "investing", "financing")


def cash_flow_statement(
    ledger: DataFrame, prefixes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute opening cash, flows by category and closing cash per company and month.

    ``prefixes`` maps ``cash``, ``investing`` and ``financing`` to account code prefixes. All other
    accounts are operating. Only entries and months with a cash line are included, and inflows are
    positive. The residual from unbalanced entries is reported as ``unexplained``.
    """
    when_clauses = (
        f"WHEN startswith(ledger_account_code, {text_literal(prefix)}) THEN '{category}'"
        for category in ("cash", *_CASH_FLOW_TYPES)
        for prefix in prefixes.get(category, ())
    )
    classified_lines = ledger.filter("accounting_date IS NOT NULL").selectExpr(
        "*",
        f"CASE {' '.join(when_clauses)} ELSE 'operating' END AS kind",
        f"{ACCOUNTING_MONTH} AS month",
    )
    entry_totals = aggregate(
        classified_lines,
        ["journal_entry_id", *_COMPANY_KEY, "month"],
        net_cash_flow="sum(ledger_net_amount) FILTER (WHERE kind = 'cash')",
        **{
            category: sum_or_zero("-ledger_net_amount", f"kind = '{category}'")
            for category in _CASH_FLOW_TYPES
        },
    )
    monthly_totals = aggregate(
        entry_totals.filter("net_cash_flow IS NOT NULL"),
        [*_COMPANY_KEY, "month"],
        **{name: f"sum({name})" for name in (*_CASH_FLOW_TYPES, "net_cash_flow")},
    )
    closing_cash_expr = (
        f"sum(net_cash_flow) OVER (PARTITION BY {listed(_COMPANY_KEY)} ORDER BY month)"
    )
    return monthly_totals.selectExpr(
        *_COMPANY_KEY,
        "month",
        f"{closing_cash_expr} - net_cash_flow AS opening_cash",
        *_CASH_FLOW_TYPES,
        f"net_cash_flow - ({' + '.join(_CASH_FLOW_TYPES)}) AS unexplained",
        "net_cash_flow",
        f"{closing_cash_expr} AS closing_cash",
    )


def match_payments_to_bills(
    ledger: DataFrame, receivables_code: str, payables_code: str
) -> DataFrame:
    """Allocate payments to bills with the same reference in FIFO order.

    Any unmatched remainder of a bill or payment gets a row with a null counterpart, as does any
    item without a reference. Running totals turn each reference's bills into consecutive
    intervals, and likewise its payments. Each segment between two interval boundaries becomes one
    row. This avoids a self-join and never collects a reference into a single task, regardless of
    how many items it has.
    """
    receivables_literal = text_literal(receivables_code)
    payables_literal = text_literal(payables_code)
    company_keys = ["source_relation", "company_id", "ledger_currency_id"]
    reference_keys = [*company_keys, "ledger_account_code", "external_reference_id"]
    net_amounts = aggregate(
        ledger.filter(
            f"ledger_account_code IN ({receivables_literal}, {payables_literal})"
        ),
        ["journal_entry_id", *reference_keys, "accounting_date"],
        net="sum(ledger_net_amount)",
    )
    items = net_amounts.filter("net <> 0 AND accounting_date IS NOT NULL").selectExpr(
        "*",
        "abs(net) AS size",
        f"(net > 0) = (ledger_account_code = {receivables_literal}) AS is_bill",
        "if(external_reference_id <> '', NULL, journal_entry_id) AS alone",
    )
    partition_keys = [*reference_keys, "alone"]
    intervals = with_running_total(
        items,
        [*partition_keys, "is_bill"],
        ["accounting_date", "journal_entry_id"],
        "size",
        "ends_at",
    )
    item_struct = "struct(journal_entry_id AS id, accounting_date AS day, ends_at)"
    endpoints = intervals.selectExpr(
        *partition_keys,
        "is_bill",
        f"stack(2, ends_at - size, {item_struct}, ends_at, NULL) AS (point, starting)",
    )
    boundaries = aggregate(
        endpoints,
        [*partition_keys, "point"],
        bill="max(starting) FILTER (WHERE is_bill)",
        payment="max(starting) FILTER (WHERE NOT is_bill)",
    )
    segments = forward_fill(
        boundaries, partition_keys, ["point"], ["bill", "payment"]
    ).selectExpr(
        *reference_keys,
        "point",
        *(
            f"if({side}.ends_at > point, {side}, NULL) AS {side}"
            for side in ("bill", "payment")
        ),
    )
    return segments.filter("coalesce(bill, payment) IS NOT NULL").selectExpr(
        *reference_keys,
        "bill.id AS bill_entry_id",
        "payment.id AS payment_entry_id",
        "least(bill.ends_at, payment.ends_at) - point AS amount",
        "datediff(payment.day, bill.day) AS days_to_pay",
    )
