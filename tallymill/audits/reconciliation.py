"""Reconciliation of stored reports against their source detail.

Expected amounts always come from the detail, never from the report under test. Both sides are
unioned and aggregated once, which is equivalent to a null-safe full outer join.
"""

from decimal import Decimal

from pyspark.sql import DataFrame

from tallymill.audits.recount import recompute_actuals, recompute_budget
from tallymill.functions.amounts import CENT
from tallymill.functions.dates import ACCOUNTING_MONTH
from tallymill.functions.keys import quoted
from tallymill.layout import BUDGET_KEY
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.reports.balances import BALANCE_KEY, SERIES_KEY_EXPRS
from tallymill.reports.ledger import get_posted_lines
from tallymill.settings import tag_columns
from tallymill.sources.books import Books

# Failure reasons. Alerting rules match on these strings.
ROLLUP_WITHOUT_DETAIL = "month in rollup with no detail and a non-zero net change"
DETAIL_WITHOUT_ROLLUP = "month has detail but is missing from the rollup"
ROLLUP_MISMATCH = "rollup does not match the detail sum"
ONLY_IN_SOURCE = "combination exists in the source but not in the model"
ONLY_IN_REPORT = "combination exists in the model but not in the source"
BUDGET_MISMATCH = "budget does not match the plan lines"
ACTUALS_MISMATCH = "actuals do not match the general ledger"


def reconcile_periods(
    ledger: DataFrame, balances: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return the series and months where monthly balances do not match the general ledger.

    Zero-filled months with no activity pass. Lines without an accounting date are reported with
    a null month.
    """
    detail = ledger.selectExpr(
        *SERIES_KEY_EXPRS,
        f"{ACCOUNTING_MONTH} AS period_first_day",
        "ledger_net_amount",
    )
    monthly_totals = aggregate(
        union_by_name([detail, balances.selectExpr(*BALANCE_KEY, "period_net_change")]),
        BALANCE_KEY,
        detail_net_change="sum(ledger_net_amount)",
        period_net_change="sum(period_net_change)",
    )
    return _filter_failures(
        monthly_totals,
        {
            ROLLUP_WITHOUT_DETAIL: "detail_net_change IS NULL AND period_net_change <> 0",
            DETAIL_WITHOUT_ROLLUP: "period_net_change IS NULL",
            ROLLUP_MISMATCH: f"abs(detail_net_change - period_net_change) > {tolerance}",
        },
    )


def reconcile_budget(
    books: Books,
    report: DataFrame,
    ledger: DataFrame | None = None,
    tolerance: Decimal = CENT,
) -> DataFrame:
    """Return the keys where a budget report does not match the plan lines or ledger lines.

    Tags, periods and totals are recomputed independently of the report's code. ``ledger``
    defaults to the posted lines in ``books``.
    """
    key_columns = [*BUDGET_KEY, *tag_columns(books.settings.budget_tag_types)]
    key_exprs = list(map(quoted, key_columns))
    ledger = get_posted_lines(books, ledger=True) if ledger is None else ledger
    detail = union_by_name([recompute_budget(books), recompute_actuals(books, ledger)])
    expected = detail.selectExpr(
        *key_exprs,
        "coalesce(source_budget_amount, 0) AS source_budget_amount",
        "coalesce(source_actual_amount, 0) AS source_actual_amount",
    )
    amount_columns = (
        "source_budget_amount",
        "budget_amount",
        "source_actual_amount",
        "actual_amount",
    )
    totals = aggregate(
        union_by_name(
            [expected, report.selectExpr(*key_exprs, "budget_amount", "actual_amount")]
        ),
        key_columns,
        **{name: f"sum({name})" for name in amount_columns},
    )
    return _filter_failures(
        totals,
        {
            ONLY_IN_SOURCE: "budget_amount IS NULL",
            ONLY_IN_REPORT: "source_budget_amount IS NULL",
            BUDGET_MISMATCH: f"abs(source_budget_amount - budget_amount) > {tolerance}",
            ACTUALS_MISMATCH: f"abs(source_actual_amount - actual_amount) > {tolerance}",
        },
    )


def _filter_failures(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Return rows that meet any failure condition, with the first matching ``failure_reason``."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    with_reason = df.selectExpr("*", f"CASE {cases} END AS failure_reason")
    return with_reason.filter("failure_reason IS NOT NULL")
