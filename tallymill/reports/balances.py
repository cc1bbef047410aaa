"""Monthly balances per company, account and ledger currency, carried through quiet months."""

from pyspark.sql import DataFrame

from tallymill.functions.dates import ACCOUNTING_MONTH, months_spanning
from tallymill.functions.keys import blank_as_null, listed, surrogate_key
from tallymill.functions.windows import WHOLE_PARTITION
from tallymill.layout import SERIES_KEY
from tallymill.operators.frames import aggregate
from tallymill.reports.ledger import get_posted_lines, with_account
from tallymill.session import materialize
from tallymill.sources.books import Books

# Expressions that group ledger lines into series. Empty ids are treated as null.
SERIES_KEY_EXPRS = ["source_relation", *map(blank_as_null, SERIES_KEY[1:])]

BALANCE_KEY = [*SERIES_KEY, "period_first_day"]

# Series columns in report order. The currency code is present only with a currency table.
_SERIES_COLUMNS = [
    "company_id",
    "company_name",
    "ledger_account_id",
    "ledger_account_code",
    "ledger_account_name",
    "ledger_account_type",
    "ledger_currency_id",
    "ledger_currency_code",
]


def ledger_by_period(ledger: DataFrame) -> DataFrame:
    """Return one balance row per series and calendar month in the ledger's date range.

    The lines are scanned once. All later steps use the materialized monthly totals.
    """
    return compute_monthly_balances(
        materialize(monthly_activity(ledger), "monthly-activity")
    )


def build_balances_from_books(books: Books) -> DataFrame:
    """Build monthly balances directly from the books, joining account labels after aggregation."""
    activity = monthly_activity(get_posted_lines(books, company=True, ledger=True))
    return compute_monthly_balances(
        materialize(with_account(activity, books), "monthly-activity")
    )


def monthly_activity(ledger: DataFrame) -> DataFrame:
    """Sum the net change by series, labels and active month. Undated lines get a null month.

    Label columns missing from the ledger are omitted here and in the balances.
    """
    return aggregate(
        ledger,
        [
            *SERIES_KEY_EXPRS,
            *_get_label_columns(ledger),
            f"{ACCOUNTING_MONTH} AS period_first_day",
        ],
        period_net_change="sum(ledger_net_amount)",
    )


def aggregate_monthly_activity(activity: DataFrame) -> DataFrame:
    """Aggregate dated activity by series and month. Labels that vary within a group become null."""
    label_exprs = {
        label: f"if(count({label}) = count(*) AND min({label}) = max({label}), max({label}), NULL)"
        for label in _get_label_columns(activity)
    }
    dated_activity = activity.filter("period_first_day IS NOT NULL")
    return aggregate(
        dated_activity,
        BALANCE_KEY,
        **label_exprs,
        period_net_change="sum(period_net_change)",
    )


def get_month_range(activity: DataFrame) -> DataFrame:
    """Return one row with the ``first_month`` and ``last_month`` of activity across all series."""
    return aggregate(
        activity,
        [],
        first_month="min(period_first_day)",
        last_month="max(period_first_day)",
    )


def build_month_spine(activity: DataFrame) -> DataFrame:
    """Build a date spine of the months covered by the balances, indexed from 1."""
    months_expr = months_spanning("first_month", "last_month")
    return (
        get_month_range(activity)
        .selectExpr(f"posexplode({months_expr}) AS (position, period_first_day)")
        .selectExpr(
            "trunc(period_first_day, 'year') AS date_year",
            "period_first_day",
            "last_day(period_first_day) AS period_last_day",
            "position + 1 AS period_index",
        )
    )


def compute_monthly_balances(activity: DataFrame) -> DataFrame:
    """Compute beginning and ending balances for every month from materialized monthly activity.

    Balances start at 0 and never reset, as the source has no reliable way to tell which accounts
    close at year end. Each active month is exploded to fill the inactive months after it, so the
    dense grid is generated after the last shuffle and is never joined or sorted.
    """
    columns = [name for name in _SERIES_COLUMNS if name in activity.columns]
    months = _compute_running_balances(activity).selectExpr(
        "*", f"explode({months_spanning('from_month', 'to_month')}) AS period_first_day"
    )
    net_change = "if(period_first_day = active_month, change, 0)"
    ending_balance = "if(period_first_day >= active_month, balance, 0)"
    return months.selectExpr(
        "source_relation",
        f"{surrogate_key(BALANCE_KEY)} AS general_ledger_by_period_id",
        *columns,
        "trunc(period_first_day, 'year') AS date_year",
        "period_first_day",
        "last_day(period_first_day) AS period_last_day",
        f"{net_change} AS period_net_change",
        f"{ending_balance} - {net_change} AS period_beginning_balance",
        f"{ending_balance} AS period_ending_balance",
    )


def _compute_running_balances(activity: DataFrame) -> DataFrame:
    """Return the net change, running balance and month range to fill per series and active month.

    Undated activity counts as a change of 0 in the first month, which keeps its series in the
    report. A label is set to null unless it is the same on every line of the series.
    """
    labels = _get_label_columns(activity)
    month_range = (
        get_month_range(activity).selectExpr("struct(first_month, last_month)").scalar()
    )
    dated_activity = (
        activity.withColumn("span", month_range)
        .filter("span.first_month IS NOT NULL")
        .selectExpr(
            *SERIES_KEY,
            *labels,
            "span",
            "coalesce(period_first_day, span.first_month) AS active_month",
            "if(period_first_day IS NULL, 0, period_net_change) AS amount",
        )
    )
    window_spec = f"PARTITION BY {listed(SERIES_KEY)} ORDER BY active_month"
    full_window = f"OVER ({window_spec} {WHOLE_PARTITION})"

    def null_if_inconsistent(label: str) -> str:
        no_nulls = f"count({label}) {full_window} = count(*) {full_window}"
        return f"if({no_nulls} AND min({label}) {full_window} = max({label}) {full_window}, {label}, NULL)"

    is_first_month = f"active_month = min(active_month) {full_window}"
    fill_end_month = f"add_months(lead(active_month) OVER ({window_spec}), -1)"
    running_balances = dated_activity.selectExpr(
        *SERIES_KEY,
        *(f"{null_if_inconsistent(label)} AS {label}" for label in labels),
        "active_month",
        f"sum(amount) OVER ({window_spec} RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS change",
        f"sum(amount) OVER ({window_spec}) AS balance",
        f"if({is_first_month}, span.first_month, active_month) AS from_month",
        f"coalesce({fill_end_month}, span.last_month) AS to_month",
    )
    # Deduplicate each month: on all but its last row, lead() returns the same month,
    # so to_month falls before active_month.
    return running_balances.filter("to_month >= active_month")


def _get_label_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in _SERIES_COLUMNS
        if name in df.columns and name not in SERIES_KEY
    ]
