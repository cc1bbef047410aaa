"""Approximate monitoring metrics, using bounded-size sketches that merge before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.operators.frames import aggregate


def amount_quantiles(ledger: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of absolute posting amounts per account.

    Each estimate is an observed amount with a relative rank error of at most ``rank_error``.
    """
    account_keys = ["source_relation", "ledger_account_code", "ledger_currency_id"]
    abs_amount_expr = "double(abs(ledger_net_amount))"
    accuracy = round(1 / rank_error)
    quantiles = aggregate(
        ledger.filter("ledger_net_amount <> 0"),
        account_keys,
        line_count="count(*)",
        sizes=f"approx_percentile({abs_amount_expr}, array(0.5, 0.9, 0.99), {accuracy})",
    )
    return quantiles.selectExpr(
        *account_keys,
        "line_count",
        "sizes[0] AS p50",
        "sizes[1] AS p90",
        "sizes[2] AS p99",
    )


def distinct_entries(ledger: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct entries per account and year. Subtotal rows have a null code or year.

    HyperLogLog sketches are built once from the lines and merged for the subtotals. The standard
    error is about ``1.04 / sqrt(2 ** precision)``, or 0.8% by default.
    """
    source_col = "source_relation"
    account_col = "ledger_account_code"
    year_col = "year"
    sketches = aggregate(
        ledger.filter(
            "ledger_account_code IS NOT NULL AND accounting_date IS NOT NULL"
        ),
        [account_col, source_col, "year(accounting_date) AS year"],
        lines="count(*)",
        entries=f"hll_sketch_agg(xxhash64(journal_entry_id), {precision})",
    )
    grouping_sets = [
        [source_col, account_col, year_col],
        [source_col, account_col],
        [source_col, year_col],
        [source_col],
    ]
    return sketches.groupingSets(grouping_sets, source_col, account_col, year_col).agg(
        expr("sum(lines) AS line_count"),
        expr("hll_sketch_estimate(hll_union_agg(entries)) AS entry_estimate"),
    )
