"""Cluster entries into a small set of readable patterns, such as ``Dr expense / Cr 20110``.

Uses attribute-oriented induction (Han, Cai and Cercone, 1992): start with each entry's most
specific pattern, then generalize the patterns that fall below the minimum support.
"""

from pyspark.sql import DataFrame

from tallymill.functions.accounts import ACCOUNT_CLASS
from tallymill.functions.keys import surrogate_key
from tallymill.layout import ENTRY_KEY
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import join_lookup
from tallymill.session import materialize

_DEBIT_CREDIT_COLUMNS = [
    "debit_account",
    "debit_class",
    "credit_account",
    "credit_class",
]

# Debit and credit column pairs that define a pattern, from most to least specific.
_GENERALIZATION_LEVELS = [
    ("debit_account", "credit_account"),
    ("debit_class", "credit_account"),
    ("debit_account", "credit_class"),
    ("debit_class", "credit_class"),
]


def cluster_posting_patterns(
    ledger: DataFrame, min_share: float = 0.01, min_entries: int = 5
) -> DataFrame:
    """Return each entry with its ``pattern`` and the number of entries in that pattern.

    A pattern is recurring if it covers at least ``min_share`` of the connection's entries and at
    least ``min_entries``. Entries with no recurring pattern even at account class level have
    ``is_recurring`` set to false and should be reviewed individually.
    """
    entries = materialize(_get_dominant_accounts(ledger), "main-accounts")
    pair_counts = aggregate(
        entries, ["source_relation", *_DEBIT_CREDIT_COLUMNS], entries="count(*)"
    )
    patterns = materialize(
        _generalize_account_pairs(pair_counts, min_share, min_entries), "patterns"
    )
    return join_lookup(
        entries, patterns, *_DEBIT_CREDIT_COLUMNS, how="inner"
    ).selectExpr(
        "source_relation",
        "journal_entry_id",
        "pattern_id",
        "pattern",
        "pattern_size",
        "is_recurring",
        "debit_account AS main_debit_account",
        "credit_account AS main_credit_account",
    )


def _get_dominant_accounts(ledger: DataFrame) -> DataFrame:
    """Return the account and account class of each entry's largest net debit and net credit."""
    account_exprs = [
        "coalesce(ledger_account_code, 'uncoded') AS code",
        f"{ACCOUNT_CLASS} AS class",
    ]
    net_amounts = aggregate(
        ledger, [*ENTRY_KEY, *account_exprs], net="sum(ledger_net_amount)"
    )
    dominant = {
        "debit": "max(if(net > 0, struct(net, code, class), NULL))",
        "credit": "min(if(net < 0, struct(net, code, class), NULL))",
    }
    return aggregate(
        net_amounts,
        ENTRY_KEY,
        **{
            f"{side}_account": f"coalesce({expr}.code, 'nothing')"
            for side, expr in dominant.items()
        },
        **{
            f"{side}_class": f"coalesce({expr}.class, 'nothing')"
            for side, expr in dominant.items()
        },
    )


def _generalize_account_pairs(
    pair_counts: DataFrame, min_share: float, min_entries: int
) -> DataFrame:
    """Assign each account pair the most specific pattern that meets the minimum support.

    There is one row per pair, so window partition size is bounded by the chart of accounts.
    """
    total_entries = "sum(entries) OVER (PARTITION BY source_relation)"
    min_support = f"greatest({min_share} * {total_entries}, {min_entries})"
    base_cols = [*pair_counts.columns, "enough"]
    df = pair_counts.selectExpr(
        "*", f"{min_support} AS enough", "string(NULL) AS pattern"
    )
    for debit, credit in _GENERALIZATION_LEVELS:
        pattern_expr = f"concat('Dr ', {debit}, ' / Cr ', {credit})"
        window = f"OVER (PARTITION BY source_relation, {debit}, {credit})"
        is_recurring = f"sum(if(pattern IS NULL, entries, 0)) {window} >= enough"
        df = df.selectExpr(
            *base_cols,
            f"coalesce(pattern, if({is_recurring}, {pattern_expr}, NULL)) AS pattern",
        )
    pattern_size = "sum(entries) OVER (PARTITION BY source_relation, pattern)"
    return df.selectExpr(
        *base_cols, f"coalesce(pattern, {pattern_expr}) AS pattern"
    ).selectExpr(
        "source_relation",
        *_DEBIT_CREDIT_COLUMNS,
        f"{surrogate_key(['source_relation', 'pattern'])} AS pattern_id",
        "pattern",
        f"{pattern_size} AS pattern_size",
        f"{pattern_size} >= enough AS is_recurring",
    )
