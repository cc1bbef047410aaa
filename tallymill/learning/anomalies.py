"""Rank journal entries by anomaly score.

Uses a histogram-based outlier score (Goldstein and Dengel, 2012). Each feature is scored in bits by
the rarity of its value within its context, and the feature scores are summed. The highest-scoring
feature tells an auditor what to review.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tallymill.functions.dates import time_bucket, utc_date
from tallymill.layout import ENTRY_KEY
from tallymill.learning.rules import feature_expr
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.ordered import with_running_total
from tallymill.session import materialize


@dataclass(frozen=True)
class AnomalyFeature:
    """SQL expressions for a low-cardinality ``value`` and the ``context`` it is scored within."""

    context: Sequence[str]
    value: Sequence[str]


def _log2_bucket(expr: str) -> str:
    return f"int(sign({expr}) * ceil(log2(abs({expr}) + 1)))"


_HEADER_COLUMNS = [
    "created_at",
    "accounting_date",
    "company_id",
    "journal_source_id",
    "ledger_currency_id",
]
_CREATED_DATE = utc_date("created_at")

LINE_FEATURES = {
    "account": AnomalyFeature(
        ["journal_source_id"], ["ledger_account_code", "sign(ledger_net_amount)"]
    ),
    "amount": AnomalyFeature(
        ["ledger_account_code", "ledger_currency_id"],
        [_log2_bucket("abs(ledger_net_amount)")],
    ),
}
ENTRY_FEATURES = {
    "source": AnomalyFeature(["company_id"], ["journal_source_id"]),
    "length": AnomalyFeature(["journal_source_id"], [_log2_bucket("line_count")]),
    "lag": AnomalyFeature(
        ["journal_source_id"],
        [_log2_bucket(f"datediff({_CREATED_DATE}, accounting_date)")],
    ),
    "hour": AnomalyFeature(
        ["journal_source_id"],
        [
            f"weekday({_CREATED_DATE}) >= 5",
            f"pmod({time_bucket('created_at', timedelta(hours=6))}, 4)",
        ],
    ),
}


def score_unusual_entries(headers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each entry's ``score``, per-feature scores and ``audit_rank`` within its connection.

    Rank 1 is the most anomalous. Account and amount scores are the maximum over the entry's lines,
    minus the score expected by chance for that line count. If an entry has several posted headers,
    the most recently created one is used. The length feature surfaces headers with no lines.
    """
    lines = ledger.selectExpr(
        *ENTRY_KEY, *_HEADER_COLUMNS, "ledger_account_code", "ledger_net_amount"
    )
    line_count = "count(ledger_net_amount)"
    entries = aggregate(
        union_by_name(
            [
                _with_anomaly_scores(lines, LINE_FEATURES),
                headers.selectExpr(*ENTRY_KEY, *_HEADER_COLUMNS),
            ]
        ),
        ENTRY_KEY,
        line_count=line_count,
        debit_total="sum(greatest(ledger_net_amount, 0))",
        **{
            name: f"max(struct({', '.join(_HEADER_COLUMNS)})).{name}"
            for name in _HEADER_COLUMNS
        },
        **{
            f"{name}_score": f"round(greatest(max({name}_score) - log2({line_count}), 0), 4)"
            for name in LINE_FEATURES
        },
    )
    features = [*LINE_FEATURES, *ENTRY_FEATURES]
    score_cols = [f"{name}_score" for name in features]
    reasons = ", ".join(
        f"struct({name}_score AS bits, '{name}' AS aspect)" for name in features
    )
    scored = _with_anomaly_scores(entries, ENTRY_FEATURES).selectExpr(
        "source_relation",
        "journal_entry_id",
        *_HEADER_COLUMNS,
        "line_count",
        "debit_total",
        *score_cols,
        f"greatest({reasons}).aspect AS main_reason",
        f"round({' + '.join(score_cols)}, 4) AS score",
    )
    ranked = with_running_total(
        scored.selectExpr("*", "-score AS _descending", "1 AS _one"),
        ["source_relation"],
        ["_descending", "journal_entry_id"],
        "_one",
        "audit_rank",
    )
    return ranked.drop("_descending", "_one")


def _with_anomaly_scores(
    df: DataFrame, features: Mapping[str, AnomalyFeature]
) -> DataFrame:
    """Add ``<feature>_score`` columns: log2(mode count / value count) within each context."""
    df = materialize(df, "scored-rows")
    bin_exprs = {
        name: feature_expr(name, *feature.context, *feature.value)
        for name, feature in features.items()
    }
    bin_structs = ", ".join(
        f"struct({feature_expr(name, *feature.context)} AS context, {bin_exprs[name]} AS _cell)"
        for name, feature in features.items()
    )
    counts = aggregate(
        df.selectExpr(f"inline(array({bin_structs}))"),
        ["context", "_cell"],
        seen="count(*)",
    )
    score_expr = "round(log2(max(seen) OVER (PARTITION BY context) / seen), 4) AS bits"
    bin_scores = broadcast_if_small(
        materialize(counts.selectExpr("_cell", score_expr), "rarity")
    )
    for name, bin_expr in bin_exprs.items():
        joined = df.selectExpr("*", f"{bin_expr} AS _cell").join(bin_scores, "_cell")
        df = joined.drop("_cell").withColumnRenamed("bits", f"{name}_score")
    return df
