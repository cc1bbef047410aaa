"""Decision list classifier that predicts using the highest-confidence matching rule.

Each rule maps a feature to its most frequent label. Rules are a table, trained by aggregation and
applied with a join, so neither the vocabulary nor the label set has to fit in memory, and the cost
per row is independent of the number of labels. See Yarowsky, "Decision Lists for Lexical
Ambiguity Resolution" (1994).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.keys import value_hash
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import broadcast_if_small
from tallymill.session import materialize

# A feature that any row can include. Its rule is used only when no other rule matches.
FALLBACK_FEATURE = "0L"

# Z-score for the Wilson lower bound on a rule's precision.
_WILSON_Z = 1.0

# With a plain explode, Spark would evaluate the features twice to filter out empty arrays.
_EXPLODE_FEATURES = "explode_outer(clues) AS clue"


def feature_expr(name: str, *expressions: str) -> str:
    """Return SQL that hashes the expressions into a feature id scoped by name and connection."""
    return value_hash(["source_relation", *expressions], seed=name)


def learn_rules(train_df: DataFrame) -> DataFrame:
    """Return the most frequent ``label`` and its ``confidence`` for each feature in ``clues``.

    Confidence is the Wilson lower bound on precision, so 2 correct out of 2 scores lower than
    90 out of 100.
    """
    label_counts = aggregate(
        train_df.selectExpr(_EXPLODE_FEATURES, "label"),
        ["clue", "label"],
        hits="count(*)",
    )
    top_labels = aggregate(
        label_counts, ["clue"], best="max(struct(hits, label))", seen="sum(hits)"
    )
    z = f"{_WILSON_Z}D"
    margin = f"{z} * sqrt(best.hits * (1 - best.hits / seen) + {z} * {z} / 4)"
    lower_bound = f"(best.hits + {z} * {z} / 2 - {margin}) / (seen + {z} * {z})"
    rules = top_labels.selectExpr(
        "clue",
        "best.label",
        f"if(clue = {FALLBACK_FEATURE}, 0, {lower_bound}) AS confidence",
    )
    # Pack priority into one bigint to compare it without a sort. The feature's low bits break ties.
    priority = "shiftleft(bigint(confidence * 1e6), 40) + pmod(clue, shiftleft(1L, 40))"
    return materialize(rules.selectExpr("*", f"{priority} AS priority"), "rules")


def apply_rules(df: DataFrame, rules: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each row's ``key_cols`` with the ``label`` and ``confidence`` of its best rule.

    If no rule matches any feature in the row's ``clues``, the label is null and confidence is 0.
    """
    rules = broadcast_if_small(rules)
    matches = df.selectExpr(*key_cols, _EXPLODE_FEATURES).join(rules, "clue", "left")
    best_matches = aggregate(matches, key_cols, clue="max_by(clue, priority)")
    return best_matches.join(rules, "clue", "left").selectExpr(
        *key_cols, "label", "coalesce(confidence, 0) AS confidence"
    )
