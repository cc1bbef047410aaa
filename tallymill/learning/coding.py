"""Suggest account codes and cost centers for journal lines based on historical postings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, expr, lit, regexp_extract_all

from tallymill.functions.accounts import has_account_class
from tallymill.functions.dates import day
from tallymill.layout import LINE_KEY
from tallymill.learning.rules import (
    FALLBACK_FEATURE,
    apply_rules,
    feature_expr,
    learn_rules,
)
from tallymill.reports import tags
from tallymill.session import materialize
from tallymill.settings import COST_CENTER, tag_column
from tallymill.sources.books import Books

_LINE_KEY = ["source_relation", "journal_entry_id", "journal_entry_line_index"]

# Tokenize memos into words. Invoice numbers, dates and punctuation are noise.
_WORD_PATTERN = r"\p{L}+"


def suggest_account_codes(ledger: DataFrame, since: date) -> DataFrame:
    """Suggest an account for each line dated on or after ``since``, training on earlier lines.

    Features come from the memos, journal source, company and amount. The line's own account is
    excluded, so a high-confidence suggestion that differs from the booked code suggests miscoding.
    """
    inputs = ledger.filter("accounting_date IS NOT NULL").selectExpr(
        *_LINE_KEY,
        f"accounting_date < {day(since)} AS is_history",
        "ledger_account_code AS booked_code",
        "journal_entry_line_memo",
        "company_id",
        "double(net_amount) AS amount",
        f"{feature_expr('source and side', 'journal_source_id', 'net_amount >= 0')} AS posting",
        "xxhash64(lower(journal_entry_memo)) AS entry_memo",
    )
    inputs = materialize(inputs, "coded-lines").withColumn(
        "words", _extract_distinct_words("journal_entry_line_memo")
    )
    line_features = [
        feature_expr("memo", "posting", "words"),
        feature_expr("entry memo", "posting", "entry_memo"),
        feature_expr("size", "posting", "company_id", "floor(log10(abs(amount) + 1))"),
        "posting",
        feature_expr("connection"),
        FALLBACK_FEATURE,
    ]
    word_features = f"transform(words, word -> {feature_expr('word', 'word')})"
    lines = inputs.selectExpr(
        "*", f"concat(array({', '.join(line_features)}), {word_features}) AS clues"
    )
    train_df = lines.filter("is_history AND booked_code IS NOT NULL")
    rules = learn_rules(train_df.withColumnRenamed("booked_code", "label"))
    inference_df = lines.filter("NOT is_history")
    return apply_rules(inference_df, rules, [*LINE_KEY, "booked_code"]).selectExpr(
        *_LINE_KEY, "booked_code", "label AS suggested_code", "confidence"
    )


def _extract_distinct_words(memo_col: str) -> Column:
    text = expr(f"lower(coalesce({memo_col}, ''))")
    return array_distinct(regexp_extract_all(text, lit(_WORD_PATTERN), 0))


def suggest_cost_centers(ledger: DataFrame, books: Books, since: date) -> DataFrame:
    """Suggest a cost center for each expense line that is untagged or dated on or after ``since``.

    Trains on earlier lines with exactly one cost center, using company, account and source.
    """
    cost_centers = tags.pivot_tags_single_value(
        books.staged("journal_entry_line_worktag"),
        tags.build_tag_lookup(books),
        LINE_KEY,
        [COST_CENTER],
    )
    expenses = ledger.filter(
        f"accounting_date IS NOT NULL AND {has_account_class('expense')}"
    )
    company = "coalesce(line_company_id, company_id)"
    features = [
        feature_expr(
            "account and source", company, "ledger_account_code", "journal_source_id"
        ),
        feature_expr("account", company, "ledger_account_code"),
        feature_expr("company", company),
        feature_expr("connection"),
    ]
    label_col = tag_column(COST_CENTER)
    lines = tags.attach_tags(expenses, cost_centers, LINE_KEY).selectExpr(
        *_LINE_KEY,
        f"{label_col} AS booked_cost_center",
        f"accounting_date < {day(since)} AND {label_col} IS NOT NULL AS is_example",
        f"array({', '.join(features)}) AS clues",
    )
    lines = materialize(lines, "expense-lines")
    rules = learn_rules(
        lines.filter("is_example").withColumnRenamed("booked_cost_center", "label")
    )
    predictions = apply_rules(
        lines.filter("NOT is_example"), rules, [*LINE_KEY, "booked_cost_center"]
    )
    return predictions.selectExpr(
        *_LINE_KEY, "booked_cost_center", "label AS suggested_cost_center"
    )
