"""Model entry points that train on the source tables and return predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.learning import anomalies, coding, forecast, patterns
from tallymill.operators.frames import cast_decimals_to_double
from tallymill.reports.ledger import get_posted_entries, get_posted_lines, with_ledger
from tallymill.sources.books import Source, open_books

# Default cutoff dates between the training and prediction periods.
SUGGEST_FROM = date(2025, 1, 1)
FORECAST_FROM = date(2025, 7, 1)


def suggest_account_codes(
    spark: SparkSession, source: Source, since: date = SUGGEST_FROM
) -> DataFrame:
    """Suggest an account for each recent line from historical postings, to detect miscoding."""
    books = open_books(spark, source, current_versions=True)
    return coding.suggest_account_codes(get_posted_lines(books), since)


def suggest_cost_centers(
    spark: SparkSession, source: Source, since: date = SUGGEST_FROM
) -> DataFrame:
    """Suggest cost centers for untagged and recent expense lines, to match them to budgets."""
    books = open_books(spark, source, current_versions=True)
    return coding.suggest_cost_centers(
        get_posted_lines(books, account=True), books, since
    )


def forecast_monthly_spend(
    spark: SparkSession, source: Source, start: date = FORECAST_FROM, months: int = 6
) -> DataFrame:
    """Return each company's monthly spend forecast alongside the actuals."""
    ledger = get_posted_lines(open_books(spark, source), account=True, ledger=True)
    return forecast.forecast_monthly_spend(ledger, start, months)


def score_unusual_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Rank posted entries by an anomaly score based on accounts, amounts, source and timing."""
    books = open_books(spark, source)
    headers = with_ledger(get_posted_entries(books), books)
    ledger = get_posted_lines(books, ledger=True)
    return cast_decimals_to_double(anomalies.score_unusual_entries(headers, ledger))


def cluster_posting_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster posted entries by their recurring debit and credit patterns."""
    ledger = get_posted_lines(open_books(spark, source), account=True)
    return patterns.cluster_posting_patterns(ledger)
