"""Monetary SQL expressions. Amounts are exact decimals internally, so row order never affects totals."""

from decimal import Decimal

# Staging casts amounts to this type, rounding half away from zero. NaN and absolute values of
# 10^15 or more cannot be represented and become null.
MONEY_TYPE = "decimal(19,4)"

# Differences of up to one cent are treated as rounding error and not reported.
CENT = Decimal("0.01")


def signed_amount(debit: str, credit: str) -> str:
    """Return debit minus credit, treating nulls as 0."""
    return f"coalesce({debit}, 0) - coalesce({credit}, 0)"


def sum_or_zero(amount: str, condition: str | None = None) -> str:
    """Return the sum of ``amount``, optionally filtered by ``condition``, or 0 if the sum is null."""
    filter_clause = f" FILTER (WHERE {condition})" if condition else ""
    return f"coalesce(sum({amount}){filter_clause}, 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient as a double, or null if the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def variance(budget: str, actual: str) -> str:
    """Return actual minus budget.

    Debits are positive, so a positive variance is unfavourable for any account.
    """
    return f"{actual} - {budget}"


def variance_ratio(budget: str, actual: str) -> str:
    """Return the variance divided by the absolute budget, or null if the budget is 0."""
    return ratio(variance(budget, actual), f"abs({budget})")


def is_finite(expr: str) -> str:
    """Return a SQL predicate that excludes NaN and infinite values. Spark orders NaN above infinity."""
    return f"abs({expr}) < double('Infinity')"
