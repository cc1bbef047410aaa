"""Forecast monthly spend as a company's level times its connection's trend and seasonality.

Individual companies are too noisy to estimate seasonality, and one large bill would skew a mean.
Trend and seasonality are therefore pooled across companies with regular spend, and levels damp
outliers. All history is used, with exponentially decaying weights. The first forecast month is 0.
"""

from datetime import date

from pyspark.sql import DataFrame

from tallymill.analyses.spend import spend_lines
from tallymill.functions.dates import ACCOUNTING_MONTH, day
from tallymill.functions.keys import listed
from tallymill.functions.windows import WHOLE_PARTITION
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import join_lookup
from tallymill.session import materialize

_SERIES_KEY = ["source_relation", "company_id", "ledger_currency_id"]

# Shorter series are zero-padded to this many months.
_MIN_HISTORY_MONTHS = 6

# Caps on the ratio of monthly spend to the series level, and on year-over-year growth.
_MAX_MULTIPLE = 3
_MAX_GROWTH = 2

# Fraction of a month's deviation beyond the quartiles that contributes to the level.
_OUTLIER_DAMPING = 0.05


def forecast_monthly_spend(
    ledger: DataFrame, start: date, months: int = 6, half_life_months: float = 18
) -> DataFrame:
    """Forecast monthly spend from ``start``, alongside actual and prior-year spend.

    The model is fitted only on lines dated before ``start``. A month's weight halves every
    ``half_life_months``.
    """
    first_month = day(start.replace(day=1))
    lines = spend_lines(ledger).dropna(subset=[*_SERIES_KEY, "accounting_date"])
    monthly = aggregate(
        lines,
        [
            *_SERIES_KEY,
            f"int(months_between({ACCOUNTING_MONTH}, {first_month})) AS step",
        ],
        spend="sum(ledger_net_amount)",
    )
    series = aggregate(
        monthly,
        _SERIES_KEY,
        first_step="min(step)",
        spend="map_from_entries(collect_list(struct(step, spend)))",
    )
    series = materialize(series.filter("first_step < 0"), "monthly-spend")
    history = series.selectExpr(
        "*", f"explode(sequence(least(first_step, -{_MIN_HISTORY_MONTHS}), -1)) AS past"
    ).selectExpr("*", f"pow(2, past / {half_life_months}) AS weight")

    with_factors = join_lookup(history, _estimate_growth_and_seasonality(history))
    return (
        _with_level(
            with_factors, f"{_spend_at_step('past')} / {_trend_seasonal_factor('past')}"
        )
        .filter("past = -1")
        .selectExpr("*", f"explode(sequence(0, {months - 1})) AS step")
        .selectExpr(
            *_SERIES_KEY,
            f"add_months({first_month}, step) AS month",
            f"{_spend_at_step('step')} AS actual_spend",
            f"{_spend_at_step('step - 12')} AS last_year_spend",
            f"round(level * {_trend_seasonal_factor('step')}, 2) AS forecast_spend",
        )
    )


def _spend_at_step(step: str) -> str:
    return f"coalesce(double(try_element_at(spend, {step})), 0)"


def _trend_seasonal_factor(step: str) -> str:
    return f"coalesce(pow(growth, {step} / 12) * season[pmod({step}, 12)], 1)"


def _weighted_mean(value_expr: str, window: str) -> str:
    total_weight = f"sum(if({value_expr} IS NULL, 0, weight)) {window}"
    return f"try_divide(sum(weight * {value_expr}) {window}, {total_weight})"


def _with_level(history: DataFrame, value_expr: str) -> DataFrame:
    """Add per-series weighted quartiles (``low``, ``high``) and outlier-damped mean (``level``)."""
    by_value = f"PARTITION BY {listed(_SERIES_KEY)} ORDER BY value, past"
    full_window = f"OVER ({by_value} {WHOLE_PARTITION})"
    winsorized = "greatest(low, least(high, value))"
    damped = f"({winsorized} + {_OUTLIER_DAMPING} * (value - {winsorized}))"
    return (
        history.selectExpr("*", f"{value_expr} AS value")
        .selectExpr(
            "*", f"sum(weight) OVER ({by_value}) / sum(weight) {full_window} AS rank"
        )
        .selectExpr(
            "*",
            f"min(if(rank > 0.25, value, NULL)) {full_window} AS low",
            f"min(if(rank >= 0.75, value, NULL)) {full_window} AS high",
        )
        .selectExpr("*", f"{_weighted_mean(damped, full_window)} AS level")
    )


def _estimate_growth_and_seasonality(history: DataFrame) -> DataFrame:
    """Estimate annual ``growth`` and 12 ``season`` factors per connection from regular spenders.

    Requires two years of history. Seasonal factors shrink to 1 as year-over-year correlation falls.
    """
    regular_series = _with_level(
        history.filter("first_step <= -24"), _spend_at_step("past")
    ).filter("low > 0")
    level_ratio = f"greatest(0.01, least({_MAX_MULTIPLE}, try_divide(value, level)))"
    pooled = aggregate(
        regular_series,
        ["source_relation", "past", "weight"],
        typical=f"double(avg(CAST({level_ratio} AS decimal(9,6))))",
    )

    by_time = "PARTITION BY source_relation ORDER BY past"
    full_window = f"OVER ({by_time} {WHOLE_PARTITION})"
    by_month = "PARTITION BY source_relation, pmod(past, 12) ORDER BY past"
    month_window = f"OVER ({by_month} {WHOLE_PARTITION})"
    yoy_growth = f"{_weighted_mean('later', full_window)} / {_weighted_mean('earlier', full_window)}"
    stddev_product = (
        f"stddev_pop(earlier) {full_window} * stddev_pop(later) {full_window}"
    )
    detrended = "(typical / pow(growth, past / 12))"
    monthly_factors = (
        pooled.selectExpr("*", f"lag(typical, 12) OVER ({by_time}) AS earlier")
        .selectExpr("*", "if(earlier IS NULL, NULL, typical) AS later")
        .selectExpr(
            "*",
            f"greatest(1 / {_MAX_GROWTH}, least({_MAX_GROWTH}, {yoy_growth})) AS growth",
            f"greatest(try_divide(covar_pop(earlier, later) {full_window}, {stddev_product}), 0) AS agreement",
        )
        .selectExpr("*", f"{_weighted_mean(detrended, month_window)} AS factor")
    )
    seasonal_profiles = aggregate(
        monthly_factors.filter("past >= -12"),
        ["source_relation", "growth", "agreement"],
        factors="sort_array(collect_list(struct(past, factor))).factor",
    )
    mean_factor = "reduce(factors, 0D, (sum, each) -> sum + each) / 12"
    shrunk_factor = (
        f"1 + (factor / ({mean_factor}) - 1) * 2 * agreement / (1 + agreement)"
    )
    return seasonal_profiles.selectExpr(
        "source_relation",
        "growth",
        f"transform(factors, factor -> {shrunk_factor}) AS season",
    )
