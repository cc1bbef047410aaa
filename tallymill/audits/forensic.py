"""Forensic audits that flag otherwise valid entries for manual review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tallymill.functions.amounts import ratio
from tallymill.functions.dates import ACCOUNTING_MONTH, months_spanning, utc_date
from tallymill.functions.keys import multiset_fingerprint
from tallymill.functions.windows import WHOLE_PARTITION
from tallymill.layout import ENTRY_KEY, LINE_KEY
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_aggregated,
)
from tallymill.operators.medians import exact_median
from tallymill.operators.ordered import with_previous_row, with_running_total
from tallymill.session import materialize


def late_postings(entries: DataFrame, grace_days: int = 5) -> DataFrame:
    """Compute entry creation lag and late entry counts per company and month.

    An entry is late if it was created more than ``grace_days`` after its accounting month ended.
    """
    group_key = ["source_relation", "company_id", "month"]
    created_date = utc_date("created_at")
    lags = entries.filter(
        "accounting_date IS NOT NULL AND created_at IS NOT NULL"
    ).selectExpr(
        "source_relation",
        "company_id",
        f"{ACCOUNTING_MONTH} AS month",
        f"datediff({created_date}, accounting_date) AS lag_days",
        f"datediff({created_date}, last_day(accounting_date)) > {grace_days} AS is_late",
    )
    # Lags are whole days, so the exact median can be computed from a histogram.
    histogram = aggregate(
        lags, [*group_key, "lag_days"], entries="count(*)", late="count_if(is_late)"
    )
    return aggregate(
        histogram,
        group_key,
        entry_count="sum(entries)",
        late_entries="sum(late)",
        median_lag_days="percentile(lag_days, 0.5, entries)",
        max_lag_days="max(lag_days)",
    )


def entries_changed_after_posting(versions: DataFrame, is_posted: Column) -> DataFrame:
    """Return field-level changes between consecutive header versions since the first posted one.

    A posted entry should be corrected by a reversal and never edited. ``versions`` holds all landed
    headers, so a deletion appears as a change to ``is_deleted`` and a reverted edit appears twice.
    Values are cast to strings, with timestamps in UTC.
    """
    resynced_entries = aggregate(
        versions.withColumn("is_posted", is_posted),
        ENTRY_KEY,
        posted_at="min(synced_at) FILTER (WHERE is_posted AND NOT is_deleted)",
        last_synced="max(synced_at)",
    ).filter("last_synced > posted_at")
    utc_template = (
        "timestampadd(MICROSECOND, unix_micros({}), TIMESTAMP_NTZ '1970-01-01')"
    )
    cast_exprs = {
        name: f"string({utc_template.format(name) if dtype == 'timestamp' else name})"
        for name, dtype in versions.dtypes
        if name not in (*ENTRY_KEY, "synced_at")
    }
    snapshots = (
        join_aggregated(versions, resynced_entries, ENTRY_KEY, "inner")
        .filter("synced_at >= posted_at")
        .selectExpr(
            *ENTRY_KEY,
            "posted_at",
            "synced_at",
            f"array({', '.join(cast_exprs.values())}) AS state",
        )
    )
    version_pairs = with_previous_row(
        snapshots.distinct(), ENTRY_KEY, ["synced_at", "state"]
    )
    stack_args = (
        f"'{name}', previous.state[{i}], state[{i}]"
        for i, name in enumerate(cast_exprs)
    )
    field_values = version_pairs.filter("previous IS NOT NULL").selectExpr(
        "source_relation",
        "journal_entry_id",
        "posted_at",
        "synced_at AS changed_at",
        f"stack({len(cast_exprs)}, {', '.join(stack_args)}) AS (field, old_value, new_value)",
    )
    return field_values.filter("old_value IS DISTINCT FROM new_value")


def _fingerprint_entries(ledger: DataFrame, header_columns: Sequence[str]) -> DataFrame:
    """Compute a ``fingerprint`` of the lines of each dated, non-reversing entry."""
    originals = ledger.filter(
        "accounting_date IS NOT NULL"
        " AND cancel_reverses_journal_entry_id IS NULL"
        " AND functional_reverses_journal_entry_id IS NULL"
    )
    return aggregate(
        originals,
        [*ENTRY_KEY, "accounting_date", *header_columns],
        fingerprint=multiset_fingerprint(
            ["ledger_account_code", "currency_id", "net_amount"]
        ),
        line_count="count(*)",
        moves_money="bool_or(net_amount <> 0)",
    )


def double_booked_entries(ledger: DataFrame, within_days: int = 14) -> DataFrame:
    """Find entries that duplicate a recent entry's external reference and lines under a new id.

    Each entry is compared only with the previous matching entry, avoiding all-pairs comparison.
    The ledger must be built from current versions.
    """
    reference_key = ["company_id", "external_reference_id"]
    entries = _fingerprint_entries(
        ledger.dropna(subset=reference_key), reference_key
    ).drop("moves_money")
    match_key = ["fingerprint", "source_relation", *reference_key]
    candidates = with_previous_row(
        entries, match_key, ["accounting_date", "journal_entry_id"]
    ).selectExpr(
        "source_relation",
        "journal_entry_id",
        *reference_key,
        "accounting_date",
        "previous.journal_entry_id AS earlier_entry_id",
        "datediff(accounting_date, previous.accounting_date) AS days_apart",
        "line_count",
    )
    return candidates.filter(f"days_apart <= {within_days}")


def missing_recurring_entries(ledger: DataFrame, min_months: int = 4) -> DataFrame:
    """Find the months in which a recurring entry is missing.

    An entry is recurring if the same lines were posted in at least ``min_months`` months, and in
    more than half of the months from its first to its last occurrence. The ledger must be built
    from current versions.
    """
    header_columns = ["company_id", "journal_source_id"]
    pattern_key = ["fingerprint", "source_relation", *header_columns]
    pattern_months = aggregate(
        _fingerprint_entries(ledger, header_columns).filter("moves_money"),
        [*pattern_key, f"{ACCOUNTING_MONTH} AS month"],
        earliest="min(struct(accounting_date, journal_entry_id))",
    )
    # Each pattern now has one row per month, so collect_list stays small regardless of entry count.
    patterns = aggregate(
        pattern_months,
        pattern_key,
        earliest="min(earliest)",
        booked="collect_list(month)",
    )
    month_range = months_spanning("array_min(booked)", "array_max(booked)")
    return (
        patterns.filter(f"size(booked) >= {min_months}")
        .selectExpr("*", f"{month_range} AS span")
        .filter("2 * size(booked) > size(span)")
        .selectExpr(
            "source_relation",
            "earliest.journal_entry_id AS first_entry_id",
            *header_columns,
            "explode(array_except(span, booked)) AS missing_month",
            "bigint(size(booked)) AS months_booked",
        )
    )


def first_digit_test(ledger: DataFrame) -> DataFrame:
    """Compare the leading digits of amounts with Benford's law, per company and journal source."""
    group_key = ["source_relation", "company_id", "journal_source_id"]
    digits = ledger.filter("net_amount <> 0").selectExpr(
        *group_key, "int(left(trim(LEADING '-0.' FROM string(net_amount)), 1)) AS digit"
    )
    count_exprs = ", ".join(f"count_if(digit = {digit})" for digit in range(1, 10))
    shares = (
        aggregate(digits, group_key, lines="count(*)", counts=f"array({count_exprs})")
        .selectExpr(*group_key, "lines", "posexplode(counts) AS (position, line_count)")
        .selectExpr(
            *group_key,
            "position + 1 AS digit",
            "line_count",
            "line_count / lines AS observed_share",
            "log10(1 + 1 / (position + 1)) AS expected_share",
        )
    )
    deviation = f"avg(abs(observed_share - expected_share)) OVER (PARTITION BY {', '.join(group_key)})"
    return shares.selectExpr("*", f"{deviation} AS mean_deviation")


def amount_outliers(
    ledger: DataFrame, mad_threshold: int = 20, min_lines: int = 20
) -> DataFrame:
    """Find lines with unusually large absolute amounts for their account and currency.

    Uses the median and median absolute deviation (MAD), which, unlike the mean and standard
    deviation, are robust to the outliers being detected.
    """
    account_columns = ["ledger_account_code", "ledger_currency_id"]
    group_key = [*account_columns, "source_relation"]
    abs_amount = "abs(ledger_net_amount)"
    nonzero_lines = ledger.dropna(subset=account_columns).filter(
        "ledger_net_amount <> 0"
    )
    lines = materialize(
        nonzero_lines.selectExpr(*LINE_KEY, *account_columns, "ledger_net_amount"),
        "line-sizes",
    )

    def join_to_lines(stats: DataFrame) -> DataFrame:
        return lines.join(
            broadcast_if_small(materialize(stats, "yardsticks")), group_key
        )

    medians = (
        exact_median(lines, group_key, abs_amount)
        .filter(f"row_count >= {min_lines}")
        .selectExpr(*group_key, "median AS median_size")
    )
    mad_stats = (
        exact_median(
            join_to_lines(medians),
            [*group_key, "median_size"],
            f"abs({abs_amount} - median_size)",
        )
        .filter("median > 0")
        .selectExpr(*group_key, "median_size", "median AS median_deviation")
    )
    deviation = f"{abs_amount} - median_size"
    return (
        join_to_lines(mad_stats)
        .filter(f"{deviation} > {mad_threshold} * median_deviation")
        .selectExpr(
            "source_relation",
            "journal_entry_id",
            "journal_entry_line_index",
            *account_columns,
            "ledger_net_amount",
            "median_size",
            "median_deviation",
            f"{ratio(deviation, 'median_deviation')} AS score",
        )
    )


def monetary_unit_sample(ledger: DataFrame, sample_size: int = 100) -> DataFrame:
    """Select a deterministic monetary unit sample of debit lines, weighted by amount.

    Each currency's cumulative debit total is split into ``sample_size`` equal intervals, and the
    line containing each midpoint is selected. Daily totals identify the days that contain a
    midpoint, so only those days' lines are sorted. The ledger must be built from current versions.
    """
    group_key = ["source_relation", "ledger_currency_id"]
    day_key = [*group_key, "accounting_date"]
    order_by = ["journal_entry_id", "journal_entry_line_index"]
    debits = ledger.filter("ledger_net_amount > 0").selectExpr(
        *day_key, *order_by, "ledger_net_amount"
    )
    debits = materialize(debits, "debits")

    def count_hits(lower_bound: str, upper_bound: str) -> str:
        upper_count, lower_count = (
            f"({2 * sample_size} * ({amount}) + population_total) DIV (2 * population_total)"
            for amount in (upper_bound, lower_bound)
        )
        return f"int({upper_count} - {lower_count})"

    date_window = (
        f"PARTITION BY {', '.join(group_key)} ORDER BY accounting_date NULLS LAST"
    )
    daily_totals = aggregate(
        debits, day_key, amount="sum(ledger_net_amount)"
    ).selectExpr(
        "*",
        f"sum(amount) OVER ({date_window}) - amount AS earlier_days",
        f"sum(amount) OVER ({date_window} {WHOLE_PARTITION}) AS population_total",
    )
    daily_totals = daily_totals.filter(
        f"{count_hits('earlier_days', 'earlier_days + amount')} > 0"
    )
    lines = join_null_safe(
        debits, broadcast_if_small(materialize(daily_totals, "sampled-days")), day_key
    )
    cumulative = "earlier_days + same_day"
    candidates = with_running_total(
        lines, day_key, order_by, "ledger_net_amount", "same_day"
    ).selectExpr(
        "source_relation",
        *order_by,
        "ledger_currency_id",
        "accounting_date",
        "ledger_net_amount",
        f"{cumulative} AS cumulative_amount",
        "population_total",
        f"{count_hits(f'{cumulative} - ledger_net_amount', cumulative)} AS hits",
    )
    return candidates.filter("hits > 0")
