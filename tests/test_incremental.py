"""Incremental updates produce the same tables regardless of batching, replays or interruptions."""

import os
from datetime import UTC, datetime

import pytest

from tallymill import Books
from tallymill.incremental import queries
from tallymill.incremental.balances import StoredBalances
from tallymill.layout import CARRIED_COLUMNS
from tallymill.operators.compare import diff_tables
from tallymill.operators.frames import cast_decimals_to_double
from tallymill.reports.ledger import general_ledger
from tallymill.settings import STANDARD_SETTINGS
from tallymill.sources.books import JOURNAL_TABLES
from tests.support.checks import assert_matches_definition, collect_sorted

# A cutoff before any data, the same cutoff twice, a later cutoff, then no cutoff.
SYNC_CUTOFFS = [
    datetime(2020, 1, 1),
    *[datetime(2025, 1, 1)] * 2,
    datetime(2025, 9, 1),
    None,
]
AFTER_CLOSE = datetime(2025, 8, 1, tzinfo=UTC)


def test_ledger_derives_no_columns_from_passthrough_columns(spark, messy):
    books = Books(spark, messy, STANDARD_SETTINGS).with_settings(current_versions=True)
    pruned_tables = {
        name: books.unrounded(name).drop(*CARRIED_COLUMNS) for name in JOURNAL_TABLES
    }
    expected = [
        name for name in general_ledger(books).columns if name not in CARRIED_COLUMNS
    ]
    assert general_ledger(books.with_landed(**pruned_tables)).columns == expected


def test_incremental_balances_match_full_rebuild(spark, messy, tmp_path):
    for cutoff in SYNC_CUTOFFS:
        balances_df = StoredBalances(spark, str(tmp_path)).update(
            Books(spark, messy), cutoff
        )
    assert_matches_definition(
        cast_decimals_to_double(balances_df), messy, "ledger_by_period"
    )


def test_retry_after_partial_update_does_not_double_count(
    spark, small, tmp_path, monkeypatch
):
    small.entry("reported", "2025-05-15", ("1000", 10))
    small.entry("backdated", "2025-04-15", ("1000", 1), _synced=AFTER_CLOSE)
    books = Books(spark, small.write())
    target = str(tmp_path / "balances")
    store = StoredBalances(spark, target)
    store.update(books, queries.LAST_CLOSE)
    monkeypatch.setattr(store.balances, "overwrite", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.update(books)

    restated_df = queries.restate_period_balances(spark, books, target)
    actual = collect_sorted(
        restated_df,
        "month(period_first_day)",
        "old_ending_balance",
        "new_ending_balance",
    )
    assert actual == [(4, 0, 1), (5, 10, 11)]


def test_rewritten_source_files_are_not_counted_twice(spark, small, tmp_path):
    small.entry("e", "2025-01-15", ("6000", 1))
    books = Books(spark, small.write())
    store = StoredBalances(spark, str(tmp_path / "balances"))
    store.update(books)
    for file in (small.folder / "journal_entry_line.parquet").iterdir():
        os.utime(file, (0, 0))
    assert collect_sorted(store.update(books), "period_net_change") == [(1,)]
