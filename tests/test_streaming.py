from datetime import timedelta

import pytest

from tallymill import Books
from tallymill.streaming import queries
from tallymill.streaming.entries import UnmatchedLinesStream
from tallymill.streaming.ledger import LedgerStream, MonthlyActivityStream
from tests.support.checks import collect_sorted
from tests.support.tables import SYNCED_AT


def time_after_sync(**offset):
    return SYNCED_AT + timedelta(**offset)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "job")


def test_line_is_quarantined_until_header_arrives(spark, small, target):
    small.entry("draft", "2025-01-15", ("6000", 1), journal_entry_status="DRAFT")
    small.line("early", "6000", 2)
    job = LedgerStream(Books(spark, small.write()), target).catch_up()
    assert collect_sorted(job.result(), "journal_entry_id") == []
    assert collect_sorted(job.quarantined(), "journal_entry_id") == [("early",)]

    small.header("early")
    small.line("orphan", "6000", 3)
    small.write()
    job.catch_up().catch_up()
    assert collect_sorted(job.result(), "journal_entry_id") == [("early",)]
    assert collect_sorted(job.quarantined(), "journal_entry_id") == [("orphan",)]


def test_totals_reflect_updates_and_deletes_and_ignore_stale_versions(
    spark, small, target
):
    def collect_totals():
        result_df = queries.stream_monthly_activity(spark, small.write(), target)
        return collect_sorted(
            result_df, "ledger_account_code", "line_count", "net_change"
        )

    small.entry("e", "2025-01-15", ("6000", 10), ("1000", -10))
    assert collect_totals() == [("1000", 1, -10), ("6000", 1, 10)]
    small.line("e", "6100", 12, index=0, _synced=time_after_sync(days=2))
    small.line(
        "e", "1000", -10, index=1, _synced=time_after_sync(days=2), _deleted=True
    )
    assert collect_totals() == [("6100", 1, 12)]
    small.line("e", "1000", -99, index=1, _synced=time_after_sync(days=1))
    assert collect_totals() == [("6100", 1, 12)]


def test_totals_reflect_late_redated_and_cancelled_header(spark, small, target):
    def collect_totals():
        result_df = queries.stream_monthly_activity(spark, small.write(), target)
        return collect_sorted(result_df, "month(month)", "net_change")

    small.line("e", "6000", 10)
    assert collect_totals() == []
    small.header("e", "2025-01-15")
    assert collect_totals() == [(1, 10)]
    small.header("e", "2025-02-15", _synced=time_after_sync(days=1))
    assert collect_totals() == [(2, 10)]
    small.header("e", journal_entry_status="CANCELLED", _synced=time_after_sync(days=2))
    assert collect_totals() == []


@pytest.mark.parametrize("job", [LedgerStream])
def test_append_only_jobs_reject_versioned_sources(spark, messy, target, job):
    with pytest.raises(ValueError, match="every live row"):
        job(Books(spark, messy).with_settings(current_versions=True), target).start()


def test_entry_completion_state_updates_as_header_and_lines_arrive(
    spark, small, target
):
    def collect_states():
        return collect_sorted(
            queries.stream_entry_completion(spark, small.write(), target), "state"
        )

    small.line("e", "6000", 10)
    assert collect_states() == [("awaiting header",)]
    small.header("e", total_ledger_debits=10, total_ledger_credits=10.01)
    assert collect_states() == [("incomplete",)]
    small.line("e", "1000", -10)
    assert collect_states() == [("complete",)]


def test_alert_is_raised_once_and_only_after_24_hours(spark, small, target):
    def collect_alerts(as_of):
        job = UnmatchedLinesStream(Books(spark, small.write()), target)
        return collect_sorted(
            job.catch_up().raise_alerts(as_of).result(), "journal_entry_id"
        )

    small.line("just in time", "6000", 1)
    small.line("too late", "6000", 1)
    assert collect_alerts(time_after_sync(hours=24)) == []
    small.header("just in time", _synced=time_after_sync(hours=24))
    small.header("too late", _synced=time_after_sync(hours=24, microseconds=1))
    assert collect_alerts(time_after_sync(hours=25)) == [("too late",)]
    assert collect_alerts(time_after_sync(hours=26)) == [("too late",)]


def test_watermark_triggers_alerts_when_max_disorder_is_set(spark, small, target):
    def collect_alerts():
        books = Books(spark, small.write())
        job = UnmatchedLinesStream(books, target, max_disorder=timedelta(hours=1))
        return collect_sorted(job.catch_up().result(), "journal_entry_id")

    small.line("orphan", "6000", 1)
    small.header("tick", _synced=time_after_sync(hours=25))
    assert collect_alerts() == []
    small.header("tock", _synced=time_after_sync(hours=25, microseconds=1))
    assert collect_alerts() == [("orphan",)]


@pytest.mark.parametrize(
    ("max_disorder", "remembered"),
    [(timedelta(hours=1), ["edge", "now"]), (None, ["edge", "now", "old", "slow"])],
)
def test_old_headers_are_evicted_from_state_only_when_max_disorder_is_set(
    spark, small, target, max_disorder, remembered
):
    def run_stream():
        job = UnmatchedLinesStream(
            Books(spark, small.write()), target, max_disorder=max_disorder
        )
        job.header_spans.compact_after = 1
        return job.catch_up()

    small.header("old")
    small.header("slow")
    run_stream()
    small.line("slow", "6000", 1, _synced=time_after_sync(hours=24))
    small.header("edge", _synced=time_after_sync(days=9, hours=-25))
    small.header("now", _synced=time_after_sync(days=9))
    run_stream()
    small.header("now", _synced=time_after_sync(days=9))
    header_ids_df = (
        run_stream().header_spans.read().select("journal_entry_id").distinct()
    )
    assert [entry_id for (entry_id,) in collect_sorted(header_ids_df)] == remembered
    small.line("edge", "6000", 1, _synced=time_after_sync(days=9, hours=-1))
    assert collect_sorted(run_stream().raise_alerts().result()) == []


def test_running_stream_processes_headers_that_arrive_after_start(spark, small, target):
    job = MonthlyActivityStream(Books(spark, small.write()), target)
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        small.entry("e", "2025-01-15", ("6000", 10))
        small.write()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result(), "net_change") == [(10,)]


def test_restarted_stream_matches_pending_lines_from_previous_run(spark, small, target):
    def collect_alerts(**options):
        result_df = queries.stream_unmatched_lines(
            spark, small.write(), target, **options
        )
        return collect_sorted(result_df, "journal_entry_id")

    small.line("early", "6000", 1)
    small.line("orphan", "6000", 1)
    assert collect_alerts() == []
    small.header("early", _synced=time_after_sync(hours=1))
    small.line("last", "6000", 1, _synced=time_after_sync(days=9))
    assert collect_alerts() == []
    small.header("unrelated", _synced=time_after_sync(hours=25))
    assert collect_alerts() == [("orphan",)]
    small.header("another", _synced=time_after_sync(hours=26))
    assert collect_alerts(final=True) == [("last",), ("orphan",)]
    pending_lines = UnmatchedLinesStream(Books(spark, small.write()), target).waiting
    assert collect_sorted(pending_lines.read(), "journal_entry_id") == [("last",)]


@pytest.mark.parametrize("max_disorder", [None, timedelta(hours=1)])
def test_lagging_connection_does_not_trigger_false_alerts(
    spark, small, target, max_disorder
):
    def collect_alerts():
        job = UnmatchedLinesStream(
            Books(spark, small.write()), target, max_disorder=max_disorder
        )
        job.catch_up().raise_alerts(job.headers_synced_until())
        return collect_sorted(job.result(), "source_relation", "journal_entry_id")

    for connection in ("fast", "slow"):
        small.line("e", "6000", 1, source_relation=connection)
    small.header("other", source_relation="fast", _synced=time_after_sync(days=3))
    assert collect_alerts() == [("fast", "e")]
    small.header("e", source_relation="slow", _synced=time_after_sync(hours=1))
    small.header("other", source_relation="slow", _synced=time_after_sync(days=3))
    assert collect_alerts() == [("fast", "e")]
