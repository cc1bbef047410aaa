"""Tests for ledger history and point-in-time queries."""

import random
from datetime import datetime, timedelta
from itertools import groupby

from tallymill import Books, Folder, cli
from tallymill.functions.dates import timestamp_literal
from tallymill.operators.frames import cast_decimals_to_double
from tallymill.operators.ordered import build_validity_intervals
from tallymill.reports.ledger import general_ledger
from tallymill.reports.queries import ledger_as_of, ledger_history
from tallymill.sources.books import JOURNAL_TABLES
from tests.support.checks import configured, sort_nulls_last, collect_sorted
from tests.support.tables import SYNCED_AT


def sync_time_on_day(day):
    return SYNCED_AT + timedelta(days=day - 1)


def test_validity_intervals_reflect_only_tracked_header_and_line_changes(
    spark, small, tmp_path, capsys
):
    for day, amount, overrides in [(1, 5, {}), (4, 5, {"memo": "resent"}), (6, 7, {})]:
        small.line(
            "e", "6000", amount, index=0, _synced=sync_time_on_day(day), **overrides
        )
    small.line("e", "6000", 7, index=0, _synced=sync_time_on_day(12), _deleted=True)
    small.line("e", "6000", 1, index=None, _synced=sync_time_on_day(11))
    for day, status in {
        2: "DRAFT",
        3: "POSTED",
        5: "POSTED",
        8: "CANCELLED",
        9: "POSTED",
    }.items():
        small.header("e", journal_entry_status=status, _synced=sync_time_on_day(day))

    history_df = ledger_history(spark, small.write(), tmp_path)
    assert collect_sorted(
        history_df, "day(valid_from)", "day(valid_to)", "net_amount"
    ) == [
        (3, 6, 5),
        (6, 8, 7),
        (9, 12, 7),
        (11, None, 1),
    ]
    snapshots = [
        collect_sorted(
            ledger_as_of(spark, tmp_path, sync_time_on_day(day)), "net_amount"
        )
        for day in (6, 8)
    ]
    assert snapshots == [[(7,)], []]
    cli.main(
        ["ledger_as_of", "--source", str(tmp_path), "--moment", "2025-01-03"], spark
    )
    assert "5.0" in capsys.readouterr().out


def test_snapshot_matches_ledger_built_from_rows_synced_by_cutoff(
    spark, messy, tmp_path
):
    books = Books(spark, messy).with_settings(current_versions=True)
    cutoff = datetime(2025, 7, 1)
    ledger_history(spark, books, tmp_path)
    snapshot_df = ledger_as_of(spark, Folder(str(tmp_path)), cutoff)
    sync_filter = f"synced_at <= {timestamp_literal(cutoff)}"
    books_at_cutoff = books.with_landed(
        **{n: books.unrounded(n).filter(sync_filter) for n in JOURNAL_TABLES}
    )
    assert (
        collect_sorted(snapshot_df)
        == collect_sorted(
            cast_decimals_to_double(general_ledger(books_at_cutoff)),
            *snapshot_df.columns,
        )
        != []
    )


def test_validity_intervals_across_partitions_match_sequential_reference(spark):
    rng, versions, expected = random.Random(5), [], []
    groups = [("hot", 400, 0.97), ("busy", 200, 0.3), (None, 60, 0.8), ("one", 1, 0)]
    for group, version_count, repeat_prob in groups:
        values = [1]
        for _ in range(version_count - 1):
            values.append(
                values[-1] if rng.random() < repeat_prob else rng.choice([None, 1, 2])
            )
        versions += [(group, ts, value) for ts, value in enumerate(values)]
        starts = [
            next(run) for _, run in groupby(enumerate(values), lambda pair: pair[1])
        ]
        ends = [ts for ts, _ in starts[1:]] + [None]
        expected += [
            (group, start, end, value) for (start, value), end in zip(starts, ends)
        ]
    versions += versions[150:151] * 200
    rng.shuffle(versions)

    shuffle_conf = {
        "spark.sql.shuffle.partitions": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        df = spark.createDataFrame(versions, "g string, moment int, v int")
        assert collect_sorted(
            build_validity_intervals(df, ["g"], "moment", "v")
        ) == sort_nulls_last(expected)
