from datetime import UTC, date, datetime

from tallymill import Books, Connection, Settings, Sources
from tallymill.reports import queries
from tallymill.reports.ledger import general_ledger
from tests.support.checks import collect_sorted


def build_ledger(spark, small, **settings):
    return general_ledger(Books(spark, small.write(), Settings(**settings)))


def test_includes_only_lines_with_posted_non_deleted_headers(spark, small):
    small.entry("posted", "2025-01-15", ("6000", 1))
    small.entry("other case", "2025-01-15", ("6000", 1), journal_entry_status="Posted")
    small.entry("no status", "2025-01-15", ("6000", 1), journal_entry_status=None)
    small.entry("deleted", "2025-01-15", ("6000", 1), _deleted=True)
    small.line("posted", "6000", 1, source_relation="elsewhere")
    assert collect_sorted(build_ledger(spark, small), "journal_entry_id") == [
        ("posted",)
    ]


def test_ledger_currency_comes_from_owning_company(spark, small):
    small.entry("across", "2025-01-15", ("6000", 1), ledger_id="south-actuals")
    small.entry("lost", "2025-01-15", ("6000", 1), ledger_id="unknown")
    assert collect_sorted(
        build_ledger(spark, small), "ledger_id", "company_name", "ledger_currency_id"
    ) == [
        ("south-actuals", "North", "EUR"),
        ("unknown", "North", None),
    ]


def test_ambiguous_account_code_gets_null_labels_without_duplicating_rows(spark, small):
    small.add("ledger_account", id="6000", account_set_id="other", name="Rival")
    small.add(
        "ledger_account", id="6100", account_set_id="other", name="Gone", _deleted=True
    )
    small.entry("e", "2025-01-15", ("6000", 1), ("6100", 1))
    actual = collect_sorted(
        build_ledger(spark, small), "ledger_account_code", "ledger_account_name"
    )
    assert actual == [("6000", None), ("6100", "Travel")]


def test_sign_flags_are_reported_but_not_applied(spark, small):
    small.add("company", id="west", reverse_debit_credit=True)
    small.header("e", company_id="west")
    small.line("e", "6000", 0, debit_amount=-50)
    assert collect_sorted(
        build_ledger(spark, small), "net_amount", "is_debit_credit_reversed"
    ) == [(-50, True)]


def test_period_bounds_are_inclusive_and_overlaps_duplicate_lines(spark, small):
    small.period("extra", date(2025, 2, 28), date(2025, 3, 2))
    for day in ("2024-12-31", "2025-01-01", "2025-01-31", "2025-03-02", None):
        small.entry(f"on {day}", day, ("6000", 1))
    ledger_df = build_ledger(spark, small, fiscal_calendar=True)
    assert collect_sorted(
        ledger_df,
        "string(accounting_date)",
        "fiscal_month_name",
        "fiscal_schedule_code",
    ) == [
        ("2024-12-31", None, None),
        ("2025-01-01", "M1", "CAL"),
        ("2025-01-31", "M1", "CAL"),
        ("2025-03-02", "EXTRA", "CAL"),
        ("2025-03-02", "M3", "CAL"),
        (None, None, None),
    ]


def test_pivoted_tag_values_are_sorted_and_keep_duplicates(spark, small):
    small.add(
        "custom_worktag", id="c", configuration_code="ORDER", value="", inactive=True
    )
    small.entry(
        "e", "2025-01-15", ("6000", 1, [("Region", v) for v in ("b", "a", "a", None)])
    )
    link = {"journal_entry_id": "e", "journal_entry_line_index": 0, "worktag_id": "c"}
    small.add("journal_entry_line_worktag", **link)
    ledger_df = build_ledger(
        spark, small, ledger_tag_types=["region", "Order", "Unused Type"]
    )
    assert ledger_df.columns[-3:] == ["region", "order", "unused_type"]
    assert collect_sorted(ledger_df, "region", "`order`", "unused_type") == [
        ("a | a | b", "", None)
    ]


def test_surrogate_keys_avoid_concatenation_collisions(spark, small):
    for entry_id, index in (("a", 11), ("a1", 1), ("a11", None), ("a11-", None)):
        small.header(entry_id)
        small.line(entry_id, "6000", 1, index=index)
    assert (
        len(set(collect_sorted(build_ledger(spark, small), "general_ledger_id"))) == 4
    )


def test_lookup_tables_add_currency_codes_and_source_names(spark, small):
    small.add("currency", id="USD", currency_code="dollar")
    small.add("currency", id="EUR", currency_code="euro")
    small.add("journal_source", id="s", journal_source_name="Payroll")
    small.entry(
        "e", "2025-01-15", ("6000", 1), ledger_id="south-actuals", journal_source_id="s"
    )
    ledger_df = build_ledger(
        spark, small, currency_table=True, journal_source_table=True
    )
    assert len(ledger_df.columns) == 51
    assert collect_sorted(
        ledger_df, "currency_code", "ledger_currency_code", "journal_source_name"
    ) == [("dollar", "euro", "Payroll")]


def test_current_versions_applies_updates_and_deletes(spark, small):
    updated_at = datetime(2025, 2, 1, tzinfo=UTC)
    small.entry("e", "2025-01-15", ("6000", 1), ("6100", 2))
    small.line("e", "6000", 5, index=0, _synced=updated_at)
    small.line("e", "6100", 2, index=1, _synced=updated_at, _deleted=True)
    assert collect_sorted(build_ledger(spark, small), "net_amount") == [
        (1,),
        (2,),
        (5,),
    ]
    assert collect_sorted(
        build_ledger(spark, small, current_versions=True), "net_amount"
    ) == [(5,)]


def test_fiscal_tables_are_optional_when_calendar_is_disabled(spark, small):
    small.entry("e", "2025-01-15", ("6000", 1))
    missing_tables = {"fiscal_year": "absent", "fiscal_period": "absent"}
    sources = Sources([Connection(small.write(), identifiers=missing_tables)])
    assert queries.general_ledger(spark, sources).count() == 1


def test_tag_links_with_null_line_index_are_ignored(spark, small):
    small.line("e", "6000", 1, [("Team", "a")])
    small.line("e", "6000", 1, [("Team", "b"), ("Team", "c")], index=None)
    assert collect_sorted(
        queries.journal_tag_cells(spark, small.write(), ["Team"]), "team"
    ) == [("a",)]
