"""End-to-end tests for the jobs and the CLI."""

import gzip
import json

import pytest

from tallymill import Books, Catalog, Connection, Folder, Settings, Sources, cli
from tallymill.audits import journals
from tallymill.audits.queries import compare_stored_builds
from tallymill.plans.build import build_all_reports, build_with_key_tests
from tallymill.plans.catalog import publish_staging_views, publish_to_catalog
from tallymill.plans.export import export_audit_files
from tallymill.plans.integrity import run_integrity_audits
from tallymill.plans.quarantine import quarantine_faulty_entries
from tallymill.reports import budget, fiscal, publish, tags
from tallymill.sources.schemas import TABLES
from tests.support.checks import get_physical_plan, collect_sorted
from tests.support.tables import SYNCED_AT

BUDGET_SETTINGS = {"fiscal_calendar": True, "business_plans": True}
TEAM_BUDGET_SETTINGS = {**BUDGET_SETTINGS, "budget_tag_types": ["Team"]}


@pytest.fixture
def clean_books(small):
    team_tags = [("Team", "a")]
    small.entry("posted", "2025-01-15", ("6000", 30, team_tags), ("1000", -30))
    small.entry(
        "pending",
        "2025-01-16",
        ("6000", 1),
        ("1000", -1),
        journal_entry_status="UNPOSTED",
    )
    small.plan("p", "m1", ("6000", 100, team_tags))
    return small.write()


@pytest.mark.parametrize(
    ("choices", "ledger_shape", "budget_shape"),
    [
        ({}, (2, 48), None),
        (
            {"business_plans": True, "posted_statuses": ["POSTED", "UNPOSTED"]},
            (4, 48),
            None,
        ),
        (BUDGET_SETTINGS, (2, 57), (2, 28)),
        (TEAM_BUDGET_SETTINGS, (2, 57), (2, 29)),
        ({**TEAM_BUDGET_SETTINGS, "ledger_tag_types": ["TEAM"]}, (2, 58), (2, 29)),
    ],
)
def test_settings_control_which_reports_and_columns_are_built(
    spark, clean_books, tmp_path, choices, ledger_shape, budget_shape
):
    def get_report_shape(name):
        path = tmp_path / f"{name}.parquet"
        return spark.read.parquet(str(path)).toPandas().shape if path.exists() else None

    build_all_reports(spark, clean_books, tmp_path, Settings(**choices))
    assert get_report_shape("general_ledger") == ledger_shape
    assert get_report_shape("ledger_by_period") == (2, 15)
    assert get_report_shape("budget_vs_actuals") == budget_shape


def test_rebuild_overwrites_catalog_tables(spark, clean_books):
    target = Catalog("reports_by_test")
    summaries = [
        collect_sorted(build_all_reports(spark, clean_books, target)) for _ in range(2)
    ]
    assert summaries[0] == summaries[1]
    assert summaries[0] == [
        ("budget_vs_actuals", "main", "USD", 2, 100),
        ("general_ledger", "main", "USD", 2, 60),
        ("ledger_by_period", "main", "USD", 2, 60),
    ]
    assert (
        collect_sorted(spark.table("reports_by_test.key_tests"), "status")
        == [("pass",)] * 45
    )
    assert spark.table("stg_journal_entry").count() == 2


def test_ledger_can_be_partitioned_by_company(spark, clean_books, tmp_path):
    publish.general_ledger(
        Books(spark, clean_books), Folder(str(tmp_path)), ["company_id"]
    )
    assert (tmp_path / "general_ledger.parquet" / "company_id=north").is_dir()


def test_ledger_partitioned_by_month_supports_partition_pruning(spark, small, tmp_path):
    for day in ("2025-01-15", "2025-02-15", None):
        small.entry(str(day), day, ("6000", 1))
    cli.main(
        [
            "build_all_reports",
            "--source",
            small.write(),
            "--target",
            str(tmp_path),
            "--by-month",
        ],
        spark,
    )
    ledger_df = spark.read.parquet(str(tmp_path / "general_ledger.parquet"))
    february_df = ledger_df.where("accounting_month = '2025-02-01'")
    assert (ledger_df.count(), collect_sorted(february_df, "journal_entry_id")) == (
        3,
        [("2025-02-15",)],
    )
    assert "PartitionFilters: [isnotnull(accounting_month" in get_physical_plan(
        february_df
    )


def test_build_records_failed_staging_tests_without_dropping_rows(
    spark, small, tmp_path
):
    small.entry("twice", "2025-01-15", ("6000", 1))
    small.header("twice")
    small.plan("p", "m1", ("6000", 5), company_id=None)
    results_df = build_with_key_tests(spark, small.write(), tmp_path)
    assert collect_sorted(results_df.where("status <> 'pass'")) == [
        ("report", "budget_vs_actuals", "company_id", "not_null", 2, 1, "warn"),
        ("report", "general_ledger", "general_ledger_id", "unique", 2, 1, "error"),
        ("staging", "journal_entry", None, "unique", 2, 1, "error"),
    ]
    minimal_results_df = build_with_key_tests(
        spark, small.write(), tmp_path, Settings()
    )
    assert collect_sorted(minimal_results_df.groupBy("layer").count()) == [
        ("report", 4 + 3),
        ("staging", 8 + 11),
    ]


def test_source_changes_affect_published_views_but_not_materialized_reports(
    spark, small, clean_books
):
    spark.sql("CREATE SCHEMA views_by_test")
    spark.sql("CREATE VIEW views_by_test.bystander AS SELECT 1")
    for _ in range(2):
        assert (
            publish_to_catalog(
                spark, clean_books, "views_by_test", "built_by_test"
            ).count()
            == 16
        )
    small.entry("later", "2025-02-01", ("6000", 1))
    small.write()

    session = spark.newSession()
    names = ["views_by_test.stg_journal_entry_line", "built_by_test.general_ledger"]
    assert [
        session.table(name).count() for name in [*names, "views_by_test.bystander"]
    ] == [5, 2, 1]


def test_views_match_staged_tables_across_heterogeneous_connections(
    spark, messy, tmp_path
):
    headers_df = Folder(messy).read(spark, "journal_entry").drop("memo")
    Folder(str(tmp_path), "csv").write(
        "headers", headers_df.withColumnRenamed("_deleted", "gone")
    )
    csv_connection = Connection(
        Folder(str(tmp_path), "csv"),
        "it's text",
        identifiers={"journal_entry": "headers"},
        without=set(TABLES) - {"journal_entry"},
        deleted_column="gone",
    )
    settings = Settings(**BUDGET_SETTINGS, current_versions=True)
    books = Books(
        spark, Sources([Connection(messy, "files"), csv_connection]), settings
    )
    for _ in range(2):
        views = publish_staging_views(books, Catalog("unlike_by_test"))
    for name in ("journal_entry", "business_plan_line_worktag", "fiscal_year"):
        assert spark.table(views[name]).dtypes == books.staged(name).dtypes
        assert collect_sorted(spark.table(views[name])) == collect_sorted(
            books.staged(name)
        )


def test_stored_builds_are_compared_without_their_sources(
    spark, small, clean_books, tmp_path
):
    prod, dev, findings = (str(tmp_path / name) for name in ("prod", "dev", "findings"))
    reports = publish.publish_all_reports(Books(spark, clean_books), Folder(prod))
    ledger_df = reports["general_ledger"].replace("Supplies", "Stationery")
    Folder(dev).write("general_ledger", ledger_df.union(ledger_df))
    Folder(dev).write("ledger_by_period", reports["ledger_by_period"])

    assert collect_sorted(compare_stored_builds(spark, prod, dev, findings)) == [
        ("general_ledger", "main", 2, 4, 1, 1, False),
        ("ledger_by_period", "main", 2, 2, 0, 0, True),
    ]
    diff_df = Folder(findings).read(spark, "general_ledger_diff")
    assert collect_sorted(diff_df, "ledger_account_name", "source") == [
        ("Stationery", "from dev"),
        ("Supplies", "from prod"),
    ]
    options = ["--source", prod, "--development", prod, "--target", findings]
    cli.main(["compare_stored_builds", *options], spark)
    assert Folder(findings).read(spark, "general_ledger_diff").count() == 0


def test_invalid_entry_is_fully_quarantined_until_corrected(spark, small, tmp_path):
    def run_quarantine():
        validation_df = quarantine_faulty_entries(spark, small.write(), tmp_path)
        valid_df = Folder(str(tmp_path)).read(spark, "checked_ledger")
        return (
            collect_sorted(validation_df, "journal_entry_id", "line_count", "faults"),
            valid_df.count(),
        )

    empty_entry = (
        "hollow",
        0,
        "no lines, no date, no company, no currency, control total",
    )
    small.header("hollow", None, company_id="", ledger_id=None, total_ledger_debits=1)
    small.entry("rounded", "2025-01-15", ("6000", 10), ("1000", -9.99))
    small.entry("typo", "2025-01-15", ("6000", 10), ("100", -9.98))
    assert run_quarantine() == (
        [empty_entry, ("rounded", 2, None), ("typo", 2, "no account, unbalanced")],
        2,
    )
    small.line("typo", "1000", -10, index=1, _synced=SYNCED_AT.replace(day=2))
    assert run_quarantine() == (
        [empty_entry, ("rounded", 2, None), ("typo", 2, None)],
        4,
    )


def test_export_round_trips_values_and_keeps_packages_separate(spark, small, tmp_path):
    memos = {"north": ' a\r\n"é😀" ', "": "", None: None, "../up": "007"}
    for company, memo in memos.items():
        small.header(str(company), company_id=company)
        small.line(str(company), "6000", 1, memo=memo)
    for _ in range(2):
        manifest_df = export_audit_files(spark, small.write(), str(tmp_path / "export"))
    assert collect_sorted(
        manifest_df, "company_id", "fiscal_year_name", "line_count", "memo_characters"
    ) == [
        ("", None, 1, 0),
        ("../up", None, 1, 3),
        ("north", "FY25", 1, 9),
        (None, None, 1, 0),
    ]
    files = (tmp_path / "export" / "general_ledger").glob("package=*/*.json.gz")
    lines = [
        json.loads(gzip.decompress(file.read_bytes()).decode("utf-8")) for file in files
    ]
    assert {
        line["company_id"]: line["journal_entry_line_memo"] for line in lines
    } == memos


def test_gzip_export_is_lossless_with_compression_ratio_above_ten(
    spark, small, tmp_path
):
    small.entry("long", "2025-01-15", *(("6000", amount) for amount in range(1, 200)))
    export_audit_files(spark, small.write(), str(tmp_path / "packed"))
    export_audit_files(
        spark, small.write(), str(tmp_path / "plain"), compression="none"
    )
    (gzip_file,) = tmp_path.glob("packed/general_ledger/*/*.json.gz")
    (json_file,) = tmp_path.glob("plain/general_ledger/*/*.json")
    decompressed = gzip.decompress(gzip_file.read_bytes())
    assert sorted(decompressed.splitlines()) == sorted(
        json_file.read_bytes().splitlines()
    )
    assert gzip_file.stat().st_size < json_file.stat().st_size / 10


@pytest.mark.parametrize(
    ("module", "step"),
    [
        (tags, "pivot_tags_multi"),
        (tags, "pivot_tags_single"),
        (budget, "plans"),
        (fiscal, "posting_periods"),
    ],
)
def test_budget_audit_detects_broken_report_step(
    spark, clean_books, monkeypatch, module, step
):
    original_step = getattr(module, step)
    monkeypatch.setattr(module, step, lambda *args: original_step(*args).where("false"))
    audits_df = run_integrity_audits(
        spark, clean_books, settings=Settings(**TEAM_BUDGET_SETTINGS)
    )
    assert collect_sorted(audits_df.where("NOT passed"), "audit") == [
        ("reconcile_budget",)
    ]


def test_clean_books_pass_every_audit(spark, clean_books):
    assert (
        collect_sorted(run_integrity_audits(spark, clean_books), "passed")
        == [(True,)] * 6
    )


def test_audit_exception_does_not_block_other_audits(
    spark, clean_books, tmp_path, monkeypatch
):
    monkeypatch.setattr(journals, "unbalanced_entries", lambda ledger: 1 / 0)
    with pytest.raises(ExceptionGroup, match="unbalanced_entries"):
        run_integrity_audits(spark, clean_books, tmp_path / "findings")
    assert len(list((tmp_path / "findings").iterdir())) == 5


def test_cli_passes_typed_options_to_query(spark, clean_books, tmp_path):
    output = str(tmp_path / "result")
    options = ["--source", clean_books, "--start", "2025-02-01", "--output", output]
    cli.main(["trial_balance", *options], spark)
    assert collect_sorted(spark.read.parquet(output), "opening_balance") == [
        (-30,),
        (30,),
    ]


def test_cli_reads_connections_and_settings_from_config(
    spark, clean_books, tmp_path, capsys
):
    config = tmp_path / "books.toml"
    config.write_text(f"""
        keep_name_case = true
        connections = [
            {{ name = "East", location = "{clean_books}" }},
            {{ name = "West", location = "{clean_books}" }},
        ]
        settings = {{ posted_statuses = ["UNPOSTED"] }}
        """)
    cli.main(
        ["general_ledger", "--config", str(config), "--target", str(tmp_path)], spark
    )
    assert "pending" in capsys.readouterr().out
    ledger_df = spark.read.parquet(str(tmp_path / "general_ledger.parquet"))
    assert (
        collect_sorted(ledger_df, "source_relation")
        == [("East.main",)] * 2 + [("West.main",)] * 2
    )


def test_cli_rejects_invalid_settings_before_spark_starts(tmp_path, capsys):
    config = tmp_path / "books.toml"
    config.write_text("settings = { posted_statuses = [] }")
    with pytest.raises(SystemExit):
        cli.main(["build_all_reports", "--config", str(config)])
    assert "posted_statuses is empty" in capsys.readouterr().err
