"""Failed writes leave the previous tables intact for readers and do not block the next write."""

from pathlib import Path
from uuid import uuid4

import pytest

from tallymill import Books, Catalog, Folder, Settings
from tallymill.audits.queries import compare_stored_builds
from tallymill.plans.build import build_all_reports
from tallymill.reports import balances, publish
from tallymill.sources.drafts import CatalogDraft, FolderDraft
from tests.support.checks import collect_sorted


@pytest.fixture(params=["folder", "catalog"])
def store(request, tmp_path):
    if request.param == "folder":
        return Folder(str(tmp_path / "some reports"))
    return Catalog(f"drafts_{uuid4().hex}")


@pytest.fixture
def write_both(spark):
    def write_tables(store, a_expr, b_expr):
        with store.draft(spark) as draft:
            for name, expr in (("a", a_expr), ("b", b_expr)):
                draft.write(
                    name, spark.range(0, 4, numPartitions=2).selectExpr(f"{expr} AS v")
                )

    return write_tables


def summarize_tables(spark, store):
    session = spark.newSession()
    return [
        collect_sorted(store.read(session, name), "count(*)", "max(v)")[0]
        for name in ("a", "b")
    ]


def list_table_names(spark, catalog):
    """List the tables in a schema, excluding temporary views from the shared test session."""
    return [
        table.name for table in spark.newSession().catalog.listTables(catalog.namespace)
    ]


def inject_rename_failure(monkeypatch, draft_cls, fail_on_call, error):
    original_rename, calls = draft_cls._rename, []

    def failing_rename(draft, old, new):
        calls.append(old)
        if len(calls) == fail_on_call:
            raise error
        original_rename(draft, old, new)

    monkeypatch.setattr(draft_cls, "_rename", failing_rename)


FAIL_ON_LAST_ROW_EXPR = "if(id = 3, raise_error('planned failure'), 2)"


def test_failed_write_preserves_tables_and_cleans_up(spark, store, write_both):
    write_both(store, 1, 1)
    with pytest.raises(Exception, match="planned failure"):
        write_both(store, 2, FAIL_ON_LAST_ROW_EXPR)
    assert summarize_tables(spark, store) == [(4, 1), (4, 1)]
    assert store.obsolete_folders(spark) == []

    write_both(store, "'other type'", 3)
    assert summarize_tables(spark, store) == [(4, "other type"), (4, 3)]
    obsolete_dirs = [
        Path(folder.removeprefix("file:")) for folder in store.obsolete_folders(spark)
    ]
    files = [str(file) for folder in obsolete_dirs for file in folder.rglob("part-*")]
    assert collect_sorted(spark.read.parquet(*files), "count(*)", "max(v)") == [(8, 1)]
    if isinstance(store, Catalog):
        assert list_table_names(spark, store) == ["a", "b"]


def test_failed_rename_rolls_back_earlier_renames(
    spark, store, write_both, monkeypatch
):
    write_both(store, 1, 1)
    inject_rename_failure(
        monkeypatch, type(store.draft(spark)), 4, OSError("planned failure")
    )
    with pytest.raises(OSError, match="planned failure"):
        write_both(store, 2, 2)
    assert summarize_tables(spark, store) == [(4, 1), (4, 1)]
    assert store.obsolete_folders(spark) == []


def test_next_run_completes_interrupted_folder_commit(
    spark, tmp_path, write_both, monkeypatch
):
    folder = Folder(str(tmp_path))
    write_both(folder, 1, 1)
    inject_rename_failure(monkeypatch, FolderDraft, 4, SystemExit())
    with pytest.raises(SystemExit):
        write_both(folder, 2, 2)
    assert not any(
        "_draft" in Path(path).name for path in folder.obsolete_folders(spark)
    )
    with pytest.raises(Exception, match="planned failure"):
        write_both(folder, 3, FAIL_ON_LAST_ROW_EXPR)
    assert summarize_tables(spark, folder) == [(4, 2), (4, 2)]


@pytest.mark.parametrize(
    ("had_tables", "rename"), [(True, 2), (True, 3), (True, 4), (False, 2)]
)
def test_next_run_completes_interrupted_catalog_commit(
    spark, write_both, monkeypatch, had_tables, rename
):
    catalog = Catalog(f"drafts_{uuid4().hex}")
    if had_tables:
        write_both(catalog, 1, 1)
    inject_rename_failure(monkeypatch, CatalogDraft, rename, SystemExit())
    with pytest.raises(SystemExit):
        write_both(catalog, 2, 2)
    with pytest.raises(Exception, match="planned failure"):
        write_both(catalog, 3, FAIL_ON_LAST_ROW_EXPR)
    assert summarize_tables(spark, catalog) == [(4, 2), (4, 2)]
    assert list_table_names(spark, catalog) == ["a", "b"]


def test_draft_abandoned_before_commit_is_never_published(spark, store, write_both):
    write_both(store, 1, 1)
    store.draft(spark).write("a", spark.sql("SELECT 2 AS v"))
    with pytest.raises(Exception, match="planned failure"):
        write_both(store, 3, FAIL_ON_LAST_ROW_EXPR)
    assert summarize_tables(spark, store) == [(4, 1), (4, 1)]


def test_table_can_be_overwritten_from_itself_with_new_partitioning(spark, store):
    original_df = store.write("a", spark.range(3))
    rewritten_df = store.write(
        "a", original_df.selectExpr("id + 1 AS id", "id % 2 AS odd"), ["odd"]
    )
    assert (
        collect_sorted(rewritten_df)
        == collect_sorted(store.read(spark.newSession(), "a"))
        == [(1, 0), (2, 1), (3, 0)]
    )


def test_catalog_overwrite_preserves_managed_tables_and_files_for_open_queries(spark):
    catalog = Catalog("managed_by_test")
    spark.sql("CREATE SCHEMA managed_by_test")
    spark.range(5).write.saveAsTable(catalog.location("a"))
    previous_df = catalog.write("a", spark.range(1))
    catalog.write("a", spark.range(2))
    assert previous_df.count() == 1
    assert [
        catalog.read(spark, name).count() for name in list_table_names(spark, catalog)
    ] == [2, 5]


def test_table_shadowed_by_temp_view_is_not_obsolete(spark):
    session = spark.newSession()
    catalog = Catalog(f"drafts_{uuid4().hex}")
    session.range(1).createTempView("a")
    catalog.write("a", session.range(2))
    assert catalog.obsolete_folders(session) == []


def test_build_preserves_previous_ledger_when_second_report_fails(
    spark, small, tmp_path, monkeypatch
):
    target = Folder(str(tmp_path / "reports"))
    small.entry("first", "2025-01-15", ("6000", 1))
    publish.publish_all_reports(Books(spark, small.write()), target)
    small.entry("second", "2025-02-15", ("6000", 2))
    with monkeypatch.context() as patch, pytest.raises(
        ExceptionGroup, match=publish.BALANCES
    ):
        patch.setattr(balances, "ledger_by_period", lambda lines: 1 / 0)
        build_all_reports(spark, small.write(), target, Settings())
    assert collect_sorted(target.read(spark, publish.LEDGER), "journal_entry_id") == [
        ("first",)
    ]

    build_all_reports(spark, small.write(), target, Settings())
    (previous_build,) = target.replaced_builds(spark)
    diff_df = compare_stored_builds(spark, previous_build, target)
    assert collect_sorted(diff_df, "only_in_prod", "only_in_dev") == [(0, 1), (0, 1)]
