"""Publish a build to the catalog so other sessions can query it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallymill.operators.frames import union_by_name
from tallymill.plans.staging import STAGED_PREFIX
from tallymill.reports import publish
from tallymill.settings import Settings
from tallymill.sources.books import PLAN_LINKS, Books, Source, open_job_books
from tallymill.sources.schemas import TABLES, Table
from tallymill.sources.staging import PLAN_TAG_LINK_COLUMNS, build_staging_sql
from tallymill.sources.stores import Catalog


def publish_to_catalog(
    spark: SparkSession,
    source: Source,
    staging_schema: str = "ledger_staging",
    report_schema: str = "ledger_reports",
    settings: Settings | None = None,
    by_month: bool = False,
) -> DataFrame:
    """Publish staging as persistent views in one schema and the reports as tables in another.

    Views reflect data that lands later, while reports are snapshots. Republishing replaces these
    objects without affecting others in the schemas. Returns one row per published object.
    """
    books = open_job_books(spark, source, settings)
    report_catalog = Catalog(report_schema)
    views = publish_staging_views(books, Catalog(staging_schema))
    tables = {
        name: report_catalog.location(name)
        for name in publish.publish_all_reports(books, report_catalog, by_month)
    }
    return union_by_name(
        spark.table(identifier).agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            lit(identifier).alias("identifier"),
            count("*").alias("row_count"),
        )
        for layer, objects in (("staging", views), ("report", tables))
        for name, identifier in objects.items()
    )


def publish_staging_views(
    books: Books, catalog: Catalog, table_names: Sequence[str] = ()
) -> dict[str, str]:
    """Create or replace ``stg_<name>`` views (all by default) and return their qualified names."""
    books.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {catalog.namespace}")
    views = {}
    for table in [TABLES[name] for name in table_names] or books.staged_tables:
        views[table.name] = catalog.location(STAGED_PREFIX + table.name)
        view_sql = _build_view_statement(books, table, catalog)
        books.spark.sql(f"CREATE OR REPLACE VIEW {views[table.name]} AS {view_sql}")
    return views


def _build_view_statement(books: Books, table: Table, catalog: Catalog) -> str:
    if table is PLAN_LINKS and not books.settings.plan_tag_table:
        plan_lines_sql = _build_view_statement(
            books, TABLES["business_plan_entry_line"], catalog
        )
        return f"SELECT {', '.join(PLAN_TAG_LINK_COLUMNS)} FROM ({plan_lines_sql})"
    source_sql = books.sources.statement(books.spark, table, catalog)
    return build_staging_sql(source_sql, table, books.settings.current_versions)
