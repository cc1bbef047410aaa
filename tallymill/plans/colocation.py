"""Bucket the journal tables once so later queries can join them without a shuffle."""

from functools import partial

from tallymill.session import run_concurrently
from tallymill.sources.books import JOURNAL_TABLES, Books
from tallymill.sources.connections import Connection, Sources
from tallymill.sources.schemas import TABLES, Table
from tallymill.sources.stores import Catalog

# Avoids a name collision when a copy and its source table share a schema.
_TABLE_PREFIX = "colocated_"


def colocate_sources(books: Books, catalog: Catalog, buckets: int) -> Books:
    """Copy the enabled tables into a catalog, bucketing journal headers and lines by entry.

    Joining lines to headers is the largest shuffle in most queries, and the returned ``Books``
    avoids it. This helps when many queries run on the same load. Buckets cannot be split to handle
    skew, so use the unbucketed tables if a single entry has a large share of all lines.
    """

    def copy_table(table: Table) -> None:
        name = _TABLE_PREFIX + table.name
        df = books.sources.read(books.spark, table)
        if table.name in JOURNAL_TABLES:
            catalog.write_buckets(name, df, [table.key[0], "source_relation"], buckets)
        else:
            catalog.write(name, df)

    run_concurrently(
        books.spark, {table.name: partial(copy_table, table) for table in books.tables}
    )
    return Books(books.spark, load_colocated_sources(catalog), books.settings)


def load_colocated_sources(catalog: Catalog) -> Sources:
    """Return the tables written by :func:`colocate_sources` as sources for another job."""
    identifiers = {name: _TABLE_PREFIX + name for name in TABLES}
    return Sources([Connection(catalog, identifiers=identifiers, stamped=True)])
