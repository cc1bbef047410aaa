"""General-ledger reports, audits and analyses on Apache Spark."""

from tallymill.settings import Settings
from tallymill.sources.books import Books
from tallymill.sources.connections import Connection, Sources
from tallymill.sources.stores import Catalog, Folder

__all__ = ["Books", "Catalog", "Connection", "Folder", "Settings", "Sources"]
