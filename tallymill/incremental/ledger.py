"""Incrementally apply amendments, cancellations and deletions to a stored general ledger."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallymill.incremental.progress import begin_update
from tallymill.reports.ledger import general_ledger
from tallymill.sources.books import JOURNAL_TABLES, Books
from tallymill.sources.deliveries import unused_by
from tallymill.sources.versioned import VersionedTable


def refresh_ledger(
    books: Books,
    table: VersionedTable,
    until: datetime | None = None,
    columns: Sequence[str] = ("*",),
) -> None:
    """Refresh a table keyed by entry with the current versions of rows synced before ``until``.

    The first call builds the full ledger. Later calls rebuild only entries with a new header, line
    or link for an included tag, and flag their rows as ``refreshed``. Other rows keep the master
    data they were built with. Changed entries are read by key from sorted journal copies in the
    table's directory, so a small refresh reads little data regardless of the size of the history.
    The copies omit memos and other detail columns not listed in ``columns``. Requesting others in
    a later call triggers a full rebuild.
    """
    books = books.with_settings(current_versions=True)
    tag_tables = (
        ["journal_entry_line_worktag"] if books.settings.ledger_tag_types else []
    )
    update = begin_update(
        table, books, [*JOURNAL_TABLES, *tag_tables], until, unused_by(columns)
    )
    if update is None:
        return
    changed_keys = update.changed_entries() if update.before else None
    headers = update.known("journal_entry", changed_keys)
    # An approximate filter is enough: the header join drops lines and links of unchanged entries.
    approx_keys = changed_keys and changed_keys.roughly()
    details = {
        name: update.known(name, approx_keys)
        for name in ["journal_entry_line", *tag_tables]
    }
    batch = books.with_landed(journal_entry=headers, **details)
    ledger = general_ledger(batch).selectExpr(
        *columns, f"{changed_keys is not None} AS refreshed"
    )
    if changed_keys is None:
        table.overwrite(update.version, ledger)
    else:
        table.replace(update.version, ledger, cleared=changed_keys.stored)
