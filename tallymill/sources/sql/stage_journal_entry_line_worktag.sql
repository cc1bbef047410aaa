SELECT * EXCLUDE (_deleted, _synced), _synced AS synced_at
FROM journal_entry_line_worktag
WHERE _deleted IS NOT TRUE
