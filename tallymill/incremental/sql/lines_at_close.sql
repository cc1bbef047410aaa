-- The raw journal lines that had landed when the books were last closed.
SELECT * FROM journal_entry_line WHERE _synced < TIMESTAMPTZ '2025-07-01 00:00:00+00'
