-- The raw journal headers that had landed when the books were last closed.
SELECT * FROM journal_entry WHERE _synced < TIMESTAMPTZ '2025-07-01 00:00:00+00'
