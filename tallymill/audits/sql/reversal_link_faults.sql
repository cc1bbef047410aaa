-- uses: current_headers
WITH links AS (
    SELECT source_relation, journal_entry_id,
        unnest(['cancel_reverses', 'cancel_reversed_by', 'functional_reverses', 'functional_reversed_by']) AS link,
        unnest(['cancel_reversed_by', 'cancel_reverses', 'functional_reversed_by', 'functional_reverses']) AS opposite,
        unnest([cancel_reverses_journal_entry_id, cancel_reversed_by_journal_entry_id,
            functional_reverses_journal_entry_id, functional_reversed_by_journal_entry_id]) AS linked_entry_id
    FROM current_headers
)
SELECT a.* EXCLUDE (opposite),
    CASE
        WHEN a.linked_entry_id = a.journal_entry_id THEN 'self'
        WHEN b.journal_entry_id IS NULL THEN 'missing'
        WHEN b.linked_entry_id IS DISTINCT FROM a.journal_entry_id THEN 'one-sided'
    END AS fault
FROM links a
LEFT JOIN links b ON b.source_relation = a.source_relation
    AND b.journal_entry_id = a.linked_entry_id AND b.link = a.opposite
WHERE a.linked_entry_id IS NOT NULL AND fault IS NOT NULL
