-- uses: live_headers
WITH used AS (
    SELECT source_relation, ledger_id, ledger_period_id, try_cast(journal_sequence_number AS BIGINT) AS number,
        count(DISTINCT journal_entry_id) AS entries
    FROM live_headers
    WHERE ledger_id IS NOT NULL AND ledger_period_id IS NOT NULL
        AND regexp_full_match(journal_sequence_number, '[0-9]{1,18}')
    GROUP BY ALL
)
SELECT source_relation, ledger_id, ledger_period_id, 'gap' AS finding, number + 1 AS first_number,
    lead(number) OVER (PARTITION BY source_relation, ledger_id, ledger_period_id ORDER BY number) - 1 AS last_number,
    0::BIGINT AS entry_count
FROM used
QUALIFY first_number <= last_number
UNION ALL
SELECT source_relation, ledger_id, ledger_period_id, 'reused', number, number, entries FROM used WHERE entries > 1
