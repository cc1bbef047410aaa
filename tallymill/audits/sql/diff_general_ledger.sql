-- uses: journal_rows, development_rows
WITH prod AS (SELECT * EXCLUDE (general_ledger_id) FROM journal_rows WHERE journal_entry_status = 'POSTED'),
    dev AS (SELECT * EXCLUDE (general_ledger_id) FROM development_rows)
SELECT * NOT LIKE '%_amount', COLUMNS('_amount$')::DOUBLE
FROM (
    SELECT *, 'from prod' AS source FROM (FROM prod EXCEPT FROM dev)
    UNION ALL
    SELECT *, 'from dev' FROM (FROM dev EXCEPT FROM prod))
