-- uses: journal_rows
SELECT * NOT LIKE '%_amount', COLUMNS('_amount$')::DOUBLE
FROM journal_rows
WHERE journal_entry_status = 'POSTED'
