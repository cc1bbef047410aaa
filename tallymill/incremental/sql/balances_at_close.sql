-- The monthly balances as reported when the books were last closed.
-- uses: headers_at_close as journal_entry, lines_at_close as journal_entry_line, balances
SELECT * FROM balances
