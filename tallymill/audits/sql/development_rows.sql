-- The ledger of current versions with unposted entries let in, with exact amounts.
-- uses: latest_headers as journal_entry, latest_lines as journal_entry_line, journal_rows
SELECT * FROM journal_rows WHERE journal_entry_status IN ('POSTED', 'UNPOSTED')
