-- The current version of each journal line, unless that is a deletion.
-- uses: latest_lines as journal_entry_line, live_lines
SELECT * FROM live_lines
