-- The posted rows among the current versions of headers and lines.
-- uses: latest_headers as journal_entry, latest_lines as journal_entry_line, posted
SELECT * FROM posted
