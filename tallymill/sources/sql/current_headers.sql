-- The current version of each entry's header, unless that is a deletion.
-- uses: latest_headers as journal_entry, live_headers
SELECT * FROM live_headers
