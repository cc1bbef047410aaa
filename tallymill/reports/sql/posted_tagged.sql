-- The posted rows with their tag cells.
-- uses: posted, line_cells
SELECT * FROM posted LEFT JOIN line_cells USING (source_relation, journal_entry_id, journal_entry_line_index)
