-- uses: general_ledger_fiscal, journal_tag_cells
SELECT *
FROM general_ledger_fiscal
LEFT JOIN journal_tag_cells USING (source_relation, journal_entry_id, journal_entry_line_index)
