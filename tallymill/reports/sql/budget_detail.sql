-- The plan lines and ledger lines behind the budget report, under its key.
-- uses: placed_plan_lines, posted_fiscal, line_cells
SELECT source_relation, ledger_account_id, fiscal_schedule_id, fiscal_year_name, fiscal_posting_interval_id,
    nullif(COLUMNS('^(company|currency|cost_center_reference|region_reference|(spend|revenue)_category)_id$'), ''),
    budget_amount, ledger_net_amount, journal_entry_id, journal_entry_line_index, accounting_date
FROM (
    SELECT * FROM placed_plan_lines
    UNION ALL BY NAME
    SELECT * REPLACE (ledger_account_code AS ledger_account_id, ledger_currency_id AS currency_id)
    FROM posted_fiscal
    LEFT JOIN line_cells USING (source_relation, journal_entry_id, journal_entry_line_index)
    WHERE ledger_account_code IS NOT NULL AND fiscal_schedule_id IS NOT NULL)
