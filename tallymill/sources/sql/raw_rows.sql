-- One row per row of every source table.
SELECT 'journal_entry' AS table_name, source_relation, _deleted, _synced FROM journal_entry
UNION ALL SELECT 'journal_entry_line', source_relation, _deleted, _synced FROM journal_entry_line
UNION ALL SELECT 'journal_entry_line_worktag', source_relation, _deleted, _synced FROM journal_entry_line_worktag
UNION ALL SELECT 'business_plan_detail', source_relation, _deleted, _synced FROM business_plan_detail
UNION ALL SELECT 'business_plan_entry_line', source_relation, _deleted, _synced FROM business_plan_entry_line
UNION ALL SELECT 'company', source_relation, _deleted, _synced FROM company
UNION ALL SELECT 'ledger', source_relation, _deleted, _synced FROM ledger
UNION ALL SELECT 'ledger_account', source_relation, _deleted, _synced FROM ledger_account
UNION ALL SELECT 'worktag', source_relation, _deleted, _synced FROM worktag
UNION ALL SELECT 'custom_worktag', source_relation, _deleted, _synced FROM custom_worktag
UNION ALL SELECT 'fiscal_year', source_relation, _deleted, _synced FROM fiscal_year
UNION ALL SELECT 'fiscal_period', source_relation, _deleted, _synced FROM fiscal_period
