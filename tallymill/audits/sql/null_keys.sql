-- uses: table_keys
SELECT table_name, column_name, count(parts) AS checked_rows, count(parts) - count(parts[place]) AS null_rows
FROM (VALUES
    ('journal_entry', 'id', 1),
    ('worktag', 'id', 1),
    ('custom_worktag', 'id', 1),
    ('ledger', 'id', 1),
    ('ledger_account', 'id', 2),
    ('company', 'id', 1),
    ('business_plan_detail', 'id', 1),
    ('journal_entry_line', 'journal_entry_id', 1),
    ('journal_entry_line', 'index', 2),
    ('journal_entry_line_worktag', 'journal_entry_id', 1),
    ('journal_entry_line_worktag', 'journal_entry_line_index', 2),
    ('journal_entry_line_worktag', 'worktag_id', 3),
    ('business_plan_entry_line', 'business_plan_detail_id', 1),
    ('business_plan_entry_line', 'index', 3),
    ('business_plan_line_worktag', 'business_plan_detail_id', 1),
    ('business_plan_line_worktag', 'index', 3),
    ('business_plan_line_worktag', 'worktag_id', 4),
    ('fiscal_period', 'fiscal_schedule_id', 1),
    ('fiscal_year', 'fiscal_schedule_id', 1)
) AS rules (table_name, column_name, place)
LEFT JOIN table_keys USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'fiscal_year', 'fiscal_year_id', count(*), count(*) - count(fiscal_year_id)
FROM fiscal_year
WHERE _deleted IS NOT TRUE
