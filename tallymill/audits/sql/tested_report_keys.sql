-- The key tests of general_ledger_fiscal, ledger_by_period and budget_report, as the using file has them.
WITH cells (report, column_name, value) AS (
    SELECT 'general_ledger', unnest(['general_ledger_id', 'journal_entry_id', 'journal_entry_line_index']),
        unnest([general_ledger_id, journal_entry_id, journal_entry_line_index::TEXT])
    FROM general_ledger_fiscal
    UNION ALL
    SELECT 'ledger_by_period', unnest(['general_ledger_by_period_id', 'period_first_day']),
        unnest([general_ledger_by_period_id, period_first_day::TEXT])
    FROM ledger_by_period
    UNION ALL
    SELECT 'budget_vs_actuals',
        unnest(['budget_vs_actuals_id', 'company_id', 'ledger_account_id', 'fiscal_schedule_id']),
        unnest([budget_vs_actuals_id, company_id, ledger_account_id, fiscal_schedule_id])
    FROM budget_report
), tests (report, column_name, test) AS (VALUES
    ('general_ledger', 'general_ledger_id', 'unique'),
    ('general_ledger', 'general_ledger_id', 'not_null'),
    ('general_ledger', 'journal_entry_id', 'not_null'),
    ('general_ledger', 'journal_entry_line_index', 'not_null'),
    ('ledger_by_period', 'general_ledger_by_period_id', 'unique'),
    ('ledger_by_period', 'general_ledger_by_period_id', 'not_null'),
    ('ledger_by_period', 'period_first_day', 'not_null'),
    ('budget_vs_actuals', 'budget_vs_actuals_id', 'unique'),
    ('budget_vs_actuals', 'budget_vs_actuals_id', 'not_null'),
    ('budget_vs_actuals', 'company_id', 'not_null'),
    ('budget_vs_actuals', 'ledger_account_id', 'not_null'),
    ('budget_vs_actuals', 'fiscal_schedule_id', 'not_null')
)
SELECT report, column_name, test, coalesce(sum(copies), 0)::BIGINT AS checked_rows,
    coalesce(sum(if(test = 'unique', (copies > 1)::INTEGER, if(value IS NULL, copies, 0))), 0)::BIGINT AS failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN column_name = 'company_id' THEN 'warn' ELSE 'error' END AS status
FROM tests
LEFT JOIN (SELECT *, count(*) AS copies FROM cells GROUP BY ALL) USING (report, column_name)
GROUP BY report, column_name, test
