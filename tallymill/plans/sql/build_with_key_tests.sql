-- uses: null_keys, duplicate_keys, general_ledger_fiscal, ledger_by_period
-- uses: budget_vs_actuals_by_tag as budget_report, tested_report_keys
SELECT *, if(failures = 0, 'pass', 'error') AS status
FROM (
    SELECT 'staging' AS layer, table_name, column_name, 'not_null' AS test, checked_rows, null_rows AS failures
    FROM null_keys
    UNION
    SELECT 'staging', table_name, NULL, 'unique', checked_rows,
        (SELECT count(*) FROM duplicate_keys d WHERE d.table_name = n.table_name)
    FROM null_keys n)
UNION ALL
SELECT 'report', * FROM tested_report_keys
