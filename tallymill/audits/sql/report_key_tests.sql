-- uses: general_ledger_fiscal, ledger_by_period, budget_vs_actuals as budget_report, tested_report_keys
SELECT * EXCLUDE (checked_rows) FROM tested_report_keys
