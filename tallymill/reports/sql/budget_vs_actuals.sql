-- uses: budget_rows
SELECT * NOT LIKE '%_amount%', COLUMNS('_amount')::DOUBLE,
    md5(array_to_string([coalesce(strlen(part) || ':' || part, '-') FOR part IN
        [source_relation, company_id, ledger_account_id, currency_id,
        fiscal_schedule_id, fiscal_year_name, fiscal_posting_interval_id]], '')) AS budget_vs_actuals_id
FROM budget_rows
