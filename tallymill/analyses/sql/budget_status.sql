-- uses: budget_vs_actuals
SELECT source_relation, company_id, ledger_account_id, currency_id, fiscal_schedule_id, fiscal_year_name,
    fiscal_posting_interval_id, budget_amount, actual_amount, variance_amount, variance_amount_year_to_date,
    ['under', 'on budget', 'over'][2 + sign(variance_amount)] AS period_status,
    ['under', 'on budget', 'over'][2 + sign(variance_amount_year_to_date)] AS year_to_date_status
FROM budget_vs_actuals
WHERE has_budget AND has_company AND DATE '2025-06-15' BETWEEN fiscal_month_start_date AND fiscal_month_end_date
