-- uses: budget_rows
SELECT source_relation, company_id, ledger_account_id, currency_id, fiscal_schedule_id, fiscal_year_name,
    sum(if(is_finished, actual_amount, 0))::DOUBLE AS actual_to_date,
    sum(if(is_finished, 0, budget_amount))::DOUBLE AS remaining_budget,
    sum(budget_amount)::DOUBLE AS annual_budget,
    sum(if(is_finished, actual_amount, budget_amount))::DOUBLE AS outlook,
    sum(if(is_finished, variance_amount, 0))::DOUBLE AS outlook_variance
FROM (SELECT *, fiscal_month_end_date < DATE '2025-06-15' AS is_finished FROM budget_rows)
WHERE has_company AND DATE '2025-06-15' BETWEEN fiscal_year_start_date AND fiscal_year_end_date
GROUP BY ALL
